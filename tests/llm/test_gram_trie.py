"""The prefix-tree join against comparing every pair of sets."""

import numpy as np

from payrecon.llm.gram_join import GramTrie


def components(sets):
    groups = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return groups


def test_links_equal_those_of_all_pairs():
    draw = np.random.default_rng(4)
    for _ in range(60):
        base = [draw.integers(0, 1 << 40, draw.integers(1, 40)) for _ in range(4)]
        sets = []
        for _ in range(25):
            own = base[draw.integers(4)]
            kept = own[draw.random(len(own)) > draw.choice([0.0, 0.05, 0.15])]
            added = draw.integers(0, 1 << 40, draw.integers(0, 3))
            sets.append(np.unique(np.concatenate([kept, added, own[:1]])).astype(np.uint64))
        found = GramTrie(sets).link(np.arange(len(sets)))
        assert found.tolist() == components(sets)
