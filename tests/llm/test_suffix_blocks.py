"""Passage contexts are found in small blocks of text, and blocks change nothing."""

import random

import numpy as np

from payrecon.llm import suffix_dedup


def test_contexts_are_hashed_in_small_blocks(monkeypatch):
    # Made-up texts: random words, a passage that they share, one long text, periodic and short ones.
    made = random.Random(4)
    word = lambda: "".join(made.choices("abcdef", k=made.randint(2, 9)))
    shared = " ".join(word() for _ in range(30))
    texts = [(" ".join(word() for _ in range(400)) + shared * (i % 3 == 0)).encode() for i in range(120)]
    texts[40:40] = [b"", b"short", b"x" * 500, (" ".join(word() for _ in range(20_000))).encode()]
    hashed = []
    stretches = suffix_dedup.Stretches
    monkeypatch.setattr(suffix_dedup, "Stretches", lambda buffer, *more: hashed.append(len(buffer)) or stretches(buffer, *more))
    found = suffix_dedup.Contexts(texts, 50)
    assert max(hashed) <= 1 << 18 < sum(hashed)

    alone = [suffix_dedup.Contexts([text], 50) for text in texts]
    begins = np.cumsum([0, *map(len, texts)])
    assert found.anchors.tolist() == [x for one in alone for x in one.anchors.tolist()]
    assert found.hashes.tolist() == [x for one in alone for x in one.hashes.tolist()]
    assert found.text.tolist() == [i for i, one in enumerate(alone) for _ in one.text]
    assert found.firsts.tolist() == [x + begins[i] for i, one in enumerate(alone) for x in one.firsts.tolist()]
    assert found.lasts.tolist() == [x + begins[i] for i, one in enumerate(alone) for x in one.lasts.tolist()]
