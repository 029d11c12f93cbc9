"""Corpus operators on small made-up documents, against brute force or the definition."""

import hashlib
import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import gram_join, lattice_lm, line_dedup, line_quality, mixing, packing, simhash, suffix_dedup
from payrecon.llm import topk, toxicity
from payrecon.llm.neighbours import with_next

SCHEMA = "doc_id long, text string, source string, score double, row string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_documents():
    """Random words, with copies, near copies, shared lines and passages, repeated ids, nulls and one long text."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    shared = " ".join(draw.choices(words, k=25))
    texts += [f"{texts[i]}\n {shared.upper()}\t\n{texts[i + 1]}" for i in range(0, 12, 2)]
    texts += [texts[3], texts[3], texts[4] + " tail", "x " * 400, "", None, " \n\t", "word", "Two words", "\n".join(texts[:50])]
    rows = [(i * 700, text, draw.choice(["a", "b", None]), 0.5, "r") for i, text in enumerate(texts)]
    return rows + [(None, texts[5], "a", 0.5, "r"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_documents() if r[0] is not None}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lines_of_three_documents_stay_only_in_the_last(docs, texts):
    key = lambda line: line.strip(line_dedup.BLANKS).translate(LOWER)
    holders = {}
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    gone = lambda doc_id, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != doc_id
    want = {d: "\n".join(x for x in t.split("\n") if not gone(d, key(x))) for d, t in texts.items()}
    found = line_dedup.drop_repeated_lines(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.text for r in found} == want and any(r.n_dropped for r in found)


def test_passages_of_earlier_documents_are_cut_out(docs, texts):
    seen, want = {}, {}
    for doc_id, text in sorted(texts.items()):
        data, gone = text.encode(), set()
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id] = hashlib.sha256(bytes(x for i, x in enumerate(data) if i not in gone)).hexdigest()
    found = suffix_dedup.remove_repeated_passages(docs, digest_only=True).where("doc_id is not null").collect()
    assert {r.doc_id: r.kept_sha256 for r in found} == want and any(r.n_removed for r in found)


def groups_of_all_pairs(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = text.translate(LOWER).split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicates_equal_those_of_all_pairs(docs, texts):
    want = groups_of_all_pairs(texts)
    found = gram_join.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert gram_join.keep_one_of_each(docs).where("doc_id is not null").count() == len({g for _, g in want.values()})


def test_short_near_duplicates_are_found_among_others_with_the_same_words(spark):
    draw = random.Random(5)
    new = lambda n: ["".join(draw.choices(string.ascii_lowercase, k=8)) for _ in range(n)]
    pairs = [(own, own + new(1)) for own in (new(8) for _ in range(8))]
    others = [own[i:i + 5] + new(1) + own[j:j + 5] for own, _ in pairs for i in range(4) for j in range(i) for _ in range(12)]
    texts = {i: " ".join(words) for i, words in enumerate([*others, *(x for pair in pairs for x in pair)])}
    want = groups_of_all_pairs(texts)
    found = gram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert len({g for _, g in want.values()}) == len(texts) - len(pairs)


def test_no_task_holds_all_documents_of_a_template(spark, monkeypatch):
    draw = random.Random(6)
    new = lambda n: ["".join(draw.choices(string.ascii_lowercase, k=8)) for _ in range(n)]
    template = new(40)
    texts = [template + new(14) for _ in range(300)]
    texts += [words + new(1) for words in texts[100:110]]
    texts = {i: " ".join(words) for i, words in enumerate(texts)}
    linked = gram_join._linked

    def bounded(rows):
        assert len(rows) < 100
        return linked(rows)

    monkeypatch.setattr(gram_join, "BLOCK_SETS", 40)
    monkeypatch.setattr(gram_join, "_linked", bounded)
    found = gram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of_all_pairs(texts)


def test_pieces_hold_every_id_once_without_gaps(docs, texts, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, window=64).toPandas()
    encode = packing.WordIds(tokenizer).tokenizer.encode
    for doc_id, rows in pieces.dropna().sort_values("start").groupby("doc_id"):
        assert rows.length.sum() == len(encode(texts[doc_id], add_special_tokens=False).ids) + 1
        assert (rows.length.cumsum() - rows.length == rows.start).all()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        size = rows.length.sum()
        assert (rows.length.cumsum() - rows.length == rows.offset).all() and size <= 64 and size & (size - 1) == 0


def test_word_ids_equal_those_of_the_whole_text(tokenizer):
    words = packing.WordIds(tokenizer)
    for text in ("It's DON'T we'LL 3.14'd 'tis a''s 're're", "Ünïcode’s ÀÉß ØÞ×÷ ªº µ ÿ", "<|endoftext|>x a<|startoftext|>|",
                 "e\u0301a İI ǅ 東京 ١٢", "end.%%% (End) END, \x7f\x01 a", ""):
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.text(text.encode()), words.dtype).tolist() == ids


def test_equal_texts_have_equal_fingerprints_and_the_last_is_followed_by_the_first(docs, texts):
    known = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = {r.doc_id: (r.high, r.low) for r in simhash.fingerprints(known, ["doc_id"]).collect()}
    assert prints[60 * 700 + 6 * 700] == prints[60 * 700 + 7 * 700] == prints[3 * 700] != prints[4 * 700]
    ids = sorted(texts)
    follow = {r.doc_id: r.next for r in with_next(known, "text").collect()}
    assert follow == {a: texts[b] for a, b in zip(ids, ids[1:] + ids[:1])}


def test_block_tables_find_every_fingerprint_in_the_radius(spark):
    draw = random.Random(3)
    bits = [draw.getrandbits(128) for _ in range(12)]
    bits += [b ^ sum(1 << i for i in draw.sample(range(128), n)) for b in bits for n in (1, 6, 7, 8)]
    half = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(i, half(b >> 64), half(b & (1 << 64) - 1)) for i, b in enumerate(bits)]
    prints = spark.createDataFrame(rows, "doc_id long, high long, low long")
    want = {(i, j) for i, a in enumerate(bits) for j, b in enumerate(bits) if i != j and (a ^ b).bit_count() <= 7}
    found = simhash.near_fingerprints(prints, prints).collect()
    assert sorted((r.query_id, r.doc_id) for r in found) == sorted(want)


def test_best_products_equal_brute_force(spark):
    draw = random.Random(5)
    vectors = [(i, [float(draw.randint(-2, 2)) for _ in range(4)]) for i in range(200)]
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (None, [9.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = topk.largest_products(table, F.col("vec_id") % 50 == 0, scale=1).collect()
    for query in range(0, 200, 50):
        own = vectors[query][1]
        best = sorted((-sum(int(a * b) for a, b in zip(own, v)), i) for i, v in vectors if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_mix_meets_its_targets_and_repeats_whole_documents(docs):
    rows = mixing.choose_copies(docs).toPandas()
    assert rows.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * rows["size"].sum())
    for _, own in rows.groupby("source", dropna=False):
        assert abs((own["copies"] * own["size"]).sum() - own.target.iloc[0]) <= own["size"].max()
    assert rows.copies.max() <= 2
    assert mixing.mix_documents(docs).count() == rows.copies.sum()
    assert mixing.mix_documents(docs).columns == docs.columns


def test_word_probabilities_of_the_lattice_sum_over_all_segmentations():
    import itertools

    import numpy as np

    pieces = sorted((bytes(x), last) for n in (1, 2) for x in itertools.product(b"ab", repeat=n) for last in (False, True))
    weight = np.arange(1.0, len(pieces) + 1)
    prob = dict(zip(pieces, weight / weight.sum()))
    lattice = lattice_lm.PieceLattice(pieces, np.log(weight / weight.sum()))

    def spelled(word):
        return prob.get((word, True), 0) + sum(prob[word[:n], False] * spelled(word[n:]) for n in (1, 2) if len(word) > n)

    words = [b"a", b"ab", b"babba", b"aaaaaaa"]
    assert np.exp(lattice.score(words)) == pytest.approx([spelled(word) for word in words])


def test_classifiers_separate_held_out_texts(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(400)]
    rows = []
    for i in range(600):
        own = draw.choices(words, k=60) + ["grumbleword"] * (i % 4 == 0)
        draw.shuffle(own)
        text = " ".join(own)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 5 == 0 else text, int(i % 5 != 0), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    train = lambda doc_id: doc_id < 400
    field = line_quality.learn_quality(table, table, train)
    model = toxicity.learn_toxicity(table, table, train)
    for name, scored in (("quality", line_quality.score_quality(table, field)), ("toxic", toxicity.score_toxicity(table, model))):
        held = scored.where("doc_id >= 400").collect()
        assert sum((r.score >= 0.5) == r[name] for r in held) > 0.97 * len(held)


def test_odd_and_empty_tables_give_a_row_for_each_document(spark, docs, tokenizer):
    labels = spark.createDataFrame([(0, 1, None), (700, None, 1), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for table in (docs, docs.limit(0)):
        every, known = table.count(), table.where("doc_id is not null").count()
        model = toxicity.learn_toxicity(table, labels, lambda doc_id: doc_id >= 0)
        field = line_quality.learn_quality(table, labels, lambda doc_id: doc_id >= 0)
        assert toxicity.score_toxicity(table, model).where("score between 0 and 1").count() == every
        assert line_quality.score_quality(table, field).where("score between 0 and 1").count() == every
        assert lattice_lm.score_documents(table, tokenizer, lambda doc_id: doc_id > 700).where("score < 0").count() == every
        assert suffix_dedup.remove_repeated_passages(table).count() == every
        assert gram_join.near_duplicates(table).count() == every
        assert line_dedup.drop_repeated_lines(table).count() == every
        assert mixing.choose_copies(table).count() == every
        assert packing.pack_documents(table, tokenizer).select("doc_id").distinct().count() == known + (every > known)
        assert with_next(table.select("doc_id", "text"), "text").count() == known
