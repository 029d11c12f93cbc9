"""Exact duplicates, phrases and the manifest on small made-up documents, against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import collocations, merkle, radix_dedup
from payrecon.llm.quotient_filter import FilterRange, Packing, counted

SCHEMA = "doc_id long, text string, lang string, source string, row long, digest string, held long"


def made_up_documents():
    """Copies that differ in white space, long common starts, repeated phrases, nulls, repeated ids and rows."""
    draw = random.Random(11)
    words = ["Ärger", "the", "The", "of", "a b", "x", "north", "wind", "sea"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) + draw.choice([".", "\n", "; ", ""]) for _ in range(90)]
    long_start = " ".join(draw.choices(words, k=3000))
    texts += [long_start, long_start + " end", long_start + " end", long_start.replace(" ", "\t\n"), long_start + " "]
    texts += [texts[0].replace(" ", " \r\n")] * 40 + ["", None, " ", "\n\t", "north", " north", "x" * 64, "x" * 64 + "y", "x" * 64]
    rows = [(i * 7 % 400, t, draw.choice(["en", "de", "", None]), draw.choice(["web", None]), 1, "d", 2) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


def test_equal_texts_keep_one_row(docs):
    groups = {}
    for row in made_up_documents():
        groups.setdefault(re.sub("[ \t-\r]+", " ", row[1] or ""), []).append(row[0])
    want = Counter()
    for text, ids in groups.items():
        first = min(ids, key=lambda i: (i is None, i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, first, len(ids), digest) for i in ids)
    found = radix_dedup.mark_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({d: 1 for *_, d in want})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_a_group_is_dealt_over_shares(spark, monkeypatch):
    monkeypatch.setattr(radix_dedup, "SHARE_ROWS", 1)
    table = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(
        F.concat(F.lit("own "), F.col("id").cast("string"))).alias("text"))
    found = radix_dedup.mark_duplicates(table).groupBy("keep_id", "group_size").count().where("group_size > 1").collect()
    assert [tuple(r) for r in found] == [(1, 333, 333)]


def phrases_by_definition(rows, min_count, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < min_count:
                continue
            longer = [f[x] for x in f if len(x) > len(phrase) and f[x] >= min_count and phrase in (x[:2], x[1:])]
            if any(100 * x >= 50 * a for x in longer):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out.update((lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1))
    return out


@pytest.mark.parametrize("shard_bytes", [300, 1 << 23])
def test_phrases_equal_those_of_the_definition(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "PART_NGRAMS", 4 * shard_bytes)
    for top in (25, 2000):
        found = {tuple(r) for r in collocations.mine_phrases(docs, top=top, min_count=4).collect()}
        assert found == phrases_by_definition(made_up_documents(), 4, top) and len(found) > 20


@pytest.mark.parametrize("bits", [3, 17, 21, 32])
def test_filters_return_every_ngram_and_count(bits):
    draw = np.random.default_rng(bits)
    ids = draw.integers(0, 1 << bits, (3, 5000), dtype=np.uint64)
    ids[:, 3000:] = ids[:, :1] if bits > 17 else ids[:, :2000]
    packing = Packing(bits)
    entries = counted(*packing.permute(*ids))
    assert Counter(zip(*packing.restore(*entries[:2]), entries[2])) == Counter(
        (*k, n) for k, n in Counter(zip(*ids)).items())
    top = entries[0] >> (packing.half - np.uint64(2))
    for part in range(4):
        own = tuple(x[top == part] for x in entries)
        store = FilterRange(packing, part, 2)
        again = store.merge([store.pack(own), store.pack(own)])
        assert all((a == b).all() for a, b in zip(again, (own[0], own[1], 2 * own[2])))


def sealed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_definition(nodes):
    """The root over ``nodes`` and, for each, the siblings on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            paths[i].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
            places[i] = place // 8
        nodes = [sealed(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("trees", [{"a": 1}, {"a": 9}, {"a": 8, "b": 1, "c": 70, "": 2}, {f"t{i:02}": i + 1 for i in range(10)}])
def test_proofs_equal_those_of_the_definition(spark, trees):
    rows = [(tree, i * 3, sealed(tree, str(i))) for tree, size in trees.items() for i in range(size)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, "tree string, id long, digest string").repartition(4), ["id"])
    built = {tree: tree_by_definition([r[2] for r in rows if r[0] == tree]) for tree in sorted(trees)}
    root, above = tree_by_definition([sub for sub, _ in built.values()])
    want = {}
    for (tree, (sub, paths)), top in zip(built.items(), above):
        want.update({(tree, 3 * i): (sub, path + top) for i, path in enumerate(paths)})
    found = merkle.prove(manifest).withColumn("folded", merkle.folded(F.col("path"), F.col("digest")))
    found = found.withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    assert manifest.root == root and {r.folded for r in found} == {root}
    assert {(r.tree, r.id): (r.subroot, [tuple(x) for x in r.path]) for r in found} == want
    assert all(r.proof == sealed(*(a + b for a, b in want[r.tree, r.id][1])) for r in found)


def test_row_digest_tells_nulls_and_bounds_apart(spark):
    row = spark.createDataFrame([(12, None, "ä:")], "a long, b string, c string")
    assert row.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sealed("2:12", "-", "3:ä:")


def test_repeated_rows_and_empty_tables(docs):
    for table in (docs, docs.limit(0)):
        rows = table.select("doc_id", F.coalesce("lang", F.lit("-")).alias("tree"),
                            merkle.row_digest(F.col("doc_id"), F.col("text")).alias("digest"))
        manifest = merkle.build_manifest(rows, ["doc_id"])
        proved = merkle.prove(manifest)
        assert proved.where(merkle.folded(F.col("path"), F.col("digest")) == F.lit(manifest.root)).count() == table.count()
    assert radix_dedup.mark_duplicates(docs.limit(0)).count() == 0
    assert collocations.mine_phrases(docs.limit(0)).count() == 0
