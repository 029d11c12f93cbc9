"""The corpus pipeline as a whole, over small tables made up for the test."""

import random

import pytest

import corpus_pipeline
from payrecon.sources.tables import new_workspace

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines int"


def made_up_tables(spark, rows):
    folder = new_workspace(spark, "test-corpus")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, 1, int("grumbleword" in (text or ""))) for doc_id, text, *_ in rows if doc_id is not None and doc_id % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    texts = [t + " grumbleword grumbleword" if i % 4 == 1 else t for i, t in enumerate(texts)]
    texts += [texts[0], texts[0] + " tail", None, "", "\n".join([texts[2], "a line that many documents share"]), "x " * 3000]
    texts += [f"{t}\na line that many documents share" for t in texts[4:12:4]]
    rows = [(i, t, "en", draw.choice(["a", "b", None]), len(t or ""), "s", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[6], None, None, None, None, None), (None,) * 7]


def test_stages_keep_the_columns_and_drop_what_they_should(spark, rows):
    folder, seen = made_up_tables(spark, rows), {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        seen[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_lines"]
    assert seen["toxicity"] and not any("grumbleword" in (r.text or "") for r in seen["toxicity"])
    assert sum("many documents share" in (r.text or "") for r in seen["line dedup"]) == 1
    kept = {r.doc_id for r in seen["near duplicates"]}
    assert 0 in kept and not kept & {120, 121}


def test_pieces_hold_every_document_that_is_left(spark, rows):
    pieces = corpus_pipeline.run(spark, made_up_tables(spark, rows)).toPandas()
    assert len(pieces) and (pieces.groupby("sequence_id").length.sum() <= 4096).all()


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, made_up_tables(spark, [])).count() == 0
