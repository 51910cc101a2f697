"""The stages from raw documents to packed sequences, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in "amber brook cedar delta ember fjord grove heath inlet jetty".split() for b in ("", "s", "ly", "ing")]
CLEAN, TOXIC = range(0, 240), range(300, 380)
NULL, EMPTY, COPY, NEAR_COPY, QUOTING = 1000, 1001, 1002, 1003, 1004


def lines_of(seed: int, count: int, extra: str = "") -> str:
    r = random.Random(seed)
    lines = [" ".join(r.choice(WORDS) for _ in range(10)) + "." for _ in range(count)]
    if extra:
        lines[r.randrange(count)] += f" {extra} " + r.choice(WORDS) + "."
    return "\n".join(lines)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with documents and their labels; made-up words stand for toxic ones."""
    folder = tempfile.mkdtemp(prefix="social-lake-pipeline-")
    texts = {i: lines_of(i, 8) for i in CLEAN} | {i: lines_of(i, 8, "you grumbler") for i in TOXIC}
    texts |= {NULL: None, EMPTY: "", COPY: texts[1], NEAR_COPY: lines_of(7000, 60), QUOTING: lines_of(8000, 9) + "\n" + texts[3]}
    texts[2] = texts[NEAR_COPY] + "\nend"
    rows = [(i, t, "en", None if i % 7 else "src", len(t or ""), "own", 1, i, "own") for i, t in texts.items()]
    spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, toxicity STRING, n_removed INT, _id LONG, tokens STRING"
    ).repartition(4).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]] + [(NULL, None, None), (EMPTY, 1, 0)]
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_each_decision_takes_effect_and_clean_documents_stay(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.where("NOT (toxicity = 'own' AND n_removed = 1 AND _id = doc_id AND tokens = 'own')").isEmpty()
    assert set(kept["toxicity"]) == set(before) - set(TOXIC)
    assert set(kept["line dedup"]) == set(kept["toxicity"])
    assert texts_lost(before, kept["line dedup"]) == {COPY, NEAR_COPY, QUOTING}
    assert set(CLEAN) <= set(kept["near-duplicate documents"])
    last = kept["repeated text"]
    assert all(last[i] == before[i] for i in CLEAN) and last[QUOTING].startswith(before[QUOTING][:600])
    lengths = docs.where("text IS NOT NULL").select((F.length("text") == F.col("n_chars")).alias("same")).distinct().collect()
    assert [r.same for r in lengths] == [True]


def texts_lost(before, after):
    return {i for i, text in after.items() if text != before[i]}


def test_run_packs_every_kept_document(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert set(CLEAN) <= {r.doc_id for r in rows} and not {r.doc_id for r in rows} & set(TOXIC)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= corpus_pipeline.SEQUENCE_TOKENS


def test_every_stage_accepts_an_empty_table(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    assert [stage(spark, docs, tables).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
