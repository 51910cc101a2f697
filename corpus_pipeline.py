"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.llm import bpe, lines, packing, queries, repeats, simhash, toxicity
from social_lake.llm.storage import written

SEQUENCE_TOKENS = 4096


def keeping_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` to ids and texts; all other columns come out as they went in, whatever their names."""
    hidden = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    changed = change(docs.withColumnsRenamed(hidden))
    return changed.select(*(F.col(f"`{hidden.get(c, c)}`").alias(c) for c in docs.columns))


def cut_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """:func:`keeping_columns`, with ``n_chars``, if there is one, brought up to date."""
    changed = keeping_columns(docs, change)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic."""
    model = queries.toxicity_model(spark, sf_dir)
    return keeping_columns(docs, lambda d: toxicity.score_documents(d, model).where("toxicity < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line passages that an earlier document has."""
    return cut_texts(docs, lines.remove_repeated_lines)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and those without an id."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=4, distance=4)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 50-byte strings that an earlier document has."""
    return cut_texts(docs, repeats.remove_repeated_strings)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of SEQUENCE_TOKENS."""
    cut = packing.tokenized_pieces(docs, bpe.vocabulary_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1)
    return packing.pack(cut, SEQUENCE_TOKENS, ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one before it wrote."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
