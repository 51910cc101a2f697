"""Runnable jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.llm import (
    bpe, inner_products, lexical_search, lines, packing, permutation_index, repeats, sharding, simhash, toxicity, url_rules,
    vector_dedup,
)
from social_lake.sources.tables import read_table


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts share a shard where sizes allow."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = sharding.balanced_shards(docs, 8, F.col("size"), [F.col("text_key")], [F.col("doc_id")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, bpe.vocabulary_path("byte_bpe_50k.json"), with_ids=False, keep_text=False)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    cut = packing.tokenized_pieces(docs, bpe.vocabulary_path("word_bpe_49k.json"), 4096, end_id=1)
    return packing.pack(cut, 4096, ["doc_id", "piece"])


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SentenceModel:
    """The sentence model, learned from the labels outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.is_held_out())
    return toxicity.learn(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                          labels.select("doc_id", F.col("toxic").alias("label")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the sentences at fault."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, tables_dir), keep_text=False)
    return scored.select("doc_id", toxicity.is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id."""
    return permutation_index.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def search_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth id, in steps of 1/1024."""
    return inner_products.largest_inner_products(
        read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, scale=1024)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical_search.search_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, at a cosine of 0.9."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeated_strings(docs).drop("text")
