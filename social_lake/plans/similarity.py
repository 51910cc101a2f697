"""Near-duplicate comment clusters by MinHash and locality-sensitive hashing.

Each comment's normalized text is cut into character shingles; a MinHash
signature estimates the Jaccard similarity of two shingle sets, and banding
the signature puts likely near copies into a shared bucket. Comments are then
clustered as connected components of the texts and their buckets. No pair of
comments is ever formed, so a bucket holding many copies of one spam text costs
one partial ``min`` row per task and round, not a quadratic number of pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.plans.components import components, cut

# Characters per shingle.
SHINGLE_CHARS = 5
# Signature length and banding: of pairs with a Jaccard similarity of 0.8, 97 in
# 100 share one of the buckets; at 0.5 it is 7 in 100, at 0.3 hardly any.
BANDS = 20
ROWS_PER_BAND = 8
# Universal hashing modulus (a Mersenne prime), so a * h + b stays inside BIGINT.
_PRIME = 2_147_483_647


def _hash_params(n: int) -> list[tuple[int, int]]:
    """Deterministic (a, b) pairs of the hash family, from a fixed rule."""
    return [(1 + (i * 2_654_435_761) % (_PRIME - 1), (i * 40_503 + 12_345) % _PRIME) for i in range(n)]


def normalized_text(text: Column) -> Column:
    """Lower-cased text with every run of non-letters and non-digits turned into one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


_A = np.array([a for a, _ in _hash_params(BANDS * ROWS_PER_BAND)], dtype=np.int64)[:, None]
_B = np.array([b for _, b in _hash_params(BANDS * ROWS_PER_BAND)], dtype=np.int64)[:, None]
# Base of the polynomial rolling hash over a shingle's code points.
_ROLL_BASE = 1_000_003


def shingle_hashes(text: str, k: int = SHINGLE_CHARS) -> np.ndarray:
    """Distinct rolling hashes (below the modulus) of the text's k-character shingles;
    a text shorter than k is one shingle."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    k = min(k, len(codes))
    n = len(codes) - k + 1
    h = np.zeros(n, dtype=np.int64)
    for j in range(k):
        h = (h * _ROLL_BASE + codes[j:j + n]) % _PRIME
    return np.unique(h)


def minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """For each hash function a * x + b mod p of the family, its smallest value over the shingles."""
    return ((_A * hashes[None, :] + _B) % _PRIME).min(axis=1)


def band_buckets_of(text: str) -> list[int]:
    """One bucket id per band: a hash of the band number and its slice of the signature."""
    sig = minhash_signature(shingle_hashes(text)).tolist()
    return [hash((j, *sig[j * ROWS_PER_BAND:(j + 1) * ROWS_PER_BAND])) for j in range(BANDS)]


# Ship this module's functions to executors by value, so Python workers need
# numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _band_buckets_batch(texts: pd.Series) -> pd.Series:
    return texts.map(band_buckets_of)


def band_buckets(norm: Column) -> Column:
    """LSH bucket ids of each normalized text, computed per Arrow batch with numpy."""
    return F.pandas_udf(_band_buckets_batch, "array<bigint>")(norm)


def near_duplicate_comments(comments: DataFrame) -> DataFrame:
    """Clusters of comments whose texts are near copies, across platforms.

    Every comment with a letter or digit takes part. Equal texts are clustered
    as one, so a text that thousands post costs no more than a rare one; they
    are known by a 128-bit hash until the end.
    Returns one row per clustered comment: (platform, comment_id, source_file,
    cluster, cluster_size), where ``cluster`` is the smallest normalized text
    and only clusters of two or more comments are kept.
    """
    items = comments.select(
        "platform", "comment_id", "source_file", normalized_text(F.col("comment_text")).alias("text"),
    ).where(F.length("text") > 0).withColumn("node", F.md5("text"))
    texts = cut(items.groupBy("node").agg(F.count("*").alias("copies"), F.first("text").alias("text")))
    memberships = cut(texts.select("node", F.explode(band_buckets(F.col("text"))).alias("bucket")))
    # Linking all texts of a bucket to its smallest one connects them without forming pairs.
    smallest = memberships.groupBy("bucket").agg(F.min("node").alias("b"))
    labels = components(memberships.join(smallest, "bucket").select(F.col("node").alias("a"), "b").distinct())
    clusters = labels.join(texts, "node").groupBy("label").agg(
        F.sum("copies").cast("bigint").alias("cluster_size"), F.min("text").alias("cluster"))
    clustered = labels.join(clusters.where("cluster_size >= 2"), "label")
    return items.join(clustered, "node").select("platform", "comment_id", "source_file", "cluster", "cluster_size")
