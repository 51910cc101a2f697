"""Packing of documents into token sequences of fixed length.

The plan is made from the histogram of piece lengths alone, so its cost does
not depend on the number of documents. Patterns of one to three lengths that
fill a sequence exactly are enumerated, and their repeat counts are fitted to
the histogram by non-negative least squares and rounded down. What is left is
packed pattern by pattern, longest first. Pieces then find their place in the
plan by their length and their number among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.numbering import number_within
from social_lake.llm.storage import written
from social_lake.llm.texts import pieces

PLACES = "length long, first long, last long, sequence long, repeats long, place long"
CACHED_WORDS = 400_000
CLOSING = re.compile(rb"([A-Za-z0-9])([.,])(?=\s|$)")


class ChunkTokens:
    """Token ids of whole texts as bytes, for a tokenizer that drops white space and letter case.

    Its tokens never cross white space, nor the step from a letter to a closing
    full stop or comma, so a text is the sum of its words and each word is
    encoded once.
    """

    def __init__(self, tokenizer: str):
        # Tasks already use all cores; the library's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[bytes, bytes] = {}

    def words(self, text: str) -> list[bytes]:
        data = text.encode()
        # Spelled-out special tokens are case-sensitive and stay as they are.
        if b"<|" in data:
            return data.split()
        if data.isascii():
            return CLOSING.sub(rb"\1 \2 ", data.lower()).split()
        # The tokenizer composes characters before it lowers them, and some have only a small composed form.
        return [w.lower() if w.isascii() else w for w in CLOSING.sub(rb"\1 \2 ", data).split()]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        split = [self.words(t) for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache))
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            made = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.cache.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, made))
        get = self.cache.__getitem__
        return [b"".join(map(get, words)) for words in split]


@lru_cache(maxsize=1)
def kept_tokens(tokenizer: str) -> ChunkTokens:
    """One encoder for all tasks that a Python worker runs, so that they share its words."""
    return ChunkTokens(tokenizer)


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``limit``.

    Returns (doc_id, piece, start, length, ids_crc32); a null or empty text is
    one piece holding ``end_id`` alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_tokens(shared.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                rows = []
                encoded = tokens.ids([t or "" for t in part.column("text").to_pylist()])
                for key, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += end
                    for start in range(0, len(ids), 4 * limit):
                        own = ids[start:start + 4 * limit]
                        rows.append((key, start // 4 // limit, start // 4, len(own) // 4, zlib.crc32(own)))
                columns = zip(*rows)
                kinds = [part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_patterns(counts: np.ndarray, thirds: int = 24) -> np.ndarray:
    """Patterns of one to three present lengths that add up to the limit, as rows of three lengths (0: none).

    In patterns of three the shortest length is one of the ``thirds`` most
    frequent ones, which bounds their number.
    """
    limit = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[present > 0]
    rows = [np.array([[limit, 0, 0]])] if counts[limit] else []
    for short in [0, *present[np.argsort(-counts[present], kind="stable")][:thirds]]:
        rest = limit - short
        first = present[(present * 2 >= rest) & (present < rest)]
        second = rest - first
        fits = (counts[second] > 0) & (second >= short)
        rows.append(np.stack([first, second, np.full_like(first, short)], 1)[fits])
    return np.concatenate(rows) if rows else np.zeros((0, 3), int)


def fitted_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared distance between the patterns' lengths and ``counts``."""
    size = len(counts)
    target = counts.astype(float).copy()
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, 3), size)
        out[0] = 0
        return out

    # The largest eigenvalue of A'A is at most its largest row sum.
    appear = used(np.ones(len(patterns)))
    step = 1 / max(1.0, appear[patterns].sum(1).max(initial=1))
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        slope = (used(ahead) - target)[patterns].sum(1, where=patterns > 0)
        new = np.maximum(0, ahead - step * slope)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, from the number of pieces of each length (index 0 to the limit).

    A row (length, first, last, sequence, repeats, place) seats the pieces
    numbered first to last - 1 of that length in ``repeats`` equal sequences
    numbered from ``sequence``, starting at token ``place``. Every step uses
    up a length, so the plan is bounded by the limit, not by the input.
    """
    left, taken = counts.astype(int).copy(), np.zeros(len(counts), int)
    limit, sequence, plan = len(counts) - 1, 0, []

    def seat(pattern: dict[int, int], repeats: int) -> None:
        nonlocal sequence
        place = 0
        for length, times in pattern.items():
            first = int(taken[length])
            plan.append((length, first, first + times * repeats, sequence, repeats, place))
            taken[length] += times * repeats
            left[length] -= times * repeats
            place += length * times
        sequence += repeats

    patterns = exact_patterns(left)
    repeats = fitted_repeats(left, patterns) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        whole = int(repeats[i])
        if not whole:
            break
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        whole = min(whole, int((left[lengths] // times).min()))
        if whole:
            seat(dict(zip(lengths.tolist()[::-1], times.tolist()[::-1])), whole)
    top = limit
    while True:
        while top and not left[top]:
            top -= 1
        if not top:
            return plan
        pattern, gap, at = {}, limit, top
        while gap and at:
            at = min(at, gap)
            free = np.flatnonzero(left[1:at + 1])
            if not len(free):
                break
            at = int(free[-1]) + 1
            pattern[at] = min(gap // at, int(left[at]))
            gap -= at * pattern[at]
            at -= 1
        seat(pattern, min(int(left[length]) // times for length, times in pattern.items()))


def pack(lengths: DataFrame, limit: int, row_id: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``limit``.

    Offsets are gapless within a sequence. A piece that the plan does not seat
    is an error, never a lost row. An empty table gives an empty result; columns of ``lengths`` with these two names are replaced.
    """
    rows = written(lengths.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(limit + 1, int)
    for r in rows.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    spark = lengths.sparkSession
    places = spark.createDataFrame(packing_plan(counts), PLACES).select(
        F.col("length").alias("_length"), "first", "last", "sequence", "repeats", "place")
    numbered = number_within(rows, "length", [F.col(c) for c in row_id], "_number", int(counts.sum()))
    seat = F.col("_number") - F.col("first")
    unplaced = F.raise_error(F.lit("a piece has no place in the packing plan")).cast("long")
    return numbered.join(
        places, (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("first"))
        & (F.col("_number") < F.col("last")), "left"
    ).withColumns({
        "sequence_id": F.coalesce(F.col("sequence") + seat % F.col("repeats"), unplaced),
        "offset": F.col("place") + F.floor(seat / F.col("repeats")) * F.col("length"),
    }).drop("_length", "first", "last", "sequence", "repeats", "place", "_number")
