"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits that differ in at most four bits are linked. Each is
cut into three segments; in two of them together such a pair differs in at
most two bits. A segment is decoded by the binary Golay code of length 23,
which lies within three bits of every word: words up to two bits apart share
one of the (at most six) codewords that they or their one-bit neighbours
decode to. Pairs of segments give the join keys, and fingerprints that share
a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.components import components
from social_lake.llm.groups import group_bounds, whole_groups
from social_lake.llm.storage import written
from social_lake.llm.texts import with_text_columns

#: Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 4
SMALL_GROUP = 16


def fingerprint(text: str, shingle: int) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of the text's word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends)], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 100_000].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=int)
               for i in range(0, len(hashes), 100_000))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the changes that lead to nearby codeword indices.

    Row r of the second table lists what to xor with a word's upper 12 bits:
    first the codeword it decodes to, then those of its one-bit neighbours,
    -1 where there are no more.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    upper = np.array([remainder(h << 11) for h in range(4096)])
    error = np.zeros(2048, int)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            error[remainder(word)] = word
    near = np.full((2048, 6), -1)
    for r in range(2048):
        flips = [0, *(1 << b for b in range(23))]
        found = dict.fromkeys((e ^ int(error[r ^ remainder(e)])) >> 11 for e in flips)
        near[r, :len(found)] = list(found)
    return upper, near


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints: (row, key) so that prints up to four bits apart share a key."""
    upper, near = golay_tables()
    index = []
    for start, bits in SEGMENTS:
        word = (prints >> np.uint64(start) & np.uint64((1 << bits) - 1)).astype(int)
        changes = near[word & 2047 ^ upper[word >> 11]]
        index.append(np.where(changes < 0, -1, changes ^ (word >> 11)[:, None]))
    rows, keys = [], []
    for pair, (x, y) in enumerate(combinations(index, 2)):
        for one, two in [(x[:, 0], y[:, i]) for i in range(6)] + [(x[:, i], y[:, 0]) for i in range(1, 6)]:
            some = np.flatnonzero((one >= 0) & (two >= 0))
            rows.append(some)
            keys.append(pair << 24 | one[some] << 12 | two[some])
    return np.concatenate(rows), np.concatenate(keys)


def _group_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect a group just as all its pairs within ``distance`` would.

    Starting from a print, all unvisited prints near it are linked and visited
    in turn, so a dense group costs about its size.
    """
    rest = np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[i]) <= distance
            found = rest[near]
            rest = rest[~near]
            queue += found.tolist()
            yield from ((i, j) for j in found)


def close_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that link prints with an equal key and at most ``distance`` differing bits."""
    bounds = group_bounds(keys)
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right = [], []
    for shift in range(1, min(SMALL_GROUP, int(sizes.max()))):
        same = (keys[shift:] == keys[:-shift]) & small[shift:]
        i = np.flatnonzero(same)
        i = i[np.bitwise_count(prints[i] ^ prints[i + shift]) <= distance]
        left.append(i)
        right.append(i + shift)
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        if found := list(_group_links(prints[bounds[g]:bounds[g + 1]], distance)):
            pairs = np.array(found) + bounds[g]
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
    none = np.zeros(0, int)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between nodes of distinct fingerprints, from a table (node long, print long)."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (batch.column(c).to_numpy() for c in ("node", "print"))
            rows, keys = join_keys(value.view("u8"))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(node[rows]), pa.array(value[rows])],
                                             ["key", "node", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            keys, node, value = (table.column(c).to_numpy() for c in ("key", "node", "print"))
            i, j = close_links(keys, value.view("u8"), distance)
            pairs = np.unique(np.stack([np.maximum(node[i], node[j]), np.minimum(node[i], node[j])], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    posts = prints.mapInArrow(post, "key long, node long, print long")
    return posts.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: (doc_id, print, component_id).

    ``print`` is the fingerprint as a signed long and ``component_id`` the
    smallest doc_id reachable over links of at most ``distance`` (up to four)
    differing bits. Texts without words, null among them, have fingerprint 0
    and link like any other. Equal fingerprints are compared once, whatever
    their number. Rows without a doc_id keep their fingerprint's component.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"keys find at most {MAX_DISTANCE} differing bits")

    def make():
        def work(texts: list[str]) -> list[list]:
            return [np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8").tolist()]
        return work

    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = written(with_text_columns(ids, "text", "print long", make, keep_text=False), "fingerprints")
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("node"))
    groups = components(linked_prints(nodes.where("node IS NOT NULL").select("node", "print"), distance), "a", "b")
    named = nodes.join(groups, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, F.col("print") == F.col("_print")).drop("_print")
