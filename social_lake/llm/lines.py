"""Removal of multi-line passages that repeat across a corpus.

A passage is long enough to be removed if it has two lines and a least number
of bytes. From every line the shortest such passage that starts there is
compared, and the shortest that ends there. Together these cover every line of
any longer passage and never reach beyond it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.texts import own_prefix, pieces


def shortest_passages(data: bytes, least_bytes: int) -> list[tuple[int, int, bytes]]:
    """(first line, last line, digest) of the shortest passages from and up to every line, in order."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    if not len(breaks) or len(data) < least_bytes:
        return []
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    line, n = np.arange(len(starts)), len(starts)
    last = np.maximum(np.searchsorted(ends, starts + least_bytes), line + 1)
    first = np.minimum(np.searchsorted(starts, ends - least_bytes, "right") - 1, line - 1)
    found = np.unique(np.concatenate([(line * n + last)[last < n], (first * n + line)[first >= 0]]))
    first, last = found // n, found % n
    return [(i, j, hashlib.blake2b(data[a:b], digest_size=16).digest())
            for i, j, a, b in zip(first.tolist(), last.tolist(), starts[first].tolist(), ends[last].tolist())]


def _passage_rows(docs: DataFrame, least_bytes: int) -> DataFrame:
    """(doc_id, digest) of every shortest passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, digests = [], []
                for key, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    found = {digest for _, _, digest in shortest_passages(text.encode(), least_bytes)}
                    ids += [key] * len(found)
                    digests += found
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(run, "doc_id long, digest binary")


def repeated_lines(data: bytes, least_bytes: int, others: set[bytes]) -> set[int]:
    """Lines in passages of ``others``, or in passages that stand further up in the same text."""
    gone, ends = set(), {}
    for first, last, digest in shortest_passages(data, least_bytes):
        if digest in others or first > ends.setdefault(digest, last):
            gone.update(range(first, last + 1))
    return gone


def remove_repeated_lines(docs: DataFrame, least_bytes: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the multi-line passages that a document with a smaller id also has.

    Adds ``n_lines`` and ``n_removed_lines``. A passage has at least two lines
    and ``least_bytes`` bytes, with the line breaks between them. The first
    document keeps it, once. Passages are judged on the input and known by
    128-bit cryptographic digests. Documents that share an id don't repeat each
    other, only those with smaller ids. Rows with a null id or text stay as they
    are, and a null text has null counts; all other columns pass through, but
    for old ones with the names of the two counts.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    owners = _passage_rows(ids, least_bytes).groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")).where("latest > owner")
    repeats = _passage_rows(ids, least_bytes).join(owners.select("digest", "owner"), "digest").where(
        "doc_id > owner").groupBy("doc_id").agg(F.collect_set("digest").alias("_others"))
    own = own_prefix(docs)
    key, has_id, value_of, others_of = (own + name for name in ("id", "has_id", "text", "others"))
    marked = docs.join(repeats.select(F.col("doc_id").alias(key), F.col("_others").alias(others_of)),
                       F.col(doc_id).cast("long") == F.col(key), "left")

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, value_of):
                texts, totals, removed = [], [], []
                for known, value, others in zip(*(part.column(c).to_pylist() for c in (has_id, value_of, others_of))):
                    if value is None:
                        texts.append(None)
                        totals.append(None)
                        removed.append(None)
                        continue
                    gone = repeated_lines(value.encode(), least_bytes, set(others or ())) if known else ()
                    lines = value.split("\n")
                    texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else value)
                    totals.append(len(lines))
                    removed.append(len(gone))
                columns = [c for c in part.schema.names if not c.startswith(own)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(texts, pa.string()), pa.array(totals, pa.int32()),
                     pa.array(removed, pa.int32())], [*columns, text, "n_lines", "n_removed_lines"])

    rest = [c for c in docs.columns if c not in (text, "n_lines", "n_removed_lines")]
    out = docs.select(*rest, text).schema.add("n_lines", "integer").add("n_removed_lines", "integer")
    return marked.select(*rest, F.col(doc_id).cast("long").isNotNull().alias(has_id), F.col(text).alias(value_of), others_of).mapInArrow(trim, out).select(
        *(c for c in docs.columns if c not in ("n_lines", "n_removed_lines")), "n_lines", "n_removed_lines")
