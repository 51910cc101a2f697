"""Exact removal of byte strings that an earlier document also has.

Every string of WIDTH bytes holds an anchor, a short piece chosen by the
string's own bytes, so equal strings have equal anchors at equal places. Only
anchors with their surroundings are exchanged. Surroundings that are equal as
a whole settle their documents at once; different ones with the same anchor
and a common half meet in one task, where a suffix array groups their equal
strings. Equal surroundings and halves are known by 64-bit hashes. Anchors at
very many places would overfill a task; the strings around them are dealt out
one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.anchors import RollingHash, anchors
from social_lake.llm.groups import group_bounds, whole_groups
from social_lake.llm.storage import written
from social_lake.llm.suffix_groups import spread, suffix_order
from social_lake.llm.texts import own_prefix, pieces

WIDTH = 50
ANCHOR = 20
SIDE = WIDTH - ANCHOR
#: A string of WIDTH bytes holds all of an anchor's left or right half: HALF bytes with the anchor.
HALF = (WIDTH + ANCHOR) // 2
#: Cuts with the same half show it as one byte that UTF-8 never has; a string of WIDTH bytes then has SHORT.
HALF_MARK = b"\xff"
SHORT = WIDTH - HALF + 1
STRETCH = 1 << 20
CONTEXTS_AT_ONCE = 80_000
#: Places of an anchor whose surroundings one task may sort.
MOST_PLACES = 40_000


def text_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash of the surroundings and position of every anchor; long texts go in overlapping stretches."""
    found = []
    for start in range(0, max(0, len(data) - WIDTH + 1), STRETCH):
        low = max(0, start - WIDTH)
        roll = RollingHash(data[low:start + STRETCH + 2 * WIDTH])
        first, last = start - low, min(start + STRETCH + WIDTH - 1, len(data)) - low
        hashes = roll.between(slice(first, last - ANCHOR + 1), slice(first + ANCHOR, last + 1))
        own = anchors(hashes, SIDE + 1)
        at = own + first
        left, right = np.maximum(at - SIDE, 0), np.minimum(at + WIDTH, len(roll.sums) - 1)
        around = roll.between(left, right) + (at - left).astype(np.uint64)
        found.append((hashes[own], around, at + low))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, int)
    anchor, around, at = (np.concatenate(x) for x in zip(*found))
    at, once = np.unique(at, return_index=True)
    return anchor[once], around[once], at


def _post_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            ids = part.column("doc_id").to_numpy()
            found = [text_anchors(np.frombuffer(t.encode(), np.uint8)) for t in part.column("text").to_pylist()]
            anchor, around, at = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                pa.array(np.repeat(ids, [len(x[0]) for x in found])), pa.array(at.astype(np.int32)),
            ], ["anchor", "around", "doc_id", "at"])


def _settle_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge anchors sorted by (anchor, around, doc_id), with no more than a batch in memory.

    Where a smaller document has the same surroundings, they are marked as a
    whole (``anchor`` is null). Rows of the first document are asked about if
    the anchor has other surroundings too.
    """
    names = ["anchor", "around", "doc_id", "at"]
    last = held = None  # the first document of the latest surroundings; its rows, not yet known to have company
    mixed_anchor = None  # the latest anchor, once it has several surroundings

    def table(columns: list[np.ndarray], asks: bool) -> pa.RecordBatch:
        anchor = pa.array(columns[0]) if asks else pa.nulls(len(columns[0]), pa.int64())
        return pa.RecordBatch.from_arrays([anchor, pa.array(columns[2]), pa.array(columns[3])], ["anchor", "doc_id", "at"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in names]
        anchor, around, doc, _ = rows
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1]))
        if last and (anchor[0], around[0]) == last[:2]:
            new[0] = False
        heads = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        owners = doc[heads] if len(heads) else doc[:0]
        owner = np.where(run >= 0, owners[run] if len(heads) else 0, last[2] if last else 0)
        repeat = doc > owner
        yield table([c[repeat] for c in rows], False)
        own = [c[~repeat] for c in rows]
        if held is not None:
            own = [np.concatenate(x) for x in zip(held, own)]
        # Rows of an anchor that goes on into the next batch wait for it, unless they have company already.
        a, s = own[0], own[1]
        bounds = group_bounds(a)
        mixed = np.array([s[i] != s[j - 1] for i, j in zip(bounds, bounds[1:])], bool) if len(a) else np.zeros(0, bool)
        asked = np.repeat(mixed, np.diff(bounds))
        if mixed_anchor is not None:
            asked |= a == mixed_anchor
        waits = (a == anchor[-1]) & ~asked
        yield table([c[asked] for c in own], True)
        held = [c[waits] for c in own]
        if (asked & (a == anchor[-1])).any():
            mixed_anchor = anchor[-1]
        elif mixed_anchor != anchor[-1]:
            mixed_anchor = None
        last = (anchor[-1], around[-1], owner[-1])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out what surrounds the asked anchors, once for each half that a string can share."""
    for batch in batches:
        for part in pieces(batch, "text"):
            keys, ids, starts, cuts = [], [], [], []
            for doc, text, asked in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "asked"))):
                data = text.encode()
                for at in asked:
                    for side, half in ((b"<", at + ANCHOR - HALF), (b">", at)):
                        shared = data[max(0, half):half + HALF]
                        if len(shared) == HALF:
                            low = max(0, half + HALF - WIDTH)
                            keys.append(int.from_bytes(hashlib.blake2b(side + shared, digest_size=8).digest(), "little", signed=True))
                            ids.append(doc)
                            starts.append(low)
                            cuts.append(data[low:half] + HALF_MARK + data[half + HALF:half + WIDTH])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(cuts, pa.binary())],
                ["half", "doc_id", "start", "cut"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and start of every string of WIDTH bytes that holds half of an asked anchor's surroundings."""
    for batch in batches:
        for part in pieces(batch, "text"):
            ids, starts, digests = [], [], []
            for doc, text, asked in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "asked"))):
                data = text.encode()
                own = {start for at in asked for start in range(max(0, at - SIDE), min(at, len(data) - WIDTH) + 1)}
                ids += [doc] * len(own)
                starts += own
                digests += [hashlib.blake2b(data[start:start + WIDTH], digest_size=16).digest() for start in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "start", "digest"])


def repeated_strings(half: np.ndarray, doc: np.ndarray, cuts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, end) of stretches whose strings of SHORT bytes also start in a smaller document of the same half."""
    lengths = np.array([len(c) + 1 for c in cuts])
    # Bytes are shifted by one so that 0 can end every text.
    symbols = np.frombuffer(b"\0".join(cuts) + b"\0", np.uint8).astype(np.int16) + 1
    starts = np.cumsum(lengths) - lengths
    symbols[starts + lengths - 1] = 0
    row = np.repeat(np.arange(len(cuts)), lengths)
    order = suffix_order(symbols, half[row])
    whole = order[order - starts[row[order]] + SHORT < lengths[row[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(symbols, SHORT)
    new = np.ones(len(whole), bool)
    for i in range(1, len(whole), 100_000):
        now, previous = whole[i:i + 100_000], whole[i - 1:i - 1 + len(whole[i:i + 100_000])]
        new[i:i + len(now)] = (strings[now] != strings[previous]).any(1) | (half[row[now]] != half[row[previous]])
    heads = np.flatnonzero(new)
    first = np.minimum.reduceat(doc[row[whole]], heads) if len(heads) else doc[:0]
    found = np.sort(whole[first[np.cumsum(new) - 1] < doc[row[whole]]])
    edge = np.flatnonzero(np.append(True, (found[1:] != found[:-1] + 1) | (row[found[1:]] != row[found[:-1]]))[:len(found)])
    lasts = np.append(edge[1:], len(found)) - 1
    rows = row[found[edge]]
    return rows, found[edge] - starts[rows], found[lasts[:len(edge)]] - starts[rows] + SHORT


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of cuts sorted by (half, cut, doc_id); cuts that are equal as a whole are sorted once."""
    for table in whole_groups(batches, "half", CONTEXTS_AT_ONCE):
        half, doc, start = (table.column(c).to_numpy() for c in ("half", "doc_id", "start"))
        cut = table.column("cut").combine_chunks()
        new = np.ones(len(half), bool)
        new[1:] = (half[1:] != half[:-1]) | ~pc.equal(cut[1:], cut[:-1]).to_numpy(zero_copy_only=False)
        heads = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        owner = doc[heads]
        later = np.flatnonzero(doc > owner[run])
        length = pc.binary_length(cut).to_numpy()
        found = [(later, np.zeros(len(later), int), length[later])]
        bounds = group_bounds(half[heads])
        several = np.minimum.reduceat(owner, bounds[:-1]) != np.maximum.reduceat(owner, bounds[:-1])
        some = spread(bounds[:-1][several], np.diff(bounds)[several])
        if len(some):
            distinct = heads[some]
            rows, first, end = repeated_strings(half[distinct], doc[distinct], cut.take(pa.array(distinct)).to_pylist())
            # A document may hold the same cut at several places.
            first_of, places = some[rows], np.append(heads, len(half))
            own = spread(places[first_of], places[first_of + 1] - places[first_of])
            times = places[first_of + 1] - places[first_of]
            kept = doc[own] == np.repeat(owner[first_of], times)
            found.append((own[kept], np.repeat(first, times)[kept], np.repeat(end, times)[kept]))
        rows, first, end = (np.concatenate(x) for x in zip(*found))
        whole = end - first >= SHORT
        # Every such stretch holds the mark, which stands for HALF bytes.
        rows, first, end = rows[whole], first[whole], end[whole] + HALF - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array((start[rows] + first).astype(np.int32)), pa.array((start[rows] + end).astype(np.int32))],
            ["doc_id", "start", "end"])


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Adds ``n_bytes`` of the whole text, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_sha256`` of the remaining bytes; characters that
    a cut leaves incomplete are dropped from ``text``. Strings are judged on
    the input and never cross documents. A null text counts as empty and stays
    null; rows with a null id stay whole. Ids must tell texts apart: rows with
    one id count as one document. Old columns with the added names are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    posts = whole.mapInArrow(_post_anchors, "anchor long, around long, doc_id long, at int")
    settled = written(posts.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id").mapInArrow(
        _settle_equal, "anchor long, doc_id long, at int"), "anchors")
    places = settled.where("anchor IS NOT NULL")
    crowded = written(places.groupBy("anchor").count().where(F.col("count") > MOST_PLACES).select("anchor"), "crowded-anchors")
    some_crowded = not crowded.isEmpty()

    def with_asked(places: DataFrame) -> DataFrame:
        return whole.join(places.groupBy("doc_id").agg(F.collect_set("at").alias("asked")), "doc_id")

    # At most one anchor in MOST_PLACES rows is crowded, so they fit every task.
    calm = places.join(F.broadcast(crowded), "anchor", "left_anti") if some_crowded else places
    cuts = with_asked(calm).mapInArrow(_surroundings, "half long, doc_id long, start int, cut binary")
    partly = cuts.repartition("half").sortWithinPartitions("half", "cut", "doc_id").mapInArrow(
        _compare, "doc_id long, start int, end int")
    equal = settled.where("anchor IS NULL").select(
        "doc_id", F.greatest(F.col("at") - SIDE, F.lit(0)).alias("start"), (F.col("at") + WIDTH).alias("end"))
    found = equal.unionByName(partly)
    if some_crowded:
        strings = with_asked(places.join(F.broadcast(crowded), "anchor", "left_semi")).mapInArrow(
            _strings, "doc_id long, start int, digest binary")
        owners = strings.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")).where(
            "latest > owner").select("digest", "owner")
        found = found.unionByName(strings.join(owners, "digest").where("doc_id > owner").select(
            "doc_id", "start", (F.col("start") + WIDTH).alias("end")))
    own = own_prefix(docs)
    key, value_of, spans_of = own + "id", own + "text", own + "spans"
    spans = found.groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_set(F.struct("start", "end")).alias(spans_of))
    rest = [c for c in docs.columns if c not in (text, *added)]
    names = [*rest, text, *added]

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, value_of):
                out = []
                for value, spans in zip(part.column(value_of).to_pylist(), part.column(spans_of).to_pylist()):
                    data = (value or "").encode()
                    kept, at, runs = [], 0, 0
                    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                        if start > at or not runs:
                            kept.append(data[at:start])
                            runs += 1
                        at = max(at, end)
                    left = b"".join([*kept, data[at:]])
                    out.append((value if not runs else left.decode("utf-8", "ignore"), len(data), len(data) - len(left), runs,
                                hashlib.sha256(left).hexdigest()))
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names)

    schema = docs.select(*rest, text).schema
    for name in added[:3]:
        schema = schema.add(name, "long")
    return docs.join(spans, F.col(doc_id).cast("long") == F.col(key), "left").select(
        *rest, F.col(text).alias(value_of), spans_of).mapInArrow(trim, schema.add("kept_sha256", "string")).select(
        *(c for c in docs.columns if c not in added), *added)
