"""Ranked search for documents that share words with given items.

Documents are reduced to the items' terms, the most frequent first, so that
many of them begin alike. Blocks of documents become trees of these common
beginnings. Every branch knows the highest count of each term and the
smallest length factor below it, which bounds the score of all its documents.
An item descends into the most promising branches first and leaves out those
that can't reach the worst of its results so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.llm.storage import written
from social_lake.llm.texts import pieces

#: Items are searched in groups of about this much text and this many items; a group's terms fit in every task.
GROUP_BYTES, GROUP_ITEMS = 8 << 20, 20_000
#: Documents and terms in a tree, and documents below which a branch is not split further.
BLOCK_DOCS, BLOCK_TERMS, BRANCH_DOCS = 16_384, 4_000_000, 128
#: ASCII letters in lower case, ASCII digits and all bytes of other characters; everything else parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with repeats."""
    return text.translate(WORD_BYTES).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight: rises with its count, falls with the length factor."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def length_factor(n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """50 plus 50 times a document's length over the mean length."""
    return 50 + 50 * n * documents // terms


class TermTree:
    """A tree over the common beginnings of documents' terms.

    ``ids`` and ``m`` belong to the documents. ``docs``, ``terms`` and ``tfs``
    list their terms, numbered from the most frequent on.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, docs: np.ndarray, terms: np.ndarray, tfs: np.ndarray, vocabulary: int):
        order = np.lexsort((terms, docs))
        docs, terms, tfs = docs[order], terms[order], tfs[order]
        ends = np.searchsorted(docs, np.arange(len(ids) + 1))
        keys = terms.astype(">u4")
        paths = [keys[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.m = ids[order], m[order]
        self._branch([paths[i] for i in order])
        docs = place[docs]
        impacts = impact(tfs, self.m[docs])
        leaf = np.repeat(np.arange(len(self.leaves)), [b - a for a, b in self.leaves])[docs]
        order = np.lexsort((docs, terms, leaf))
        self.docs, self.impacts = docs[order], impacts[order]
        key = (leaf * vocabulary + terms)[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        self.keys, self.starts, self.vocabulary = key[first], np.append(first, len(key)), vocabulary
        self._bound(np.maximum.reduceat(tfs[order], first) if len(first) else tfs)

    def _branch(self, paths: list[bytes]) -> None:
        """Set ``children`` of every node and the range of documents in every leaf."""
        shared = np.array([0, *(_shared(a, b) for a, b in zip(paths, paths[1:]))])
        self.children: list[list[int]] = [[]]
        self.leaves: list[tuple[int, int]] = []
        self.leaf_of: dict[int, int] = {}
        found, open_ = {}, [(0, 0, len(paths))]
        while open_:
            node, start, end = open_.pop()
            if end - start <= BRANCH_DOCS:
                found[node] = (start, end)
                continue
            inner = shared[start + 1:end]
            cuts = [start, *(np.flatnonzero(inner == inner.min()) + start + 1).tolist(), end]
            at = start
            for here, after in zip(cuts[1:], [*cuts[2:], math.inf]):
                # Small neighbouring branches share a leaf.
                if after - at > BRANCH_DOCS:
                    self.children[node].append(len(self.children))
                    open_.append((len(self.children), at, here))
                    self.children.append([])
                    at = here
        for node, place in sorted(found.items(), key=lambda x: x[1]):
            self.leaf_of[node] = len(self.leaves)
            self.leaves.append(place)

    def _bound(self, highest: np.ndarray) -> None:
        """Bounds of a term's impact for every node that has it, listed by term."""
        leaf, term = np.divmod(self.keys, self.vocabulary)
        ends = np.searchsorted(leaf, np.arange(len(self.leaves) + 1))
        below: list = [None] * len(self.children)
        for node in reversed(range(len(self.children))):  # children have higher numbers
            if node in self.leaf_of:
                i = self.leaf_of[node]
                start, end = self.leaves[i]
                below[node] = term[ends[i]:ends[i + 1]], highest[ends[i]:ends[i + 1]], self.m[start:end].min()
                continue
            terms, tfs, m = zip(*(below[c] for c in self.children[node]))
            terms, tfs = np.concatenate(terms), np.concatenate(tfs)
            order = np.argsort(terms, kind="stable")
            first = np.flatnonzero(np.diff(terms[order], prepend=-1))
            below[node] = terms[order][first], np.maximum.reduceat(tfs[order], first) if len(first) else tfs, min(m)
        nodes = np.repeat(np.arange(len(below)), [len(t) for t, _, _ in below])
        terms = np.concatenate([t for t, _, _ in below])
        limits = np.concatenate([impact(tf, m) for _, tf, m in below])
        order = np.argsort(terms, kind="stable")
        self.nodes, self.limits = nodes[order], limits[order]
        self.of_term = np.searchsorted(terms[order], np.arange(self.vocabulary + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of this tree and of the results so far, highest score first."""
        bound = np.zeros(len(self.children), np.int64)
        for t, w in zip(terms, weights):
            own = slice(self.of_term[t], self.of_term[t + 1])
            bound[self.nodes[own]] += w * self.limits[own]
        open_ = [0]
        while open_:
            node = open_.pop()
            if bound[node] < (scores[-1] if len(ids) == k else 1):
                continue
            if node not in self.leaf_of:
                open_ += sorted(self.children[node], key=bound.__getitem__)
                continue
            docs, found = self.scores(self.leaf_of[node], terms, weights)
            good = found >= (scores[-1] if len(ids) == k else 1)
            ids, scores = np.concatenate([ids, self.ids[docs[good]]]), np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores

    def scores(self, leaf: int, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a leaf and their exact scores."""
        start, end = self.leaves[leaf]
        wanted = leaf * self.vocabulary + terms
        at = np.searchsorted(self.keys, wanted)
        has = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
        first, last = self.starts[at[has]], self.starts[at[has] + 1]
        sizes = last - first
        rows = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        found = np.zeros(end - start, np.int64)
        np.add.at(found, self.docs[rows] - start, np.repeat(weights[has], sizes) * self.impacts[rows])
        return np.arange(start, end), found


def _shared(a: bytes, b: bytes) -> int:
    """How many 4-byte terms two paths share from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 4
    x, y = np.frombuffer(a, np.uint32, n // 4), np.frombuffer(b, np.uint32, n // 4)
    return int((x != y).argmax())


def _term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs): the length of every document and its counts of the terms in ``vocabulary``."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            for piece in pieces(batch, "text"):
                lengths, terms, tfs = [], [], []
                for text in piece.column("text").cast(pa.binary()).to_pylist():
                    own = words(text or b"")
                    counts = Counter(map(number, own))
                    counts.pop(None, None)
                    lengths.append(len(own))
                    terms.append(list(counts))
                    tfs.append(list(counts.values()))
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                    pa.array(tfs, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "tfs"])

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


def _search_group(documents: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for each of the items."""
    terms = sorted(set().union(*items.values()))
    counts = written(_term_counts(documents, {t: i for i, t in enumerate(terms)}), "term-counts")
    filled, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(terms), np.int64)
    for r in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        df[r.t] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    rank = np.empty(len(terms), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(terms))
    number = {t: i for i, t in enumerate(terms)}
    asked = {item: np.array(sorted(number[t] for t in own), np.int64) for item, own in items.items() if own}
    shared = documents.sparkSession.sparkContext.broadcast((asked, weights, rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TermTree]:
        held, docs, entries = [], 0, 0
        for batch in batches:
            held.append(batch)
            docs, entries = docs + batch.num_rows, entries + len(batch.column("terms").flatten())
            if docs >= BLOCK_DOCS or entries >= BLOCK_TERMS:
                yield tree(pa.Table.from_batches(held).combine_chunks())
                held, docs, entries = [], 0, 0
        if docs:
            yield tree(pa.Table.from_batches(held).combine_chunks())

    def tree(table: pa.Table) -> TermTree:
        rank = shared.value[2]
        own, tfs = table.column("terms").combine_chunks(), table.column("tfs").combine_chunks()
        m = length_factor(table.column("n").to_numpy(), filled, total)
        docs = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        return TermTree(table.column("doc_id").to_numpy(), m, docs, rank[own.flatten().to_numpy()],
                        tfs.flatten().to_numpy().astype(np.int64), len(rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, rank = shared.value
        nothing = np.empty(0, np.int64)
        best = {item: (nothing, nothing) for item in asked}
        for block in blocks(batches):
            for item, own in asked.items():
                best[item] = block.search(rank[own], weights[own], k, *best[item])
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])

    usable = counts.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return usable.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best, by a BM25-like integer score.

    A term is a run of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are lower-cased. Every term of an item counts once.
    Equal scores go to the smaller id; documents with a score of 0 are left out.

    Null texts have no terms. Rows that share an item id are one item; items
    without id or terms get no rows. Documents without id count in the
    statistics but are never found; rows that share an id are documents of
    their own. Other columns are not looked at.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    size, count = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    groups = max(1, -(-size // GROUP_BYTES), -(-count // GROUP_ITEMS))
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for group in range(groups):
        terms: dict[int, set[bytes]] = {}
        for r in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            terms.setdefault(r.item_id, set()).update(words((r.text or "").encode()))
        if any(terms.values()):
            found.append(_search_group(docs, terms, k))
    place: Column = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
