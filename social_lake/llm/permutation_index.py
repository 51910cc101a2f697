"""Approximate nearest neighbours with an index of pivot permutations.

Every vector is represented by its nearest pivots in order. Rows are dealt
over blocks of bounded size; each block posts its rows in one inverted file
per pivot. A query adds up, over its own pivots, how well the places of each
pivot agree, which ranks all rows by Spearman's footrule distance. The best
share of a block is then ranked by the exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.llm.storage import written
from social_lake.llm.vectors import comparable, dimension, matrix

BLOCK_ROWS = 16_384
FOUND = "query_id long, vec_id long, score double"


class PivotIndex:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.ids, self.vectors, self.pivots, self.prefix = ids, vectors, pivots, prefix
        near = self.nearest(vectors)
        order = np.argsort(near.ravel(), kind="stable")
        rows, places = np.divmod(order, prefix)
        ends = np.cumsum(np.bincount(near.ravel(), minlength=len(pivots)))[:-1]
        self.rows, self.weights = np.split(rows, ends), np.split((prefix - places).astype(np.int32), ends)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The ``prefix`` nearest pivots of each vector, nearest first."""
        far = (self.pivots**2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(far, axis=1, kind="stable")[:, :self.prefix]

    def search(self, query_id: int, query: np.ndarray, pivots: np.ndarray, k: int, share: float,
               least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows among the ``share`` that agree best.

        With missing pivots placed last, the footrule distance is a constant
        minus twice the sum, over shared pivots, of the smaller weight. Rows
        that tie with the last candidate are candidates too.
        """
        agree = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(pivots):
            agree[self.rows[pivot]] += np.minimum(self.weights[pivot], self.prefix - place)
        count = min(len(agree), max(least, int(share * len(agree))))
        cut = np.partition(agree, len(agree) - count)[len(agree) - count]
        rows = np.flatnonzero((agree >= cut) & (self.ids != query_id))
        far = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[rows], far))[:k]
        return self.ids[rows[best]], far[best]


def chosen_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, the same ones on every run."""
    one = vectors.groupBy(F.xxhash64("vector").alias("h")).agg(F.first("vector").alias("vector"))
    return np.array([r.vector for r in one.orderBy("h").limit(count).collect()], float)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, pivots: int = 256, prefix: int = 64,
                       share: float = 0.12, least: int = 300, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every row where ``queries`` holds.

    ``score`` is the exact Euclidean distance; ties go to the smaller id. A
    row is never its own neighbour. Rows with a null id or a vector that is
    null, zero, not finite or of an unusual length take no part. Of every
    block, the ``share`` of rows with the best footrule distance (``least``
    rows at least) is compared exactly.
    """
    usable = vectors.where(comparable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    width = dimension(usable, "vector")
    rows = written(usable.where(F.size("vector") == width), "vectors")
    total = rows.count()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = -(-total // BLOCK_ROWS)
    points = spark.sparkContext.broadcast(chosen_pivots(rows, pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            keys, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(keys)]):
                part = batch.slice(start, end - start)
                ids, data = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
                if keys[start] != block:
                    block, held, index = keys[start], [], None
                if not asks[start]:
                    held.append((ids, data))
                    continue
                if not held:
                    continue
                if index is None:
                    index = PivotIndex(*(np.concatenate(x) for x in zip(*held)), points.value,
                                       min(prefix, len(points.value)))
                near = index.nearest(data)
                found = [index.search(q, v, p, k, share, least) for q, v, p in zip(ids, data, near)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(i) for i, _ in found])),
                    pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found])),
                ], ["query_id", "vec_id", "score"])

    # Every block gets its rows first, then all queries.
    own = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                      F.lit(True).alias("asks"), "vec_id", "vector")
    found = own.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
