"""Exact search for the largest inner products, with a table of distances to pivots.

The distances of a row and a query to the same pivot differ by no more than
the distance between the two. The largest difference over all pivots thus
bounds that distance from below, and their inner product from above. Rows are
compared in the order of this bound until no later one can enter the result.

Rows lie in blocks around their nearest pivot. A query first searches its own
block. Of the others it visits those whose bound reaches the worst score that
it has found by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from social_lake.llm.storage import written
from social_lake.llm.vectors import dimension, matrix

BLOCK_ROWS = 16_384
#: Blocks grow beyond BLOCK_ROWS before there are more than this many, so that all their bounds fit in 10 MB.
MOST_BLOCKS = 16_384
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
#: Share of the squared lengths that rounding can take off a bound, by a wide margin.
ROUNDING = 1e-12
#: Rows found for a query, or (with null ids) how near and far a block lies from each pivot.
FOUND = pa.schema([
    *((name, pa.int64()) for name in ("block", "query_id", "vec_id", "score")),
    *((name, pa.list_(pa.float64())) for name in ("nearest", "farthest")), ("length", pa.float64()),
])


def quantized(vector: str, scale: float) -> Column:
    """``floor(scale * x)`` of every component as a long, null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class PivotTable:
    """The rows of a block with their distances to all pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.squares = (vectors**2).sum(1)
        self.far = distances(vectors, pivots)
        self.slack = ROUNDING * (pivots**2).sum(1).max()

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows for a query, of those that reach ``least``."""
        square = float(query @ query)
        apart = np.abs(self.far - distances(query[None], self.pivots)).max(1)
        most = (self.squares + square) * (0.5 + ROUNDING) - apart**2 / 2 + self.slack
        rows = np.flatnonzero((most >= least) & (self.ids != query_id))
        rows = rows[np.argsort(-most[rows], kind="stable")]
        ids, scores, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 256
        while at < len(rows) and (len(ids) < k or most[rows[at]] >= scores[-1]):
            part = rows[at:at + step]
            ids = np.concatenate([ids, self.ids[part]])
            scores = np.concatenate([scores, self.products(part, query, square)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, at, step = ids[best], scores[best], at + step, 2 * step
        return ids, scores

    def products(self, rows: np.ndarray, query: np.ndarray, square: float) -> np.ndarray:
        if max(square, self.squares[rows].max()) < EXACT:
            return (self.vectors[rows] @ query).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ query.astype(np.int64)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every pivot."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots], axis=1)


def _pivots(rows: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, the same ones on every run."""
    keys = [r.h for r in rows.select(F.xxhash64("vector").alias("h")).distinct().orderBy("h").limit(count).collect()]
    chosen = rows.select(F.xxhash64("vector").alias("h"), "vector").where(F.col("h").isin(keys)).dropDuplicates(["h"])
    return np.array([r.vector for r in chosen.orderBy("h").collect()], float)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut sorted batches where the block or the kind of row changes."""
    for batch in batches:
        blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *changes], [*changes, len(blocks)]):
            if end > start:
                yield int(blocks[start]), bool(asks[start]), batch.slice(start, end - start)


def _found(block: int, query_ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids = np.repeat(query_ids, [len(i) for i, _ in found])
    known = [np.full(len(ids), block), ids, np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in known] + [pa.nulls(len(ids), f.type) for f in list(FOUND)[4:]], schema=FOUND)


def largest_inner_products(vectors: DataFrame, queries: Column, k: int = 10, scale: float = 1.0, pivots: int = 32,
                           vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for every row where ``queries`` holds.

    Components count as the integers ``floor(scale * x)``, and scores are
    exact. Equal scores go to the smaller id. A row is no candidate for its
    own id. Rows that share an id are candidates of their own; as queries they
    get one result together.

    Rows with a null id, a null vector, null or non-finite components or an
    unusual length take no part, nor do vectors so long (2**31 or more after
    scaling) that a score might not fit in 64 bits. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), quantized(vector, scale).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks")).where(F.size("vector") > 0)
    width = dimension(usable, "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = written(usable.where((F.size("vector") == width) & (length < 2.0**62)), "products-rows")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = spark.sparkContext.broadcast(_pivots(rows, pivots))

    def nearest_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = distances(matrix(batch.column("vector"), width), points.value).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], names=["cell", *batch.schema.names])

    cells = written(rows.mapInArrow(nearest_pivot, "cell long, vec_id long, vector array<long>, asks boolean"), "products-cells")
    room = max(BLOCK_ROWS, -(-total // MOST_BLOCKS))
    parts = [0] * len(points.value)
    for r in cells.groupBy("cell").count().collect():
        parts[r.cell] = -(-r["count"] // room)
    of_cell = lambda numbers: F.element_at(F.array(*(F.lit(int(n)) for n in numbers)), F.col("cell").cast("int") + 1)
    block = of_cell(np.cumsum([0, *parts[:-1]])) + F.pmod(F.xxhash64("vec_id"), F.greatest(of_cell(parts), F.lit(1)))
    blocks = cells.select(block.cast("long").alias("block"), "vec_id", "vector", "asks")

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each query's own block, and how far each block reaches."""
        def finish(block: int, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            ids, data, asks = (np.concatenate(x) for x in zip(*held))
            table = PivotTable(ids, data, points.value)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "nearest": table.far.min(0).tolist(), "farthest": table.far.max(0).tolist(),
                "length": float(table.squares.max())}], schema=FOUND)
            if asks.any():
                yield _found(block, ids[asks], [table.search(i, v, k, -np.inf) for i, v in zip(ids[asks], data[asks])])

        now, held = None, []
        for number, asks, part in _runs(batches):
            if number != now and held:
                yield from finish(now, held)
                held = []
            now = number
            held.append((part.column("vec_id").to_numpy(), matrix(part.column("vector"), width), np.full(part.num_rows, asks)))
        if held:
            yield from finish(now, held)

    near = written(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(search_own, from_arrow_schema(FOUND)), "products-near")
    reach = near.where("nearest IS NOT NULL").orderBy("block").select("block", "nearest", "farthest", "length").collect()
    limits = spark.sparkContext.broadcast(tuple(np.array([r[i] for r in reach]) for i in range(4)))

    def other_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each further block that may hold one of a query's best rows."""
        numbers, low, high, longest = limits.value
        slack = ROUNDING * (points.value**2).sum(1).max()
        for batch in batches:
            data, least = matrix(batch.column("vector"), width), batch.column("least").to_numpy()
            own, place, visited = batch.column("block").to_numpy(), [], []
            for i, (query, far) in enumerate(zip(data, distances(data, points.value))):
                apart = np.maximum(np.maximum(low - far, far - high), 0).max(1)
                most = (longest + query @ query) * (0.5 + ROUNDING) - apart**2 / 2 + slack
                visits = numbers[(most >= least[i]) & (numbers != own[i])]
                place.append(np.full(len(visits), i))
                visited.append(visits)
            taken = batch.take(pa.array(np.concatenate(place)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(visited)), *(
                taken.column(c) for c in ("vec_id", "vector", "least"))], names=["block", "vec_id", "vector", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, table = None, [], None
        for number, asks, part in _runs(batches):
            ids, data = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width)
            if number != now:
                now, held, table = number, [], None
            if not asks:
                held.append((ids, data))
                continue
            table = table or PivotTable(*(np.concatenate(x) for x in zip(*held)), points.value)
            least = part.column("least").to_numpy()
            yield _found(number, ids, [table.search(i, v, k, least[j]) for j, (i, v) in enumerate(zip(ids, data))])

    own = near.where("nearest IS NULL").select("query_id", "vec_id", "score")
    worst = own.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = blocks.where("asks").join(worst, F.col("vec_id") == F.col("query_id"), "left").select(
        "block", "vec_id", "vector", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least"))
    sent = asked.mapInArrow(other_blocks, "block long, vec_id long, vector array<long>, least double").withColumn("asks", F.lit(True))
    both = blocks.withColumns({"asks": F.lit(False), "least": F.lit(None).cast("double")}).unionByName(sent)
    # Every block gets its rows first, then its queries.
    rest = both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, from_arrow_schema(FOUND))
    found = own.unionByName(rest.select("query_id", "vec_id", "score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
