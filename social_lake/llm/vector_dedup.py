"""Near-duplicate vectors by a range join over blocks of a few coordinates.

Unit vectors with a cosine of c lie 2 - 2c apart in squared distance. After a
random rotation every block of coordinates gets its share of that budget, and
two vectors within the budget are within the share of at least one block. Boxes
around neighbouring vectors tell which rows can be that near in a block; pairs
that are get their cosine checked on the original vectors. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.components import components
from social_lake.llm.groups import group_bounds, whole_groups
from social_lake.llm.storage import written
from social_lake.llm.vectors import comparable, dimension, matrix

#: Coordinates of a block.
BLOCK_WIDTH = 16
#: Rows of a box at most.
BOX_ROWS = 128
#: Rows of a stripe at most. Smaller tables have up to FEW_STRIPES of them, so that several tasks share the work.
STRIPE_ROWS = 65_536
FEW_STRIPES = 8
FEW_ROWS = 2048
#: Vectors compared with pivots at a time.
PIVOT_STEP = 4096
#: Allowance for rounding, in squared distance.
ROUNDING = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def rotated(units: np.ndarray) -> np.ndarray:
    """The vectors under one random rotation, the same for every call with vectors of this length."""
    width = units.shape[1]
    return units @ np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def nearest(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivot that every vector has the largest cosine with."""
    steps = range(0, len(units), PIVOT_STEP)
    return np.concatenate([(units[k:k + PIVOT_STEP] @ pivots.T).argmax(1) for k in steps]) if len(units) else np.zeros(0, np.int64)


def near_boxes(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray, budget: float) -> np.ndarray:
    """(box, block) is true where the box can hold a point within the block's share of ``budget`` of one in (low, high)."""
    gaps = np.maximum(0, np.maximum(lows - high, low - highs)) ** 2
    starts = np.arange(0, len(low), BLOCK_WIDTH)
    shares = budget * np.diff(np.append(starts, len(low))) / len(low)
    return (np.add.reduceat(gaps, starts, axis=1) <= shares) & (gaps.sum(1, keepdims=True) <= budget)


class Boxed:
    """Unit vectors in boxes of neighbours, with the blocks of their rotated form."""

    def __init__(self, units: np.ndarray):
        pivot = nearest(units, units[::BOX_ROWS])
        self.order = np.argsort(pivot, kind="stable")
        self.units, points = units[self.order], rotated(units[self.order])
        edges = group_bounds(pivot[self.order])
        self.starts = np.concatenate([np.arange(a, b, BOX_ROWS) for a, b in zip(edges, edges[1:])])
        self.sizes = np.diff(np.append(self.starts, len(points)))
        self.lows = np.minimum.reduceat(points, self.starts, axis=0)
        self.highs = np.maximum.reduceat(points, self.starts, axis=0)
        blocks = [points[:, k:k + BLOCK_WIDTH] for k in range(0, points.shape[1], BLOCK_WIDTH)]
        halves = [(b**2).sum(1, keepdims=True) / 2 for b in blocks]
        one = np.ones((len(points), 1))
        # The product of a row of ``seeking`` and one of ``sought`` is minus half their squared distance.
        self.seeking = [np.hstack([b, -h, one]).astype("f4") for b, h in zip(blocks, halves)]
        self.sought = [np.hstack([b, one, -h]).astype("f4") for b, h in zip(blocks, halves)]


def near_pairs(left: Boxed, right: Boxed, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of both sides with a cosine of at least ``least``; every pair once, also where both sides are the same."""
    budget = max(0.0, 2 - 2 * least) + ROUNDING
    width = left.units.shape[1]
    for box, (start, size) in enumerate(zip(left.starts, left.sizes)):
        own = slice(start, start + size)
        near = near_boxes(left.lows[box], left.highs[box], right.lows, right.highs, budget)
        if left is right:
            near[:box] = False
        found = np.zeros((size, len(right.units)), bool)
        for block in np.flatnonzero(near.any(0)):
            rows = np.flatnonzero(np.repeat(near[:, block], right.sizes))
            share = budget * (left.seeking[block].shape[1] - 2) / width
            close = left.seeking[block][own] @ right.sought[block][rows].T >= -share / 2 - ROUNDING
            i, j = np.divmod(np.flatnonzero(close), max(1, len(rows)))
            found[i, rows[j]] = True
        rows = np.flatnonzero(found.any(0))
        i, j = np.nonzero(found[:, rows] & (left.units[own] @ right.units[rows].T >= least))
        i, j = i + start, rows[j]
        if left is right:
            i, j = i[i < j], j[i < j]
        yield left.order[i], right.order[j]


def smallest_reached(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the smallest node it is connected to by the pairs (i, j)."""
    label = nodes.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        if (label == before).all():
            return label


def linked_rows(vectors: np.ndarray, copies: np.ndarray, stripe: np.ndarray, across: bool,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the copies linked to it and the first row of its component.

    Pairs have a cosine of at least ``least``. ``across`` compares only rows
    of different stripes.
    """
    full = unit(vectors)
    rows = np.arange(len(full))
    links, first = np.zeros(len(full), np.int64), rows
    left = right = rows
    if across:
        left, right = rows[stripe == stripe[0]], rows[stripe != stripe[0]]
        if not len(right):
            return links, first
    one = Boxed(full[left])
    for i, j in near_pairs(one, Boxed(full[right]) if across else one, least):
        i, j = left[i], right[j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        a, b = first[i], first[j]
        if (a != b).any():
            first = smallest_reached(rows, a[a != b], b[a != b])[first]
    return links, first


def _stripe_tasks(distinct: DataFrame, pivots: np.ndarray, width: int, budget: float) -> pd.DataFrame:
    """(part, parts_cut, cut, stripe, task, across): the tasks that every stripe goes to.

    Each pair of stripes whose boxes are near enough is a task, and so is each
    stripe alone. The rows nearest to a pivot are one part of the space; a part
    with too many rows is cut into stripes by hash.
    """
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit(matrix(batch.column("vector"), width))
                part = nearest(units, pivots)
                order = np.argsort(part, kind="stable")
                edges = group_bounds(part[order])
                points, starts = rotated(units[order]), edges[:-1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[order][starts]), pa.array(np.diff(edges)),
                    pa.array(list(np.minimum.reduceat(points, starts, axis=0))),
                    pa.array(list(np.maximum.reduceat(points, starts, axis=0)))], ["part", "n", "low", "high"])

    found = distinct.select("vector").mapInArrow(bounds, "part long, n long, low array<double>, high array<double>")
    boxes = found.select("part", "n", F.posexplode(F.arrays_zip("low", "high")).alias("axis", "at")).groupBy("part", "axis").agg(
        F.sum("n").alias("n"), F.min("at.low").alias("low"), F.max("at.high").alias("high")).toPandas().sort_values(["part", "axis"])
    lows, highs = (boxes[c].to_numpy().reshape(-1, width) for c in ("low", "high"))
    parts, sizes = (boxes[c].to_numpy()[::width] for c in ("part", "n"))
    cuts = -(-sizes // STRIPE_ROWS)
    box = np.repeat(np.arange(len(parts)), cuts)
    stripes = np.arange(len(box))
    cut = stripes - np.repeat(np.cumsum(cuts) - cuts, cuts)
    tasks = []
    for s in stripes:
        near = near_boxes(lows[box[s]], highs[box[s]], lows, highs, budget).any(1)
        others = stripes[near[box] & (stripes > s)]
        for member, task, across in ((np.array([s]), np.array([s]), 0), (np.full(len(others), s), others, 1), (others, others, 1)):
            tasks.append(pd.DataFrame({"stripe": member, "task": s * len(box) + task, "across": across}))
    all_tasks = pd.concat(tasks)
    at = all_tasks["stripe"].to_numpy()
    return all_tasks.assign(part=parts[box[at]], parts_cut=cuts[box[at]], cut=cut[at])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors with a cosine of at least ``least``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the row with that id. Equal vectors are compared once, whatever their
    number. Vectors that are null, zero, not finite or of an unusual length
    link with nothing. Clustered vectors meet few others; those spread evenly
    over many dimensions leave nothing to skip, and all their blocks are compared.
    """
    spark = vectors.sparkSession
    prepared = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), comparable(vector).alias("usable"),
        F.xxhash64(vector).alias("h1"), F.xxhash64(F.reverse(vector), F.lit(1)).alias("h2"),
        F.col(vector).cast("array<double>").alias("vector"))
    valid = prepared.where(F.col("usable") & F.col("vec_id").isNotNull())
    width = dimension(valid, "vector")
    distinct = written(valid.where(F.size("vector") == width).groupBy("h1", "h2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    total = distinct.count()
    if not total:
        return prepared.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.lit(True).alias("kept"))
    stripes = max(min(FEW_STRIPES, -(-total // FEW_ROWS)), -(-total // STRIPE_ROWS))
    # One pivot for every STRIPE_ROWS vectors. They decide which rows are compared together, not what is found.
    pivots = unit(matrix(distinct.orderBy("h1", "h2").limit(stripes).select("vector").toArrow().column("vector"), width))

    @F.pandas_udf("long")
    def part(column: pd.Series) -> pd.Series:
        return pd.Series(nearest(unit(np.stack(column)), pivots) if len(column) else [], dtype="int64")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", STRIPE_ROWS):
            columns = {c: table.column(c).to_numpy() for c in ("task", "node", "copies", "stripe", "across")}
            bounds = group_bounds(columns["task"])
            for start, end in zip(bounds, bounds[1:]):
                g = {c: v[start:end] for c, v in columns.items()}
                data = matrix(table.column("vector").slice(start, end - start), width)
                links, first = linked_rows(data, g["copies"], g["stripe"], bool(g["across"][0]), least)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([
                    pa.array(g["node"][some]), pa.array(g["node"][first[some]]), pa.array(links[some])],
                    ["node", "reached", "links"])

    wanted = spark.createDataFrame(_stripe_tasks(distinct, pivots, width, max(0.0, 2 - 2 * least) + ROUNDING))
    tasks = distinct.select("node", "copies", "vector", part("vector").alias("part")).join(wanted, "part").where(
        F.pmod(F.xxhash64("node"), "parts_cut") == F.col("cut")).select("node", "copies", "vector", "stripe", "task", "across")
    # A given number of partitions stays as it is; few bytes hold much work here.
    met = tasks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "task").sortWithinPartitions(
        "task").mapInArrow(link, "node long, reached long, links long")
    met = written(met, "vector-links")
    groups = components(met, "node", "reached")
    summed = distinct.select("h1", "h2", "node", "copies").join(
        met.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left").select(
        "h1", "h2", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    own = prepared.withColumn("usable", F.col("usable") & F.col("vec_id").isNotNull()).drop("vector")
    return own.join(summed, ["h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
