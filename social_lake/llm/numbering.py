"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000


def number_within(df: DataFrame, group: str, order: list[Column], out: str, rows: int) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps within each value of ``group``.

    A window over a whole group would sort it in one task. Here the rows of a
    group are dealt over slices by a hash of ``order``, numbered within their
    slice, and shifted by the sizes of the slices before it. ``rows`` is the
    size of ``df`` and sets the number of slices. ``order`` should tell rows
    apart; rows it cannot tell apart share a slice and get any order.
    """
    slices = max(1, -(-rows // ROWS_PER_SLICE))
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_slice").agg(F.count("*").alias("_size")).select(
        F.col(group).alias("_group"), F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
    )
    own = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of"))
    ).withColumn(out, F.col("_before") + F.col("_own")).drop("_slice", "_group", "_of", "_before", "_own")
