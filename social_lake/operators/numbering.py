"""Gapless row numbers in order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_starts(df: DataFrame, group: list[str], slice_: Column) -> DataFrame:
    """(group columns, ``_slice``, ``_start``): how many rows of a group lie in the slices before each one."""
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*group, slice_.alias("_slice")).agg(F.count("*").alias("_size"))
    return sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")


def number_in_order(df: DataFrame, group: list[str], slice_: Column, order: list[str], out: str,
                    starts: DataFrame | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... along ``order`` within each group.

    One window over a whole group would sort it in one task. ``slice_`` cuts
    a group into ranges of its order instead: it must never fall as the order
    rises, and should hold a bounded number of rows. Rows are numbered within
    their slice and shifted by the sizes of the slices before it. ``starts``
    may be given if :func:`slice_starts` is at hand; further columns that it
    has for a slice are added too. Null groups count as groups.
    """
    starts = slice_starts(df, group, slice_) if starts is None else starts
    own = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)) - 1
    ranked = df.withColumn("_slice", slice_).withColumn("_own", own)
    keys = [*group, "_slice"]
    renamed = starts.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [ranked[k].eqNullSafe(renamed[f"_of_{k}"]) for k in keys]
    return ranked.join(renamed, same).withColumn(out, F.col("_start") + F.col("_own")).drop(
        "_own", "_start", "_slice", *(f"_of_{k}" for k in keys))
