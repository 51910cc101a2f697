"""Versions of profiles' descriptive details over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.functions.text import is_blank

#: Details that make up a version. Counts change with every snapshot and play no part.
DETAILS = ["profile_handle", "profile_name", "biography", "website_url", "is_verified"]
ORDER = ["seen", "source_file", "record_pos"]


def file_time(source_file: Column) -> Column:
    """The collection time in a landed file's name (its first ``YYYYMMDD_HHMMSS``), NULL if there is none."""
    return F.try_to_timestamp(F.regexp_extract(source_file, r"\d{8}_\d{6}", 0), F.lit("yyyyMMdd_HHmmss"))


def _runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring rows of a profile with equal details into their first one and number what is left."""
    order = Window.partitionBy(*within).orderBy(*ORDER)
    same = F.lag(F.lit(True)).over(order).isNotNull()
    for name in DETAILS:
        same = same & F.lag(name).over(order).eqNullSafe(F.col(name))
    marked = rows.withColumn("_starts", (~same).cast("bigint"))
    numbered = marked.withColumn("version", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by(F.struct(*DETAILS, *ORDER), F.struct(*ORDER)).alias("first")
    runs = numbered.groupBy(*within, "version").agg(first, F.sum("snapshots").alias("snapshots"))
    return runs.select(*within, "version", "first.*", "snapshots")


def profile_history(profile_rows: DataFrame) -> DataFrame:
    """Every version of a profile's details with the period in which it was valid.

    ``profile_rows`` are typed profile rows before de-duplication. Details that
    return to an earlier state start a new version. Rows without an id, or
    from files whose name has no time, are left out.

    An account may be scraped far more often than it changes. Its snapshots
    are first merged day by day, which spreads them over many tasks; only the
    runs of equal details that are left meet in one window.
    """
    rows = profile_rows.where(~is_blank(F.col("profile_id"))).select(
        "platform", "profile_id", *DETAILS, file_time(F.col("source_file")).alias("seen"), "source_file", "record_pos",
        F.lit(1).cast("bigint").alias("snapshots"),
    ).where(F.col("seen").isNotNull()).withColumn("day", F.to_date("seen"))
    versions = _runs(_runs(rows, ["platform", "profile_id", "day"]).drop("version"), ["platform", "profile_id"])
    after = Window.partitionBy("platform", "profile_id").orderBy("version")
    return versions.select(
        "platform", "profile_id", "version", *DETAILS, F.col("seen").alias("valid_from"),
        F.lead("seen").over(after).alias("valid_to"), "snapshots",
    )
