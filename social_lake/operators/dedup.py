"""Keep-last de-duplication and schema conforming for silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.functions.text import is_blank


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Exactly the schema's columns in order: missing ones as typed NULL, extras dropped."""
    have = set(df.columns)
    return df.select(
        *[(F.col(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n) for n, t in schema]
    )


def keep_latest(df: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Keep the last whole row per (platform, id) by ``order`` (ascending columns).

    The id is compared exactly as stored. Rows whose id is NULL, empty or only
    whitespace are never merged: their order key joins the partition key, so
    they all survive and do not pile into one task. ``row_number() = 1`` lets
    Spark keep one row per key inside each map task before the shuffle, so a
    key holding a large share of the rows stays cheap.
    """
    ord_struct: Column = F.struct(*[F.col(c) for c in order])
    blank_key = F.when(is_blank(F.col(id_col)), ord_struct)
    w = Window.partitionBy(F.col("platform"), F.col(id_col), blank_key).orderBy(
        *[F.col(c).desc() for c in order]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
