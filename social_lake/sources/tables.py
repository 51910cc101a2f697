"""Readers for the collection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from social_lake.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
