"""Full refresh of the silver tables from landed files, and their CSV export.

Each landed file is parsed once, in one pass that writes its records to a table
split by entity. The silver tables and the error ledger are made from that
table, so nothing is held on executors between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.operators.dedup import conform
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.extract import FILES, PARTS, file_parts, record_rows
from social_lake.plans.silver import latest_typed
from social_lake.schemas import ERRORS, SILVER, struct_type
from social_lake.sources.bronze import parse_documents
from social_lake.sources.sinks import read_silver_csv, write_silver_csv, write_table


def counted(spark: SparkSession, counts: list[tuple[str, int]], name: str = "rows") -> DataFrame:
    return spark.createDataFrame(counts, f"entity STRING, {name} BIGINT")


def write_parts(files: DataFrame, folder: str, entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """Parse every landed file once and write its records, split by entity; returns the written table."""
    file_parts(parse_documents(files), entities).write.mode("overwrite").partitionBy("part").parquet(folder)
    return files.sparkSession.read.schema(struct_type(PARTS)).parquet(folder)


def part_rows(parts: DataFrame, entity: str) -> DataFrame:
    """Rows of ``entity`` with their values as collected, from the table of :func:`write_parts`."""
    return record_rows(parts.where(F.col("part") == entity), entity)


def part_errors(parts: DataFrame) -> DataFrame:
    """The error ledger, from the table of :func:`write_parts`."""
    failures = parts.where(F.col("part") == FILES).select("source_file", F.explode("failures").alias("f"))
    return conform(failures.select("source_file", "f.stage", "f.error"), ERRORS)


def full_refresh(files: DataFrame, out_dir: str, run_ts: str) -> DataFrame:
    """Rebuild the four silver tables and the error ledger from all landed files.

    Writes ``<out>/<entity>`` (Parquet, replaced), ``<out>/csv/<entity>_<run_ts>.csv``,
    ``<out>/errors`` and ``<out>/parts``; returns one count row per table and for errors.
    """
    spark = files.sparkSession
    parts = write_parts(files, f"{out_dir}/parts")
    counts = []
    for entity in ENTITIES:
        write_table(latest_typed(part_rows(parts, entity), entity), f"{out_dir}/{entity}")
        stored = spark.read.parquet(f"{out_dir}/{entity}")
        write_silver_csv(stored, f"{out_dir}/csv", entity, run_ts)
        counts.append((entity, stored.count()))
    write_table(part_errors(parts), f"{out_dir}/errors")
    counts.append(("errors", spark.read.parquet(f"{out_dir}/errors").count()))
    return counted(spark, counts)


def refreshed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every file of a full refresh: whether it parsed, and its rows in each silver table."""
    parts = spark.read.schema(struct_type(PARTS)).parquet(f"{out_dir}/parts")
    files = parts.where(F.col("part") == FILES).select("source_file", "parsed")
    kept = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out_dir}/{e}").select("source_file", F.lit(e).alias("entity")) for e in ENTITIES])
    counts = kept.groupBy("source_file").agg(*(F.count_if(F.col("entity") == e).alias(e) for e in ENTITIES))
    return files.join(counts, "source_file", "left").select(
        "source_file", "parsed", *(F.coalesce(e, F.lit(0)).cast("bigint").alias(e) for e in ENTITIES))


def csv_export(files: DataFrame, out_dir: str, run_ts: str) -> DataFrame:
    """Write the four silver tables as CSV and report the data rows read back from each."""
    spark = files.sparkSession
    parts = write_parts(files, f"{out_dir}/parts")
    counts = []
    for entity in ENTITIES:
        path = write_silver_csv(latest_typed(part_rows(parts, entity), entity), out_dir, entity, run_ts)
        counts.append((entity, read_silver_csv(spark, path, SILVER[entity]).count()))
    return counted(spark, counts, "rows_written")
