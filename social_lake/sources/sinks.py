"""Sinks: silver tables as CSV and Parquet, landed bronze files, queue messages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.schemas import struct_type
from social_lake.sources.bronze import read_bodies

# Timestamps in CSV: ISO 8601 in UTC with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def csv_path(folder: str, entity: str, run_ts: str) -> str:
    """Output of one silver table: ``<folder>/<entity>_<run_ts>.csv`` (a folder of parts)."""
    return f"{folder.rstrip('/')}/{entity}_{run_ts}.csv"


def write_silver_csv(df: DataFrame, folder: str, entity: str, run_ts: str) -> str:
    """Write a silver table as CSV with a header row, also when it is empty.

    Values are written untrimmed, quotes are doubled, an empty string is
    written as ``""`` and NULL as an empty field, so both read back apart.
    """
    path = csv_path(folder, entity, run_ts)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


# Null marker for reading: no written field equals it, so an unquoted empty field
# reads as NULL while a quoted empty field ("") reads as empty text.
_READ_NULL_MARKER = "\u0000null\u0000"


def read_silver_csv(spark: SparkSession, path: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Read back a CSV written by :func:`write_silver_csv` with the table's schema,
    keeping empty text apart from NULL."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _READ_NULL_MARKER)
        .schema(struct_type(schema))
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def stored_name(name: Column) -> Column:
    """A landed file's name on storage: its own, with what can't stand in a file name written as ``%`` and a code."""
    return (
        F.when(name.isNull(), "%null")
        .when(name.rlike(r"^\.*\z"), F.concat(F.lit("%dots"), F.length(name)))
        .otherwise(F.replace(F.replace(name, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")))
    )


def write_landed_files(lines: DataFrame, folder: str) -> None:
    """Write JSON-array lines as landed files under their names, lines in order.

    ``lines`` holds ``file_name``, ``n`` (line number) and ``line``. One task
    writes all lines of a file. Files get their names once they are whole, and
    a table beside the folder, ``<folder>-index``, lists them, so no later step
    has to list the folder. ``folder`` is an absolute path or URI on storage
    that the workers reach through Arrow.
    """
    unfinished = f"{folder}-unfinished"
    for made in (folder, unfinished):
        store, path = FileSystem.from_uri(made)
        store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        _, started = FileSystem.from_uri(unfinished)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (name, stored), own in groupby(rows, itemgetter(0, 1)):
            at = f"{started}/{uuid.uuid4().hex}"
            with store.open_output_stream(at) as file:
                size = sum(file.write((line or b"") + b"\n") for *_, line in own)
            store.move(at, f"{path}/{stored}")
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([stored]), pa.array([size])],
                                             names=["source_file", "stored", "size"])

    spark = lines.sparkSession
    # A fixed number of tasks: many small files are much work but few bytes, which would all be put into one task.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = lines.repartition(tasks, "file_name").sortWithinPartitions("file_name", "n")
    write_table(ordered.select("file_name", stored_name(F.col("file_name")).alias("stored"), F.col("line").cast("binary").alias("line")).mapInArrow(
        write, "source_file string, stored string, size long"), f"{folder}-index")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, body) of files written by :func:`write_landed_files`, each read whole."""
    return read_bodies(spark.read.parquet(f"{folder}-index"), folder)
