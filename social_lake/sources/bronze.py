"""Bronze sources: landed collector files as (source_file, body) and their parsed records.

A landed file is one JSON document whose base name is its only type tag. It
is parsed once into a VARIANT; a file that is not exactly one JSON value
(empty, truncated, NDJSON, trailing text, NaN, duplicate keys, invalid UTF-8)
keeps a NULL document and is reported by the error ledger instead of failing
the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.functions.json import as_array, is_object

# Marker appended after the body so that text following the first JSON value
# is detected: the wrapped array must end with exactly this element.
_END_MARK = "~end-of-document~"


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed files stored as a table of (file_name, body); returns (source_file, body).

    Parsing costs far more than moving the texts, so they are dealt out over
    all cores. The number of pieces that Spark cuts the table into can't tell
    whether that is needed: a Parquet row group is read by one task, and one
    may hold all rows. Several tasks for each piece let the cores finish together.
    """
    files = spark.read.parquet(path).select(F.col("file_name").alias("source_file"), F.col("body"))
    tasks = max(spark.sparkContext.defaultParallelism, 4 * files.rdd.getNumPartitions())
    return files.repartition(tasks, "source_file")


def read_landing_folder(spark: SparkSession, folder: str, task_bytes: int = 64 << 20) -> DataFrame:
    """The files directly in a folder whose name ends in ``.json``: (source_file, body), one row per file.

    Spark's own file sources skip empty files and names that start with '_' or
    '.'. Here they are read like any other, and names come back exactly as
    they are. One task lists the folder; the files are then read in tasks of
    about ``task_bytes``. ``folder`` is an absolute path or URI on storage that
    the workers reach through Arrow: a shared mount, HDFS or an object store.
    """

    def listed(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        found = [f for f in store.get_file_info(FileSelector(path)) if f.is_file and f.base_name.endswith(".json")]
        for at in range(0, len(found), 10_000):
            part = found[at:at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([f.base_name for f in part]), pa.array([f.size for f in part])],
                                             names=["source_file", "size"])

    files = spark.range(1, numPartitions=1).mapInArrow(listed, "source_file string, size long")
    return read_bodies(files.withColumn("stored", F.col("source_file")), folder, task_bytes)


def read_bodies(files: DataFrame, folder: str, task_bytes: int = 64 << 20) -> DataFrame:
    """(source_file, body) of files in a folder, given their ``source_file``, the name they are ``stored`` under and ``size``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name, stored in zip(batch.column("source_file").to_pylist(), batch.column("stored").to_pylist()):
                with store.open_input_stream(f"{path}/{stored}") as file:
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([file.read()], pa.binary())],
                                                     names=["source_file", "body"])

    size, count = files.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tasks = max(1, min(count, max(-(-size // task_bytes), files.sparkSession.sparkContext.defaultParallelism)))
    bodies = files.select("source_file", "stored").repartition(tasks, "source_file").mapInArrow(read, "source_file string, body binary")
    return bodies.select("source_file", F.col("body").cast("string").alias("body"))


def _wrapped(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit('\n,"' + _END_MARK + '"]')))


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``parsed`` (the whole body is exactly one JSON value) and ``doc`` (that value as VARIANT).

    The body is wrapped in an array with an end marker, so trailing text or a
    second value makes the parse fail instead of being ignored.
    """
    w = F.col("_wrapped")
    ok = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK)) & F.try_variant_get(w, "$[2]", "variant").isNull()
    # A column of its own, so that each body is parsed once for all that follows.
    wrapped = files.withColumn("_wrapped", F.when(F.is_valid_utf8("body"), _wrapped(F.col("body"))))
    return wrapped.withColumn("parsed", F.coalesce(ok, F.lit(False))).withColumn(
        "doc", F.when(F.col("parsed"), F.try_variant_get(w, "$[0]", "variant"))
    ).drop("_wrapped")


def root_kind(body: Column) -> Column:
    """JSON type of a parsed body's root, read from its first significant character."""
    c = F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(c == "[", "array")
        .when(c == "{", "object")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )


def bronze_scan(files: DataFrame) -> DataFrame:
    """One row per landed file: whether it parses, its root type and element count."""
    parsed = parse_documents(files)
    root = F.when(F.col("parsed"), root_kind(F.col("body")))
    return parsed.select(
        "source_file",
        "parsed",
        root.alias("root"),
        F.when(root == "array", F.json_array_length("body").cast("bigint"))
        .when(F.col("parsed"), F.lit(1).cast("bigint"))
        .alias("elements"),
    )


def document_elements(doc: Column) -> Column:
    """Records of a document: an array's elements, or the single root value."""
    return F.coalesce(as_array(doc), F.array(doc))


def explode_records(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per JSON object of each parsed document, with its 0-based position.

    Non-object elements are dropped but still counted in the positions.
    """
    return (
        docs.where(F.col("parsed"))
        .select(*keep, F.posexplode(document_elements(F.col("doc"))).alias("record_pos", "record"))
        .where(is_object(F.col("record")))
        .withColumn("record_pos", F.col("record_pos").cast("bigint"))
    )


def bronze_records(files: DataFrame) -> DataFrame:
    """(source_file, record_pos, record as JSON text) for every record object of every parsable file."""
    recs = explode_records(parse_documents(files), "source_file")
    return recs.select("source_file", "record_pos", F.to_json("record").alias("record"))
