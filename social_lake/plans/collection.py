"""From planned requests and their responses to silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from social_lake.operators import responses as R
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.routing import plan_request_batches, rejected_urls
from social_lake.plans.refresh import full_refresh, refreshed_files
from social_lake.sources.sinks import read_landed_files, write_landed_files, write_table

PAIR = ["submission_id", "dataset_key"]


def collect(routed: DataFrame, catalog: DataFrame, responses: DataFrame, out_dir: str, run_ts: str) -> DataFrame:
    """Land what was collected for each (submission, dataset), refresh the silver tables from it, and report.

    The first answer to a batch counts. A pair fails if one of its batches has
    none; the others go on. The valid records of a successful pair become one
    file. Writes ``<out>/files``, the ``error_records``, the ``rejected_urls``,
    and the output of a full refresh over the files under ``<out>/silver``.
    """
    spark = routed.sparkSession
    write_table(routed, f"{out_dir}/routed")
    routed = spark.read.parquet(f"{out_dir}/routed")
    write_table(rejected_urls(routed), f"{out_dir}/rejected_urls")
    write_table(plan_request_batches(routed, catalog), f"{out_dir}/batches")
    batches = spark.read.parquet(f"{out_dir}/batches")
    batch = [*PAIR, "batch_no"]
    first = F.row_number().over(Window.partitionBy(*batch).orderBy("fetched_at", "response_id"))
    write_table(R.answers(responses).withColumn("_n", first).where("_n = 1").drop("_n"), f"{out_dir}/answers")
    answers = spark.read.parquet(f"{out_dir}/answers")

    errors = F.size(F.filter("records", R.is_error_record))
    counted = answers.select(*batch, "fetched_at", errors.alias("errors"), (F.size("records") - errors).alias("valid"))
    pairs = batches.select(*batch, F.size("urls").alias("urls")).join(counted, batch, "left").groupBy(*PAIR).agg(
        F.sum("urls").alias("urls"), F.max(F.col("fetched_at").isNull()).alias("failed"), F.sum("valid").alias("records"),
        F.sum("errors").alias("errors"), F.max("fetched_at").alias("at"))
    name = F.concat_ws("_", "dataset_key", F.date_format("at", "yyyyMMdd_HHmmss_SSSSSS"), F.concat("submission_id", F.lit(".json")))
    write_table(pairs.withColumn("file_name", F.when(~F.col("failed") & (F.col("records") > 0), name)), f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs")

    values = answers.join(batches.select(*batch), batch, "left_semi").join(
        pairs.where("NOT failed").select(*PAIR, "file_name", F.col("records").alias("total")), PAIR,
    ).select(*batch, "response_id", "file_name", "total", F.posexplode("records").alias("record_pos", "value"))
    is_error, record = R.is_error_record(F.col("value")), F.to_json("value").alias("record")
    write_table(values.where(is_error).select(*batch, "record_pos", record, R.error_text(F.col("value")).alias("error_text")),
                f"{out_dir}/error_records")
    valid = values.where(~is_error).select("file_name", *batch, "record_pos", "response_id", F.col("total").alias("records"), record)
    write_landed_files(R.array_lines(valid), f"{out_dir}/files")
    full_refresh(read_landed_files(spark, f"{out_dir}/files"), f"{out_dir}/silver", run_ts)

    rows = refreshed_files(spark, f"{out_dir}/silver").select(
        F.col("source_file").alias("file_name"), reduce(lambda a, b: a + b, map(F.col, ENTITIES)).alias("silver_rows"))
    kept = lambda count: F.when(F.col("failed"), 0).otherwise(F.col(count)).cast("bigint").alias(count)
    return pairs.join(rows, "file_name", "left").select(
        *PAIR, F.col("urls").cast("bigint").alias("urls"), F.when(F.col("failed"), "failed").otherwise("success").alias("status"),
        kept("records"), kept("errors"), F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"))
