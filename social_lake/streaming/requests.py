"""Provider requests from the job queue, as its messages arrive.

Every message is requested once, from its first usable delivery; later
deliveries of it change nothing, also after a restart. A replayed micro-batch
rewrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_lake.functions.json import as_array, field, is_string, nested, text
from social_lake.functions.text import is_blank
from social_lake.streaming.queue import DEFAULT_JOB_ID, json_value, read_batches, write_batch

#: URLs of one provider request at most.
REQUEST_URLS = 20
REQUESTS = "message_id STRING, batch_no BIGINT, job_id STRING, dataset STRING, dataset_id STRING, urls ARRAY<STRING>, request_body STRING"
UNUSABLE = "seq BIGINT, message_id STRING, original_message STRING, reason STRING"


def requested_jobs(messages: DataFrame) -> DataFrame:
    """What each delivery asks for, and in ``reason`` why it can't be used, null if it can.

    A usable body is a JSON object whose ``data`` has a text ``dataset_id`` and
    a list ``urls`` with at least one text that isn't blank. Other items of the list are left out.
    """
    read = messages.select("seq", "message_id", "body", json_value(F.col("body")).alias("job"))
    job = F.col("job")
    dataset_id, urls = nested(job, "data", "dataset_id"), as_array(nested(job, "data", "urls"))
    items = F.transform(F.filter(urls, lambda u: is_string(u) & ~is_blank(text(u))), text)
    found = read.select(
        "seq", "message_id", "body", F.coalesce(text(field(job, "id")), F.lit(DEFAULT_JOB_ID)).alias("job_id"),
        text(nested(job, "data", "dataset")).alias("dataset"), F.when(is_string(dataset_id), text(dataset_id)).alias("dataset_id"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"), job.isNull().alias("broken"))
    return found.withColumn("reason", F.when(F.col("broken"), "body is not valid JSON").when(
        is_blank(F.col("dataset_id")), "no dataset id").when(F.size("items") == 0, "no URLs")).drop("broken")


def request_batches(jobs: DataFrame, size: int = REQUEST_URLS) -> DataFrame:
    """The URLs of every job in requests of at most ``size``, in order."""
    count = F.ceil(F.size("items") / size).cast("int")
    batches = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("items", i * size + 1, size))
    cut = jobs.where(F.size("items") > 0).select("seq", "message_id", "job_id", "dataset", "dataset_id", F.posexplode(batches).alias("batch_no", "urls"))
    body = F.to_json(F.struct(F.transform("urls", lambda u: F.struct(u.alias("url"))).alias("input")))
    return cut.select("message_id", F.col("batch_no").cast("bigint").alias("batch_no"), "job_id", "dataset", "dataset_id", "urls",
                      body.alias("request_body"))


def request_consumer(messages: DataFrame, requests_dir: str, unusable_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the query that writes requests, and deliveries that can't be used with the reason. Returns the running query.

    Of several usable deliveries in a micro-batch the one with the lowest
    ``seq`` counts; messages of earlier micro-batches are known by the ids
    written for them. Deliveries without a message id count as one message.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        jobs = requested_jobs(batch)
        write_batch(jobs.where("reason IS NOT NULL").select(
            "seq", "message_id", F.col("body").alias("original_message"), "reason"), unusable_dir, batch_id)
        earlier = read_batches(batch.sparkSession, requests_dir, "message_id STRING, batch_no BIGINT, batch_id BIGINT").where(
            (F.col("batch_id") < batch_id) & (F.col("batch_no") == 0)).select(F.col("message_id").alias("known_id"))
        first = Window.partitionBy("message_id").orderBy("seq")
        new = jobs.where("reason IS NULL").withColumn("delivery", F.row_number().over(first)).where("delivery = 1").join(
            earlier, F.col("message_id").eqNullSafe(F.col("known_id")), "left_anti")
        write_batch(request_batches(new), requests_dir, batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_requests(spark: SparkSession, requests_dir: str) -> DataFrame:
    return read_batches(spark, requests_dir, REQUESTS).drop("batch_id")


def read_unusable(spark: SparkSession, unusable_dir: str) -> DataFrame:
    return read_batches(spark, unusable_dir, UNUSABLE).drop("batch_id")
