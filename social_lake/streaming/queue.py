"""Job-queue consumers as Structured Streaming queries over message files.

Deliveries land as Parquet files (``seq, message_id, body, receive_count,
sent_at``); function-trigger envelopes as (``seq, received_at, event``).
Each consumer is one checkpointed query whose ``foreachBatch`` writes the
batch's result into its own ``batch_id=<n>`` partition with overwrite, so a
replayed batch after a crash rewrites the same rows instead of adding
copies. Readers resolve "latest per key" over all partitions
(merge-on-read), which makes the keyed store idempotent without MERGE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_lake.functions.json import field, is_object, text
from social_lake.sources.bronze import _END_MARK, _wrapped

MESSAGE_SCHEMA = "seq BIGINT, message_id STRING, body STRING, receive_count INT, sent_at TIMESTAMP"
ENVELOPE_SCHEMA = "seq BIGINT, received_at TIMESTAMP, event STRING"

# Deliveries a failed message gets before it is dead-lettered: the first try plus this many retries.
MAX_RETRIES = 3
# Job id used for the store key when a body has none.
DEFAULT_JOB_ID = "job"
# Status stamped on processed payloads that do not carry their own.
PROCESSED_STATUS = "processed"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table stored as one file or as a folder of files.

    A plain path must name a folder; as a glob, here with its first letter in
    brackets, it may also match a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/[{name[0]}]{name[1:]}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches written to ``folder``; none if the stream has brought no data yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def json_value(s: Column) -> Column:
    """The text as VARIANT when it is exactly one JSON value, else NULL."""
    w = _wrapped(s)
    ok = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK)) & F.try_variant_get(w, "$[2]", "variant").isNull()
    return F.when(s.isNotNull() & F.coalesce(ok, F.lit(False)), F.try_variant_get(w, "$[0]", "variant"))


def store_key(obj: Column) -> Column:
    """``processed/<id>.json``; a missing or null id gives the default job id."""
    job = F.coalesce(text(field(obj, "id")), F.lit(DEFAULT_JOB_ID))
    return F.concat(F.lit("processed/"), job, F.lit(".json"))


def stamped_payload(obj: Column) -> Column:
    """The body object with ``status`` added first, unless the body already has one."""
    body = F.to_json(obj)
    has_status = F.try_variant_get(obj, "$['status']", "variant").isNotNull()
    stamp = F.lit('{"status":"' + PROCESSED_STATUS + '"')
    return (
        F.when(has_status, body)
        .when(body == "{}", F.concat(stamp, F.lit("}")))
        .otherwise(F.concat(stamp, F.lit(","), body.substr(F.lit(2), F.length(body))))
    )


def message_outcomes(messages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Classify each delivery: processed (with its store key and payload), retry or dead."""
    obj = json_value(F.col("body"))
    ok = F.coalesce(is_object(obj), F.lit(False))
    attempts = F.coalesce(F.col("receive_count"), F.lit(0))
    reason = (
        F.when(obj.isNull(), F.lit("body is not valid JSON"))
        .otherwise(F.lit("body is not a JSON object"))
    )
    return messages.select(
        "seq", "message_id", "body", "receive_count", "sent_at",
        ok.alias("ok"),
        F.when(ok, store_key(obj)).alias("key"),
        F.when(ok, stamped_payload(obj)).alias("payload"),
        F.when(ok, text(field(field(obj, "data"), "dataset"))).alias("dataset"),
        F.when(~ok, F.when(attempts >= max_retries + 1, "dead").otherwise("retry")).alias("outcome"),
        F.when(~ok, reason).alias("reason"),
        attempts.cast("int").alias("attempts"),
    )


def latest_per_key(rows: DataFrame, order: list[str]) -> DataFrame:
    """The row with the highest ``order`` per key; a partial top-1 before the shuffle."""
    w = Window.partitionBy("key").orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def queue_consumer(messages: DataFrame, store_dir: str, dead_letter_dir: str, checkpoint_dir: str,
                   max_retries: int = MAX_RETRIES, available_now: bool = True):
    """Start the consumer: processed payloads go to the keyed store, failed deliveries to
    the retry/dead-letter table. Returns the running query."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = message_outcomes(batch, max_retries).persist()
        good = out.where("ok").select("key", "payload", F.col("seq").alias("last_seq"))
        write_batch(latest_per_key(good, ["last_seq"]), store_dir, batch_id)
        failed = out.where(~F.col("ok")).select(
            "seq", "message_id", "outcome", F.col("body").alias("original_message"), "reason", "attempts"
        )
        write_batch(failed, dead_letter_dir, batch_id)
        out.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The keyed store: latest payload per key over all written batches."""
    rows = read_batches(spark, store_dir, "key STRING, payload STRING, last_seq BIGINT")
    return latest_per_key(rows.select("key", "payload", "last_seq"), ["last_seq"])


def read_dead_letters(spark: SparkSession, dead_letter_dir: str) -> DataFrame:
    rows = read_batches(spark, dead_letter_dir, "seq BIGINT, message_id STRING, outcome STRING, original_message STRING, reason STRING, attempts INT")
    return rows.select("seq", "message_id", "outcome", "original_message", "reason", "attempts").dropDuplicates(["seq"])


def envelope_candidates(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored candidates, bad records) of function-trigger events.

    Every element of an event's ``Records`` array whose ``body`` text is one
    JSON object becomes a candidate under its job key, with the body kept as
    it arrived and no status added. Other elements are bad records.
    """
    ev = json_value(F.col("event"))
    recs = F.try_variant_get(ev, "$['Records']", "array<variant>")
    rows = envelopes.select("seq", F.posexplode(F.coalesce(recs, F.array().cast("array<variant>"))).alias("pos", "rec"))
    body_text = F.when(F.schema_of_variant(field(F.col("rec"), "body")) == "STRING", text(field(F.col("rec"), "body")))
    obj = json_value(body_text)
    ok = F.coalesce(is_object(obj), F.lit(False))
    staged = rows.select("seq", F.col("pos").cast("bigint").alias("record_pos"), body_text.alias("body"),
                         F.to_json("rec").alias("record"), ok.alias("ok"), F.when(ok, store_key(obj)).alias("key"))
    good = staged.where("ok").select("key", F.col("body").alias("payload"), F.col("seq").alias("last_seq"), "record_pos")
    bad = staged.where(~F.col("ok")).select("seq", "record_pos", "record",
                                            F.lit("record body is not a JSON object").alias("reason"))
    return good, bad


def envelope_consumer(envelopes: DataFrame, store_dir: str, dead_letter_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start the envelope consumer: inner job bodies to the keyed store, bad records to dead letters."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = envelope_candidates(batch)
        write_batch(latest_per_key(good, ["last_seq", "record_pos"]), store_dir, batch_id)
        write_batch(bad, dead_letter_dir, batch_id)

    writer = envelopes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_envelope_store(spark: SparkSession, store_dir: str) -> DataFrame:
    rows = read_batches(spark, store_dir, "key STRING, payload STRING, last_seq BIGINT, record_pos BIGINT")
    return latest_per_key(rows, ["last_seq", "record_pos"]).select("key", "payload", "last_seq")


def hourly_load_consumer(messages: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the hourly traffic query: per batch, partial counts per (hour, message id).

    Late deliveries simply add partial rows to their hour, so no watermark
    drops them; distinct messages are counted when the partials are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        obj = json_value(F.col("body"))
        part = batch.select(
            F.window("sent_at", "1 hour").start.alias("window_start"),
            "message_id",
            F.when(F.col("receive_count") > 1, 1).otherwise(0).alias("redelivered"),
            F.when(F.coalesce(is_object(obj), F.lit(False)), 0).otherwise(1).alias("bad"),
        ).groupBy("window_start", "message_id").agg(
            F.count("*").alias("deliveries"), F.sum("redelivered").alias("redeliveries"), F.sum("bad").alias("bad_bodies")
        )
        write_batch(part, out_dir, batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_load(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, "window_start TIMESTAMP, message_id STRING, deliveries BIGINT, redeliveries BIGINT, bad_bodies BIGINT")
    return rows.groupBy("window_start").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.countDistinct("message_id").cast("bigint").alias("messages"),
        F.sum("redeliveries").cast("bigint").alias("redeliveries"),
        F.sum("bad_bodies").cast("bigint").alias("bad_bodies"),
    )


def redelivery_by_dataset(messages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Per job dataset: distinct messages, deliveries, highest receive count and dead-lettered messages."""
    o = message_outcomes(messages, max_retries)
    return o.groupBy("dataset").agg(
        F.countDistinct("message_id").cast("bigint").alias("messages"),
        F.count("*").cast("bigint").alias("deliveries"),
        F.max("attempts").cast("int").alias("max_receive"),
        F.countDistinct(F.when(F.col("outcome") == "dead", F.col("message_id"))).cast("bigint").alias("dead"),
    )
