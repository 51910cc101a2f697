"""Runnable jobs over a folder of collection tables.

Each job takes a SparkSession and the folder holding the tables
(``bronze_files``, ``url_submissions``, ``dataset_catalog``,
``provider_responses``, ``queue_messages``, ``queue_envelopes``, one Parquet
table each) and returns a DataFrame. Jobs that write (sinks, streams) put
their output in a fresh run folder under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_lake.operators import responses as R
from social_lake.operators import routing
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.dispatch import bronze_dispatch as _dispatch
from social_lake.operators.extract import entity_rows
from social_lake.plans import analytics as A
from social_lake.plans import graphs as G
from social_lake.plans import forecast, refresh, silver, spam
from social_lake.plans.collection import collect
from social_lake.plans.history import profile_history as _profile_history
from social_lake.plans.lake import SilverLake, silver_stream, split_by_name_date
from social_lake.plans.privacy import purge_private_accounts as _purge
from social_lake.plans.quality import coercion_losses as _coercion_losses
from social_lake.plans.quality import field_drift
from social_lake.plans.segments import profile_segments as _profile_segments
from social_lake.plans.similarity import near_duplicate_comments as _near_duplicates
from social_lake.schemas import ID_COLUMN
from social_lake.session import configure, run_folder, table_path
from social_lake.sources import bronze
from social_lake.sources.sinks import read_landed_files, write_landed_files, write_table
from social_lake.sources.tables import read_table
from social_lake.streaming import queue as Q
from social_lake.streaming import requests

# Name written in the ``source`` field of planned jobs.
JOB_SOURCE = "collector"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return bronze.read_bronze_table(spark, table_path(tables_dir, "bronze_files"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "provider_responses")


# ---- bronze -----------------------------------------------------------------


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.bronze_scan(_files(spark, tables_dir))


def bronze_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.bronze_records(_files(spark, tables_dir))


def bronze_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dispatch(_files(spark, tables_dir).select("source_file"))


def bronze_error_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.bronze_error_ledger(_files(spark, tables_dir))


def silver_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_posts(_files(spark, tables_dir))


def silver_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_comments(_files(spark, tables_dir))


def silver_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_videos(_files(spark, tables_dir))


def silver_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_profiles(_files(spark, tables_dir))


def reaction_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.reaction_pivot(_files(spark, tables_dir))


def flatten_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.flatten_replies(_files(spark, tables_dir))


# ---- routing and jobs -------------------------------------------------------


def route_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_urls(_table(spark, tables_dir, "url_submissions"), _table(spark, tables_dir, "dataset_catalog"))


def rejected_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.rejected_urls(route_urls(spark, tables_dir))


def plan_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _table(spark, tables_dir, "dataset_catalog")
    return routing.plan_request_batches(route_urls(spark, tables_dir), catalog)


def catalog_route_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.catalog_route_check(_table(spark, tables_dir, "dataset_catalog"))


def schedule_jobs_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.plan_jobs_inferred(
        _table(spark, tables_dir, "url_submissions"), _table(spark, tables_dir, "dataset_catalog"), JOB_SOURCE
    )


def _override_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.plan_jobs_override(
        _table(spark, tables_dir, "url_submissions"), _table(spark, tables_dir, "dataset_catalog"), JOB_SOURCE
    )


def schedule_jobs_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _override_jobs(spark, tables_dir).drop("source")


# ---- responses --------------------------------------------------------------


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parsed_records_text(R.parse_responses(_responses(spark, tables_dir)))


def split_response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = R.split_records(R.parse_responses(_responses(spark, tables_dir)))
    return split.select("response_id", "record_pos", "dataset_key", "is_error", "error_text")


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.collection_summary(_responses(spark, tables_dir))


def unanswered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request batches to send again: those that no response has answered."""
    return R.unanswered_batches(plan_request_batches(spark, tables_dir), _responses(spark, tables_dir))


def url_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every submitted URL."""
    return R.url_outcomes(route_urls(spark, tables_dir), plan_request_batches(spark, tables_dir),
                          _table(spark, tables_dir, "batch_responses"))


def urls_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry submitted URLs through to silver tables of their own, and report per submission and dataset."""
    return collect(route_urls(spark, tables_dir), _table(spark, tables_dir, "dataset_catalog"),
                   _table(spark, tables_dir, "batch_responses"), run_folder(spark, "urls-to-silver"), _run_ts())


def run_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_batch_latency(_responses(spark, tables_dir), _table(spark, tables_dir, "url_submissions"))



# ---- reports over silver tables -----------------------------------------------


def _silver(spark: SparkSession, tables_dir: str, *entities: str) -> list[DataFrame]:
    """Silver tables for a report. Several of them share one pass over the landed files."""
    files = _files(spark, tables_dir)
    if len(entities) == 1:
        return [silver.silver_from_files(files, *entities)]
    parts = refresh.write_parts(files, run_folder(spark, "report-parts"), entities)
    return [silver.latest_typed(refresh.part_rows(parts, e), e) for e in entities]


def author_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_daily_activity(*_silver(spark, tables_dir, "posts", "videos"))


def platform_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.platform_daily_volume(*_silver(spark, tables_dir, "posts", "comments", "videos", "profiles"))


def top_posts_per_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_posts_per_platform(*_silver(spark, tables_dir, "posts"))


def post_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.post_comment_threads(*_silver(spark, tables_dir, "comments", "posts", "videos"))


def rescrape_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = bronze.parse_documents(_files(spark, tables_dir))
    return A.rescrape_history(entity_rows(docs, "profiles"), entity_rows(docs, "posts"))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each profile's descriptive details, with the period in which it was valid."""
    return _profile_history(entity_rows(bronze.parse_documents(_files(spark, tables_dir)), "profiles"))


def provider_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the provider's records carry, of which types and since when."""
    return field_drift(_files(spark, tables_dir))


def coercion_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many collected values of each typed silver column are null once they are typed."""
    parts = refresh.write_parts(_files(spark, tables_dir), run_folder(spark, "coercion-parts"))
    return reduce(DataFrame.unionByName, [
        _coercion_losses(silver.latest_rows(refresh.part_rows(parts, e), e), e) for e in ENTITIES])


def creator_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.creator_scorecard(*_silver(spark, tables_dir, "profiles", "posts", "videos", "comments"))


def daily_impression_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_impression_gain(_table(spark, tables_dir, "post_snapshots"))


def profile_growth_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.profile_growth_ranking(rescrape_history(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hashtag_counts(*_silver(spark, tables_dir, "posts", "videos"))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.trending_hashtags(*_silver(spark, tables_dir, "posts", "videos"))


def cross_platform_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cross_platform_handles(*_silver(spark, tables_dir, "profiles"))


def video_engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.video_engagement_rates(*_silver(spark, tables_dir, "videos"))


def sponsored_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sponsored_share(*_silver(spark, tables_dir, "posts", "videos"))


def weekly_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_active_authors(*_silver(spark, tables_dir, "posts", "videos", "comments"))


def approx_daily_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_daily_authors(*_silver(spark, tables_dir, "posts", "videos", "comments"))


def view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.view_quantiles(*_silver(spark, tables_dir, "videos"))


def duplicate_comment_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_comment_texts(*_silver(spark, tables_dir, "comments"))


def comment_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.comment_reply_depth(*_silver(spark, tables_dir, "comments"))


def author_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.author_communities(*_silver(spark, tables_dir, "posts", "videos", "comments"))


def author_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.author_influence_rank(*_silver(spark, tables_dir, "posts", "videos", "comments"))


def near_duplicate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _near_duplicates(*_silver(spark, tables_dir, "comments"))


def profile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile_segments(*_silver(spark, tables_dir, "profiles"))


# ---- learned models -------------------------------------------------------------


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that a job reads many times, and read them back."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def engagement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final impressions, comments and shares expected at each early snapshot of a post."""
    snapshots = _table(spark, tables_dir, "post_snapshots")
    return reduce(DataFrame.unionByName, [
        forecast.forecast(_stored(forecast.early_snapshots(snapshots, metric), f"early-{metric}")) for metric in forecast.METRICS])


def engagement_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts are off on posts later than those learned from, next to the last count seen."""
    return forecast.forecast_errors(engagement_forecast(spark, tables_dir))


def spam_comment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each moderated comment is spam, reviewed or not."""
    comments = _table(spark, tables_dir, "moderated_comments")
    return spam.score_comments(_stored(spam.comment_features(comments), "comment-features"))


def spam_comment_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the spam model on accounts that it hasn't learned from."""
    return spam.spam_quality(spam_comment_model(spark, tables_dir))


# ---- sinks, refresh and streams -------------------------------------------------


def _run_ts() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def bronze_to_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.full_refresh(_files(spark, tables_dir), run_folder(spark, "refresh"), _run_ts())


def refresh_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the silver tables from the JSON files in a folder, and tell what became of each file."""
    configure(spark)
    out = run_folder(spark, "landing-refresh")
    refresh.full_refresh(bronze.read_landing_folder(spark, folder), out, _run_ts())
    return refresh.refreshed_files(spark, out)


def purge_private_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed file lost when accounts that went private were removed.

    Writes the purged files under their names, the silver tables made from
    them, and the files that can't be parsed, for review.
    """
    out = run_folder(spark, "purge")
    purged, unparsed = _purge(_files(spark, tables_dir), f"{out}/records")
    write_table(purged, f"{out}/purged")
    purged = spark.read.schema(purged.schema).parquet(f"{out}/purged")
    write_landed_files(purged.select(F.col("source_file").alias("file_name"), F.lit(0).alias("n"), F.col("body").alias("line")), f"{out}/files")
    write_table(unparsed, f"{out}/review")
    refresh.full_refresh(read_landed_files(spark, f"{out}/files"), f"{out}/silver", _run_ts())
    return purged.drop("body")


def silver_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.csv_export(_files(spark, tables_dir), run_folder(spark, "csv"), _run_ts())


# Files whose name carries a collection date before this one form the earlier,
# already merged set of the incremental merge; all other files arrive later.
MERGE_CUT_DATE = "20260415"


def _merged_lake(spark: SparkSession, tables_dir: str) -> SilverLake:
    earlier, later = split_by_name_date(_files(spark, tables_dir), MERGE_CUT_DATE)
    lake = SilverLake(spark, run_folder(spark, "lake"))
    lake.merge(earlier, 0)
    lake.merge(later, 1)
    return lake


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _merged_lake(spark, tables_dir)
    # A replay of the later set replaces it and changes nothing.
    lake.merge(split_by_name_date(_files(spark, tables_dir), MERGE_CUT_DATE)[1], 1)
    return lake.counts()


def silver_lake_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that a lake of two merged sets still stores once it is compacted."""
    lake = _merged_lake(spark, tables_dir)
    lake.compact()
    lake.drop_superseded()
    return reduce(DataFrame.unionByName, [
        lake.read(entity).select(F.lit(entity).alias("entity"), "platform", F.col(key).alias("id"), "source_file")
        for entity, key in ID_COLUMN.items()])


def silver_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    out = run_folder(spark, "silver-stream")
    landed = Q.read_stream(spark, table_path(tables_dir, "bronze_files"), "file_name STRING, body STRING")
    landed = landed.select(F.col("file_name").alias("source_file"), "body")
    lake = SilverLake(spark, f"{out}/lake")
    silver_stream(landed, lake, f"{out}/checkpoint").awaitTermination()
    return lake.counts(with_errors=True)


def collect_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "landing")
    # Bodies are parsed once; the summary, the files and the error records all read the result.
    responses = _stored(R.parse_bodies(_responses(spark, tables_dir)), "parsed-responses")
    lines, errors, landed = R.bronze_landing(responses, R.parse_responses(responses), _run_ts())
    write_landed_files(lines, f"{out}/files")
    errors.write.mode("overwrite").parquet(f"{out}/error_records")
    return landed


def publish_job_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs = schedule_jobs_inferred(spark, tables_dir).drop("submission_id").unionByName(
        _override_jobs(spark, tables_dir).drop("submission_id", "key_pos")
    )
    return routing.publish_jobs(jobs, run_folder(spark, "queue"), batch_id=0)


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return Q.read_stream(spark, table_path(tables_dir, "queue_messages"), Q.MESSAGE_SCHEMA)


def _consume_queue(spark: SparkSession, tables_dir: str) -> str:
    out = run_folder(spark, "queue-consumer")
    q = Q.queue_consumer(_queue(spark, tables_dir), f"{out}/store", f"{out}/dead_letters", f"{out}/checkpoint")
    q.awaitTermination()
    return out


def processed_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.read_store(spark, f"{_consume_queue(spark, tables_dir)}/store")


def dead_letter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.read_dead_letters(spark, f"{_consume_queue(spark, tables_dir)}/dead_letters")


def envelope_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    out = run_folder(spark, "envelopes")
    events = Q.read_stream(spark, table_path(tables_dir, "queue_envelopes"), Q.ENVELOPE_SCHEMA)
    Q.envelope_consumer(events, f"{out}/store", f"{out}/dead_letters", f"{out}/checkpoint").awaitTermination()
    return Q.read_envelope_store(spark, f"{out}/store")


def queue_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider requests for all queued job messages, each message requested once."""
    out = run_folder(spark, "queue-requests")
    requests.request_consumer(_queue(spark, tables_dir), f"{out}/requests", f"{out}/unusable", f"{out}/checkpoint").awaitTermination()
    return requests.read_requests(spark, f"{out}/requests")


def queue_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "hourly-load")
    Q.hourly_load_consumer(_queue(spark, tables_dir), f"{out}/partials", f"{out}/checkpoint").awaitTermination()
    return Q.read_hourly_load(spark, f"{out}/partials")


def redelivery_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.redelivery_by_dataset(_table(spark, tables_dir, "queue_messages"))
