"""Silver tables: normalize, union, de-duplicate (keep the latest) and type landed records.

Each table is one narrow stage over the bronze files (parse, explode,
project) followed by one shuffle for the keep-latest window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from social_lake.operators.dedup import conform, keep_latest
from social_lake.operators.extract import error_ledger, item_column, untyped_rows
from social_lake.operators.normalize import typed_column, typed_values
from social_lake.schemas import ERRORS, ID_COLUMN, SILVER
from social_lake.sources.bronze import parse_documents


def order_columns(entity: str) -> list[str]:
    """Row order that decides "latest": file name, then position, then a reply after its comment."""
    return ["source_file", "record_pos", "reply_pos"] if entity == "comments" else ["source_file", "record_pos"]


def silver_table(docs: DataFrame, entity: str) -> DataFrame:
    """The de-duplicated, typed silver table of ``entity`` from parsed documents."""
    return latest_typed(untyped_rows(docs, entity), entity)


def latest_typed(rows: DataFrame, entity: str) -> DataFrame:
    """The de-duplicated, typed silver table of rows with their values as collected.

    Only the id is typed before the shuffle. The other columns are typed on the
    rows that survive, which also keeps the code of each stage compilable.
    """
    schema, item = SILVER[entity], item_column(entity)
    return conform(typed_values(entity, latest_rows(rows, entity), schema, ["source_file"], item), schema)


def latest_rows(rows: DataFrame, entity: str) -> DataFrame:
    """The rows that survive de-duplication, with their values as collected."""
    typed_id = typed_column(entity, ID_COLUMN[entity], SILVER[entity], item_column(entity))
    return keep_latest(rows.withColumn("_id", typed_id), "_id", order_columns(entity))


def silver_from_files(files: DataFrame, entity: str) -> DataFrame:
    """Silver table of ``entity`` from raw landed files (source_file, body)."""
    return silver_table(parse_documents(files), entity)


def silver_posts(files: DataFrame) -> DataFrame:
    """Posts of Facebook, Instagram and Reddit, latest snapshot per (platform, post_id)."""
    return silver_from_files(files, "posts")


def silver_comments(files: DataFrame) -> DataFrame:
    """Comments of five platforms plus one level of TikTok and Reddit replies, sharing one key space."""
    return silver_from_files(files, "comments")


def silver_videos(files: DataFrame) -> DataFrame:
    """Videos of TikTok, Instagram and YouTube, latest snapshot per (platform, video_id)."""
    return silver_from_files(files, "videos")


def silver_profiles(files: DataFrame) -> DataFrame:
    """Profiles of Facebook, Instagram, TikTok and YouTube, latest snapshot per (platform, profile_id)."""
    return silver_from_files(files, "profiles")


def bronze_error_ledger(files: DataFrame) -> DataFrame:
    """Unparsable files and files whose records break an extractor."""
    return conform(error_ledger(parse_documents(files)), ERRORS)


def reaction_pivot(files: DataFrame) -> DataFrame:
    """Seven reaction counts of every Facebook post record, from its reaction list."""
    from pyspark.sql import functions as F

    from social_lake.operators.dispatch import platform_of, selects_entity
    from social_lake.operators.normalize import REACTION_TYPES, reaction_count
    from social_lake.functions.coerce import to_count
    from social_lake.functions.json import field
    from social_lake.sources.bronze import explode_records

    fb = files.where(selects_entity("posts", F.col("source_file"))).where(
        platform_of("posts", F.col("source_file")) == "facebook"
    )
    recs = explode_records(parse_documents(fb), "source_file")
    reactions = field(F.col("record"), "num_likes_type")
    return recs.select(
        "source_file",
        "record_pos",
        *[to_count(reaction_count(reactions, t)).alias(f"impressions_{t}") for t in REACTION_TYPES],
    )


def flatten_replies(files: DataFrame) -> DataFrame:
    """One row per reply object nested in a TikTok or Reddit comment, linked to its parent comment."""
    from pyspark.sql import functions as F

    from social_lake.functions.json import as_array, field, first_truthy, is_object, text
    from social_lake.functions.text import clean_thread_id
    from social_lake.operators.dispatch import platform_of, selects_entity
    from social_lake.sources.bronze import explode_records

    platform = platform_of("comments", F.col("source_file"))
    cf = files.where(selects_entity("comments", F.col("source_file"))).withColumn("platform", platform)
    cf = cf.where(F.col("platform").isin("tiktok", "reddit"))
    recs = explode_records(parse_documents(cf), "source_file", "platform")
    replies = recs.select(
        "source_file", "record_pos", "platform", "record",
        F.posexplode(as_array(field(F.col("record"), "replies"))).alias("reply_pos", "reply"),
    ).where(is_object(F.col("reply")))
    parent = text(field(F.col("record"), "comment_id"))
    reply = F.col("reply")
    return replies.select(
        "source_file",
        "record_pos",
        F.col("reply_pos").cast("bigint").alias("reply_pos"),
        "platform",
        F.when(
            F.col("platform") == "tiktok", text(first_truthy(field(reply, "comment_id"), field(reply, "reply_id")))
        ).otherwise(text(field(reply, "reply_id"))).alias("reply_id"),
        F.when(F.col("platform") == "reddit", clean_thread_id(parent)).otherwise(parent).alias("parent_comment_id"),
    )
