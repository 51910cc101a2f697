"""Record-shape dispatch by landed file name.

The collector names each file after its dataset, so the name is the only tag
of a file's record shape. Matching is a case-insensitive substring test; per
entity the platforms are tried in order and the first match wins, and one
file may feed several entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITIES = ("posts", "comments", "videos", "profiles")

# Per entity: (platform, file-name fragments), in the order they are tried.
FILE_FRAGMENTS: dict[str, list[tuple[str, tuple[str, ...]]]] = {
    "posts": [
        ("facebook", ("facebook_post", "fb_post")),
        ("instagram", ("instagram_post", "ig_post")),
        ("reddit", ("reddit_post", "re_post")),
    ],
    "comments": [
        ("facebook", ("facebook_comment", "fb_comment")),
        ("instagram", ("instagram_comment", "ig_comment")),
        ("tiktok", ("tiktok_comment", "tt_comment")),
        ("reddit", ("reddit_comment", "re_comment")),
        ("youtube", ("youtube_comments", "youtube_comment", "yt_comment")),
    ],
    "videos": [
        ("tiktok", ("tiktok_video", "tt_video", "tiktok_post")),
        ("instagram", ("instagram_video", "ig_video", "instagram_reel", "ig_reel")),
        ("youtube", ("youtube_video", "yt_video")),
    ],
    "profiles": [
        ("facebook", ("facebook_profile", "fb_profile")),
        ("instagram", ("instagram_profile", "ig_profile")),
        ("tiktok", ("tiktok_profile", "tt_profile")),
        ("youtube", ("youtube_channel", "youtube_profile", "yt_channel")),
    ],
}


def platform_of(entity: str, source_file: Column) -> Column:
    """Platform whose record shape the file name selects for ``entity``, else NULL."""
    name = F.lower(source_file)
    expr = None
    for platform, fragments in FILE_FRAGMENTS[entity]:
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | name.contains(frag)
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    return expr


def selects_entity(entity: str, source_file: Column) -> Column:
    """Cheap file-name predicate, applied before any parsing so other files are never decoded."""
    name = F.lower(source_file)
    cond = F.lit(False)
    for _, fragments in FILE_FRAGMENTS[entity]:
        for frag in fragments:
            cond = cond | name.contains(frag)
    return cond


def bronze_dispatch(files: DataFrame) -> DataFrame:
    """(source_file, entity, platform) for every entity a file's name selects."""
    tags = F.array(
        *[
            F.struct(F.lit(entity).alias("entity"), platform_of(entity, F.col("source_file")).alias("platform"))
            for entity in ENTITIES
        ]
    )
    return (
        files.select("source_file", F.explode(tags).alias("t"))
        .where(F.col("t.platform").isNotNull())
        .select("source_file", F.col("t.entity").alias("entity"), F.col("t.platform").alias("platform"))
    )
