"""Silver table schemas. Column names, order and types are part of the table contract."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

_S, _L, _D, _T, _B = "string", "bigint", "double", "timestamp", "boolean"


def _columns(spec: str) -> list[tuple[str, str]]:
    out = []
    for item in spec.split(","):
        name, _, typ = item.strip().partition(" ")
        out.append((name, typ or _S))
    return out


POSTS = _columns(
    "platform, post_id, post_url, author_id, author_name, author_handle, author_url, content, title, "
    "date_posted timestamp, impressions_total bigint, impressions_upvotes bigint, impressions_like bigint, "
    "impressions_love bigint, impressions_care bigint, impressions_wow bigint, impressions_haha bigint, "
    "impressions_angry bigint, impressions_sad bigint, comments_total bigint, shares_total bigint, "
    "post_type, is_sponsored boolean, community_name, source_file"
)
COMMENTS = _columns(
    "platform, comment_id, comment_url, post_id, post_url, author_id, author_name, author_handle, "
    "author_url, comment_text, date_posted timestamp, engagement_likes bigint, replies_total bigint, "
    "parent_comment_id, root_comment_id, is_reply boolean, source_file"
)
VIDEOS = _columns(
    "platform, video_id, post_url, media_url, author_id, author_name, author_handle, author_url, title, "
    "description, date_posted timestamp, duration_seconds double, views_total bigint, likes_total bigint, "
    "comments_total bigint, shares_total bigint, saves_total bigint, audio_title, audio_artist, post_type, "
    "is_verified boolean, is_sponsored boolean, source_file"
)
PROFILES = _columns(
    "platform, profile_id, profile_url, profile_handle, profile_name, biography, followers_total bigint, "
    "following_total bigint, friends_total bigint, subscribers_total bigint, posts_total bigint, "
    "videos_total bigint, likes_total bigint, views_total bigint, location, website_url, "
    "created_date timestamp, is_verified boolean, is_private boolean, is_business boolean, "
    "is_professional boolean, engagement_rate double, source_file"
)

SILVER = {"posts": POSTS, "comments": COMMENTS, "videos": VIDEOS, "profiles": PROFILES}
ID_COLUMN = {"posts": "post_id", "comments": "comment_id", "videos": "video_id", "profiles": "profile_id"}

ERRORS = [("source_file", _S), ("stage", _S), ("error", _S)]


def struct_type(columns: list[tuple[str, str]] | str) -> StructType:
    from pyspark.sql.types import _parse_datatype_string

    if isinstance(columns, str):
        return _parse_datatype_string(columns)
    return StructType([StructField(n, _parse_datatype_string(t), True) for n, t in columns])
