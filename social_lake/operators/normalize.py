"""Field mappings from raw collector records to silver rows, one function per shape.

Each mapping returns ``{output column: Column}``. Plain values stay VARIANT
and are typed by :func:`typed_columns` according to the silver schema; values
already derived to their final type are wrapped in :class:`Ready`. Fallbacks
follow the collector's conventions: ``first_truthy`` skips null, '', 0,
false, [] and {}; ``first_non_null`` skips only null.

Each shape also declares when a record breaks its extractor (a non-text
truthy URL handed to handle derivation, a non-text thread id, a non-iterable
reply list, a non-text reaction type). Such a record and the rest of its file
are dropped for that entity and reported in the error ledger.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from social_lake.functions.coerce import to_count, to_flag, to_rate, to_utc_timestamp
from social_lake.functions.json import (
    as_array,
    field,
    first_non_null,
    first_truthy,
    is_object,
    is_string,
    literal,
    nested,
    text,
    truthy,
)
from social_lake.functions.text import clean_thread_id, handle_from_url, reddit_user_url

# Reaction types reported for Facebook posts, each filling impressions_<type>.
REACTION_TYPES = ["like", "love", "care", "wow", "haha", "angry", "sad"]


@dataclass(frozen=True)
class Ready:
    """A mapped value that already has its final type."""

    col: Column


def typed(value, typ: str) -> Column:
    if isinstance(value, Ready):
        return value.col.cast(typ)
    if typ == "string":
        return text(value)
    if typ == "bigint":
        return to_count(value)
    if typ == "double":
        return to_rate(value)
    if typ == "timestamp":
        return to_utc_timestamp(value)
    if typ == "boolean":
        return to_flag(value)
    raise ValueError(f"unsupported silver type {typ}")


def typed_columns(mapping: dict, schema: list[tuple[str, str]]) -> dict[str, Column]:
    """Type every schema column of one mapping; columns a shape does not fill are NULL."""
    return {
        name: (typed(mapping[name], typ) if name in mapping else F.lit(None).cast(typ))
        for name, typ in schema
        if name not in ("platform", "source_file")
    }


# ---- derived values -------------------------------------------------------


class Fields:
    """Field access on one record. Unstaged, it reads the VARIANT directly; staged, every
    distinct path becomes one column of an earlier projection, so later expressions
    refer to a plain column instead of repeating the extraction."""

    def __init__(self, source: Column, staged: dict | None = None, prefix: str = ""):
        self.source, self.staged, self.prefix = source, staged, prefix

    def __call__(self, *path: str) -> Column:
        expr = nested(self.source, *path[:-1]) if len(path) > 1 else self.source
        expr = field(expr, path[-1])
        if self.staged is None:
            return expr
        # Column names resolve case-insensitively, so keys differing only in case
        # (``Description`` and ``description``) get distinct names via a digest.
        readable = "__".join(re.sub(r"[^0-9A-Za-z]", "_", k) for k in path).lower()
        digest = hashlib.sha1("\x00".join(path).encode()).hexdigest()[:8]
        name = f"_f_{self.prefix}_{readable}_{digest}"
        self.staged.setdefault(name, expr.alias(name))
        return F.col(name)


def _getter(record) -> Fields:
    return record if isinstance(record, Fields) else Fields(record)


def handle(v: Column) -> Ready:
    """Handle from a URL value; NULL when the value is falsy."""
    return Ready(F.when(truthy(v), handle_from_url(text(v))))


def clean(v: Column) -> Column:
    """Thread id with its type prefix removed, as text; NULL when the value is falsy."""
    return F.when(truthy(v), clean_thread_id(text(v)))


def user_url(v: Column) -> Ready:
    return Ready(F.when(truthy(v), reddit_user_url(text(v))))


def first_element(v: Column, keep_other_text: bool) -> Column:
    """A list gives its first element ([] gives NULL); other values stay (only strings when
    ``keep_other_text`` is false, with '' then NULL)."""
    arr = as_array(v)
    other = v if keep_other_text else F.when(is_string(v) & truthy(v), v)
    return F.when(arr.isNotNull(), F.try_element_at(arr, F.lit(1))).otherwise(other)


def reaction_count(reactions: Column, reaction: str) -> Column:
    """``num`` of the last list entry whose lower-cased type equals ``reaction`` (even a NULL num)."""
    arr = as_array(reactions)
    hits = F.filter(
        arr,
        lambda e: is_object(e) & (F.lower(F.try_variant_get(e, "$['type']", "string")) == reaction)
        & is_string(field(e, "type")),
    )
    last = F.try_element_at(hits, F.lit(-1))
    return field(last, "num")


# ---- extractor breakers ---------------------------------------------------


def bad_url(v: Column) -> Column:
    """A truthy value that is not text cannot be read as a URL."""
    return truthy(v) & ~is_string(v)


def not_iterable(v: Column) -> Column:
    """A truthy number or boolean where a list is expected."""
    t = F.schema_of_variant(v)
    return truthy(v) & (t.startswith("BIGINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") | (t == "BOOLEAN"))


def bad_reactions(r: Column) -> Column:
    """Reaction list that cannot be read: not iterable, or an entry whose type is present but not text."""
    n = field(r, "num_likes_type")
    arr = as_array(n)

    def bad_entry(e: Column) -> Column:
        raw = F.try_variant_get(e, "$['type']", "variant")
        return is_object(e) & raw.isNotNull() & (F.schema_of_variant(raw) != "STRING")

    return not_iterable(n) | F.coalesce(F.exists(arr, bad_entry), F.lit(False))


# ---- posts ----------------------------------------------------------------


def facebook_post(r: Column) -> dict:
    g = _getter(r)
    out = {
        "post_id": g("post_id"),
        "post_url": g("url"),
        "author_id": g("profile_id"),
        "author_name": g("user_username_raw"),
        "author_handle": g("user_handle"),
        "author_url": first_truthy(g("user_url"), g("page_url")),
        "content": g("content"),
        "date_posted": g("date_posted"),
        "impressions_total": g("num_impressions"),
        "comments_total": g("num_comments"),
        "shares_total": g("num_shares"),
        "post_type": g("post_type"),
        "is_sponsored": g("is_sponsored"),
        "community_name": g("community_name"),
    }
    for reaction in REACTION_TYPES:
        out[f"impressions_{reaction}"] = reaction_count(g("num_likes_type"), reaction)
    return out


def instagram_post(r: Column) -> dict:
    g = _getter(r)
    return {
        "post_id": first_truthy(g("post_id"), g("pk")),
        "post_url": g("url"),
        "author_id": g("user_posted_id"),
        "author_name": g("user_posted"),
        "author_handle": g("user_posted"),
        "author_url": g("profile_url"),
        "content": g("description"),
        "date_posted": g("date_posted"),
        "impressions_total": g("likes"),
        "impressions_like": g("likes"),
        "comments_total": g("num_comments"),
        "post_type": g("content_type"),
        "is_sponsored": g("is_paid_partnership"),
        "community_name": g("community_name"),
    }


def reddit_post(r: Column) -> dict:
    g = _getter(r)
    return {
        "post_id": g("post_id"),
        "post_url": g("url"),
        "author_id": g("user_id"),
        "author_name": g("user_posted"),
        "author_handle": g("user_posted"),
        "content": g("description"),
        "title": g("title"),
        "date_posted": g("date_posted"),
        "impressions_total": g("num_upvotes"),
        "impressions_upvotes": g("num_upvotes"),
        "comments_total": g("num_comments"),
        "post_type": g("post_type"),
        "community_name": g("community_name"),
    }


POSTS = {"facebook": facebook_post, "instagram": instagram_post, "reddit": reddit_post}


def post_breaks(platform: Column, r: Column) -> Column:
    """Reactions are read from every record offered to the post extractor, whatever its platform."""
    return bad_reactions(r)


# ---- comments -------------------------------------------------------------
# Comment mappings receive the record ``r``; reply mappings receive the reply
# ``y`` and the enclosing record ``r``.


def facebook_comment(r: Column) -> dict:
    g = _getter(r)
    return {
        "comment_id": g("comment_id"),
        "comment_url": g("comment_link"),
        "post_id": g("post_id"),
        "post_url": first_truthy(g("post_url"), g("url")),
        "author_id": g("user_id"),
        "author_name": g("user_name"),
        "author_url": first_truthy(g("user_url"), g("commentator_profile")),
        "comment_text": g("comment_text"),
        "date_posted": g("date_created"),
        "engagement_likes": g("num_likes"),
        "replies_total": g("num_replies"),
        "parent_comment_id": g("parent_comment_id"),
        "is_reply": Ready(truthy(first_truthy(g("reply"), g("parent_comment_id")))),
    }


def instagram_comment(r: Column) -> dict:
    g = _getter(r)
    return {
        "comment_id": g("comment_id"),
        "post_url": g("post_url"),
        "author_name": g("comment_user"),
        "author_handle": g("comment_user"),
        "author_url": g("comment_user_url"),
        "comment_text": g("comment"),
        "date_posted": g("comment_date"),
        "engagement_likes": g("likes_number"),
        "replies_total": g("replies_number"),
        "is_reply": Ready(F.lit(False)),
    }


def tiktok_comment(r: Column) -> dict:
    g = _getter(r)
    return {
        "comment_id": g("comment_id"),
        "comment_url": g("comment_url"),
        "post_id": g("post_id"),
        "post_url": first_truthy(g("post_url"), g("url")),
        "author_id": g("commenter_id"),
        "author_name": g("commenter_user_name"),
        "author_handle": handle(g("commenter_url")),
        "author_url": g("commenter_url"),
        "comment_text": g("comment_text"),
        "date_posted": g("date_created"),
        "engagement_likes": g("num_likes"),
        "replies_total": g("num_replies"),
        "root_comment_id": g("comment_id"),
        "is_reply": Ready(F.lit(False)),
    }


def tiktok_reply(y: Column, r: Column) -> dict:
    g, gr = _getter(y), _getter(r)
    author_url = first_truthy(g("commenter_url"), g("user_url"))
    return {
        "comment_id": first_truthy(g("comment_id"), g("reply_id")),
        "comment_url": g("comment_url"),
        "post_id": gr("post_id"),
        "post_url": first_truthy(gr("post_url"), gr("url")),
        "author_id": first_truthy(g("commenter_id"), g("user_id")),
        "author_name": first_truthy(g("commenter_user_name"), g("user_name"), g("user_replying")),
        "author_handle": handle(author_url),
        "author_url": author_url,
        "comment_text": first_truthy(g("comment_text"), g("reply")),
        "date_posted": first_truthy(g("date_created"), g("date_of_reply")),
        "engagement_likes": first_non_null(g("num_likes"), g("num_upvotes")),
        "replies_total": g("num_replies"),
        "parent_comment_id": gr("comment_id"),
        "root_comment_id": gr("comment_id"),
        "is_reply": Ready(F.lit(True)),
    }


def _reddit_thread(r) -> tuple[Column, Column, Column]:
    g = _getter(r)
    root = clean(g("root_comment_id"))
    post_id = F.when(truthy(g("post_id")), text(g("post_id"))).otherwise(root)
    post_url = first_truthy(g("post_url"), g("input", "url"))
    return root, post_id, post_url


def reddit_comment(r: Column) -> dict:
    g = _getter(r)
    root, post_id, post_url = _reddit_thread(r)
    parent = clean(g("parent_comment_id"))
    return {
        "comment_id": g("comment_id"),
        "comment_url": g("url"),
        "post_id": Ready(post_id),
        "post_url": post_url,
        "author_name": g("user_posted"),
        "author_handle": g("user_posted"),
        "author_url": user_url(g("user_posted")),
        "comment_text": g("comment"),
        "date_posted": g("date_posted"),
        "engagement_likes": g("num_upvotes"),
        "replies_total": g("num_replies"),
        "parent_comment_id": Ready(parent),
        "root_comment_id": Ready(root),
        "is_reply": Ready(F.coalesce(F.length(parent) > 0, F.lit(False))),
    }


def reddit_reply(y: Column, r: Column) -> dict:
    g = _getter(y)
    root, post_id, post_url = _reddit_thread(r)
    comment_id = text(_getter(r)("comment_id"))
    return {
        "comment_id": g("reply_id"),
        "post_id": Ready(post_id),
        "post_url": post_url,
        "author_name": g("user_replying"),
        "author_handle": g("user_replying"),
        "author_url": g("user_url"),
        "comment_text": g("reply"),
        "date_posted": g("date_of_reply"),
        "engagement_likes": g("num_upvotes"),
        "replies_total": g("num_replies"),
        "parent_comment_id": Ready(comment_id),
        "root_comment_id": Ready(
            F.when(F.length(root) > 0, root).otherwise(comment_id)
        ),
        "is_reply": Ready(F.lit(True)),
    }


def youtube_comment(r: Column) -> dict:
    g = _getter(r)
    author_url = first_truthy(g("user_channel"), g("comment_user_url"))
    return {
        "comment_id": g("comment_id"),
        "comment_url": g("comment_url"),
        "post_id": g("video_id"),
        "post_url": g("url"),
        "author_id": g("user_id"),
        "author_name": first_truthy(g("username"), g("comment_user")),
        "author_handle": handle(author_url),
        "author_url": author_url,
        "comment_text": first_truthy(g("comment_text"), g("comment")),
        "date_posted": first_truthy(g("date"), g("comment_date")),
        "engagement_likes": first_non_null(g("likes"), g("num_likes")),
        "replies_total": first_non_null(g("replies"), g("num_replies")),
        "is_reply": Ready(F.lit(False)),
    }


COMMENTS = {
    "facebook": facebook_comment,
    "instagram": instagram_comment,
    "tiktok": tiktok_comment,
    "reddit": reddit_comment,
    "youtube": youtube_comment,
}
REPLIES = {"tiktok": tiktok_reply, "reddit": reddit_reply}


def bad_thread_id(v: Column) -> Column:
    return not_iterable(v)


def comment_breaks(platform: Column, r: Column) -> Column:
    """The record fails before its own row is emitted."""
    return (
        F.when(platform == "tiktok", bad_url(field(r, "commenter_url")))
        .when(
            platform == "reddit",
            bad_thread_id(field(r, "root_comment_id")) | bad_thread_id(field(r, "parent_comment_id")),
        )
        .when(platform == "youtube", bad_url(first_truthy(field(r, "user_channel"), field(r, "comment_user_url"))))
        .otherwise(F.lit(False))
    )


def replies_break(platform: Column, r: Column) -> Column:
    """The record's row is emitted, but its reply list cannot be iterated."""
    return platform.isin(*REPLIES) & not_iterable(field(r, "replies"))


def reply_breaks(platform: Column, y: Column) -> Column:
    return (platform == "tiktok") & bad_url(first_truthy(field(y, "commenter_url"), field(y, "user_url")))


# ---- videos ---------------------------------------------------------------


def tiktok_video(r: Column) -> dict:
    g = _getter(r)
    account = g("account_id")
    return {
        "video_id": first_truthy(g("post_id"), g("shortcode")),
        "post_url": g("url"),
        "media_url": first_truthy(g("video_url"), g("cdn_link"), g("cdn_url")),
        "author_id": g("profile_id"),
        "author_name": g("profile_username"),
        "author_handle": Ready(F.when(truthy(account), text(account)).otherwise(handle(g("profile_url")).col)),
        "author_url": g("profile_url"),
        "description": g("description"),
        "date_posted": g("create_time"),
        "duration_seconds": g("video_duration"),
        "views_total": g("play_count"),
        "likes_total": g("digg_count"),
        "comments_total": g("comment_count"),
        "shares_total": first_non_null(g("share_count"), g("num_share_count")),
        "saves_total": g("collect_count"),
        "audio_title": first_truthy(g("music", "title"), g("original_sound")),
        "audio_artist": g("music", "authorname"),
        "post_type": g("post_type"),
        "is_verified": g("is_verified"),
        "is_sponsored": Ready(truthy(g("commerce_info"))),
    }


def instagram_video(r: Column) -> dict:
    g = _getter(r)
    return {
        "video_id": first_truthy(g("post_id"), g("shortcode")),
        "post_url": g("url"),
        "media_url": g("video_url"),
        "author_id": g("user_posted_id"),
        "author_name": g("user_posted"),
        "author_handle": g("user_posted"),
        "author_url": first_truthy(g("user_profile_url"), g("profile_url")),
        "description": g("description"),
        "date_posted": g("date_posted"),
        "duration_seconds": g("length"),
        "views_total": first_non_null(g("views"), g("video_play_count")),
        "likes_total": g("likes"),
        "comments_total": g("num_comments"),
        "post_type": first_truthy(g("product_type"), literal("reel")),
        "is_verified": g("is_verified"),
        "is_sponsored": g("is_paid_partnership"),
    }


def youtube_video(r: Column) -> dict:
    g = _getter(r)
    return {
        "video_id": first_truthy(g("video_id"), g("shortcode")),
        "post_url": g("url"),
        "media_url": g("video_url"),
        "author_id": g("youtuber_id"),
        "author_name": first_truthy(g("handle_name"), g("channel_name"), g("youtuber")),
        "author_handle": g("youtuber"),
        "author_url": first_truthy(g("channel_url"), g("channel_url_decoded")),
        "title": g("title"),
        "description": g("description"),
        "date_posted": g("date_posted"),
        "duration_seconds": first_truthy(g("video_length"), g("duration")),
        "views_total": g("views"),
        "likes_total": g("likes"),
        "comments_total": g("num_comments"),
        "audio_title": g("music", "song"),
        "audio_artist": g("music", "artist"),
        "post_type": g("post_type"),
        "is_verified": g("verified"),
        "is_sponsored": g("is_sponsored"),
    }


VIDEOS = {"tiktok": tiktok_video, "instagram": instagram_video, "youtube": youtube_video}


def video_breaks(platform: Column, r: Column) -> Column:
    return (platform == "tiktok") & ~truthy(field(r, "account_id")) & bad_url(field(r, "profile_url"))


# ---- profiles -------------------------------------------------------------


def facebook_profile(r: Column) -> dict:
    g = _getter(r)
    return {
        "profile_id": g("id"),
        "profile_url": g("url"),
        "profile_handle": handle(g("url")),
        "profile_name": g("name"),
        "biography": first_truthy(g("biography"), g("bio"), g("about")),
        "followers_total": first_non_null(g("followers"), g("followers_count")),
        "following_total": first_non_null(g("following"), g("following_count")),
        "friends_total": first_non_null(g("friends"), g("friends_count")),
        "posts_total": g("posts_count"),
        "videos_total": g("videos_count"),
        "likes_total": first_non_null(g("likes"), g("page_likes")),
        "location": first_truthy(g("location"), g("city")),
        "website_url": g("website"),
        "created_date": g("created_date"),
        "is_verified": g("is_verified"),
        "is_private": g("is_private"),
        "is_business": g("is_business"),
        "is_professional": g("is_professional"),
        "engagement_rate": g("avg_engagement"),
    }


def instagram_profile(r: Column) -> dict:
    g = _getter(r)
    return {
        "profile_id": first_truthy(g("id"), g("partner_id")),
        "profile_url": first_truthy(g("profile_url"), g("url")),
        "profile_handle": g("account"),
        "profile_name": first_truthy(g("profile_name"), g("full_name")),
        "biography": g("biography"),
        "followers_total": g("followers"),
        "following_total": g("following"),
        "posts_total": g("posts_count"),
        "location": g("business_address"),
        "website_url": first_element(g("external_url"), keep_other_text=True),
        "is_verified": g("is_verified"),
        "is_private": g("is_private"),
        "is_business": g("is_business_account"),
        "is_professional": g("is_professional_account"),
        "engagement_rate": g("avg_engagement"),
    }


def tiktok_profile(r: Column) -> dict:
    g = _getter(r)
    return {
        "profile_id": g("id"),
        "profile_url": g("url"),
        "profile_handle": g("account_id"),
        "profile_name": g("nickname"),
        "biography": first_truthy(g("biography"), g("signature")),
        "followers_total": g("followers"),
        "following_total": g("following"),
        "videos_total": g("videos_count"),
        "likes_total": first_non_null(g("likes"), g("like_count")),
        "website_url": g("bio_link"),
        "created_date": g("create_time"),
        "is_verified": g("is_verified"),
        "is_private": g("is_private"),
        "is_business": g("is_commerce_user"),
        "engagement_rate": first_non_null(g("awg_engagement_rate"), g("avg_engagement_rate")),
    }


def youtube_profile(r: Column) -> dict:
    g = _getter(r)
    url = first_truthy(g("url"), g("channel_url"))
    hnd = g("handle")
    return {
        "profile_id": first_truthy(g("identifier"), g("id")),
        "profile_url": url,
        "profile_handle": Ready(F.when(truthy(hnd), text(hnd)).otherwise(handle(url).col)),
        "profile_name": first_truthy(g("name"), g("channel_name")),
        "biography": first_truthy(g("Description"), g("description")),
        "subscribers_total": g("subscribers"),
        "videos_total": first_non_null(g("videos_count"), g("total_videos")),
        "views_total": first_non_null(g("views"), g("total_views")),
        "location": g("Details", "location"),
        "website_url": first_element(g("Links"), keep_other_text=False),
        "created_date": g("created_date"),
        "is_verified": g("is_verified"),
    }


PROFILES = {
    "facebook": facebook_profile,
    "instagram": instagram_profile,
    "tiktok": tiktok_profile,
    "youtube": youtube_profile,
}


def profile_breaks(platform: Column, r: Column) -> Column:
    return (
        F.when(platform == "facebook", bad_url(field(r, "url")))
        .when(
            platform == "youtube",
            ~truthy(field(r, "handle")) & bad_url(first_truthy(field(r, "url"), field(r, "channel_url"))),
        )
        .otherwise(F.lit(False))
    )


MAPPINGS = {"posts": POSTS, "comments": COMMENTS, "videos": VIDEOS, "profiles": PROFILES}
BREAKS = {"posts": post_breaks, "comments": comment_breaks, "videos": video_breaks, "profiles": profile_breaks}


class _Noted(Fields):
    """Fields that notes the top-level keys it is asked for."""

    def __init__(self, source: Column):
        super().__init__(source)
        self.keys: set[str] = set()

    def __call__(self, *path: str) -> Column:
        self.keys.add(path[0])
        return super().__call__(*path)


def mapped_keys(entity: str, platform: str) -> list[str]:
    """Top-level record keys that the mapping of a shape reads, fallbacks and reply lists included."""
    record = _Noted(F.col("record"))
    MAPPINGS[entity][platform](record)
    if entity == "comments" and platform in REPLIES:
        REPLIES[platform](Fields(F.col("item")), record)
        record.keys.add("replies")
    return sorted(record.keys)


def _merge(cases: list[tuple[Column, Column]]) -> Column | None:
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _projection_columns(entity: str, schema, y: str | None):
    """Project the rows of all platforms of an entity in one pass.

    ``df`` holds ``platform``, the record VARIANT ``record`` and, for comments,
    the item ``y`` with its ``reply_pos`` (-1 on a comment's own row). Every
    column is a CASE on the platform (and on whether the row is a reply), so
    one scan serves every shape. The CASE picks the raw VARIANT value first
    and the typed conversion is applied once per column afterwards, which
    keeps the generated code small.
    """
    platform = F.col("platform")
    staged: dict = {}
    r = Fields(F.col("record"), staged, "r")
    item = Fields(F.col(y), staged, "y") if y is not None else None
    shapes: list[tuple[Column, dict]] = []
    for p, fn in MAPPINGS[entity].items():
        if y is not None and p in REPLIES:
            is_reply = F.col("reply_pos") >= 0
            shapes.append(((platform == p) & is_reply, REPLIES[p](item, r)))
            shapes.append(((platform == p) & ~is_reply, fn(r)))
        else:
            shapes.append((platform == p, fn(r)))
    stage_cols, final = [], []
    for name, typ in schema:
        if name in ("platform", "source_file"):
            continue
        raw = [(c, m[name]) for c, m in shapes if name in m and not isinstance(m[name], Ready)]
        ready = [(c, m[name].col.cast(typ)) for c, m in shapes if name in m and isinstance(m[name], Ready)]
        expr = None
        if raw:
            stage_cols.append(_merge(raw).alias(f"_v_{name}"))
            expr = typed(F.col(f"_v_{name}"), typ)
        if ready:
            stage_cols.append(_merge(ready).alias(f"_r_{name}"))
            is_ready = F.lit(False)
            for c, _ in ready:
                is_ready = is_ready | c
            stage_cols.append(is_ready.alias(f"_is_r_{name}"))
            expr = F.col(f"_r_{name}") if expr is None else (
                F.when(F.col(f"_is_r_{name}"), F.col(f"_r_{name}")).otherwise(expr)
            )
        final.append((F.lit(None).cast(typ) if expr is None else expr.cast(typ)).alias(name))
    return list(staged.values()), stage_cols, final


_COLUMN_CACHE: dict = {}


def _columns(entity: str, schema, y: str | None):
    """Column expressions of an entity. They only name columns, so they are built once per
    Spark context and reused by every job of the process."""
    key = (id(SparkContext._active_spark_context), entity, tuple(schema), y)
    if key not in _COLUMN_CACHE:
        _COLUMN_CACHE[key] = _projection_columns(entity, schema, y)
    return _COLUMN_CACHE[key]


def entity_values(entity: str, df, schema, carry: list[str], y: str | None = None):
    """Rows of ``entity`` from ``df`` with untyped values (see :func:`_projection_columns`); ``carry`` columns pass through."""
    fields, stage_cols, _ = _columns(entity, schema, y)
    keep = carry + (["reply_pos"] if y is not None and "reply_pos" not in carry else [])
    extracted = df.select("platform", *keep, *fields)
    return extracted.select("platform", *carry, *stage_cols)


def typed_values(entity: str, values, schema, carry: list[str], y: str | None = None):
    """Silver columns, typed, of rows made by :func:`entity_values`."""
    return values.select("platform", *_columns(entity, schema, y)[2], *carry)


def typed_column(entity: str, name: str, schema, y: str | None = None) -> Column:
    """The typed silver column ``name`` over rows made by :func:`entity_values`."""
    names = [n for n, _ in schema if n not in ("platform", "source_file")]
    return _columns(entity, schema, y)[2][names.index(name)]
