"""Reports over the silver tables: activity, volume, rankings, threads, hashtags,
re-scrape history, spam signals and approximate statistics.

Every report is a grouped aggregate with map-side partial aggregation (or a
per-group top-k that Spark limits before the shuffle), so a hot key such as
one very active account costs one partial row per task, not a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.functions.text import hashtags, is_blank, strip


def normalized_handle(h: Column) -> Column:
    """Handle compared across rows: trimmed, leading '@' removed, lower-cased."""
    return F.lower(F.regexp_replace(strip(h), "^@+", ""))


def author_daily_activity(posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Items, summed engagement and comments per (platform, author_id, UTC day)."""
    items = posts.select(
        "platform", "author_id", "date_posted",
        F.col("impressions_total").alias("engagement"), "comments_total",
    ).unionByName(
        videos.select("platform", "author_id", "date_posted", F.col("likes_total").alias("engagement"), "comments_total")
    )
    return (
        items.where(F.col("author_id").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy("platform", "author_id", F.to_date("date_posted").alias("day"))
        .agg(
            F.count("*").alias("items"),
            F.sum("engagement").alias("engagement"),
            F.sum("comments_total").alias("comments"),
        )
    )


def platform_daily_volume(posts: DataFrame, comments: DataFrame, videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """Silver rows per (entity, platform, UTC day); undated rows fall in the NULL day."""
    parts = [
        posts.select(F.lit("posts").alias("entity"), "platform", F.col("date_posted").alias("ts")),
        comments.select(F.lit("comments").alias("entity"), "platform", F.col("date_posted").alias("ts")),
        videos.select(F.lit("videos").alias("entity"), "platform", F.col("date_posted").alias("ts")),
        profiles.select(F.lit("profiles").alias("entity"), "platform", F.col("created_date").alias("ts")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("entity", "platform", F.to_date("ts").alias("day")).agg(F.count("*").alias("rows"))


def top_posts_per_platform(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest total impressions on each platform (ties by post id)."""
    ranked = posts.where(F.col("impressions_total").isNotNull() & ~is_blank(F.col("post_id")))
    w = Window.partitionBy("platform").orderBy(F.col("impressions_total").desc(), F.col("post_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform", F.col("rank").cast("int"), "post_id", "author_id", "impressions_total")
    )


def post_comment_threads(comments: DataFrame, posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Per (platform, post_id): comments, replies, distinct commenters, first and last
    comment time, and the comment count the post or video itself declares."""
    threads = (
        comments.where(~is_blank(F.col("post_id")))
        .groupBy("platform", "post_id")
        .agg(
            F.count(F.when(~F.coalesce(F.col("is_reply"), F.lit(False)), 1)).alias("comments"),
            F.count(F.when(F.col("is_reply"), 1)).alias("replies"),
            F.countDistinct("author_name").alias("commenters"),
            F.min("date_posted").alias("first_at"),
            F.max("date_posted").alias("last_at"),
        )
    )
    declared_posts = posts.where(~is_blank(F.col("post_id"))).groupBy("platform", "post_id").agg(
        F.max("comments_total").alias("post_declared")
    )
    declared_videos = videos.where(~is_blank(F.col("video_id"))).groupBy(
        "platform", F.col("video_id").alias("post_id")
    ).agg(F.max("comments_total").alias("video_declared"))
    out = threads.join(declared_posts, ["platform", "post_id"], "left").join(
        declared_videos, ["platform", "post_id"], "left"
    )
    return out.select(
        "platform", "post_id",
        F.col("comments").cast("bigint"), F.col("replies").cast("bigint"), F.col("commenters").cast("bigint"),
        "first_at", "last_at",
        F.coalesce("post_declared", "video_declared").alias("declared"),
    )


def rescrape_history(profile_rows: DataFrame, post_rows: DataFrame) -> DataFrame:
    """Accounts and posts seen in two or more snapshots (before de-duplication), with the
    first and last file and the follower or impression count seen in each.

    Within a file the latest position counts. ``min_by``/``max_by`` aggregate
    partially before the shuffle, so an account scraped very often stays cheap.
    """
    rows = profile_rows.select(
        F.lit("profile").alias("entity"), "platform", F.col("profile_id").alias("id"),
        "source_file", "record_pos", F.col("followers_total").alias("metric"),
    ).unionByName(
        post_rows.select(
            F.lit("post").alias("entity"), "platform", F.col("post_id").alias("id"),
            "source_file", "record_pos", F.col("impressions_total").alias("metric"),
        )
    ).where(~is_blank(F.col("id")))
    first_key = F.struct(F.col("source_file"), (-F.col("record_pos")).alias("neg_pos"))
    last_key = F.struct(F.col("source_file"), F.col("record_pos"))
    return (
        rows.groupBy("entity", "platform", "id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.min_by("metric", first_key).alias("first_metric"),
            F.max_by("metric", last_key).alias("last_metric"),
        )
        .where(F.col("snapshots") >= 2)
        .select("entity", "platform", "id", F.col("snapshots").cast("bigint"), "first_file", "last_file",
                "first_metric", "last_metric")
    )


def profile_growth_ranking(history: DataFrame, k: int = 20) -> DataFrame:
    """Accounts with the largest follower growth between first and last snapshot, per platform."""
    g = history.where(
        (F.col("entity") == "profile") & F.col("first_metric").isNotNull() & F.col("last_metric").isNotNull()
    ).withColumn("growth", F.col("last_metric") - F.col("first_metric"))
    w = Window.partitionBy("platform").orderBy(F.col("growth").desc(), F.col("id").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform", F.col("rank").cast("int"), "id", "growth")
    )


def _tagged_texts(posts: DataFrame, videos: DataFrame) -> DataFrame:
    return posts.select("platform", F.col("content").alias("text"), "date_posted").unionByName(
        videos.select("platform", F.col("description").alias("text"), "date_posted")
    )


def _tag_uses(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per (row, distinct hashtag) with the number of uses in that row."""
    tags = hashtags(F.col("text"))
    per_row = F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).alias("n")),
    )
    return texts.select(*keys, F.explode(per_row).alias("u")).select(
        *keys, F.col("u.hashtag").alias("hashtag"), F.col("u.n").alias("n")
    )


def hashtag_counts(posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Posts and videos using each hashtag per platform, and its total uses."""
    uses = _tag_uses(_tagged_texts(posts, videos), "platform")
    return uses.groupBy("platform", "hashtag").agg(
        F.count("*").alias("items"), F.sum("n").cast("bigint").alias("uses")
    )


def trending_hashtags(posts: DataFrame, videos: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` hashtags by use per platform and UTC week (Monday).

    Counts are exact partial aggregates per (platform, week, hashtag), which
    satisfies any error bound; only the per-week ranking is a window.
    """
    texts = _tagged_texts(posts, videos).where(F.col("date_posted").isNotNull()).withColumn(
        "week", F.to_date(F.date_trunc("week", "date_posted"))
    )
    counts = _tag_uses(texts, "platform", "week").groupBy("platform", "week", "hashtag").agg(
        F.sum("n").cast("bigint").alias("est_uses")
    )
    w = Window.partitionBy("platform", "week").orderBy(F.col("est_uses").desc(), F.col("hashtag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform", "week", F.col("rank").cast("int"), "hashtag", "est_uses")
    )


def cross_platform_handles(profiles: DataFrame) -> DataFrame:
    """Handles that have profiles on two or more platforms, with the largest audience seen."""
    p = profiles.where(~is_blank(F.col("profile_handle"))).select(
        normalized_handle(F.col("profile_handle")).alias("handle"),
        "platform",
        F.greatest("followers_total", "subscribers_total").alias("audience"),
    ).where(F.col("handle") != "")
    return (
        p.groupBy("handle")
        .agg(F.array_sort(F.collect_set("platform")).alias("platforms"), F.max("audience").alias("max_followers"))
        .where(F.size("platforms") >= 2)
    )


def video_engagement_rates(videos: DataFrame) -> DataFrame:
    """(likes + comments + shares) / views for every video with views above zero."""
    v = videos.where(~is_blank(F.col("video_id")) & (F.col("views_total") > 0))
    num = F.coalesce("likes_total", F.lit(0)) + F.coalesce("comments_total", F.lit(0)) + F.coalesce(
        "shares_total", F.lit(0)
    )
    return v.select("platform", "video_id", "views_total", (num.cast("double") / F.col("views_total")).alias("rate"))


def sponsored_share(posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Share of sponsored posts and videos per platform and UTC month."""
    items = posts.select(F.lit("posts").alias("entity"), "platform", "date_posted", "is_sponsored").unionByName(
        videos.select(F.lit("videos").alias("entity"), "platform", "date_posted", "is_sponsored")
    )
    agg = (
        items.where(F.col("date_posted").isNotNull())
        .groupBy("entity", "platform", F.trunc(F.to_date("date_posted"), "month").alias("month"))
        .agg(
            F.count("*").alias("items"),
            F.count(F.when(F.col("is_sponsored"), 1)).alias("sponsored"),
            F.count(F.when(F.col("is_sponsored").isNull(), 1)).alias("unknown"),
        )
    )
    return agg.select(
        "entity", "platform", "month", F.col("items").cast("bigint"), F.col("sponsored").cast("bigint"),
        F.col("unknown").cast("bigint"), (F.col("sponsored") / F.col("items")).alias("share"),
    )


def _active_authors(posts: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    rows = posts.select("platform", "date_posted", "author_handle").unionByName(
        videos.select("platform", "date_posted", "author_handle")
    ).unionByName(comments.select("platform", "date_posted", "author_handle"))
    return rows.where(F.col("date_posted").isNotNull() & ~is_blank(F.col("author_handle"))).select(
        "platform", "date_posted", normalized_handle(F.col("author_handle")).alias("author")
    )


def weekly_active_authors(posts: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct authors of posts, videos and comments per platform and UTC week (Monday)."""
    a = _active_authors(posts, videos, comments)
    return a.groupBy("platform", F.to_date(F.date_trunc("week", "date_posted")).alias("week")).agg(
        F.countDistinct("author").cast("bigint").alias("authors")
    )


def approx_daily_authors(posts: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct authors per platform and UTC day, counted exactly.

    Pairs of day and author are made distinct before they are counted, so a
    busy day is spread over many tasks.
    """
    days = _active_authors(posts, videos, comments).select("platform", F.to_date("date_posted").alias("day"), "author")
    return days.distinct().groupBy("platform", "day").agg(F.count("*").cast("bigint").alias("authors"))


def view_quantiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per platform (rank error 1/accuracy)."""
    v = videos.where(F.col("views_total").isNotNull())
    q = F.percentile_approx("views_total", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("platform").agg(F.count("*").alias("n"), q.alias("q")).select(
        "platform", F.col("n").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def duplicate_comment_texts(comments: DataFrame, min_authors: int = 3) -> DataFrame:
    """Comment texts posted verbatim (after whitespace and case folding) by several authors."""
    c = comments.where(~is_blank(F.col("comment_text"))).select(
        "platform",
        F.lower(strip(F.regexp_replace("comment_text", r"(?U)\s+", " "))).alias("norm"),
        "author_name",
    )
    return (
        c.groupBy("platform", "norm")
        .agg(F.countDistinct("author_name").alias("authors"), F.count("*").alias("comments"))
        .where(F.col("authors") >= min_authors)
        .select("platform", "norm", F.col("authors").cast("bigint"), F.col("comments").cast("bigint"))
    )


def creator_scorecard(profiles: DataFrame, posts: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per creator: audience, items, their engagement, and the comments collected on them.

    Items belong to the profile whose id equals their author id exactly.
    Comments are counted per item before they meet their creator, so they never
    multiply the engagement and a crowded post stays one row.
    """
    items = posts.select(
        "platform", F.col("author_id").alias("profile_id"), F.col("post_id").alias("item"), F.lit(1).alias("post"),
        F.lit(0).alias("video"), F.col("impressions_total").alias("engagement"), "date_posted",
    ).unionByName(videos.select(
        "platform", F.col("author_id").alias("profile_id"), F.col("video_id").alias("item"), F.lit(0).alias("post"),
        F.lit(1).alias("video"), F.col("likes_total").alias("engagement"), "date_posted"))
    creator = ["platform", "profile_id"]
    published = items.groupBy(*creator).agg(
        F.sum("post").alias("posts"), F.sum("video").alias("videos"), F.sum("engagement").alias("engagement"),
        F.max("date_posted").alias("last_published"))
    owned = items.where(~is_blank(F.col("item"))).select(*creator, "item").distinct()
    on_items = comments.where(~is_blank(F.col("post_id"))).groupBy("platform", F.col("post_id").alias("item")).agg(
        F.count("*").alias("comments"))
    collected = owned.join(on_items, ["platform", "item"]).groupBy(*creator).agg(F.sum("comments").alias("comments_collected"))
    audience = F.when(F.col("platform") == "youtube", F.col("subscribers_total")).otherwise(F.col("followers_total"))
    known = profiles.where(~is_blank(F.col("profile_id"))).select(*creator, "profile_handle", audience.alias("audience"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return known.join(published, creator, "left").join(collected, creator, "left").select(
        *creator, "profile_handle", "audience", count("posts"), count("videos"), count("engagement"), count("comments_collected"),
        "last_published",
        F.when(F.col("audience") > 0, F.coalesce("engagement", F.lit(0)) / F.col("audience")).alias("engagement_per_follower"))


def daily_impression_gain(snapshots: DataFrame) -> DataFrame:
    """Impressions gained per platform and UTC day, from running totals seen at irregular times.

    A post starts with none when it is published. Between two snapshots the
    total changes evenly; falling totals count as losses. Changes within a day
    add up to its last total less its first, so each post is reduced to two
    points a day before its days meet in one window.
    """
    post = ["platform", "post_key"]
    starts = snapshots.groupBy(*post).agg(F.min("date_posted").alias("start"))
    points = snapshots.where(F.col("impressions_total").isNotNull()).join(starts, post).where("observed_at > start")
    point = F.struct(F.col("observed_at").alias("at"), F.col("impressions_total").alias("total"))
    days = points.groupBy(*post, "start", F.to_date("observed_at").alias("day")).agg(
        # Of several snapshots at one moment, the one with the largest key counts.
        F.min_by(point, F.struct("observed_at", -F.col("snapshot_key"))).alias("first"),
        F.max_by(point, F.struct("observed_at", "snapshot_key")).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*post).orderBy("day"))
    start = F.struct(F.col("start").alias("at"), F.lit(0).cast("bigint").alias("total"))
    stretches = days.withColumn("from", F.coalesce(before, start)).select(*post, F.explode(F.array(
        F.struct(F.col("from"), F.col("first").alias("to")), F.struct(F.col("first").alias("from"), F.col("last").alias("to")))).alias("s"),
    ).select(*post, "s.*").where("from.at < to.at")
    micros = lambda c: F.unix_micros(F.to_timestamp(c))
    covered = stretches.withColumn("day", F.explode(F.sequence(
        F.to_date("from.at"), F.to_date(F.timestamp_micros(F.unix_micros("to.at") - 1)))))
    inside = F.least(F.unix_micros("to.at"), micros(F.date_add("day", 1))) - F.greatest(F.unix_micros("from.at"), micros(F.col("day")))
    gain = (F.col("to.total") - F.col("from.total")) * inside / (F.unix_micros("to.at") - F.unix_micros("from.at"))
    return covered.groupBy(*post, "day").agg(F.sum(gain).alias("gain")).groupBy("platform", "day").agg(
        F.count("*").alias("posts"), F.sum("gain").alias("gain"))
