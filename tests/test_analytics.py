"""Reports over silver tables, on small made-up rows with ties, nulls and blank ids."""

from __future__ import annotations

from datetime import date

from conftest import ts
from social_lake.plans import analytics as A

POSTS = ("platform STRING, post_id STRING, author_id STRING, date_posted TIMESTAMP, impressions_total BIGINT, "
         "comments_total BIGINT")
VIDEOS = "platform STRING, video_id STRING, author_id STRING, date_posted TIMESTAMP, likes_total BIGINT, comments_total BIGINT"
EVE, NEXT = ts("2026-03-01 23:59:59"), ts("2026-03-02 00:00:00")


def values(df):
    return {tuple(r) for r in df.collect()}


def test_activity_is_summed_per_exact_author_and_utc_day(spark):
    posts = spark.createDataFrame([
        ("facebook", "1", "ann", EVE, 5, None), ("facebook", "2", "ann", NEXT, None, None),
        ("facebook", "3", "Ann", EVE, 7, 1), ("facebook", "4", None, EVE, 9, 1), ("facebook", "5", "ann", None, 9, 1),
    ], POSTS)
    videos = spark.createDataFrame([("facebook", "9", "ann", EVE, 10, 4)], VIDEOS)
    assert values(A.author_daily_activity(posts, videos)) == {
        ("facebook", "ann", date(2026, 3, 1), 2, 15, 4),
        ("facebook", "ann", date(2026, 3, 2), 1, None, None),
        ("facebook", "Ann", date(2026, 3, 1), 1, 7, 1),
    }


def test_top_posts_break_ties_by_id_and_skip_blank_ones(spark):
    posts = spark.createDataFrame([
        ("reddit", "b", "x", EVE, 8, 0), ("reddit", "a", "y", EVE, 8, 0), ("reddit", "B", "z", EVE, 8, 0),
        ("reddit", " ", "x", EVE, 99, 0), ("reddit", None, "x", EVE, 99, 0), ("reddit", "c", "x", EVE, None, 0),
        ("facebook", "d", None, None, 0, 0),
    ], POSTS)
    assert values(A.top_posts_per_platform(posts, 2)) == {
        ("reddit", 1, "B", "z", 8), ("reddit", 2, "a", "y", 8), ("facebook", 1, "d", None, 0)}


def test_threads_count_comments_replies_and_exact_names(spark):
    comments = spark.createDataFrame([
        ("tiktok", "v", "Bo", None, NEXT), ("tiktok", "v", "bo", True, EVE), ("tiktok", "v", None, False, None),
        ("tiktok", "v", "Bo", True, None), ("reddit", "v", "Bo", True, None), ("tiktok", "", "Bo", True, EVE),
    ], "platform STRING, post_id STRING, author_name STRING, is_reply BOOLEAN, date_posted TIMESTAMP")
    posts = spark.createDataFrame([("facebook", "v", "x", EVE, 1, 50)], POSTS)
    videos = spark.createDataFrame([("tiktok", "v", "x", EVE, 1, 40), ("tiktok", "w", "x", EVE, 1, 30)], VIDEOS)
    assert values(A.post_comment_threads(comments, posts, videos)) == {
        ("tiktok", "v", 2, 2, 2, EVE, NEXT, 40), ("reddit", "v", 0, 1, 1, None, None, None)}


def test_growth_spans_the_first_and_last_snapshot(spark):
    profiles = spark.createDataFrame([
        ("youtube", "p", "f1", 1, 30), ("youtube", "p", "f3", 0, 70), ("youtube", "p", "f3", 1, 75), ("youtube", "p", "f2", 0, 900),
        ("youtube", "q", "f1", 0, 5), ("youtube", "q", "f2", 0, 50), ("youtube", "o", "f1", 2, 5), ("youtube", "o", "f2", 2, 50),
        ("youtube", "once", "f1", 0, 5), ("youtube", "", "f1", 0, 5), ("youtube", "", "f2", 0, 500),
    ], "platform STRING, profile_id STRING, source_file STRING, record_pos BIGINT, followers_total BIGINT")
    posts = spark.createDataFrame([("reddit", "t", "f1", 0, 1), ("reddit", "t", "f2", 0, 1000)],
                                  "platform STRING, post_id STRING, source_file STRING, record_pos BIGINT, impressions_total BIGINT")
    history = A.rescrape_history(profiles, posts)
    assert ("profile", "youtube", "p", 4, "f1", "f3", 30, 75) in values(history)
    assert values(A.profile_growth_ranking(history, 2)) == {("youtube", 1, "o", 45), ("youtube", 2, "p", 45)}


def test_engagement_rates_count_nulls_as_zero_and_need_views(spark):
    videos = spark.createDataFrame([
        ("tiktok", "a", 10, 1, None, 4), ("tiktok", "b", 0, 1, 1, 1), ("tiktok", "c", None, 1, 1, 1), ("tiktok", " ", 10, 1, 1, 1),
    ], "platform STRING, video_id STRING, views_total BIGINT, likes_total BIGINT, comments_total BIGINT, shares_total BIGINT")
    assert values(A.video_engagement_rates(videos)) == {("tiktok", "a", 10, 0.5)}


def test_sponsored_share_keeps_unknown_flags_apart(spark):
    schema = "platform STRING, date_posted TIMESTAMP, is_sponsored BOOLEAN"
    posts = spark.createDataFrame([
        ("facebook", EVE, True), ("facebook", NEXT, False), ("facebook", NEXT, None), ("facebook", ts("2026-03-31 23:59:59"), None),
        ("facebook", ts("2026-04-01 00:00:00"), True), ("facebook", None, True),
    ], schema)
    videos = spark.createDataFrame([("facebook", EVE, False)], schema)
    assert values(A.sponsored_share(posts, videos)) == {
        ("posts", "facebook", date(2026, 3, 1), 4, 1, 2, 0.25), ("posts", "facebook", date(2026, 4, 1), 1, 1, 0, 1.0),
        ("videos", "facebook", date(2026, 3, 1), 1, 0, 0, 0.0)}


def test_repeated_comments_need_three_named_authors(spark):
    comments = spark.createDataFrame([
        ("reddit", "Buy  now", "a"), ("reddit", " buy now\n", "b"), ("reddit", "BUY NOW", "c"), ("reddit", "buy now", "c"),
        ("reddit", "nice", "a"), ("reddit", "nice", "b"), ("reddit", "nice", None), ("youtube", "nice", "c"),
        ("reddit", " ", "a"), ("reddit", " ", "b"), ("reddit", " ", "c"),
    ], "platform STRING, comment_text STRING, author_name STRING")
    assert values(A.duplicate_comment_texts(comments)) == {("reddit", "buy now", 3, 4)}


def test_handles_match_across_platforms_without_sign_and_case(spark):
    profiles = spark.createDataFrame([
        ("youtube", "@Ann", None, 70), ("tiktok", " ann ", 50, None), ("tiktok", "ann", 60, None),
        ("tiktok", "bo", 1, None), ("tiktok", "@bo", 2, None), ("tiktok", "@", 1, None), ("youtube", "@", 1, None),
    ], "platform STRING, profile_handle STRING, followers_total BIGINT, subscribers_total BIGINT")
    got = A.cross_platform_handles(profiles).collect()
    assert [(r.handle, r.platforms, r.max_followers) for r in got] == [("ann", ["tiktok", "youtube"], 70)]


def test_volume_counts_rows_per_day_and_undated_ones_apart(spark):
    table = lambda name, rows: spark.createDataFrame(rows, f"platform STRING, {name} TIMESTAMP")
    posts, comments = table("date_posted", [("reddit", EVE), ("reddit", EVE), ("reddit", NEXT)]), table("date_posted", [("reddit", None)])
    videos, profiles = table("date_posted", [("tiktok", NEXT)]), table("created_date", [("tiktok", None), ("tiktok", None)])
    assert values(A.platform_daily_volume(posts, comments, videos, profiles)) == {
        ("posts", "reddit", date(2026, 3, 1), 2), ("posts", "reddit", date(2026, 3, 2), 1), ("comments", "reddit", None, 1),
        ("videos", "tiktok", date(2026, 3, 2), 1), ("profiles", "tiktok", None, 2)}


def _tagged(spark):
    posts = spark.createDataFrame([
        ("reddit", "#Sun and #sun, a#sun ##sea", EVE), ("reddit", "#SUN!", NEXT), ("reddit", "#sun", None), ("reddit", None, EVE),
        ("tiktok", "#Été_1 # x", EVE)], "platform STRING, content STRING, date_posted TIMESTAMP")
    return posts, spark.createDataFrame([("reddit", "#sea", EVE)], "platform STRING, description STRING, date_posted TIMESTAMP")


def test_hashtags_are_counted_per_item_and_use(spark):
    assert values(A.hashtag_counts(*_tagged(spark))) == {
        ("reddit", "#sun", 3, 4), ("reddit", "#sea", 2, 2), ("tiktok", "#été_1", 1, 1)}


def test_trending_hashtags_rank_by_week_with_ties_by_name(spark):
    week, following = date(2026, 2, 23), date(2026, 3, 2)
    assert values(A.trending_hashtags(*_tagged(spark), k=1)) == {
        ("reddit", week, 1, "#sea", 2), ("reddit", following, 1, "#sun", 1), ("tiktok", week, 1, "#été_1", 1)}


def test_active_authors_are_distinct_by_normalized_handle(spark):
    schema = "platform STRING, date_posted TIMESTAMP, author_handle STRING"
    posts = spark.createDataFrame([("reddit", EVE, "@Ann"), ("reddit", NEXT, "bo"), ("reddit", None, "cy")], schema)
    videos = spark.createDataFrame([("reddit", EVE, " ann "), ("tiktok", EVE, "ann")], schema)
    comments = spark.createDataFrame([("reddit", EVE, "di"), ("reddit", EVE, " "), ("reddit", ts("2026-03-08 23:00"), "BO")], schema)
    assert values(A.weekly_active_authors(posts, videos, comments)) == {
        ("reddit", date(2026, 2, 23), 2), ("reddit", date(2026, 3, 2), 1), ("tiktok", date(2026, 2, 23), 1)}
    assert values(A.approx_daily_authors(posts, videos, comments)) == {
        ("reddit", date(2026, 3, 1), 2), ("reddit", date(2026, 3, 2), 1), ("reddit", date(2026, 3, 8), 1),
        ("tiktok", date(2026, 3, 1), 1)}


def test_view_quantiles_lie_near_their_exact_ranks(spark):
    views = [i * i for i in range(1000)]
    videos = spark.createDataFrame([("tiktok", v) for v in views] + [("tiktok", None), ("youtube", None)],
                                   "platform STRING, views_total BIGINT").repartition(5)
    [row] = A.view_quantiles(videos).collect()
    assert row.platform == "tiktok" and row.n == 1000
    for value, share in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert abs(views.index(value) - share * 1000) <= 10
