"""From submitted URLs to silver tables, and reports on creators and impressions, on hand-made rows."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import ts
from social_lake.operators import routing
from social_lake.plans import analytics as A
from social_lake.plans.collection import collect

RESPONSES = ("response_id BIGINT, run_id BIGINT, dataset_key STRING, batch_no BIGINT, fetched_at TIMESTAMP, "
             "http_status INT, body STRING, fetch_error STRING")
CATALOG = "dataset_key STRING, dataset_id STRING, platform STRING, entity STRING"
PROFILE, POST = "https://www.instagram.com/ann", "https://www.instagram.com/p/x1"


def _at(minute):
    return ts(f"2026-02-01 00:{minute:02}:00")


@pytest.fixture(scope="module")
def tables(spark):
    """Routed URLs, the catalog and responses; bodies are made up in the provider's form."""
    at = ts("2026-01-31 00:00:00")
    videos = ",".join(f"https://youtu.be/v{i}" for i in range(21))
    submitted = [(1, f"{PROFILE},{POST},{POST},ftp://x"), (1, f"{PROFILE},{POST},{POST},ftp://x"), (2, videos), (3, PROFILE), (4, POST)]
    submissions = spark.createDataFrame([(i, at, None, None, u) for i, u in submitted],
                                        "submission_id BIGINT, submitted_at TIMESTAMP, entity STRING, dataset_keys STRING, urls STRING")
    catalog = spark.createDataFrame([(k, "id", p, e) for p, e, k in routing.ROUTES], CATALOG).dropDuplicates(["dataset_key"])
    record = lambda url, **more: {"input": {"url": url}, **more}
    error = lambda url, why: record(url, error=why)
    rows = [
        (10, 1, "instagram_profile", 0, _at(5), [record(PROFILE, id="late"), record(PROFILE, id="u2")], None),
        (11, 1, "instagram_profile", 0, _at(1), [record(PROFILE, id="u1", followers=5), error(PROFILE, "partly")], None),
        (12, 1, "instagram_post", 0, _at(2), [error(POST, "gone"), error(POST, "blocked"), error(POST, " "), "text"], None),
        (13, 2, "youtube_video", 0, _at(3), [record("https://youtu.be/v0", video_id="v0")], None),
        (14, 2, "youtube_video", 1, _at(3), None, "timeout"),
        (15, 3, "instagram_profile", 0, _at(4), [], None),
        (16, 9, "instagram_profile", 0, _at(4), [record(PROFILE, id="nobody asked")], None),
    ]
    responses = spark.createDataFrame([(i, run, k, b, t, 200, None if x is None else json.dumps(x), e) for i, run, k, b, t, x, e in rows], RESPONSES)
    return routing.route_urls(submissions, catalog), catalog, responses


def test_collected_records_reach_the_silver_tables(spark, tables, scratch):
    run = lambda out: {(r.submission_id, r.dataset_key): tuple(r)[2:] for r in collect(*tables, f"{scratch}/{out}", "t").collect()}
    first = run("a")
    assert first == {
        (1, "instagram_profile"): (2, "success", 1, 1, 1), (1, "instagram_post"): (4, "success", 0, 4, 0),
        (2, "youtube_video"): (21, "failed", 0, 0, 0), (3, "instagram_profile"): (1, "success", 0, 0, 0),
        (4, "instagram_post"): (1, "failed", 0, 0, 0),
    }
    assert run("b") == first
    [profile] = spark.read.parquet(f"{scratch}/a/silver/profiles").collect()
    assert (profile.profile_id, profile.source_file) == ("u1", "instagram_profile_20260201_000100_000000_1.json")
    assert spark.read.parquet(f"{scratch}/a/error_records").count() == 5
    assert spark.read.parquet(f"{scratch}/a/rejected_urls").count() == 2


def test_comments_never_multiply_a_creators_engagement(spark):
    profiles = spark.createDataFrame([("youtube", "a", "ann", 9, 40), ("reddit", "a", "ann", 0, None), ("reddit", " ", "x", 1, 1)],
                                     "platform STRING, profile_id STRING, profile_handle STRING, followers_total BIGINT, subscribers_total BIGINT")
    posts = spark.createDataFrame([("youtube", "a", "p", 10, _at(1)), ("youtube", "a", None, None, None), ("youtube", "A", "q", 99, _at(1))],
                                  "platform STRING, author_id STRING, post_id STRING, impressions_total BIGINT, date_posted TIMESTAMP")
    videos = spark.createDataFrame([("youtube", "a", "p", 6, _at(2))],
                                   "platform STRING, author_id STRING, video_id STRING, likes_total BIGINT, date_posted TIMESTAMP")
    comments = spark.createDataFrame([("youtube", "p")] * 3 + [("youtube", ""), ("reddit", "p"), ("youtube", "q")], "platform STRING, post_id STRING")
    assert {tuple(r) for r in A.creator_scorecard(profiles, posts, videos, comments).collect()} == {
        ("youtube", "a", "ann", 40, 2, 1, 16, 3, _at(2), 0.4), ("reddit", "a", "ann", 0, 0, 0, 0, 0, None, None)}


def test_gains_are_spread_evenly_and_add_up_to_the_last_totals(spark):
    rows = [
        (1, 7, "reddit", "2026-03-01 12:00", "2026-03-01 18:00", 60), (2, 7, "reddit", "2026-03-01 12:00", "2026-03-03 18:00", 156),
        (3, 7, "reddit", "2026-03-01 12:00", "2026-03-03 18:00", 108), (4, 7, "reddit", "2026-03-01 12:00", "2026-03-03 20:00", None),
        (6, 7, "reddit", "2026-03-01 12:00", "2026-03-01 12:00", 5), (5, 7, "reddit", "2026-03-01 12:00", "2026-03-03 19:00", 98),
        (8, 8, "reddit", "2026-03-02 12:00", "2026-03-03 00:00", 11), (9, 9, "tiktok", "2026-03-02 12:00", "2026-03-02 11:00", 11),
    ]
    snapshots = spark.createDataFrame([(k, p, n, ts(a), ts(b), t) for k, p, n, a, b, t in rows],
                                      "snapshot_key BIGINT, post_key BIGINT, platform STRING, date_posted TIMESTAMP, observed_at TIMESTAMP, impressions_total BIGINT")
    got = {(r.platform, r.day): (r.posts, pytest.approx(r.gain)) for r in A.daily_impression_gain(snapshots).collect()}
    assert got == {("reddit", date(2026, 3, 1)): (1, 66.0), ("reddit", date(2026, 3, 2)): (2, 24.0 + 11), ("reddit", date(2026, 3, 3)): (1, 18.0 - 10)}
    assert A.daily_impression_gain(snapshots).agg(F.sum("gain")).first()[0] == pytest.approx(98 + 11)
