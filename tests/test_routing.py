"""URL routing, rejections, request batches and job planning."""

from __future__ import annotations

import json

from conftest import ts
from social_lake.operators import routing

SUBMISSIONS = "submission_id BIGINT, submitted_at TIMESTAMP, entity STRING, dataset_keys STRING, urls STRING"
CATALOG = "dataset_key STRING, dataset_id STRING, platform STRING, entity STRING"

# Invented provider ids; blank or null means the dataset is not configured.
CATALOG_ROWS = [(key, f"ds_{i}", p, e) for i, (p, e, key) in enumerate(routing.ROUTES)
                if key not in ("reddit_comments",)] + [("reddit_comments", " ", "reddit", "comment")]


def _catalog(spark):
    rows = {r[0]: r for r in CATALOG_ROWS}
    return spark.createDataFrame(list(rows.values()), CATALOG)


def _submissions(spark, rows):
    at = ts("2026-03-04 05:06:07")
    return spark.createDataFrame([(i, at, e, k, u) for i, e, k, u in rows], SUBMISSIONS)


def _route(spark, rows):
    return routing.route_urls(_submissions(spark, rows), _catalog(spark))


def test_dataset_is_inferred_from_the_url(spark):
    urls = ["https://www.youtube.com/@name", "https://www.tiktok.com/@name",
            "https://www.tiktok.com/@name/video/1", "https://youtu.be/abc",
            "https://www.instagram.com/reel/x/", "https://www.instagram.com/someone",
            "https://m.facebook.com/page/posts/1", "https://redd.it/xyz"]
    got = {r.url: r.dataset_key for r in _route(spark, [(1, None, None, ",".join(urls))]).collect()}
    assert got == {
        urls[0]: "youtube_channel", urls[1]: "tiktok_profile", urls[2]: "tiktok_video",
        urls[3]: "youtube_video", urls[4]: "instagram_post", urls[5]: "instagram_profile",
        urls[6]: "facebook_post", urls[7]: "reddit_post",
    }


def test_look_alike_hosts_and_non_urls_are_rejected_with_the_first_reason(spark):
    urls = ["https://instagram.com.evil.example/p/1", "not a url", "ftp://instagram.com/p/1",
            "https://evil.example@www.instagram.com/p/1", "https://notinstagram.com/x",
            "HTTPS://WWW.INSTAGRAM.COM:443/P/1"]
    got = {r.url: r.error for r in _route(spark, [(1, " Posts ", None, " , ".join(urls) + ",,")]).collect()}
    assert got == {
        urls[0]: "unknown_platform", urls[1]: "invalid_url", urls[2]: "invalid_url",
        urls[3]: None, urls[4]: "unknown_platform", urls[5]: None,
    }


def test_entities_routes_and_configuration(spark):
    rows = [
        (1, "story", None, "https://instagram.com/p/1"),
        (2, "channel", None, "https://instagram.com/x"),
        (3, "comments", None, "https://reddit.com/r/a/comments/1"),
        (4, "VIDEOS", None, "https://facebook.com/x/videos/1"),
    ]
    got = {r.submission_id: (r.entity, r.dataset_key, r.error) for r in _route(spark, rows).collect()}
    assert got[1][2] == "invalid_entity"
    assert got[2] == ("channel", None, "unsupported_route")
    assert got[3] == ("comment", "reddit_comments", "not_configured")
    assert got[4] == ("video", "facebook_post", None)
    rejected = {r.submission_id for r in routing.rejected_urls(_route(spark, rows)).collect()}
    assert rejected == {1, 2, 3}


def test_url_lists_keep_order_and_duplicates(spark):
    got = [(r.url_pos, r.url) for r in _route(spark, [(1, "post", None, " a , ,b,a,")]).orderBy("url_pos").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "a")]


def test_batches_do_not_depend_on_the_ranges_that_urls_are_ranked_in(spark, monkeypatch):
    rows = [(1, None, None, ",".join(f"https://www.instagram.com/user{i}" for i in range(90))),
            (1, None, None, "https://www.instagram.com/other,https://youtu.be/x"), (2, None, None, "https://youtu.be/y")]
    planned = lambda: sorted(map(str, routing.plan_request_batches(_route(spark, rows), _catalog(spark)).collect()))
    whole = planned()
    monkeypatch.setattr(routing, "RANK_RANGE", 7)
    assert planned() == whole and len(whole) == 7


def test_twenty_one_urls_give_batches_of_twenty_and_one(spark):
    urls = [f"https://www.instagram.com/user{i}" for i in range(21)]
    routed = _route(spark, [(7, "profile", None, ",".join(urls))])
    batches = {r.batch_no: r for r in routing.plan_request_batches(routed, _catalog(spark)).collect()}
    assert sorted(batches) == [0, 1]
    assert batches[0].urls == urls[:20] and batches[1].urls == urls[20:]
    assert json.loads(batches[1].request_body) == {"input": [{"url": urls[20]}]}
    assert batches[0].dataset_id == dict((r[0], r[1]) for r in CATALOG_ROWS)["instagram_profile"]


def test_inferred_jobs_group_urls_by_dataset(spark):
    urls = ["https://instagram.com/p/1", "https://tiktok.com/@a", "https://instagram.com/p/2", "junk"]
    jobs = routing.plan_jobs_inferred(_submissions(spark, [(3, None, None, ",".join(urls))]), _catalog(spark), "src")
    got = {r.dataset: (r.id, r.urls, r.error) for r in jobs.collect()}
    # URLs whose dataset cannot be inferred go to the fallback dataset, in input order.
    assert got["instagram_post"] == ("job_instagram_post_20260304050607", [urls[0], urls[2], "junk"], None)
    assert got["tiktok_profile"][1] == [urls[1]]


def test_override_jobs_give_every_key_all_urls(spark):
    subs = _submissions(spark, [(5, None, " instagram_post, ,nope,tiktok_video", "https://x.example/1, https://x.example/2"),
                                (6, None, "instagram_post", " , ")])
    jobs = routing.plan_jobs_override(subs, _catalog(spark), "src")
    got = {(r.submission_id, r.key_pos): (r.id, r.dataset, r.urls, r.error) for r in jobs.collect()}
    assert got[(5, 0)] == ("job_instagram_post_20260304050607_0", "instagram_post",
                           ["https://x.example/1", "https://x.example/2"], None)
    assert got[(5, 1)][3] == "unknown_dataset"
    assert got[(5, 2)][1] == "tiktok_video" and got[(5, 2)][3] is None
    # A job needs at least one URL.
    assert got[(6, 0)][3] == "no_urls"


def test_catalog_route_check_flags_unconfigured_routes(spark):
    got = {(r.platform, r.entity): (r.in_catalog, r.configured) for r in routing.catalog_route_check(_catalog(spark)).collect()}
    assert len(got) == len(routing.ROUTES)
    assert got[("reddit", "comment")] == (True, False)
    assert got[("instagram", "post")] == (True, True)


def _duckdb_rows(sql, **tables):
    import duckdb

    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df)
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def test_catalog_route_check_matches_reference_sql(spark, sf_small):
    import os

    from social_lake.operators.routing import CATALOG_ROUTE_CHECK_SQL

    # Made-up catalog: a repeated key, a blank id, a missing id and an unknown key.
    rows = [
        ("instagram_post", "ds1", "instagram", "post"),
        ("instagram_post", None, "instagram", "post"),
        ("tiktok_video", " \t", "tiktok", "video"),
        ("youtube_channel", None, "youtube", "profile"),
        ("unknown_key", "ds9", "x", "y"),
    ]
    made_up = spark.createDataFrame(rows, CATALOG)
    shared = spark.read.parquet(os.path.join(sf_small, "dataset_catalog.parquet"))
    for catalog in (made_up, shared):
        got = sorted(tuple(r) for r in routing.catalog_route_check(catalog).collect())
        want = _duckdb_rows(CATALOG_ROUTE_CHECK_SQL, dataset_catalog=catalog.toPandas())
        assert got == want


def test_publishing_the_same_jobs_again_gives_the_same_messages(spark, scratch):
    rows = [(1, None, None, "https://youtu.be/x"), (1, None, None, "https://youtu.be/x"), (2, None, None, "https://redd.it/y")]
    jobs = routing.plan_jobs_inferred(_submissions(spark, rows), _catalog(spark), "test")
    receipts = lambda batch: sorted(map(tuple, routing.publish_jobs(jobs, f"{scratch}/queue", batch).collect()))
    first = receipts(0)
    assert receipts(0) == first and len({message for _, message, _, _ in first}) == 3
    assert {(dataset, urls) for _, _, dataset, urls in first} == {("youtube_video", 1), ("reddit_post", 1)}
    queue = lambda: spark.read.parquet(f"{scratch}/queue")
    assert queue().count() == 3
    assert not {m for _, m, _, _ in receipts(1)} & {m for _, m, _, _ in first} and queue().count() == 6
    assert json.loads(queue().where("dataset = 'reddit_post'").first().body)["data"]["urls"] == ["https://redd.it/y"]
