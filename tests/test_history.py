"""Profile versions and coercion losses on hand-made files."""

from __future__ import annotations

import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from conftest import files_df, ts
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.extract import entity_rows, untyped_rows
from social_lake.plans.history import profile_history
from social_lake.plans.quality import coercion_losses, field_drift
from social_lake.plans.silver import latest_rows, silver_table
from social_lake.schemas import SILVER
from social_lake.sources.bronze import parse_documents


def _profiles(at, *records):
    return (f"tiktok_profile_{at}.json", json.dumps([{"id": "u", **r} for r in records]))


def test_a_return_to_earlier_details_starts_a_new_version(spark):
    old, new = {"nickname": "Ann", "biography": "hi"}, {"nickname": "Ann", "biography": "bye"}
    files = [
        _profiles("20260103_000000", new | {"followers": 9}), _profiles("20260101_000000", old | {"followers": 1}, old),
        _profiles("20260101_230000", old), _profiles("20260102_000000", old | {"followers": 5}), _profiles("20260105_120000", old),
        _profiles("20260105_130000", {"nickname": "Ann"}, {"nickname": "Ann"}), _profiles("20269999_000000", new),
        _profiles("undated", new), ("tiktok_profile_20260101_000001.json", json.dumps([{"id": " "}, {"id": None}])),
    ]
    for order in (files, files[::-1]):
        got = sorted(profile_history(entity_rows(parse_documents(files_df(spark, order)), "profiles")).collect(), key=lambda r: r.version)
        assert [(r.version, r.biography, r.valid_from, r.valid_to, r.snapshots) for r in got] == [
            (1, "hi", ts("2026-01-01"), ts("2026-01-03"), 4),
            (2, "bye", ts("2026-01-03"), ts("2026-01-05 12:00"), 1),
            (3, "hi", ts("2026-01-05 12:00"), ts("2026-01-05 13:00"), 1),
            (4, None, ts("2026-01-05 13:00"), None, 2),
        ]


@pytest.fixture(scope="module")
def losses(spark):
    files = [
        ("fb_post_1.json", json.dumps([
            {"post_id": "a", "num_comments": "1,200", "num_shares": 0, "date_posted": "3 days ago", "is_sponsored": "maybe"},
            {"post_id": "b", "num_comments": "12", "num_shares": "  ", "date_posted": "2026-01-01", "is_sponsored": False,
             "num_likes_type": [{"type": "Like", "num": "1.5K"}]},
            {"post_id": "c", "num_comments": [], "num_shares": {"n": 1}, "num_impressions": None}])),
        ("fb_post_0.json", json.dumps([{"post_id": "a", "num_comments": "superseded"}])),
        ("tiktok_video_1.json", json.dumps([{"post_id": "v", "play_count": 2.5, "commerce_info": "x", "video_duration": "long"}])),
        ("reddit_comment_1.json", json.dumps([{"comment_id": "t1_c", "num_upvotes": "many", "replies": [{"reply_id": "t1_r"}]}])),
    ]
    docs = parse_documents(files_df(spark, files))
    found = reduce(DataFrame.unionByName, [coercion_losses(latest_rows(untyped_rows(docs, e), e), e) for e in ENTITIES])
    return docs, {(r.entity, r.platform, r.column_name): (r.filled, r.lost, r.example) for r in found.collect()}


def test_losses_count_values_that_typing_turns_into_null(losses):
    _, got = losses
    facebook = {name: value for (entity, platform, name), value in got.items() if platform == "facebook"}
    assert facebook["comments_total"][:2] == (3, 2) and facebook["comments_total"][2] in ("1,200", "[]")
    assert facebook["shares_total"] == (2, 1, '{"n":1}')
    assert facebook["date_posted"] == (2, 1, "3 days ago")
    assert facebook["is_sponsored"] == (2, 1, "maybe")
    assert facebook["impressions_like"] == (1, 1, "1.5K")
    assert "impressions_total" not in facebook


def test_filled_minus_lost_is_what_the_silver_table_holds(losses):
    docs, got = losses
    for entity in ENTITIES:
        kept = {}
        for row in silver_table(docs, entity).collect():
            for name, typ in SILVER[entity]:
                if typ != "string" and row[name] is not None:
                    kept[entity, row.platform, name] = kept.get((entity, row.platform, name), 0) + 1
        assert kept == {k: filled - lost for k, (filled, lost, _) in got.items() if k[0] == entity and filled > lost}


def test_fields_are_counted_by_shape_and_type(spark):
    records = [{"post_id": "1", "num_likes_type": [], "extra": None, "Extra": 1.5, "music": {"title": "x"}}, {"post_id": 2, "extra": None}, "text"]
    files = [("tiktok_post_20260102_000000.json", json.dumps(records)), ("TT_post_tiktok_video_1.json", '{"post_id": true}'),
             ("ig_post_ig_reel_20260101_000000.json", '[{"post_id": "a"}]'), ("tiktok_comment_20260103_000000.json", '[{"replies": [], "reply": 1}]'),
             ("fb_post_20260101_000000.json", "[{"), ("other_20260101_000000.json", '[{"post_id": 1}]')]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in field_drift(files_df(spark, files)).collect()}
    day = ts("2026-01-02")
    assert got == {
        ("videos", "tiktok", "post_id", "string"): (1, True, day, day), ("videos", "tiktok", "post_id", "number"): (1, True, day, day),
        ("videos", "tiktok", "post_id", "boolean"): (1, True, None, None), ("videos", "tiktok", "num_likes_type", "array"): (1, False, day, day),
        ("videos", "tiktok", "extra", "null"): (2, False, day, day), ("videos", "tiktok", "Extra", "number"): (1, False, day, day),
        ("videos", "tiktok", "music", "object"): (1, True, day, day),
        ("posts", "instagram", "post_id", "string"): (1, True, ts("2026-01-01"), ts("2026-01-01")),
        ("videos", "instagram", "post_id", "string"): (1, True, ts("2026-01-01"), ts("2026-01-01")),
        ("comments", "tiktok", "replies", "array"): (1, True, ts("2026-01-03"), ts("2026-01-03")),
        ("comments", "tiktok", "reply", "number"): (1, False, ts("2026-01-03"), ts("2026-01-03"))}
