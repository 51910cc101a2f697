"""Removal of private accounts from landed files. All accounts and texts are made up for the tests."""

from __future__ import annotations

import json

from conftest import files_df
from social_lake.operators.dispatch import ENTITIES
from social_lake.plans.privacy import purge_private_accounts
from social_lake.plans.silver import silver_from_files


def test_everything_of_private_accounts_goes_and_the_rest_stays(spark, scratch):
    profile = {"id": "p1", "account_id": "@Ann", "url": "u"}
    comments = [
        {"comment_id": "c1", "commenter_id": "x", "z": 1.5, "a": [None, {"b": "é\"\n"}], "replies": [
            {"comment_id": "r1", "commenter_id": "p1"}, None, {"comment_id": "r2", "commenter_url": "https://www.tiktok.com/@ann"}, {"comment_id": "r3"}]},
        None, {"comment_id": "c2", "commenter_id": "p1", "replies": [{"comment_id": "r4", "commenter_id": "p1"}]}, "text",
        {"comment_id": "c3", "commenter_id": "y", "commenter_url": "https://www.tiktok.com/@ann"}]
    files = {
        "tiktok_profile_1.json": json.dumps([{**profile, "is_private": False}, {"id": "p2", "is_private": True}]),
        "tiktok_profile_2.json": json.dumps({**profile, "is_private": True}),
        "tiktok_profile_3.json": json.dumps([{"id": "p2", "is_private": False}]),
        "tiktok_comment_1.json": json.dumps(comments),
        "tiktok_video_1.json": '[ {"post_id": "v1", "account_id": "ANN "}, {"post_id": "v2", "profile_id": "p2"} ]',
        "ig_post_1.json": '[ {"post_id": "i1", "user_posted_id": "p1"} ]',
        "tiktok_video_2.json": '[{"profile_id": "p1"', "tiktok_video_3.json": None}
    purged, unparsed = purge_private_accounts(files_df(spark, list(files.items())), f"{scratch}/records")
    got = {r.source_file: r for r in purged.collect()}
    assert {n: (r.parsed, r.records_removed, r.replies_removed) for n, r in got.items()} == {
        "tiktok_profile_1.json": (True, 1, 0), "tiktok_profile_2.json": (True, 1, 0), "tiktok_profile_3.json": (True, 0, 0),
        "tiktok_comment_1.json": (True, 1, 2), "tiktok_video_1.json": (True, 1, 0), "ig_post_1.json": (True, 0, 0),
        "tiktok_video_2.json": (False, 0, 0), "tiktok_video_3.json": (False, 0, 0)}
    first = {**comments[0], "replies": [None, {"comment_id": "r3"}]}
    assert json.loads(got["tiktok_comment_1.json"].body) == [first, None, "text", comments[4]]
    assert got["tiktok_profile_2.json"].body == "[]" and json.loads(got["tiktok_profile_1.json"].body) == [{"id": "p2", "is_private": True}]
    assert all(got[n].body == files[n] for n in ("ig_post_1.json", "tiktok_profile_3.json", "tiktok_video_2.json", "tiktok_video_3.json"))
    assert {r.source_file for r in unparsed.collect()} == {"tiktok_video_2.json", "tiktok_video_3.json"}
    left = purged.select("source_file", "body")
    for entity in ENTITIES:
        owner = "profile_id" if entity == "profiles" else "author_id"
        assert silver_from_files(left, entity).where(f"platform = 'tiktok' AND {owner} = 'p1'").isEmpty()
