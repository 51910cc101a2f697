"""Silver tables: field mappings, keep-latest de-duplication and typed coercion."""

from __future__ import annotations

import json
from datetime import datetime

from conftest import files_df
from social_lake.plans.silver import (
    flatten_replies,
    reaction_pivot,
    silver_comments,
    silver_posts,
    silver_profiles,
    silver_videos,
)
from social_lake.schemas import SILVER


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_short_and_upper_case_names_select_their_shapes(spark):
    # Made-up records under names of older collectors, several to a file.
    files = files_df(spark, [
        ("result_20260311_081500_RE_POST.json", json.dumps([
            {"post_id": "k9", "title": "Kiln repair", "num_upvotes": "12", "user_posted": "mira"},
            {"post_id": "k10", "title": "Glaze test", "num_upvotes": 3.0},
        ])),
        ("Archive-FB_Post-march.json", json.dumps({"post_id": "77", "content": "Open day", "num_shares": "1,200", "is_sponsored": "no"})),
        ("tt_comment_7.json", json.dumps([{"comment_id": "c1", "comment_text": "nice",
                                           "replies": [{"comment_id": "c2", "comment_text": "thanks"}]}])),
        ("notes.json", json.dumps([{"post_id": "ignored"}])),
    ])
    posts = {p["post_id"]: p for p in _rows(silver_posts(files))}
    assert set(posts) == {"k9", "k10", "77"}
    assert (posts["k9"]["platform"], posts["k9"]["title"], posts["k9"]["impressions_total"]) == ("reddit", "Kiln repair", 12)
    assert posts["k10"]["impressions_upvotes"] == 3
    assert (posts["77"]["content"], posts["77"]["shares_total"], posts["77"]["is_sponsored"]) == ("Open day", None, False)
    comments = {c["comment_id"]: c for c in _rows(silver_comments(files))}
    assert comments["c2"]["parent_comment_id"] == "c1" and comments["c2"]["is_reply"] and not comments["c1"]["is_reply"]


def test_empty_input_gives_empty_tables_with_the_full_schema(spark):
    files = files_df(spark, [])
    for entity, fn in [("posts", silver_posts), ("comments", silver_comments),
                       ("videos", silver_videos), ("profiles", silver_profiles)]:
        df = fn(files)
        assert df.columns == [n for n, _ in SILVER[entity]]
        assert df.count() == 0


def test_rows_without_ids_all_survive(spark):
    files = files_df(spark, [
        ("instagram_post_1.json", '[{"description": "a"}, {"description": "b"}, {"post_id": "  "}, {"post_id": ""}]'),
    ])
    assert silver_posts(files).count() == 4


def test_latest_file_name_wins_and_later_position_breaks_ties(spark):
    files = files_df(spark, [
        ("instagram_post_20260102.json", '[{"post_id": "p", "likes": 2}]'),
        ("instagram_post_20260101.json", '[{"post_id": "p", "likes": 1}]'),
        ("instagram_post_20260103.json", '[{"post_id": "q", "likes": 5}, {"post_id": "q", "likes": 6}]'),
        # The id is compared untrimmed, so " p" is another post.
        ("instagram_post_20260100.json", '[{"post_id": " p", "likes": 9}]'),
    ])
    got = {(r["post_id"], r["impressions_total"], r["source_file"]) for r in _rows(silver_posts(files))}
    assert got == {
        ("p", 2, "instagram_post_20260102.json"),
        ("q", 6, "instagram_post_20260103.json"),
        (" p", 9, "instagram_post_20260100.json"),
    }


def test_same_video_processed_twice_gives_one_row(spark):
    files = files_df(spark, [("youtube_video_1.json", '{"video_id": "v1"}')])
    assert silver_videos(files).count() == 1
    assert silver_videos(files).count() == 1


def test_counts_dates_and_flags_are_coerced(spark):
    records = [
        {"post_id": "a", "likes": "263", "num_comments": " 7 ", "date_posted": "2026-01-02T03:04:05.000Z",
         "is_paid_partnership": "yes"},
        {"post_id": "b", "likes": "1,200", "num_comments": "12.0", "date_posted": "2026-01-02T05:04:05+02:00",
         "is_paid_partnership": "n"},
        {"post_id": "c", "likes": 1.5, "num_comments": "1e3", "date_posted": "3 days ago", "is_paid_partnership": "t"},
        {"post_id": "d", "likes": True, "num_comments": None, "date_posted": "2026-03-01", "is_paid_partnership": 1},
    ]
    files = files_df(spark, [("instagram_post_1.json", json.dumps(records))])
    got = {r["post_id"]: r for r in _rows(silver_posts(files))}
    assert got["a"]["impressions_total"] == 263 and got["a"]["comments_total"] == 7
    assert got["a"]["date_posted"] == datetime(2026, 1, 2, 3, 4, 5)
    assert got["a"]["is_sponsored"] is True
    assert got["b"]["impressions_total"] is None and got["b"]["comments_total"] == 12
    assert got["b"]["date_posted"] == datetime(2026, 1, 2, 3, 4, 5)
    assert got["b"]["is_sponsored"] is False
    assert got["c"]["impressions_total"] is None and got["c"]["comments_total"] == 1000
    assert got["c"]["date_posted"] is None and got["c"]["is_sponsored"] is None
    assert got["d"]["impressions_total"] == 1 and got["d"]["comments_total"] is None
    assert got["d"]["date_posted"] == datetime(2026, 3, 1) and got["d"]["is_sponsored"] is True


def test_facebook_reactions_pivot_last_entry_wins(spark):
    record = {
        "post_id": "f", "num_impressions": 10,
        "num_likes_type": [
            {"type": "Like", "num": 3}, {"type": "love", "num": 2}, {"type": "like", "num": 4},
            {"type": "wow", "num": 1}, {"type": "wow", "num": None}, {"type": "cheer", "num": 9}, 5,
        ],
    }
    files = files_df(spark, [("fb_post_1.json", json.dumps([record]))])
    post = _rows(silver_posts(files))[0]
    assert post["impressions_total"] == 10
    assert post["impressions_like"] == 4 and post["impressions_love"] == 2
    assert post["impressions_wow"] is None and post["impressions_sad"] is None
    pivot = _rows(reaction_pivot(files))[0]
    assert pivot["impressions_like"] == 4 and pivot["impressions_care"] is None


def test_truthy_fallbacks_skip_empty_values(spark):
    files = files_df(spark, [("facebook_post_1.json", json.dumps([
        {"post_id": "1", "user_url": "", "page_url": "https://fb.com/page"},
        {"post_id": "2", "user_url": 0, "page_url": None},
    ]))])
    got = {r["post_id"]: r["author_url"] for r in _rows(silver_posts(files))}
    assert got == {"1": "https://fb.com/page", "2": None}


def test_reddit_comments_and_replies_share_the_key_space(spark):
    record = {
        "comment_id": "t1_c1", "post_id": None, "root_comment_id": "t3_post9", "parent_comment_id": "t3_post9",
        "user_posted": "alice", "comment": "top", "num_upvotes": "5", "input": {"url": "https://reddit.com/r/x/9"},
        "replies": [
            {"reply_id": "r1", "user_replying": "bob", "reply": "re", "num_upvotes": 1},
            {"reply_id": "r2", "user_replying": "[deleted]", "reply": "gone"},
        ],
    }
    files = files_df(spark, [("reddit_comments_1.json", json.dumps([record]))])
    got = {r["comment_id"]: r for r in _rows(silver_comments(files))}
    top = got["t1_c1"]
    assert top["post_id"] == "post9" and top["post_url"] == "https://reddit.com/r/x/9"
    assert top["root_comment_id"] == "post9" and top["is_reply"] is True
    assert top["author_url"] == "https://www.reddit.com/user/alice/"
    r1 = got["r1"]
    assert r1["post_id"] == "post9" and r1["parent_comment_id"] == "t1_c1" and r1["root_comment_id"] == "post9"
    assert r1["is_reply"] is True and r1["engagement_likes"] == 1
    flat = {(r.reply_id, r.parent_comment_id) for r in flatten_replies(files).collect()}
    assert flat == {("r1", "c1"), ("r2", "c1")}


def test_tiktok_replies_inherit_post_and_point_at_parent(spark):
    record = {
        "comment_id": "c1", "post_id": "v9", "url": "https://tiktok.com/@a/video/9",
        "commenter_url": "https://tiktok.com/@carol/", "num_likes": 3,
        "replies": [{"reply_id": "r1", "user_url": "https://tiktok.com/@dan", "num_upvotes": 2, "reply": "ok"}],
    }
    files = files_df(spark, [("tiktok_comment_1.json", json.dumps([record]))])
    got = {r["comment_id"]: r for r in _rows(silver_comments(files))}
    assert got["c1"]["author_handle"] == "carol" and got["c1"]["root_comment_id"] == "c1"
    assert got["c1"]["is_reply"] is False
    r1 = got["r1"]
    assert (r1["post_id"], r1["post_url"]) == ("v9", "https://tiktok.com/@a/video/9")
    assert (r1["parent_comment_id"], r1["root_comment_id"], r1["author_handle"]) == ("c1", "c1", "dan")
    assert r1["engagement_likes"] == 2 and r1["comment_text"] == "ok"


def test_video_fallbacks_and_sponsorship(spark):
    files = files_df(spark, [
        ("tiktok_video_1.json", json.dumps([{
            "post_id": "t1", "cdn_link": "https://cdn/x", "share_count": "12", "collect_count": 4,
            "music": {"title": "song", "authorname": "me"}, "commerce_info": "false", "video_duration": "15",
        }])),
        ("instagram_reel_1.json", json.dumps([{"shortcode": "s1", "views": None, "video_play_count": 77,
                                               "length": "12.5"}])),
        ("youtube_video_1.json", json.dumps([{"video_id": "y1", "handle_name": "", "youtuber": "@yt",
                                              "music": "not an object", "video_length": 60}])),
    ])
    got = {r["video_id"]: r for r in _rows(silver_videos(files))}
    t1 = got["t1"]
    assert t1["media_url"] == "https://cdn/x" and t1["shares_total"] == 12 and t1["saves_total"] == 4
    assert (t1["audio_title"], t1["audio_artist"]) == ("song", "me")
    assert t1["is_sponsored"] is True and t1["duration_seconds"] == 15.0
    s1 = got["s1"]
    assert s1["views_total"] == 77 and s1["post_type"] == "reel" and s1["duration_seconds"] == 12.5
    y1 = got["y1"]
    assert y1["author_name"] == "@yt" and y1["audio_title"] is None and y1["duration_seconds"] == 60.0


def test_profile_mappings(spark):
    files = files_df(spark, [
        ("facebook_profile_1.json", json.dumps([{"id": "f1", "url": "https://facebook.com/some.page/",
                                                 "followers_count": "1200", "city": "Oslo"}])),
        ("instagram_profile_1.json", json.dumps([{"partner_id": "i1", "account": "acct",
                                                  "external_url": ["https://a.example", "https://b.example"],
                                                  "is_business_account": "true"}])),
        ("tiktok_profile_1.json", json.dumps([{"id": "t1", "signature": "bio", "awg_engagement_rate": "0.25",
                                               "like_count": 9, "is_commerce_user": 0}])),
        ("youtube_channel_1.json", json.dumps([{"identifier": "y1", "url": "https://youtube.com/@chan",
                                                "Description": "Upper", "description": "lower",
                                                "Details": {"location": "NZ"}, "Links": []}])),
    ])
    got = {r["profile_id"]: r for r in _rows(silver_profiles(files))}
    assert got["f1"]["profile_handle"] == "some.page" and got["f1"]["followers_total"] == 1200
    assert got["f1"]["location"] == "Oslo"
    assert got["i1"]["website_url"] == "https://a.example" and got["i1"]["is_business"] is True
    assert got["t1"]["biography"] == "bio" and got["t1"]["engagement_rate"] == 0.25
    assert got["t1"]["likes_total"] == 9 and got["t1"]["is_business"] is False
    y1 = got["y1"]
    assert (y1["profile_handle"], y1["biography"], y1["location"], y1["website_url"]) == ("chan", "Upper", "NZ", None)
