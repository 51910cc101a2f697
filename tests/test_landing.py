"""Refreshing from a real folder of files, with names and contents that Spark's own sources skip."""

from __future__ import annotations

import os

from conftest import files_df
from social_lake import jobs
from social_lake.operators.dispatch import ENTITIES
from social_lake.plans import refresh
from social_lake.plans.silver import bronze_error_ledger, silver_table
from social_lake.sources.bronze import parse_documents, read_landing_folder

FILES = {
    "ig_post_1.json": b'[{"post_id": "a", "likes": 1}, {"post_id": "b"}]',
    "_ig_post_2.json": b'[{"post_id": "a", "likes": 2}]',
    ".fb_comment_1.json": '[{"comment_id": "c", "comment_text": "größer 🙂"}]'.encode(),
    "tt video_1 +%20ä#?.json": b'[]',
    "tt_video_2 +%41.json": b'{"post_id": "v"}',
    "yt_channel_1.json": b"",
    "_yt_channel_2.json": b"",
    "fb_profile_1.json": b'[{"id": "\xff"}]',
    "result.json": b'{"x": 1}\n{"x": 2}',
    "IG_POST_3.json": b'[{"post_id": "b", "likes": 9}]',
}
IGNORED = {"ig_post_4.JSON": b'[{"post_id": "z"}]', "ig_post_5.json.tmp": b"[]", "notes.txt": b"x"}


def _landed(folder):
    os.makedirs(f"{folder}/ig_post_older.json")
    for name, body in (FILES | IGNORED).items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(body)
    return folder


def test_every_json_file_is_read_as_it_is(spark, scratch):
    read = read_landing_folder(spark, _landed(scratch), task_bytes=40)
    got = {r.source_file: bytes(r.b) for r in read.selectExpr("source_file", "CAST(body AS BINARY) AS b").collect()}
    assert got == FILES
    os.makedirs(f"{scratch}/empty")
    assert read_landing_folder(spark, f"file://{scratch}/empty").count() == 0


def test_refresh_accounts_for_every_file(spark, scratch):
    # Of a post that several files hold, the file with the greatest name has the row: 'I' < '_' < 'i'.
    got = {r.source_file: tuple(r)[1:] for r in jobs.refresh_landing_folder(spark, _landed(scratch)).collect()}
    assert got == {
        "ig_post_1.json": (True, 2, 0, 0, 0), "_ig_post_2.json": (True, 0, 0, 0, 0), ".fb_comment_1.json": (True, 0, 1, 0, 0),
        "tt video_1 +%20ä#?.json": (True, 0, 0, 0, 0), "tt_video_2 +%41.json": (True, 0, 0, 1, 0),
        "yt_channel_1.json": (False, 0, 0, 0, 0), "_yt_channel_2.json": (False, 0, 0, 0, 0),
        "fb_profile_1.json": (False, 0, 0, 0, 0), "result.json": (False, 0, 0, 0, 0), "IG_POST_3.json": (True, 0, 0, 0, 0),
    }


def test_refreshed_tables_equal_those_made_of_the_files_directly(spark, scratch):
    os.makedirs(f"{scratch}/in")
    refresh.full_refresh(read_landing_folder(spark, _landed(f"{scratch}/in/x")), f"{scratch}/out", "t")
    files = files_df(spark, [(n, b.decode()) for n, b in FILES.items() if b"\xff" not in b])
    bag = lambda df: sorted(str(tuple(r)) for r in df.collect())
    for entity in ENTITIES:
        assert bag(spark.read.parquet(f"{scratch}/out/{entity}")) == bag(silver_table(parse_documents(files), entity))
    ledger = spark.read.parquet(f"{scratch}/out/errors")
    assert bag(ledger.where("source_file <> 'fb_profile_1.json'")) == bag(bronze_error_ledger(files))
    assert ledger.where("source_file = 'fb_profile_1.json'").first().stage == "parse"
