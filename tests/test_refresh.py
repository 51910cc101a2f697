"""Full refresh, CSV export, incremental merge and streaming ingest agree with each other."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import files_df
from social_lake.operators.dispatch import ENTITIES
from social_lake.plans import refresh
from social_lake.plans.lake import SilverLake, silver_stream, split_by_name_date
from social_lake.plans.silver import bronze_error_ledger, silver_table
from social_lake.schemas import SILVER
from social_lake.sources.bronze import parse_documents
from social_lake.sources.sinks import read_silver_csv, write_silver_csv

FILES = [
    ("instagram_post_20260101_000000.json", json.dumps([{"post_id": "p1", "likes": 1}, {"post_id": "p2"}])),
    ("instagram_post_20260301_000000.json", json.dumps([{"post_id": "p1", "likes": 5}, {"description": "no id"}])),
    ("tiktok_comment_20260102_000000.json", json.dumps([{"comment_id": "c1", "replies": [{"reply_id": "r1"}]}])),
    ("tiktok_comment_20260401_000000.json", json.dumps([{"comment_id": "r1", "num_likes": 7}])),
    ("youtube_video_20260105_000000.json", json.dumps({"video_id": "v1", "views": "10"})),
    ("tiktok_profile_20260501_000000.json", json.dumps([{"id": "u1", "followers": 3}])),
    ("facebook_profile_20260110_000000.json", "{truncated"),
    ("facebook_profile_20260601_000000.json", json.dumps([{"id": "f1", "url": 5}])),
]


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


def _full(spark, files):
    docs = parse_documents(files_df(spark, files))
    return {e: _bag(silver_table(docs, e)) for e in ENTITIES}


def test_full_refresh_is_repeatable_and_counts_every_table(spark, scratch):
    files = files_df(spark, FILES)
    first = {r.entity: r.rows for r in refresh.full_refresh(files, f"{scratch}/out", "20260701_000000_000000").collect()}
    second = {r.entity: r.rows for r in refresh.full_refresh(files, f"{scratch}/out", "20260701_000000_000000").collect()}
    assert first == second
    # The Facebook profile with a numeric URL breaks its extractor: dropped and reported.
    assert first == {"posts": 3, "comments": 2, "videos": 1, "profiles": 1, "errors": 2}
    assert len(glob.glob(f"{scratch}/out/csv/*_20260701_000000_000000.csv")) == 4


def test_empty_input_writes_four_empty_tables(spark, scratch):
    counts = {r.entity: r.rows for r in refresh.full_refresh(files_df(spark, []), f"{scratch}/out", "t").collect()}
    assert counts == {"posts": 0, "comments": 0, "videos": 0, "profiles": 0, "errors": 0}
    for entity in ENTITIES:
        back = read_silver_csv(spark, f"{scratch}/out/csv/{entity}_t.csv", SILVER[entity])
        assert back.columns == [n for n, _ in SILVER[entity]] and back.count() == 0


def test_csv_round_trip_keeps_rows(spark, scratch):
    # Made-up text with quotes, commas, newlines, tabs and surrounding blanks.
    tricky = ' "quoted", comma\nnew line\ttab  '
    files = files_df(spark, [("instagram_post_1.json", json.dumps([
        {"post_id": "a", "description": tricky, "likes": 3, "date_posted": "2026-01-01T00:00:00Z"},
        {"post_id": "b", "description": "", "is_paid_partnership": True},
    ]))])
    table = silver_table(parse_documents(files), "posts")
    path = write_silver_csv(table, scratch, "posts", "t")
    assert _bag(read_silver_csv(spark, path, SILVER["posts"])) == _bag(table)


def _assert_full(spark, lake, files):
    """The lake reads like a full refresh over ``files``."""
    expected = _full(spark, files)
    for entity in ENTITIES:
        assert _bag(lake.read(entity)) == expected[entity], entity
    assert _bag(lake.read("errors")) == _bag(bronze_error_ledger(files_df(spark, files)))


def _stored(spark, lake, table):
    """All rows in the folders of the latest version, as they are."""
    return [r for name in lake.version()[1][table]["sets"].values() for r in spark.read.parquet(f"{lake.folder}/{name}").collect()]


def test_incremental_merge_equals_full_refresh_and_is_idempotent(spark, scratch):
    early, late = FILES[:4], FILES[4:] + [FILES[1]]
    lake = SilverLake(spark, f"{scratch}/lake")
    lake.merge(files_df(spark, early), 0)
    lake.merge(files_df(spark, late), 1)
    lake.merge(files_df(spark, late), 1)
    _assert_full(spark, lake, FILES)


def test_compaction_keeps_current_rows_only_and_takes_late_files(spark, scratch):
    lake = SilverLake(spark, f"{scratch}/lake")
    later, earlier = [FILES[1], *FILES[3:]], [FILES[0], FILES[2]]
    lake.merge(files_df(spark, later[:3]), 0)
    lake.merge(files_df(spark, later[3:] + later[:2]), 1)
    lake.compact()
    _assert_full(spark, lake, later)
    assert len(_stored(spark, lake, "posts")) == lake.read("posts").count() == 2
    before = lake.version()
    lake.compact()
    assert lake.version() == before
    assert lake.drop_superseded() == []
    assert sorted(os.listdir(f"{scratch}/lake/posts")) == [before[1]["posts"]["sets"]["compacted"].removeprefix("posts/")]
    # Files with earlier names arrive after the compaction: what they add is kept, what is newer stays.
    lake.merge(files_df(spark, earlier), 2)
    _assert_full(spark, lake, FILES)
    lake.compact()
    _assert_full(spark, lake, FILES)


def test_a_run_that_breaks_off_leaves_the_lake_readable(spark, scratch, monkeypatch):
    lake = SilverLake(spark, f"{scratch}/lake")
    lake.merge(files_df(spark, FILES[:5]), 0)

    def power_cut(*_):
        raise OSError("no power")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "_commit", power_cut)
        for step in (lake.compact, lambda: lake.merge(files_df(spark, FILES[5:]), 1)):
            with pytest.raises(OSError):
                step()
    _assert_full(spark, lake, FILES[:5])
    lake.merge(files_df(spark, FILES[5:]), 1)
    # Another object finds the same tables, names folders that it did not make, and deletes none of them.
    other = SilverLake(spark, f"{scratch}/lake")
    left = other.drop_superseded()
    assert left and all(os.path.isdir(f"{scratch}/lake/{name}") for name in left)
    _assert_full(spark, other, FILES)


def test_two_writers_cannot_make_the_same_version(spark, scratch):
    lake = SilverLake(spark, f"{scratch}/lake")
    _, tables = lake.version()
    lake._commit(1, tables)
    with pytest.raises(Exception, match="FileAlreadyExists"):
        lake._commit(1, {})
    assert lake.version() == (1, tables)


def test_split_by_name_date(spark):
    early, late = split_by_name_date(files_df(spark, FILES + [("nodate.json", "{}")]), "20260301")
    assert {r.source_file for r in early.collect()} == {FILES[0][0], FILES[2][0], FILES[4][0], FILES[6][0]}
    assert late.count() == len(FILES) + 1 - 4


def test_stream_ingest_in_batches_with_restart_equals_full_refresh(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(batch):
        staging = tempfile.mkdtemp(prefix="producer-")
        df = spark.createDataFrame(batch, "file_name STRING, body STRING")
        df.coalesce(1).write.parquet(staging + "/out")
        shutil.copy(glob.glob(staging + "/out/part-*.parquet")[0], f"{landing}/{batch[0][0]}.parquet")

    lake = SilverLake(spark, f"{scratch}/lake")

    def run():
        stream = spark.readStream.schema("file_name STRING, body STRING").option("maxFilesPerTrigger", 1).parquet(landing)
        stream = stream.select(F.col("file_name").alias("source_file"), "body")
        silver_stream(stream, lake, f"{scratch}/ck").awaitTermination()

    ordered = sorted(FILES)
    land(ordered[:3])
    land(ordered[3:5])
    run()
    land(ordered[5:])
    run()
    run()
    _assert_full(spark, lake, FILES)
    assert {r.entity: r.rows for r in lake.counts(with_errors=True).collect()}["errors"] == 2
