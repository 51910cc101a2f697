"""Scanning landed files, exploding records, name dispatch and the error ledger."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import files_df
from social_lake.operators.dispatch import bronze_dispatch
from social_lake.plans.silver import bronze_error_ledger
from social_lake.sources.bronze import bronze_records, bronze_scan, read_bronze_table


def _by_name(df, key="source_file"):
    return {r[key]: r for r in df.collect()}


def test_scan_tells_parsable_from_broken(spark):
    files = files_df(spark, [
        ("a_ig_post.json", '[{"post_id": "1"}, {"post_id": "2"}]'),
        ("b_ig_post.json", '{"post_id": "3"}'),
        ("c_ig_post.json", '{"post_id": "4"}\n{"post_id": "5"}'),  # NDJSON is not one document
        ("d_ig_post.json", '[{"post_id": "6"}'),  # truncated
        ("e_ig_post.json", ""),
        ("f_ig_post.json", '{"post_id": "7"} trailing'),
        ("g_ig_post.json", '{"n": NaN}'),
        ("h_ig_post.json", "  [ ]  "),
    ])
    rows = _by_name(bronze_scan(files))
    assert rows["a_ig_post.json"]["parsed"] and rows["a_ig_post.json"]["root"] == "array"
    assert rows["a_ig_post.json"]["elements"] == 2
    assert rows["b_ig_post.json"]["root"] == "object" and rows["b_ig_post.json"]["elements"] == 1
    for bad in "cdefg":
        assert rows[f"{bad}_ig_post.json"]["parsed"] is False, bad
        assert rows[f"{bad}_ig_post.json"]["elements"] is None
    assert rows["h_ig_post.json"]["parsed"] and rows["h_ig_post.json"]["elements"] == 0


def test_records_keep_positions_and_skip_non_objects(spark):
    files = files_df(spark, [
        ("a.json", '[{"x": 1}, 5, "s", null, {"x": 2}]'),
        ("b.json", '{"x": 3}'),
        ("c.json", '"just text"'),
    ])
    got = sorted((r.source_file, r.record_pos, r.record) for r in bronze_records(files).collect())
    assert got == [("a.json", 0, '{"x":1}'), ("a.json", 4, '{"x":2}'), ("b.json", 0, '{"x":3}')]


def test_dispatch_by_case_insensitive_name_fragment(spark):
    names = spark.createDataFrame(
        [("RESULT_20260101_000000_FB_POST.json",), ("share_post.json",), ("notes.json",),
         ("instagram_profile_20260101.json",), ("youtube_comments_1.json",), ("tiktok_post_1.json",)],
        "source_file STRING",
    )
    got = {(r.source_file, r.entity, r.platform) for r in bronze_dispatch(names).collect()}
    assert ("RESULT_20260101_000000_FB_POST.json", "posts", "facebook") in got
    # 're_post' inside 'share_post' selects the Reddit post shape.
    assert ("share_post.json", "posts", "reddit") in got
    assert ("instagram_profile_20260101.json", "profiles", "instagram") in got
    assert ("youtube_comments_1.json", "comments", "youtube") in got
    # One name can feed several entities: 'tiktok_post' is a video shape only.
    assert ("tiktok_post_1.json", "videos", "tiktok") in got
    assert not any(r[0] == "notes.json" for r in got)


def test_error_ledger_reports_parse_errors_without_stopping(spark):
    files = files_df(spark, [
        ("facebook_profile_1.json", "{broken"),
        ("instagram_post_1.json", '[{"post_id": "1"}]'),
    ])
    ledger = bronze_error_ledger(files).collect()
    assert [(r.source_file, r.stage) for r in ledger] == [("facebook_profile_1.json", "parse")]


def test_error_ledger_reports_shape_errors_per_file_and_stage(spark):
    files = files_df(spark, [
        ("fb_post_1.json", '[{"post_id": "1", "num_likes_type": [{"type": 7, "num": 1}]}]'),
        ("tiktok_comment_1.json", '[{"comment_id": "c", "replies": 5}]'),
    ])
    stages = {(r.source_file, r.stage) for r in bronze_error_ledger(files).collect()}
    assert stages == {("fb_post_1.json", "extract_posts"), ("tiktok_comment_1.json", "extract_comments")}


def test_ledger_scans_and_parses_each_file_once(spark, scratch):
    files_df(spark, [("fb_post_1.json", "[]")]).write.parquet(f"{scratch}/files")
    plan = bronze_error_ledger(spark.read.parquet(f"{scratch}/files"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("parseJson") == 1


def test_scan_reads_each_file_once(spark):
    files = files_df(spark, [(f"ig_post_{i}.json", '{"post_id": "%d"}' % i) for i in range(5)])
    assert bronze_scan(files).where(F.col("parsed")).count() == 5


def test_files_stored_in_one_row_group_are_dealt_out(spark, scratch):
    files = [(f"{i}_ig_post.json", f'{{"post_id": "{i}"}}') for i in range(400)]
    path = f"{scratch}/files"
    files_df(spark, files).withColumnRenamed("source_file", "file_name").coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # cuts the table into many pieces, of which one holds all rows
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        read = read_bronze_table(spark, path).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.source_file, r.body) for r in read) == sorted(files)
    assert len({r.task for r in read}) >= spark.sparkContext.defaultParallelism
