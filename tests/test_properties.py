"""Properties of the jobs over the shared collection tables (smallest scale)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from social_lake import jobs
from social_lake.functions.text import is_blank
from social_lake.schemas import ID_COLUMN, SILVER


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("entity", ["posts", "comments", "videos", "profiles"])
def test_silver_keys_are_unique_and_schema_is_exact(spark, sf_small, entity):
    df = getattr(jobs, f"silver_{entity}")(spark, sf_small)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        (n, "timestamp" if t == "timestamp" else t) for n, t in SILVER[entity]
    ]
    keyed = df.where(~is_blank(F.col(ID_COLUMN[entity])))
    assert keyed.groupBy("platform", ID_COLUMN[entity]).count().where("count > 1").count() == 0


def test_silver_posts_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _bag(jobs.silver_posts(spark, sf_small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _bag(jobs.silver_posts(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_valid_and_error_records_add_up_to_parsed_records(spark, sf_small):
    parsed = jobs.parse_responses(spark, sf_small).where(F.col("record_pos").isNotNull())
    split = jobs.split_response_records(spark, sf_small)
    assert split.count() == parsed.count()


def test_routed_and_rejected_partition_the_url_items(spark, sf_small):
    routed = jobs.route_urls(spark, sf_small)
    rejected = jobs.rejected_urls(spark, sf_small)
    ok = routed.where(F.col("error").isNull()).count()
    assert ok + rejected.count() == routed.count()


def test_batches_concatenate_back_to_the_routed_urls(spark, sf_small):
    routed = jobs.route_urls(spark, sf_small).where(F.col("error").isNull())
    batches = jobs.plan_request_batches(spark, sf_small)
    assert batches.where(F.size("urls") > 20).count() == 0
    flat = batches.select("submission_id", "dataset_key", F.explode("urls").alias("url"))
    assert _bag(flat) == _bag(routed.select("submission_id", "dataset_key", "url"))


def test_refresh_counts_match_the_silver_jobs(spark, sf_small):
    counts = {r.entity: r.rows for r in jobs.bronze_to_silver_refresh(spark, sf_small).collect()}
    assert counts["posts"] == jobs.silver_posts(spark, sf_small).count()
    assert counts["errors"] == jobs.bronze_error_ledger(spark, sf_small).count()
