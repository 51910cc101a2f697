"""The engagement forecast and the spam model, on posts and comments made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from social_lake.plans import forecast, spam

SNAPSHOTS = "post_key LONG, platform STRING, date_posted TIMESTAMP, observed_at TIMESTAMP, impressions_total LONG, is_final BOOLEAN"
START = datetime(2026, 1, 1)


def _post(key: int, r: random.Random) -> list[tuple]:
    """A post whose count nears its final size at the pace of its platform."""
    platform, pace = (("tiktok", 12), ("reddit", 40))[key % 2]
    posted, size = START + timedelta(days=key // 2), r.randrange(200, 5000)
    hours = [r.uniform(1, 5), r.uniform(5, 24), r.uniform(24, 100)]
    rows = [(key, platform, posted, posted + timedelta(hours=h), round(size * (1 - math.exp(-h / pace))), False) for h in hours]
    return [*rows, (key, platform, posted, posted + timedelta(days=30), size, True)]


@pytest.fixture(scope="module")
def snapshots(spark):
    r = random.Random(1)
    rows = [row for key in range(320) for row in _post(key, r) if row[3] < START + timedelta(days=170)]
    rows += [(900, "new", START + timedelta(days=150), START + timedelta(days=151), None, False),
             (901, "new", START + timedelta(days=150), START + timedelta(days=151), 0, False)]
    return spark.createDataFrame(rows, SNAPSHOTS)


def test_forecasts_of_later_posts_beat_the_last_count_seen(snapshots):
    told = forecast.forecast(forecast.early_snapshots(snapshots, "impressions_total").cache())
    rows = told.collect()
    times = {role: [r.observed_at for r in rows if r.role == role] for role in ("learned", "held_out", "open")}
    assert max(times["learned"]) < min(times["held_out"]) and times["open"]
    errors = forecast.forecast_errors(told).collect()
    assert {r.platform for r in errors} == {"tiktok", "reddit"}
    young = [r for r in errors if r.day == 0]
    assert young and all(r.forecast_error < r.last_seen_error / 2 for r in young)
    assert all(r.forecast >= 0 for r in rows) and [r.seen for r in rows if r.post_key == 901] == [0]
    assert not [r for r in rows if r.post_key == 900]


def test_features_know_nothing_of_later_snapshots(snapshots):
    features = ["post_key", "observed_at", "seen", "size", "age", "pace"]
    whole = forecast.early_snapshots(snapshots, "impressions_total").where("hours < 24").select(*features)
    young = snapshots.where("is_final OR unix_micros(observed_at) - unix_micros(date_posted) < 24 * 3.6e9")
    cut = forecast.early_snapshots(young, "impressions_total").select(*features)
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()


def test_without_finished_posts_the_last_count_is_the_forecast(snapshots):
    told = forecast.forecast(forecast.early_snapshots(snapshots.where("NOT is_final"), "impressions_total"))
    assert told.where("forecast <> seen OR role <> 'open'").isEmpty() and not told.isEmpty()
    assert forecast.forecast(forecast.early_snapshots(snapshots.limit(0), "impressions_total")).isEmpty()


def test_spam_is_found_among_unknown_authors(spark):
    r = random.Random(2)
    nice, offers = ["lovely", "river", "trail", "photo", "city", "morning"], ["cheap watches", "w1n a pr1ze", "free followers"]
    rows = []
    for author in range(160):
        bad = author % 4 == 0
        for i in range(6 if bad else 2):
            text = f"{r.choice(offers)} {r.choice(nice)}, see shop{author}.example.com" if bad else " ".join(r.choices(nice, k=4))
            reviewed = r.random() < 0.8
            rows.append((len(rows), "reddit", author, i, START + timedelta(hours=i), text, bad if reviewed else None))
    rows += [(9000, "reddit", 900, 1, START, None, None), (9001, "reddit", 901, 1, START, "", False)]
    comments = spark.createDataFrame(rows, "comment_key LONG, platform STRING, author_key LONG, post_key LONG, "
                                           "date_posted TIMESTAMP, comment_text STRING, is_spam BOOLEAN")
    features = spam.comment_features(comments).cache()
    scored = spam.score_comments(features)
    assert scored.count() == len(rows) and scored.where("score IS NULL").isEmpty()
    sides = scored.groupBy("author_key").agg(F.count_distinct("held_out").alias("n"))
    assert sides.where("n > 1").isEmpty()
    quality = spam.spam_quality(scored).first()
    assert quality.spam > 5 and quality.precision > 0.9 and quality.recall > 0.9
    unknown = spam.score_comments(features.where("NOT coalesce(is_spam, false)"))
    assert unknown.where("score IS NOT NULL").isEmpty() and unknown.count() > 0
