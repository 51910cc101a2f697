"""Forecasts of a post's final counts from the snapshots of its first days."""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["impressions_total", "comments_total", "shares_total"]
#: What the logarithm of the growth still to come depends on. Platforms grow at paces of their own.
GROWTH = "growth ~ platform + age + age2 + age3 + platform:age + platform:age2 + size + pace + pace:age"


def early_snapshots(snapshots: DataFrame, metric: str, share: float = 0.6) -> DataFrame:
    """One row per post and hour before its final count, with what was known of ``metric`` at that time.

    ``final`` is the count of the post's final snapshot, null while there is
    none. ``role`` splits posts by time: those whose final count was known at
    ``share`` of the period that the table covers are ``learned`` from, those
    published later are ``held_out``, and those between are ``between``. Posts
    without a final count are ``open``.

    Only the last snapshot of each hour counts, so a post that is scraped
    without pause has no more rows than hours.
    """
    known = snapshots.where(F.col(metric).isNotNull())
    first, last = snapshots.agg(F.min("date_posted"), F.max("observed_at")).first()
    cut = F.lit(first + (last - first) * share if first else None).cast("timestamp")
    finals = known.where("is_final").groupBy("post_key").agg(
        F.max_by(metric, "observed_at").alias("final"), F.max("observed_at").alias("final_at"))
    hourly = known.where("NOT is_final").groupBy("post_key", F.date_trunc("hour", "observed_at").alias("hour")).agg(
        F.max_by(F.struct("platform", "date_posted", "observed_at", F.col(metric).alias("seen")), "observed_at").alias("s"))
    rows = hourly.select("post_key", "s.*")
    hours = (F.unix_micros("observed_at") - F.unix_micros("date_posted")) / 3.6e9
    before = Window.partitionBy("post_key").orderBy("observed_at")
    size, age = F.log1p("seen"), F.log1p(F.greatest("hours", F.lit(0.0)))
    # How fast the count grew with the logarithm of the age since the snapshot before, or since publication.
    pace = (F.col("size") - F.coalesce(F.lag("size").over(before), F.lit(0.0))) / F.greatest(
        F.col("age") - F.coalesce(F.lag("age").over(before), F.lit(0.0)), F.lit(0.05))
    described = rows.withColumn("hours", hours).withColumns({"size": size, "age": age}).withColumns({
        "age2": F.pow("age", F.lit(2)), "age3": F.pow("age", F.lit(3)), "pace": pace})
    role = (
        F.when(F.col("final").isNull(), "open").when(F.col("final_at") < cut, "learned")
        .when(F.col("date_posted") >= cut, "held_out").otherwise("between")
    )
    return described.join(finals, "post_key", "left").withColumns(
        {"growth": F.log1p("final") - F.col("size"), "role": role, "metric": F.lit(metric)})


def forecast(early: DataFrame) -> DataFrame:
    """(metric, platform, post_key, observed_at, hours, seen, forecast, final, role) for every row of :func:`early_snapshots`.

    A linear model of the growth still to come, fitted in one distributed
    pass. Without posts to learn from, the last count seen is the forecast.
    ``early`` is read several times and should be stored.
    """
    learned = early.where("role = 'learned'")
    if learned.isEmpty():
        told = early.withColumn("prediction", F.lit(0.0))
    else:
        # Platforms that no finished post is from get the forecast of the others.
        prepared = RFormula(formula=GROWTH, handleInvalid="keep").fit(learned)
        model = LinearRegression(regParam=1e-3, solver="normal", maxIter=10).fit(prepared.transform(learned))
        told = model.transform(prepared.transform(early.drop("growth")))
    count = F.greatest(F.round(F.expm1(F.col("size") + F.col("prediction"))), F.lit(0)).cast("bigint")
    return told.select("metric", "platform", "post_key", "observed_at", "hours", "seen", count.alias("forecast"), "final", "role")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """How far forecasts of held-out posts are off, next to taking the last count seen for the final one.

    Errors are mean absolute differences of logarithms: 0.1 is about ten
    percent. One row per metric, platform and day of age.
    """
    off = lambda guess: F.avg(F.abs(F.log1p(guess) - F.log1p("final")))
    return forecasts.where("role = 'held_out'").groupBy(
        "metric", "platform", F.floor(F.col("hours") / 24).cast("int").alias("day")
    ).agg(F.count("*").alias("snapshots"), off("forecast").alias("forecast_error"), off("seen").alias("last_seen_error"))
