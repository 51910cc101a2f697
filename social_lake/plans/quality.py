"""What records carry, and what the silver tables lose of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.functions.json import is_string, kind, text
from social_lake.functions.text import is_blank
from social_lake.operators.dispatch import ENTITIES, FILE_FRAGMENTS, platform_of
from social_lake.operators.extract import item_column
from social_lake.operators.normalize import mapped_keys, typed_column
from social_lake.plans.history import file_time
from social_lake.schemas import SILVER
from social_lake.sources.bronze import explode_records, parse_documents


def coercion_losses(latest: DataFrame, entity: str) -> DataFrame:
    """Per platform and typed column of a silver table: values filled as collected, and those that typing turns into null.

    ``latest`` holds the de-duplicated rows with their values as collected.
    Null, empty and blank values don't count as filled; 0, false, lists and
    objects do. ``example`` is one of the lost values. All columns are counted
    in one pass with partial sums per platform, and then turned into rows.
    """
    counts, names = [], []
    for name, typ in SILVER[entity]:
        if typ == "string":
            continue
        raw, ready = F.col(f"_v_{name}"), F.col(f"_r_{name}")
        value, filled = F.lit(None).cast("string"), F.lit(False)
        if f"_v_{name}" in latest.columns:
            value = text(raw)
            filled = raw.isNotNull() & ~F.is_variant_null(raw) & ~(is_string(raw) & is_blank(value))
        if f"_r_{name}" in latest.columns:
            filled = F.when(F.col(f"_is_r_{name}"), ready.isNotNull()).otherwise(filled)
        lost = F.coalesce(filled, F.lit(False)) & typed_column(entity, name, SILVER[entity], item_column(entity)).isNull()
        names.append(name)
        counts.append(F.struct(F.count_if(filled).alias("filled"), F.count_if(lost).alias("lost"),
                               F.max(F.when(lost, value)).alias("example")).alias(name))
    by_platform = latest.groupBy("platform").agg(*counts)
    found = by_platform.select("platform", F.explode(F.array(*(
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias("of")) for n in names))).alias("c"))
    return found.where("c.of.filled > 0").select(
        F.lit(entity).alias("entity"), "platform", "c.column_name", "c.of.filled", "c.of.lost", "c.of.example")


def field_drift(files: DataFrame) -> DataFrame:
    """The fields that records of each shape carry, by JSON type, and whether the silver tables use them.

    A record counts for every entity that its file's name selects. ``first_seen``
    and ``last_seen`` come from the times in file names. Fields are counted per
    combination of entities, with partial sums, before these are told apart.
    """
    shapes = F.filter(F.array(*(
        F.struct(F.lit(e).alias("entity"), platform_of(e, F.col("source_file")).alias("platform")) for e in ENTITIES)),
        lambda s: s["platform"].isNotNull())
    named = files.withColumn("shapes", shapes).where(F.size("shapes") > 0).withColumn("seen", file_time(F.col("source_file")))
    fields = explode_records(parse_documents(named), "shapes", "seen").select(
        "shapes", "seen", F.explode(F.col("record").cast("map<string, variant>")).alias("field", "value"))
    counts = fields.groupBy("shapes", "field", F.coalesce(kind(F.col("value")), F.lit("null")).alias("json_type")).agg(
        F.count("*").alias("records"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    totals = counts.select(F.explode("shapes").alias("shape"), "field", "json_type", "records", "first_seen", "last_seen").groupBy(
        "shape.entity", "shape.platform", "field", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    mapped = F.lit(False)
    for entity in ENTITIES:
        for platform, _ in FILE_FRAGMENTS[entity]:
            mapped = mapped | ((F.col("entity") == entity) & (F.col("platform") == platform)
                               & F.col("field").isin(mapped_keys(entity, platform)))
    return totals.select("entity", "platform", "field", "json_type", "records", mapped.alias("mapped"), "first_seen", "last_seen")
