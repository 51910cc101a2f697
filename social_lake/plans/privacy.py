"""Removal of everything collected of accounts that have gone private."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.functions.json import as_array, is_object
from social_lake.functions.text import is_blank
from social_lake.operators.dispatch import ENTITIES
from social_lake.operators.extract import FILES, carried, item_column, record_rows
from social_lake.operators.normalize import typed_values
from social_lake.plans.analytics import normalized_handle
from social_lake.plans.refresh import part_errors, part_rows, write_parts
from social_lake.plans.silver import latest_typed
from social_lake.schemas import SILVER
from social_lake.sources.bronze import document_elements


def _by_id(account_id: Column) -> Column:
    return F.when(~is_blank(account_id), F.concat(F.lit("id "), account_id))


def _by_handle(handle: Column) -> Column:
    plain = normalized_handle(handle)
    return F.when(~is_blank(plain), F.concat(F.lit("handle "), plain))


def private_accounts(parts: DataFrame) -> DataFrame:
    """(platform, account) keys, by id and by handle, of profiles whose latest snapshot is private."""
    private = latest_typed(part_rows(parts, "profiles"), "profiles").where(F.col("is_private") & ~is_blank(F.col("profile_id")))
    keys = F.array(_by_id(F.col("profile_id")), _by_handle(F.col("profile_handle")))
    return private.select("platform", F.explode(keys).alias("account")).where("account IS NOT NULL").distinct()


def _owned(parts: DataFrame, entity: str) -> DataFrame:
    """The account behind every record and reply, those behind a record that breaks its extractor included."""
    records = parts.where(F.col("part") == entity).withColumn("fail", F.lit(None).cast(parts.schema["fail"].dataType))
    rows = typed_values(entity, record_rows(records, entity), SILVER[entity], carried(entity), item_column(entity))
    account = _by_id(F.col("profile_id")) if entity == "profiles" else F.coalesce(
        _by_id(F.col("author_id")), _by_handle(F.col("author_handle")))
    reply_pos = F.col("reply_pos") if entity == "comments" else F.lit(-1).cast("bigint")
    return rows.select("source_file", "record_pos", reply_pos.alias("reply_pos"), "platform", account.alias("account"))


def _json_list(items: Column) -> Column:
    texts = F.transform(items, lambda x: F.coalesce(F.to_json(x), F.lit("null")))
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))


def _without(doc: Column, records: Column, replies: Column) -> Column:
    """The document as JSON text without the records at these positions and without these (record_pos, reply_pos) replies."""
    def trimmed(x: Column, i: Column) -> Column:
        gone = F.transform(F.filter(replies, lambda r: r["record_pos"] == i), lambda r: r["reply_pos"])
        kept = F.filter(as_array(F.try_variant_get(x, "$['replies']", "variant")), lambda _, j: ~F.array_contains(gone, j.cast("bigint")))
        fields = F.transform_values(x.cast("map<string, variant>"), lambda k, v: F.when(k == "replies", F.parse_json(_json_list(kept))).otherwise(v))
        return F.when(F.size(gone) > 0, F.parse_json(F.to_json(fields))).otherwise(x)

    left = F.filter(F.transform(document_elements(doc), lambda x, i: F.struct(i.cast("bigint").alias("at"), trimmed(x, i.cast("bigint")).alias("x"))),
                    lambda e: ~F.array_contains(records, e["at"]))
    left = F.transform(left, lambda e: e["x"])
    return F.when(is_object(doc) & (F.size(left) == 1), F.to_json(F.try_element_at(left, F.lit(1)))).otherwise(_json_list(left))


def purge_private_accounts(files: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Landed files without the records and replies of accounts that have gone private, and the files that can't be parsed.

    The first table has (source_file, body, parsed, records_removed,
    replies_removed), the second (source_file, error). A record belongs to an
    account by its id or, where it names no author id, by the author's handle.
    Files that lose nothing keep their text as it is; in others the rest keeps
    its values and order. Parsed records are written to ``work_dir``.
    """
    # Files are told apart by name and content; the zero character keeps them in the order of their names.
    tagged = files.withColumn("name", F.col("source_file")).withColumn(
        "source_file", F.concat("source_file", F.lit("\0"), F.md5(F.coalesce("body", F.lit("")).cast("binary"))))
    parts = write_parts(tagged.select("source_file", "body"), work_dir)
    owned = reduce(DataFrame.unionByName, [_owned(parts, entity) for entity in ENTITIES])
    found = owned.join(private_accounts(parts), ["platform", "account"], "left_semi")
    is_reply = F.col("reply_pos") >= 0
    removed = found.groupBy("source_file").agg(
        F.collect_set(F.when(~is_reply, F.col("record_pos"))).alias("records"),
        F.collect_set(F.when(is_reply, F.struct("record_pos", "reply_pos"))).alias("replies"))
    removed = removed.withColumn("replies", F.filter("replies", lambda r: ~F.array_contains("records", r["record_pos"])))
    parsed = parts.where(F.col("part") == FILES).select("source_file", "parsed").distinct()
    doc = F.when(F.col("records").isNotNull(), F.try_parse_json("body"))
    purged = tagged.join(parsed.join(removed, "source_file", "left"), "source_file").withColumn("doc", doc).select(
        F.col("name").alias("source_file"),
        F.when(F.col("records").isNotNull(), _without(F.col("doc"), F.col("records"), F.col("replies"))).otherwise(F.col("body")).alias("body"),
        "parsed", *(F.coalesce(F.size(c), F.lit(0)).cast("bigint").alias(f"{c}_removed") for c in ("records", "replies")))
    unparsed = part_errors(parts).where("stage = 'parse'").select(F.split_part("source_file", F.lit("\0"), F.lit(1)).alias("source_file"), "error")
    return purged, unparsed
