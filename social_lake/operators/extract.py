"""Bronze documents to un-deduplicated entity rows, plus the extractor error ledger.

All work on a file happens on its own row: the first record that breaks an
extractor is located with higher-order functions over the document's array
before it is exploded, so truncating "the rest of the file" needs no shuffle.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.functions.json import as_array, field, is_object
from social_lake.operators import normalize as N
from social_lake.operators.dispatch import ENTITIES, platform_of, selects_entity
from social_lake.schemas import SILVER
from social_lake.sources.bronze import document_elements

_REASONS = {
    "posts": "reaction list is not iterable or has a reaction type that is not text",
    "comments": "URL or thread id is not text",
    "replies": "replies is not a list",
    "reply": "reply URL is not text",
    "videos": "profile URL is not text",
    "profiles": "profile URL is not text",
}


def _point(pos: Column, sub: int | Column, reason: str) -> Column:
    return F.struct(
        pos.cast("bigint").alias("pos"), F.lit(sub).cast("bigint").alias("sub") if isinstance(sub, int)
        else sub.cast("bigint").alias("sub"), F.lit(reason).alias("reason")
    )


_FAILURE_CACHE: dict = {}


def failure_point_of(entity: str) -> Column:
    """:func:`failure_point` over the ``platform`` and ``doc`` columns, built once per Spark context."""
    key = (id(SparkContext._active_spark_context), entity)
    if key not in _FAILURE_CACHE:
        _FAILURE_CACHE[key] = failure_point(entity, F.col("platform"), F.col("doc"))
    return _FAILURE_CACHE[key]


def failure_point(entity: str, platform: Column, doc: Column) -> Column:
    """First place where the extractor of ``entity`` breaks on this document, or NULL.

    The point is ``(record position, sub position, reason)``: sub -1 means the
    record's own row is lost, sub j that rows from reply j on are lost.
    """
    elems = document_elements(doc)

    def at(x: Column, i: Column) -> Column:
        if entity == "comments":
            replies = as_array(field(x, "replies"))
            first_bad_reply = F.array_min(
                F.transform(replies, lambda y, j: F.when(is_object(y) & N.reply_breaks(platform, y), j))
            )
            return (
                F.when(~is_object(x), F.lit(None))
                .when(N.comment_breaks(platform, x), _point(i, -1, _REASONS["comments"]))
                .when(N.replies_break(platform, x), _point(i, 0, _REASONS["replies"]))
                .when(first_bad_reply.isNotNull(), _point(i, first_bad_reply, _REASONS["reply"]))
            )
        breaks = N.BREAKS[entity](platform, x)
        return F.when(is_object(x) & breaks, _point(i, -1, _REASONS[entity]))

    return F.array_min(F.transform(elems, at))


def _kept(fail: Column, record_pos: Column, reply_pos: Column | None = None) -> Column:
    if reply_pos is None:
        return fail.isNull() | (record_pos < fail["pos"])
    return (
        fail.isNull()
        | (record_pos < fail["pos"])
        | ((record_pos == fail["pos"]) & (reply_pos < fail["sub"]))
    )


def entity_files(docs: DataFrame, entity: str) -> DataFrame:
    """Parsed documents whose name selects ``entity``, with their platform and failure point."""
    platform = platform_of(entity, F.col("source_file"))
    return (
        docs.where(selects_entity(entity, F.col("source_file")) & F.col("parsed"))
        .withColumn("platform", platform)
        .withColumn("fail", failure_point_of(entity))
    )


def carried(entity: str) -> list[str]:
    """Columns that order the rows of an entity: file, record and, for comments, reply."""
    return ["source_file", "record_pos", *(["reply_pos"] if entity == "comments" else [])]


def item_column(entity: str) -> str | None:
    """The column of a row's own record where that is not the file's record."""
    return "item" if entity == "comments" else None


def entity_rows(docs: DataFrame, entity: str) -> DataFrame:
    """Typed rows of ``entity`` in silver column order, before de-duplication.

    Carries the columns of :func:`carried`, so that callers can order rows.
    """
    return N.typed_values(entity, untyped_rows(docs, entity), SILVER[entity], carried(entity), item_column(entity))


def untyped_rows(docs: DataFrame, entity: str) -> DataFrame:
    """Rows of ``entity`` with their values as collected, to be typed later.

    Carries ``record_pos`` (and ``reply_pos`` for comments, -1 on a comment's own
    row) so that callers can order rows by (source_file, record_pos, reply_pos).
    """
    records = entity_files(docs, entity).select(
        "source_file",
        "platform",
        "fail",
        F.posexplode(document_elements(F.col("doc"))).alias("record_pos", "record"),
    ).where(is_object(F.col("record")))
    return record_rows(records, entity)


def record_rows(records: DataFrame, entity: str) -> DataFrame:
    """:func:`untyped_rows` from (source_file, platform, fail, record_pos, record) rows of the entity's files."""
    schema = SILVER[entity]
    if entity != "comments":
        kept = records.where(_kept(F.col("fail"), F.col("record_pos"))).withColumn(
            "record_pos", F.col("record_pos").cast("bigint")
        )
        return N.entity_values(entity, kept, schema, carried(entity))
    replies = F.coalesce(
        F.when(F.col("platform").isin(*N.REPLIES), as_array(field(F.col("record"), "replies"))),
        F.array().cast("array<variant>"),
    )
    items = F.concat(
        F.array(F.struct(F.lit(-1).alias("reply_pos"), F.col("record").alias("item"))),
        F.transform(replies, lambda y, j: F.struct(j.alias("reply_pos"), y.alias("item"))),
    )
    rows = (
        records.select("source_file", "platform", "fail", "record_pos", "record", F.explode(items).alias("it"))
        .select(
            "source_file", "platform", "fail", "record_pos", "record",
            F.col("it.reply_pos").cast("bigint").alias("reply_pos"), F.col("it.item").alias("item"),
        )
        .where(is_object(F.col("item")))
        .where(_kept(F.col("fail"), F.col("record_pos"), F.col("reply_pos")))
    )
    rows = rows.withColumn("record_pos", F.col("record_pos").cast("bigint"))
    return N.entity_values(entity, rows, schema, carried(entity), item_column(entity))


def parse_failure_reason(body: Column) -> Column:
    return (
        F.when(body.isNull() | (F.length(F.trim(body)) == 0), F.lit("empty file"))
        .when(~F.is_valid_utf8(body), F.lit("invalid UTF-8"))
        .otherwise(F.lit("not exactly one JSON value (malformed, truncated, several values or trailing text)"))
    )


def _outcomes(entities: tuple[str, ...] = ENTITIES) -> Column:
    """Per entity: its platform by the file's name, and where its extractor breaks on the document.

    Every parsed file is offered to the post extractor, which reads reactions
    from any record. The other extractors only look at files named for them.
    """
    found = []
    for entity in entities:
        platform = platform_of(entity, F.col("source_file"))
        offered = F.col("parsed") if entity == "posts" else F.col("parsed") & platform.isNotNull()
        found.append(F.struct(
            F.lit(entity).alias("entity"), platform.alias("platform"),
            F.when(offered, failure_point(entity, platform, F.col("doc"))).alias("fail"),
        ))
    return F.array(*found)


def _failures(outcomes: Column) -> Column:
    """ARRAY<(stage, error)> of a file, from whether it parsed and its :func:`_outcomes`."""
    unparsed = F.array(F.struct(F.lit("parse").alias("stage"), parse_failure_reason(F.col("body")).alias("error")))
    broken = F.transform(F.filter(outcomes, lambda o: o["fail"].isNotNull()), lambda o: F.struct(
        F.concat(F.lit("extract_"), o["entity"]).alias("stage"),
        F.format_string("record %d: %s", o["fail"]["pos"], o["fail"]["reason"]).alias("error"),
    ))
    return F.when(~F.col("parsed"), unparsed).otherwise(broken)


def error_ledger(docs: DataFrame) -> DataFrame:
    """(source_file, stage, error): one row per unparsable file, and one per file and
    extractor whose records break it."""
    found = docs.withColumn("outcomes", _outcomes()).select("source_file", F.explode(_failures(F.col("outcomes"))).alias("f"))
    return found.select("source_file", "f.stage", "f.error")


#: Rows of :func:`file_parts`. ``part`` is an entity, or FILES for the file itself.
PARTS = (
    "source_file string, parsed boolean, failures array<struct<stage: string, error: string>>, platform string, "
    "fail struct<pos: bigint, sub: bigint, reason: string>, record_pos int, record variant, part string"
)
FILES = "files"


def file_parts(docs: DataFrame, entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """Everything that the silver tables of ``entities`` and their ledger need of each file, in one pass.

    One row per file with its failures (``part`` FILES), and one per record
    for every entity that the file's name selects.
    """
    outcomes = docs.withColumn("outcomes", _outcomes(entities)).withColumn("failures", _failures(F.col("outcomes")))
    file = F.struct(F.lit(FILES).alias("entity"), F.lit(None).cast("string").alias("platform"),
                    F.lit(None).cast("struct<pos: bigint, sub: bigint, reason: string>").alias("fail"))
    chosen = F.filter("outcomes", lambda o: F.col("parsed") & o["platform"].isNotNull())
    is_file = F.col("p.entity") == FILES
    return outcomes.select(
        "source_file", "parsed", "failures", "doc", F.explode(F.concat(F.array(file), chosen)).alias("p"),
    ).select(
        "source_file", "parsed", F.when(is_file, F.col("failures")).alias("failures"), "p.platform", "p.fail",
        F.col("p.entity").alias("part"),
        F.posexplode_outer(F.when(~is_file, document_elements(F.col("doc")))).alias("record_pos", "record"),
    ).where((F.col("part") == FILES) | is_object(F.col("record")))
