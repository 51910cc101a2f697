"""URL routing, request batching and job planning for the collector.

A submission is a comma list of URLs with an optional entity or list of
dataset keys. URLs are split, classified by host, routed to a dataset
through a fixed route table (or inferred from the URL path when no entity is
given) and cut into provider requests. Work that depends on one submission
row only (splitting, inference, grouping a row's URLs into jobs) is done on
that row with array functions, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_lake.functions.text import is_blank, strip
from social_lake.operators.numbering import number_in_order

# Requested entity names and their canonical form.
ENTITY_ALIASES = {
    "profile": "profile", "profiles": "profile",
    "channel": "channel", "channels": "channel",
    "post": "post", "posts": "post",
    "video": "video", "videos": "video",
    "comment": "comment", "comments": "comment",
}

# Supported platforms and the host names (and their subdomains) that belong to them, in test order.
PLATFORM_DOMAINS = [
    ("instagram", ["instagram.com"]),
    ("facebook", ["facebook.com", "fb.com"]),
    ("tiktok", ["tiktok.com"]),
    ("youtube", ["youtube.com", "youtu.be"]),
    ("reddit", ["reddit.com", "redd.it"]),
]

# The fixed route table: (platform, entity) to dataset key.
ROUTES = [
    ("instagram", "profile", "instagram_profile"),
    ("instagram", "post", "instagram_post"),
    ("instagram", "video", "instagram_video"),
    ("instagram", "comment", "instagram_comment"),
    ("facebook", "profile", "facebook_profile"),
    ("facebook", "post", "facebook_post"),
    ("facebook", "video", "facebook_post"),
    ("facebook", "comment", "facebook_comment"),
    ("tiktok", "profile", "tiktok_profile"),
    ("tiktok", "post", "tiktok_video"),
    ("tiktok", "video", "tiktok_video"),
    ("tiktok", "comment", "tiktok_comment"),
    ("youtube", "profile", "youtube_channel"),
    ("youtube", "channel", "youtube_channel"),
    ("youtube", "post", "youtube_video"),
    ("youtube", "video", "youtube_video"),
    ("youtube", "comment", "youtube_comments"),
    ("reddit", "post", "reddit_post"),
    ("reddit", "comment", "reddit_comments"),
]

# Dataset used for URLs whose dataset cannot be inferred when jobs are planned.
FALLBACK_DATASET = "instagram_post"
# Most URLs one provider request may carry.
BATCH_SIZE = 20
# URL positions of one submission that are ranked together in a task.
RANK_RANGE = 50_000

# Host of an http(s) URL: user-info and port removed (test on the lower-cased scheme).
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def split_list(s: Column) -> Column:
    """Comma list as an array: items stripped of whitespace, blanks dropped, order and repeats kept."""
    items = F.transform(F.split(F.coalesce(s, F.lit("")), ","), lambda x: strip(x))
    return F.filter(items, lambda x: x != "")


def normalize_entity(entity: Column) -> Column:
    """Canonical entity; NULL for a blank entity (infer); the cleaned text itself when unknown."""
    e = F.lower(strip(entity))
    mapping = F.create_map(*[F.lit(x) for kv in ENTITY_ALIASES.items() for x in kv])
    return F.when(is_blank(entity), F.lit(None)).otherwise(F.coalesce(F.try_element_at(mapping, e), e))


def entity_is_valid(entity: Column) -> Column:
    return is_blank(entity) | F.lower(strip(entity)).isin(*ENTITY_ALIASES)


def url_scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _SCHEME, 1))


def url_host(url: Column) -> Column:
    """Lower-cased host name; '' when there is none."""
    return F.lower(F.regexp_extract(url, _HOST, 1))


def url_path(url: Column) -> Column:
    """Lower-cased path without query, fragment or ';params' of the last segment."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _PATH, 1)), r";[^/]*$", "")


def url_is_valid(url: Column) -> Column:
    return url_scheme(url).isin("http", "https") & (url_host(url) != "")


def platform_of_host(host: Column) -> Column:
    """Platform whose domain equals the host or is a parent domain of it; look-alikes fail."""
    expr = None
    for platform, domains in PLATFORM_DOMAINS:
        cond = F.lit(False)
        for d in domains:
            cond = cond | (host == d) | host.endswith("." + d)
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    return expr


def classify_platform(url: Column) -> Column:
    """Platform of a URL, NULL when the URL is invalid or its host is unknown."""
    return F.when(url_is_valid(url), platform_of_host(url_host(url)))


def route_key(platform: Column, entity: Column) -> Column:
    """Dataset key of the fixed route table, NULL for an unsupported pair."""
    expr = None
    for p, e, key in ROUTES:
        cond = (platform == p) & (entity == e)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def infer_key(url: Column) -> Column:
    """Dataset inferred from host and path, for URLs sent without an entity. Never a comment dataset."""
    platform = classify_platform(url)
    host, path = url_host(url), url_path(url)
    return (
        F.when(platform == "instagram",
               F.when(path.rlike("/(p|reel|tv)/"), "instagram_post").otherwise("instagram_profile"))
        .when(platform == "facebook",
              F.when(path.contains("/posts/") | path.contains("/photos/") | path.contains("/videos/"),
                     "facebook_post").otherwise("facebook_profile"))
        .when(platform == "reddit", F.lit("reddit_post"))
        .when(platform == "youtube",
              F.when(host.endswith("youtu.be") | (path == "/watch") | path.startswith("/shorts/")
                     | path.startswith("/embed/") | path.startswith("/live/"), "youtube_video")
              .otherwise("youtube_channel"))
        .when(platform == "tiktok",
              F.when(path.contains("/video/"), "tiktok_video").otherwise("tiktok_profile"))
    )


def configured(catalog: DataFrame) -> DataFrame:
    """(dataset_key, dataset_id, is_configured) of the catalog."""
    return catalog.select(
        "dataset_key", "dataset_id", (~is_blank(F.col("dataset_id"))).alias("is_configured")
    )


def lookup(catalog: DataFrame) -> DataFrame:
    """The catalog as a broadcast lookup when its size is proven small, else a plain join side."""
    return configured(catalog)


def explode_urls(submissions: DataFrame) -> DataFrame:
    """One row per URL item of each submission row: (submission_id, url_pos, url, entity_raw)."""
    return submissions.select(
        "submission_id",
        F.col("entity").alias("entity_raw"),
        F.posexplode(split_list(F.col("urls"))).alias("url_pos", "url"),
    ).withColumn("url_pos", F.col("url_pos").cast("bigint"))


def route_urls(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Route every URL item to a platform and dataset, or give the first rejection reason."""
    items = explode_urls(submissions)
    entity = normalize_entity(F.col("entity_raw"))
    platform = classify_platform(F.col("url"))
    staged = items.select(
        "submission_id", "url_pos", "url",
        entity.alias("entity"),
        entity_is_valid(F.col("entity_raw")).alias("entity_ok"),
        url_is_valid(F.col("url")).alias("url_ok"),
        platform.alias("platform"),
    ).withColumn(
        "dataset_key",
        F.when(F.col("entity_ok"), F.when(F.col("entity").isNull(), infer_key(F.col("url")))
               .otherwise(route_key(F.col("platform"), F.col("entity")))),
    )
    joined = staged.join(lookup(catalog), "dataset_key", "left")
    error = (
        F.when(~F.col("entity_ok"), F.lit("invalid_entity"))
        .when(~F.col("url_ok"), F.lit("invalid_url"))
        .when(F.col("platform").isNull(), F.lit("unknown_platform"))
        .when(F.col("dataset_key").isNull(), F.lit("unsupported_route"))
        .when(~F.coalesce(F.col("is_configured"), F.lit(False)), F.lit("not_configured"))
    )
    return joined.select(
        "submission_id", "url_pos", "url", "entity", "platform", "dataset_key", error.alias("error")
    )


def rejected_urls(routed: DataFrame) -> DataFrame:
    """URL items that cannot be routed, with their first reason."""
    return routed.where(F.col("error").isNotNull()).select("submission_id", "url_pos", "url", "error")


def plan_request_batches(routed: DataFrame, catalog: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut the routed URLs of each (submission, dataset) into ordered batches of at most ``size``.

    The batch number is the URL's rank within its group divided by ``size``;
    each batch then groups at most ``size`` URLs, so no group is unbounded.
    URLs are ranked within ranges of their positions, which spreads a very
    large submission over many tasks.
    """
    ok = routed.where(F.col("error").isNull())
    ranked = number_in_order(
        ok, ["submission_id", "dataset_key"], F.expr(f"url_pos div {RANK_RANGE}"), ["url_pos", "url"], "rank",
    ).withColumn("batch_no", F.floor(F.col("rank") / size).cast("bigint"))
    batches = ranked.groupBy("submission_id", "dataset_key", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("rank", "url"))).alias("items")
    )
    urls = F.transform(F.col("items"), lambda x: x["url"])
    body = F.to_json(F.struct(F.transform(F.col("items"), lambda x: F.struct(x["url"].alias("url"))).alias("input")))
    return batches.join(lookup(catalog), "dataset_key", "left").select(
        "submission_id", "dataset_key", "dataset_id", "batch_no", urls.alias("urls"), body.alias("request_body")
    )


def job_id(key: Column, submitted_at: Column, index: Column | None = None) -> Column:
    """``job_<key>_<yyyyMMddHHmmss>`` in UTC, with ``_<index>`` for explicit key lists."""
    ts = F.date_format(submitted_at, "yyyyMMddHHmmss")
    parts = [F.lit("job_"), key, F.lit("_"), ts]
    if index is not None:
        parts += [F.lit("_"), index.cast("string")]
    return F.concat(*parts)


def plan_jobs_inferred(submissions: DataFrame, catalog: DataFrame, source: str) -> DataFrame:
    """One job per dataset inferred from a submission row's URLs, for rows without key overrides.

    Grouping happens inside each row (datasets in order of first appearance,
    URLs in input order), so repeated submission rows give repeated jobs.
    """
    subs = submissions.where(is_blank(F.col("dataset_keys")))
    urls = split_list(F.col("urls"))
    keyed = F.transform(urls, lambda u: F.struct(u.alias("url"), F.coalesce(infer_key(u), F.lit(FALLBACK_DATASET)).alias("key")))
    rows = subs.select("submission_id", "submitted_at", keyed.alias("keyed"))
    keys = F.array_distinct(F.transform(F.col("keyed"), lambda x: x["key"]))
    groups = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("dataset"),
            F.transform(F.filter(F.col("keyed"), lambda x: x["key"] == k), lambda x: x["url"]).alias("urls"),
        ),
    )
    jobs = rows.select("submission_id", "submitted_at", F.explode(groups).alias("g")).select(
        "submission_id", "submitted_at", F.col("g.dataset").alias("dataset"), F.col("g.urls").alias("urls")
    )
    out = jobs.join(lookup(catalog), jobs["dataset"] == F.col("dataset_key"), "left")
    return out.select(
        "submission_id",
        job_id(F.col("dataset"), F.col("submitted_at")).alias("id"),
        F.lit(source).alias("source"),
        "dataset",
        "dataset_id",
        "urls",
        F.when(~F.coalesce(F.col("is_configured"), F.lit(False)), F.lit("not_configured")).alias("error"),
    )


def plan_jobs_override(submissions: DataFrame, catalog: DataFrame, source: str) -> DataFrame:
    """Jobs for rows naming dataset keys: every listed key gets all of the row's URLs."""
    subs = submissions.where(~is_blank(F.col("dataset_keys")))
    rows = subs.select(
        "submission_id", "submitted_at", split_list(F.col("urls")).alias("urls"),
        F.posexplode(split_list(F.col("dataset_keys"))).alias("key_pos", "dataset"),
    ).withColumn("key_pos", F.col("key_pos").cast("bigint"))
    out = rows.join(lookup(catalog), rows["dataset"] == F.col("dataset_key"), "left")
    error = (
        F.when(F.size("urls") == 0, F.lit("no_urls"))
        .when(F.col("dataset_key").isNull(), F.lit("unknown_dataset"))
        .when(~F.col("is_configured"), F.lit("not_configured"))
    )
    return out.select(
        "submission_id",
        "key_pos",
        job_id(F.col("dataset"), F.col("submitted_at"), F.col("key_pos")).alias("id"),
        F.lit(source).alias("source"),
        "dataset",
        "dataset_id",
        "urls",
        error.alias("error"),
    )


# Reference SQL (DuckDB dialect, over a view named dataset_catalog) stating what
# catalog_route_check returns: every fixed route with its catalog presence and
# whether some catalog row gives it a non-blank dataset id.
CATALOG_ROUTE_CHECK_SQL = """
WITH routes(platform, entity, dataset_key) AS (VALUES {routes}),
cat AS (
    SELECT dataset_key,
           bool_or(coalesce(regexp_matches(dataset_id, '\\S'), false)) AS is_configured
    FROM dataset_catalog GROUP BY dataset_key
)
SELECT r.platform, r.entity, r.dataset_key,
       c.dataset_key IS NOT NULL AS in_catalog,
       coalesce(c.is_configured, false) AS configured
FROM routes r LEFT JOIN cat c USING (dataset_key)
""".format(routes=", ".join(f"('{p}', '{e}', '{k}')" for p, e, k in ROUTES))


def catalog_route_check(catalog: DataFrame) -> DataFrame:
    """Each route of the fixed table with whether its dataset is in the catalog and configured."""
    spark = catalog.sparkSession
    routes = spark.createDataFrame(ROUTES, "platform string, entity string, dataset_key string")
    cat = configured(catalog).groupBy("dataset_key").agg(F.max("is_configured").alias("is_configured"))
    return routes.join(cat, "dataset_key", "left").select(
        "platform",
        "entity",
        "dataset_key",
        F.col("is_configured").isNotNull().alias("in_catalog"),
        F.coalesce(F.col("is_configured"), F.lit(False)).alias("configured"),
    )


def job_messages(jobs: DataFrame) -> DataFrame:
    """Queue message bodies ``{id, source, data: {dataset, dataset_id, urls}}`` of planned jobs without error."""
    ok = jobs.where(F.col("error").isNull())
    body = F.to_json(
        F.struct(
            F.col("id"), F.col("source"),
            F.struct(F.col("dataset"), F.col("dataset_id"), F.col("urls")).alias("data"),
        )
    )
    return ok.select(F.col("id").alias("payload_id"), "dataset", F.size("urls").cast("bigint").alias("url_count"),
                     body.alias("body"))


def publish_jobs(jobs: DataFrame, queue_dir: str, batch_id: int) -> DataFrame:
    """Append one message per planned job to the queue folder and return receipts.

    The batch is written as partition ``batch_id=<n>`` with overwrite, and a
    message id is a hash of the batch, the body and its occurrence number, so
    publishing the same batch again yields the same messages, not copies.
    """
    msgs = job_messages(jobs)
    occurrence = F.row_number().over(Window.partitionBy("body").orderBy("payload_id"))
    msgs = msgs.withColumn("occurrence", occurrence).withColumn(
        "message_id",
        F.sha2(F.concat_ws("|", F.lit(str(batch_id)), F.col("body"), F.col("occurrence").cast("string")), 256),
    )
    path = f"{queue_dir.rstrip('/')}/batch_id={batch_id}"
    msgs.select("message_id", "payload_id", "dataset", "url_count", "body").write.mode("overwrite").parquet(path)
    return msgs.sparkSession.read.parquet(path).select("payload_id", "message_id", "dataset", "url_count")
