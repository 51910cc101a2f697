"""URL filter: a fixed rule list first, then association rules mined from what the list decides.

The list's own decisions label the pages it covers. Frequent combinations of
URL parts that go with one verdict become rules, pruned by support and
confidence, and judge the pages that the list leaves open.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.llm.texts import own_prefix

#: (verdict, host, path prefix)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.col(url).substr(start + 3, F.length(url))).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), else null."""
    chosen = None
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return chosen


def url_tokens() -> Column:
    """Distinct parts of a URL: top domain, registered domain, first two path folders and their first characters."""
    labels = F.split("host", r"\.")
    folders = F.split("path", "/")
    part = lambda tag, value: F.when(F.length(value) > 0, F.concat(F.lit(tag), value))
    first, second = F.try_element_at(folders, F.lit(2)), F.try_element_at(folders, F.lit(3))
    return F.array_compact(F.array(
        part("top:", F.element_at(labels, -1)),
        part("domain:", F.concat_ws(".", F.slice(F.reverse(labels), 1, 2))),
        part("dir1:", first), part("dir2:", second), part("start2:", F.substring(second, 1, 1)),
    ))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules (rule_id, items, verdict, confidence, support) from ``tokens`` to ``verdict``.

    A basket has at most six items, so its frequent combinations are few and
    the rule table's size depends on ``min_support``, not on the input. A rule
    is dropped when a shorter one with the same verdict is as confident.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(
        F.element_at("consequent", 1).startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("="))
    ).select(
        F.array_sort("antecedent").alias("items"), F.expr("substring(consequent[0], 2)").alias("verdict"),
        "confidence", "support",
    )
    shorter = rules.select(F.col("items").alias("i2"), F.col("verdict").alias("v2"), F.col("confidence").alias("c2"))
    needless = (
        (F.col("v2") == F.col("verdict")) & (F.size("i2") < F.size("items")) & (F.col("c2") >= F.col("confidence"))
        & (F.size(F.array_except("i2", "items")) == 0)
    )
    return rules.join(shorter, needless, "left_anti").withColumn("rule_id", F.xxhash64("items", "verdict"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, min_support: float = 0.002,
               min_confidence: float = 0.6, default: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` names the listed rule that decided, else it is null and the mined
    rule with the highest confidence (then support, then most parts) gives the
    verdict. Pages that no rule fits, null URLs among them, get ``default``.
    Columns of ``pages`` with these four names are replaced.
    """
    own = own_prefix(pages)
    tokens, listed, best_of = own + "tokens", own + "listed", own + "best"
    parts = with_url_parts(pages.drop("host", "path", "rule", "verdict")).withColumns(
        {listed: listed_rule(rules), tokens: url_tokens()})
    labelled = parts.where(F.col(listed).isNotNull()).select(F.col(tokens).alias("tokens"), F.col(listed)["verdict"].alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence)
    # Inverted index: each rule is posted under its parts; a basket meets a rule once per shared part.
    postings = mined.select("rule_id", "verdict", "confidence", "support", F.size("items").alias("n"),
                            F.explode("items").alias("token"))
    baskets = parts.where(F.col(listed).isNull()).select(F.col(tokens).alias("tokens")).distinct()
    met = baskets.select("tokens", F.explode("tokens").alias("token")).join(postings, "token").groupBy(
        "tokens", "rule_id", "verdict", "confidence", "support", "n").agg(F.count("*").alias("shared"))
    best = met.where("shared = n").groupBy(F.col("tokens").alias(tokens)).agg(
        F.max(F.struct("confidence", "support", "n", "rule_id", "verdict")).alias(best_of))
    return parts.join(best, tokens, "left").withColumns({
        "rule": F.col(listed)["rule"],
        "verdict": F.coalesce(F.col(listed)["verdict"], F.col(best_of)["verdict"], F.lit(default)),
    }).drop(tokens, listed, best_of)
