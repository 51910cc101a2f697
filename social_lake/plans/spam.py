"""A model of spam comments, from their text and their author's behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits and signs that stand for letters in disguised words, and these letters.
DISGUISES = ("013457@$", "oieastas")
# A web address, also with blanks around its dots, or an account name with an underscore.
CONTACT = r"\p{L}{2,}\s?\.\s?\p{L}{2,}|\w+_\w+"
SIGNS = ["contact", "disguised", "capitals", "tags", "length"]
BEHAVIOUR = ["comments", "posts", "per_day", "repeats", *(f"mean_{s}" for s in SIGNS)]


def is_held_out(author: Column) -> Column:
    """A fifth of all authors, with all of their comments."""
    return F.pmod(F.xxhash64(author), F.lit(5)) == 0


def comment_features(comments: DataFrame) -> DataFrame:
    """Words, signs of advertising and the author's behaviour for every comment.

    Behaviour comes from all comments of an author, reviewed or not, and never
    from verdicts. Null texts count as empty.
    """
    text = F.coalesce("comment_text", F.lit(""))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))
    described = comments.select(
        "comment_key", "platform", "author_key", "post_key", "date_posted", "is_spam",
        F.regexp_extract_all(F.translate(F.lower(text), *DISGUISES), F.lit(r"\p{L}+"), 0).alias("words"),
        text.rlike(CONTACT).cast("double").alias("contact"),
        F.lower(text).rlike(r"\p{L}\d+\p{L}").cast("double").alias("disguised"),
        share(r"[^\p{Lu}]").alias("capitals"),
        F.size(F.regexp_extract_all(text, F.lit("#"), 0)).cast("double").alias("tags"),
        F.log1p(F.length(text)).alias("length"),
    )
    authors = described.groupBy("author_key").agg(
        F.log1p(F.count("*")).alias("comments"), F.log1p(F.approx_count_distinct("post_key")).alias("posts"),
        (F.count("*") / (1 + F.datediff(F.max("date_posted"), F.min("date_posted")))).alias("per_day"),
        (F.count("*") / F.approx_count_distinct("words")).alias("repeats"), *(F.avg(s).alias(f"mean_{s}") for s in SIGNS))
    return described.join(authors, "author_key")


def score_comments(features: DataFrame) -> DataFrame:
    """(comment_key, platform, author_key, is_spam, score, flagged, held_out) for every comment.

    Learned from reviewed comments, except those of held-out authors. Without
    comments of both kinds to learn from, scores are null. ``features`` is
    read several times and should be stored.
    """
    learned = features.where(F.col("is_spam").isNotNull() & ~is_held_out(F.col("author_key"))).withColumn(
        "label", F.col("is_spam").cast("double"))
    columns = ["comment_key", "platform", "author_key", "is_spam"]
    held_out = is_held_out(F.col("author_key")).alias("held_out")
    if learned.select("label").distinct().count() < 2:
        nothing = F.lit(None).cast("double")
        return features.select(*columns, nothing.alias("score"), F.lit(None).cast("boolean").alias("flagged"), held_out)
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="single", numFeatures=1 << 16, binary=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="pairs", outputCol="paired", numFeatures=1 << 16, binary=True),
        VectorAssembler(inputCols=["single", "paired", *SIGNS, *BEHAVIOUR], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.01),
    ]).fit(learned)
    score = vector_to_array("probability")[1]
    return model.transform(features).select(*columns, score.alias("score"), (score >= 0.5).alias("flagged"), held_out)


def spam_quality(scored: DataFrame) -> DataFrame:
    """Precision and recall per platform on reviewed comments of held-out authors."""
    both = F.count_if(F.col("flagged") & F.col("is_spam"))
    return scored.where("held_out AND is_spam IS NOT NULL").groupBy("platform").agg(
        F.count("*").alias("comments"), F.count_if("is_spam").alias("spam"), F.count_if("flagged").alias("flagged"),
        F.try_divide(both, F.count_if("flagged")).alias("precision"), F.try_divide(both, F.count_if("is_spam")).alias("recall"))
