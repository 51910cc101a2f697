"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_lake.llm.storage import drop_written, written


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them.

    ``links`` holds (a, b) with a > b. With ``larger_only`` each node passes
    the smallest id it knows to its larger neighbours, else each node and its
    smaller neighbours are linked to the smallest of these.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        made = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        made = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return made.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node that is not the smallest of its component.

    ``component`` is the smallest id reachable. Each round is two joins on a
    partly aggregated minimum, so a node with very many links costs no more
    than its links; the number of rounds grows with the logarithm of the
    graph's size. Null ids link nothing.
    """
    now = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
        after = written(_toward_smallest(_toward_smallest(now, True), False), "links")
        drop_written(now)
        now = after
