"""Merkle manifests: one digest for a whole dataset, and a short proof for each of its rows.

Every row is a leaf. The leaves of a group stand in order, and every few
consecutive nodes get a parent until one is left, the group's subroot. The
subroots, in the order of their groups, get the dataset's root in the same
way. A parent is one row with its children spread over columns, so joining
these columns gives its digest, and leaving out a child's own column gives
that child's siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.llm.storage import written
from social_lake.operators.numbering import number_in_order, slice_starts

ROWS_PER_SLICE = 50_000
#: The number of the tree above the groups; the groups' own trees count from 0.
TOP = -1
#: Siblings on the way from a leaf to the root: those left and those right of the node.
STEPS = "array<struct<left: string, right: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row: ``-`` for each null, else byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _children(fanout: int) -> list[str]:
    return [f"c{i}" for i in range(fanout)]


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per run of ``fanout`` nodes of a tree, its children's digests in columns."""
    slot = F.col("pos") % fanout
    spread = [F.max(F.when(slot == i, F.col("digest"))).alias(c) for i, c in enumerate(_children(fanout))]
    runs = nodes.where("n > 1").groupBy("tree", F.expr(f"pos div {fanout}").alias("pos")).agg(
        F.expr(f"(max(n) + {fanout - 1}) div {fanout}").alias("n"), *spread)
    return runs.withColumn("digest", F.sha2(F.concat_ws("", *_children(fanout)), 256))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The parents of each level, from the leaves' own up to the roots."""
    most, levels, nodes = leaves.agg(F.max("n")).first()[0] or 0, [], leaves
    while most > 1:
        nodes = written(_parents(nodes, fanout), "manifest-level")
        levels.append(nodes)
        most = -(-most // fanout)
    return levels


def _with_steps(nodes: DataFrame, parents: DataFrame | None, fanout: int) -> DataFrame:
    """Add ``steps``, the siblings up to the root, and ``subroot`` to nodes.

    ``parents`` has both already. The parent of a group's subroot is in the
    tree above the groups, where the number of the group is its position.
    """
    if parents is None:
        return nodes.withColumns({"steps": F.array().cast(STEPS), "subroot": F.col("digest")})
    alone = F.col("n") == 1
    place = F.when(alone & (F.col("tree") != TOP), F.col("tree")).otherwise(F.col("pos"))
    above = parents.select(
        F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), F.col("steps").alias("_steps"),
        F.col("subroot").alias("_subroot"), *(F.col(c).alias(f"_{c}") for c in _children(fanout)))
    siblings = [F.coalesce(F.col(f"_{c}"), F.lit("")) for c in _children(fanout)]
    slot = F.col("_place") % fanout
    side = lambda keep: F.concat(*(F.when(keep(F.lit(i)), s).otherwise("") for i, s in enumerate(siblings)))
    own = F.array(F.struct(side(lambda i: i < slot).alias("left"), side(lambda i: i > slot).alias("right")))
    joined = nodes.withColumns({"_place": place, "_in": F.when(alone, F.lit(TOP)).otherwise(F.col("tree"))}).join(
        above, (F.col("_in") == F.col("_tree")) & (F.expr(f"_place div {fanout}") == F.col("_pos")), "left")
    found = F.col("_tree").isNotNull()
    return joined.withColumns({
        "steps": F.when(found, F.concat(own, "_steps")).otherwise(F.array().cast(STEPS)),
        "subroot": F.when(alone, F.col("digest")).otherwise(F.col("_subroot")),
    }).drop("_place", "_in", *above.columns)


def _down(leaves: DataFrame, levels: list[DataFrame], top: DataFrame | None, fanout: int) -> DataFrame:
    """The leaves with ``steps`` and ``subroot``, from the highest level down."""
    above = top
    for nodes in reversed(levels):
        found = _with_steps(nodes, above, fanout)
        above = found if top is None else found.unionByName(top)
    return _with_steps(leaves, above, fanout)


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their tree, its size and their place in it; and the trees, numbered by group."""
    slices = max(1, -(-rows.count() // ROWS_PER_SLICE))
    dealt = written(rows.repartitionByRange(slices, "group", "key", "digest").withColumn("at", F.spark_partition_id()),
                    "manifest-order")
    groups = dealt.groupBy("group").agg(F.min("at").alias("at"), F.count("*").alias("n")).withColumn("all", F.lit(TOP))
    trees = written(number_in_order(groups, ["all"], F.col("at"), ["group"], "tree").select("group", "tree", "n"),
                    "manifest-trees")
    starts = slice_starts(dealt, ["group"], F.col("at")).join(
        trees.withColumnRenamed("group", "_name"), F.col("group").eqNullSafe(F.col("_name"))).drop("_name")
    placed = number_in_order(dealt, ["group"], F.col("at"), ["key", "digest"], "pos", starts)
    return placed.drop("at", "group"), trees


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, key: str, fanout: int = 3,
                     current: dict[str, Column] | None = None) -> DataFrame:
    """(``key``, leaf, subroot, root, steps, folded_root, verified) for every row.

    ``leaf`` covers ``columns`` in their order. Leaves of a group ascend by
    ``key``, groups by their value with null first. ``steps`` are the row's
    siblings on its way to ``root``; :func:`fold` leads a leaf along them.
    ``current`` gives columns as they read now, if they may have changed:
    ``folded_root`` then starts from the row as it reads now, and ``verified``
    tells whether it still leads to ``root``.

    Null keys come first, rows with equal keys in the order of their leaves;
    equal rows are leaves of their own. An empty table has no rows in its
    manifest. Other columns of ``rows`` are not looked at, whatever their
    names.
    """
    now = [(current or {}).get(c, F.col(c)) for c in columns]
    leaves = written(rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest(now).alias("now")), "manifest-rows")
    placed, trees = _numbered(leaves)
    placed = written(placed, "manifest-leaves")
    levels = _levels(placed, fanout)
    groups = trees.count()
    subroots = reduce(DataFrame.unionByName, [x.where("n = 1").select("tree", "digest") for x in [placed, *levels]])
    tops = written(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), "digest",
                                   F.lit(groups).cast("long").alias("n")), "manifest-subroots")
    upper = _levels(tops, fanout)
    root = (upper[-1] if upper else tops).select("digest").first()
    above = None
    for nodes in reversed(upper):
        above = _with_steps(nodes, above, fanout)
    found = _down(placed, levels, above, fanout)
    folded = fold(F.col("now"), F.col("steps"))
    return found.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"),
        "steps", folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings from the leaf's level to the root's, left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda s: F.concat(s["left"], s["right"]))), 256)
