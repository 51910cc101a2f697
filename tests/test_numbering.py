"""Row numbers within ranges of a group's order."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from social_lake.operators.numbering import number_in_order


def test_numbers_follow_the_order_across_slices(spark):
    rows = [(None if i % 5 == 0 else f"g{i % 3}", (i * 7919) % 1000, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g STRING, pos LONG, id LONG").repartition(6)
    got = number_in_order(df, ["g"], F.expr("pos div 50"), ["pos", "id"], "n")
    assert got.columns == ["g", "pos", "id", "n"]
    groups = defaultdict(list)
    for r in got.collect():
        groups[r.g].append((r.pos, r.id, r.n))
    assert sum(map(len, groups.values())) == 600
    for members in groups.values():
        assert [n for _, _, n in sorted(members)] == list(range(len(members)))
    assert number_in_order(df.limit(0), ["g"], F.expr("pos div 50"), ["pos"], "n").count() == 0
