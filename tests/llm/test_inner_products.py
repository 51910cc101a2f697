"""Exact inner-product search against all pairs, with odd vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from social_lake.llm import inner_products

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, score STRING, block INT"


def brute_force(rows, asks, k, scale):
    """{query id: [(id, score)]} over all usable rows."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if i is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    found = {}
    for query, a in usable:
        if asks(query):
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != query]
            found[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


@pytest.mark.parametrize("size", [1, 4, 900])
def test_search_equals_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", 60)
    r = random.Random(size)
    centres = [[r.gauss(0, 3) for _ in range(6)] for _ in range(7)]
    rows = [(i, [x + r.gauss(0, 0.3) for x in r.choice(centres)]) for i in range(size)]
    if size > 4:
        rows += [(1000 + i, [0.5] * 6) for i in range(300)] + [(2000, [0.0] * 6), (2010, [1e5] * 6), (2020, [-7e4, 3e5] * 3)]
        rows += [(3000, None), (3010, []), (3020, [1.0] * 5), (3030, [1.0] * 5 + [None]), (3040, [math.nan] * 6),
                 (3050, [math.inf] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    got = inner_products.largest_inner_products(df, F.col("vec_id") % 10 == 0, 7, 64, pivots=9).collect()
    want = brute_force(rows, lambda i: i % 10 == 0, 7, 64)
    by_query = {}
    for row in sorted(got, key=lambda row: (row.query_id, row["rank"])):
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(by_query[row.query_id])
    assert by_query == {q: found for q, found in want.items() if found}


def test_no_rows_and_no_queries(spark):
    df = spark.createDataFrame([(1, [1.0], "x", 1), (2, [2.0], "x", 1)], SCHEMA)
    assert inner_products.largest_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert inner_products.largest_inner_products(df, F.lit(None).cast("boolean")).count() == 0


def test_far_blocks_are_not_visited():
    import numpy as np

    vectors = np.array([[float(i), 0.0] for i in range(4000)])
    table = inner_products.PivotTable(np.arange(4000), vectors, np.array([[0.0, 0.0]]))
    looked_at = []
    exact = table.products
    table.products = lambda rows, query, square: looked_at.extend(rows) or exact(rows, query, square)
    assert table.search(-1, np.array([5.0, 0.0]), 3, -np.inf)[0].tolist() == [3999, 3998, 3997]
    assert len(looked_at) == 256
