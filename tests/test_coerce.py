"""Counts are whole numbers that fit BIGINT, however they are written."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from social_lake.functions.coerce import to_count

CASES = [
    ("263", 263), (" 7 ", 7), ("12.0", 12), ("1e3", 1000), ("-4", -4), ("+5", 5), (".0", 0), ("12.", 12),
    ("1.00000000001", None), ("1,200", None), ("1.5K", None), ("", None), (".", None), ("2.5e1", 25), ("1e-1", None),
    (str(2**63 - 1), 2**63 - 1), (str(2**63), None), (9210000000000000000, 9210000000000000000), (9.21e18, 9210000000000000000),
    (1e19, None), (3.0, 3), (3.5, None), (1.00000000001, None), (True, 1), (False, 0), (None, None), ([5], None), ({"a": 1}, None),
]


@pytest.fixture(scope="module")
def counted(spark):
    rows = spark.createDataFrame([(i, json.dumps(v)) for i, (v, _) in enumerate(CASES)], "i INT, v STRING")
    return {r.i: r.n for r in rows.select("i", to_count(F.parse_json("v")).alias("n")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_count(counted, i):
    assert counted[i] == CASES[i][1], CASES[i][0]
