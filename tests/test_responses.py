"""Provider responses: parsing, in-band error split, run summary and landing as bronze."""

from __future__ import annotations

import json

from conftest import ts
from social_lake.sources.sinks import read_landed_files, write_landed_files

RESPONSES = ("response_id BIGINT, run_id BIGINT, dataset_key STRING, batch_no BIGINT, fetched_at TIMESTAMP, "
             "http_status INT, body STRING, fetch_error STRING")


def _responses(spark, rows):
    at = ts("2026-02-01 00:00:00")
    return spark.createDataFrame([(i, run, key, b, at, 200, body, err) for i, run, key, b, body, err in rows], RESPONSES)


def test_landed_files_keep_names_and_texts_and_are_read_by_few_tasks(spark, scratch):
    # Names and texts are made up: hidden, escaped and missing names, a broken text and one of several lines.
    texts = {"_a.json": ["[1", ",2]"], "b/../%2F.JSON": ["x"], "..": ["y"], None: [None], "é .json": ["[]"]}
    texts |= {f"many_{i}.json": [str(i)] for i in range(300)}
    rows = [(name, n, line) for name, lines in texts.items() for n, line in reversed(list(enumerate(lines)))]
    write_landed_files(spark.createDataFrame(rows, "file_name STRING, n INT, line STRING"), f"{scratch}/files")
    got = read_landed_files(spark, f"{scratch}/files")
    assert {r.source_file: r.body for r in got.collect()} == {k: "".join(f"{x or ''}\n" for x in v) for k, v in texts.items()}
    assert got.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    with open(f"{scratch}/files/_a.json") as file:
        assert file.read() == "[1\n,2]\n"
