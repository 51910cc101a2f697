"""Queue consumers: keyed processed store, dead letters and envelopes, with replay."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

from conftest import ts
from social_lake.streaming import queue as Q
from social_lake.streaming import requests


def _write_parquet_file(spark, df, folder, name):
    """Drop one Parquet file into the watched folder, as a producer would."""
    staging = tempfile.mkdtemp(prefix="producer-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = glob.glob(staging + "/out/part-*.parquet")[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def _write_messages(spark, folder, name, rows):
    at = ts("2026-05-01 10:00:00")
    df = spark.createDataFrame([(s, m, b, c, at) for s, m, b, c in rows], Q.MESSAGE_SCHEMA)
    _write_parquet_file(spark, df, folder, name)


def _consume(spark, scratch, max_files=None):
    messages = Q.read_stream(spark, f"{scratch}/in", Q.MESSAGE_SCHEMA, max_files)
    q = Q.queue_consumer(messages, f"{scratch}/store", f"{scratch}/dead", f"{scratch}/ck")
    q.awaitTermination()


def test_store_keeps_latest_payload_and_dead_letters_after_four_deliveries(spark, scratch):
    job = {"id": "j1", "source": "s", "data": {"dataset": "instagram_post", "dataset_id": "d", "urls": ["u"]}}
    _write_messages(spark, f"{scratch}/in", "a", [
        (1, "m1", json.dumps(job), 1),
        (2, "m2", json.dumps({**job, "id": "j2", "status": "queued"}), 1),
        (3, "m3", "not json", 1),
        (4, "m3", "not json", 4),
        (5, "m4", "[1, 2]", None),
        (6, "m5", json.dumps({"source": "no id"}), 1),
    ])
    _consume(spark, scratch)
    store = {r.key: json.loads(r.payload) for r in Q.read_store(spark, f"{scratch}/store").collect()}
    assert store["processed/j1.json"]["status"] == "processed"
    assert store["processed/j1.json"]["data"]["urls"] == ["u"]
    # A status already in the body wins.
    assert store["processed/j2.json"]["status"] == "queued"
    assert store["processed/job.json"]["source"] == "no id"
    dead = {r.seq: r.outcome for r in Q.read_dead_letters(spark, f"{scratch}/dead").collect()}
    assert dead == {3: "retry", 4: "dead", 5: "retry"}


def test_new_files_and_restart_change_nothing_already_stored(spark, scratch):
    job = {"id": "j1", "data": {"dataset": "x", "urls": []}}
    _write_messages(spark, f"{scratch}/in", "a", [(1, "m1", json.dumps({**job, "v": 1}), 1)])
    _consume(spark, scratch)
    _write_messages(spark, f"{scratch}/in", "b", [(2, "m2", json.dumps({**job, "v": 2}), 1)])
    _consume(spark, scratch)
    _consume(spark, scratch)
    store = Q.read_store(spark, f"{scratch}/store").collect()
    assert len(store) == 1 and json.loads(store[0].payload)["v"] == 2 and store[0].last_seq == 2


def test_envelopes_store_inner_bodies_without_status(spark, scratch):
    at = ts("2026-05-01 10:00:00")
    inner = json.dumps({"id": "e1", "data": {"dataset": "x", "urls": ["u"]}})
    events = [
        (1, at, json.dumps({"Records": [{"messageId": "a", "body": inner}, {"messageId": "b", "body": "bad"}]})),
        (2, at, json.dumps({"NoRecords": []})),
        (3, at, "broken"),
    ]
    _write_parquet_file(spark, spark.createDataFrame(events, Q.ENVELOPE_SCHEMA), f"{scratch}/in", "a")
    stream = Q.read_stream(spark, f"{scratch}/in", Q.ENVELOPE_SCHEMA)
    Q.envelope_consumer(stream, f"{scratch}/store", f"{scratch}/dead", f"{scratch}/ck").awaitTermination()
    store = Q.read_envelope_store(spark, f"{scratch}/store").collect()
    assert [(r.key, json.loads(r.payload)) for r in store] == [("processed/e1.json", json.loads(inner))]


def test_one_file_and_a_folder_of_parts_give_the_same_store(spark, scratch):
    at = ts("2026-05-01 10:00:00")
    rows = [(i, f"m{i}", json.dumps({"id": f"j{i % 3}", "n": i}), 1, at) for i in range(9)]
    messages = spark.createDataFrame(rows, Q.MESSAGE_SCHEMA)
    _write_parquet_file(spark, messages, f"{scratch}/one", "messages")
    messages.repartition(4).write.parquet(f"{scratch}/parts/messages.parquet")
    messages.limit(0).write.parquet(f"{scratch}/none/messages.parquet")
    stores = {}
    for kind in ("one", "parts", "none"):
        stream = Q.read_stream(spark, f"{scratch}/{kind}/messages.parquet", Q.MESSAGE_SCHEMA)
        out = f"{scratch}/{kind}-out"
        Q.queue_consumer(stream, f"{out}/store", f"{out}/dead", f"{out}/ck").awaitTermination()
        stores[kind] = sorted(tuple(r) for r in Q.read_store(spark, f"{out}/store").collect())
    assert [last for _, _, last in stores["one"]] == [6, 7, 8]
    assert stores["parts"] == stores["one"] and stores["none"] == []


def test_hourly_load_counts_late_and_repeated_deliveries(spark, scratch):
    rows = [(1, "m1", "{}", 1, ts("2026-05-01 10:59:59")), (2, "m1", "{}", 2, ts("2026-05-01 11:00:00")),
            (3, "m2", "broken", 1, ts("2026-05-01 11:30:00")), (4, "m3", "[]", None, ts("2026-05-01 11:40:00"))]
    late = [(5, "m1", "{}", 3, ts("2026-05-01 10:10:00"))]
    for name, part in (("a", rows), ("b", late)):
        _write_parquet_file(spark, spark.createDataFrame(part, Q.MESSAGE_SCHEMA), f"{scratch}/in", name)
        stream = Q.read_stream(spark, f"{scratch}/in", Q.MESSAGE_SCHEMA)
        Q.hourly_load_consumer(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert {tuple(r) for r in Q.read_hourly_load(spark, f"{scratch}/out").collect()} == {
        (ts("2026-05-01 10:00:00"), 2, 1, 1, 0), (ts("2026-05-01 11:00:00"), 3, 3, 1, 2)}


def test_redeliveries_are_counted_per_dataset(spark):
    job = lambda key: json.dumps({"id": key, "data": {"dataset": key, "urls": []}})
    at = ts("2026-05-01 10:00:00")
    messages = spark.createDataFrame([
        (1, "m1", job("a"), 1, at), (2, "m1", job("a"), 2, at), (3, "m2", job("a"), None, at), (4, "m3", job("b"), 1, at),
        (5, "m4", "broken", 3, at), (6, "m4", "broken", 4, at)], Q.MESSAGE_SCHEMA)
    got = {r.dataset: (r.messages, r.deliveries, r.max_receive, r.dead) for r in Q.redelivery_by_dataset(messages).collect()}
    assert got == {"a": (2, 3, 2, 0), "b": (1, 1, 1, 0), None: (1, 2, 4, 1)}


def test_each_message_is_requested_once_across_restarts(spark, scratch):
    def job(urls, **more):
        return json.dumps({"id": "same", "data": {"dataset": "p", "dataset_id": "gd_1", "urls": urls}, **more})

    urls = [f"https://a.example/{i % 30}" for i in range(45)]
    first = [(3, "m1", job(["later"]), 2), (1, "m1", "broken", 1), (2, "m1", job([*urls, " ", None, 7]), 1),
             (4, "m2", job(["u"], id=None), 1), (5, "m3", job([]), 1), (6, "m4", json.dumps({"data": {"dataset_id": 5, "urls": ["u"]}}), 1),
             (7, "m5", "[1]", 1), (8, "m6", json.dumps({"data": "text"}), 1), (9, None, job(["n"]), 1)]
    again = [(10, "m1", job(["again"]), 3), (11, "m3", job(["now"]), 2), (12, None, job(["n"]), 2)]
    for name, rows in (("a", first), ("b", again), ("c", [])):
        if rows:
            _write_messages(spark, f"{scratch}/in", name, rows)
        stream = Q.read_stream(spark, f"{scratch}/in", Q.MESSAGE_SCHEMA)
        requests.request_consumer(stream, f"{scratch}/out", f"{scratch}/unusable", f"{scratch}/ck").awaitTermination()
    written = requests.read_requests(spark, f"{scratch}/out")
    assert written.columns == ["message_id", "batch_no", "job_id", "dataset", "dataset_id", "urls", "request_body"]
    got = {(r.message_id, r.batch_no): r for r in written.collect()}
    assert set(got) == {("m1", 0), ("m1", 1), ("m1", 2), ("m2", 0), ("m3", 0), (None, 0)}
    assert [u for i in range(3) for u in got["m1", i].urls] == urls and len(got["m1", 0].urls) == 20
    assert json.loads(got["m1", 2].request_body) == {"input": [{"url": u} for u in urls[40:]]}
    assert got["m2", 0].job_id == "job" and got["m1", 0].job_id == "same" and got["m3", 0].urls == ["now"]
    assert {r.seq: r.reason for r in requests.read_unusable(spark, f"{scratch}/unusable").collect()} == {
        1: "body is not valid JSON", 5: "no URLs", 6: "no dataset id", 7: "no dataset id", 8: "no dataset id"}
