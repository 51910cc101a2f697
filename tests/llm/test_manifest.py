"""Merkle manifests against a plain recursive version, with odd rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from social_lake.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """Root of a list of digests, and for each of them the siblings on its way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // fanout * fanout
            run = nodes[start:start + fanout]
            paths[i].append(("".join(run[:place - start]), "".join(run[place - start + 1:])))
            at[i] = place // fanout
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def brute_force(rows, fanout):
    """{(key, leaf): (subroot, root, siblings)} of (key, group, text) rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[g])], fanout) for g in names]
    root, tops = climb([t[0] for t in trees], fanout)
    found = {}
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (known, key, digest), path in zip(sorted(groups[name]), paths):
            found[key if known else None, digest] = (subroot, root, path + top)
    return found


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_recursive_one(spark, fanout, monkeypatch):
    monkeypatch.setattr(manifest, "ROWS_PER_SLICE", 40)
    rows = [(i * 37 % 1009, ["hot", "hot", "b", None, f"é{i % 9}", "alone" if i == 4 else "hot"][i % 6], f"text\n{i}") for i in range(400)]
    rows += [(None, "b", None), (2000, "b", ""), (2001, "single", "x" * 5000)]
    df = spark.createDataFrame(rows, "doc_id LONG, source STRING, text STRING").withColumns(
        {"leaf": F.lit(1), "pos": F.lit("x"), "_slice": F.lit(2)}).repartition(5)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.dataset_manifest(df, ["doc_id", "source", "text"], "source", "doc_id", fanout, {"text": changed}).withColumn(
        "siblings", manifest.siblings_digest(F.col("steps"))).collect()
    want = brute_force(rows, fanout)
    assert len(got) == len(rows) == len(want)
    texts = {(r[0], leaf(r)): r for r in rows}
    for r in got:
        subroot, root, steps = want[r.doc_id, r.leaf]
        assert (r.subroot, r.root, [tuple(s) for s in r.steps]) == (subroot, root, steps)
        assert r.siblings == h(*(a + b for a, b in steps))
        key, source, text = texts[r.doc_id, r.leaf]
        same = key is None or key % 2 == 1 or "\n" not in (text or "")
        assert r.verified == same == (r.folded_root == root)


def test_equal_rows_one_group_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "t")] * 4, "doc_id LONG, source STRING, text STRING")
    got = manifest.dataset_manifest(df, ["text"], "source", "doc_id").collect()
    root, _ = climb([leaf(["t"])] * 4, 3)
    assert len(got) == 4 and {(r.subroot, r.root, r.verified) for r in got} == {(root, root, True)}
    one = manifest.dataset_manifest(df.limit(1), ["text"], "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.steps == []
    assert manifest.dataset_manifest(df.limit(0), ["text"], "source", "doc_id").count() == 0
