"""Near-duplicate comment clusters agree with brute-force Jaccard similarity."""

from __future__ import annotations

import itertools
import re

from social_lake.plans.similarity import SHINGLE_CHARS, near_duplicate_comments

BASE_A = ("this blender changed my mornings completely and the smoothies come out silky every single time "
          "even with frozen fruit and a handful of ice cubes thrown in at the end")
BASE_B = "limited offer follow the link in my profile to claim your free gift card before midnight tonight"
BASE_C = "the rain kept falling over the harbour while the ferries waited for the storm to pass"


def _shingles(text: str) -> set[str]:
    norm = re.sub(r"[^\w]+|_", " ", text.lower()).strip()
    if len(norm) <= SHINGLE_CHARS:
        return {norm}
    return {norm[i:i + SHINGLE_CHARS] for i in range(len(norm) - SHINGLE_CHARS + 1)}


def _jaccard(a: str, b: str) -> float:
    x, y = _shingles(a), _shingles(b)
    return len(x & y) / len(x | y)


def test_clusters_match_brute_force_similarity(spark):
    # Made-up comments: near copies, an exact copy on another platform, unrelated texts,
    # a short text, an empty one and a null one.
    rows = [
        ("youtube", "1", "f1.json", BASE_A),
        ("tiktok", "2", "f2.json", BASE_A.replace("silky", "silky smooth")),
        ("reddit", "3", "f3.json", BASE_A.upper() + "!!!"),
        ("facebook", "4", "f4.json", BASE_B),
        ("instagram", "5", "f5.json", BASE_B),
        ("instagram", "6", "f6.json", BASE_C),
        ("reddit", "7", "f7.json", "ok"),
        ("reddit", "8", "f8.json", ""),
        ("reddit", None, "f9.json", None),
    ]
    comments = spark.createDataFrame(rows, "platform STRING, comment_id STRING, source_file STRING, comment_text STRING")
    got = {(r.platform, r.comment_id): (r.cluster, r.cluster_size) for r in near_duplicate_comments(comments).collect()}
    texts = {(p, c): t for p, c, _, t in rows if t}
    for a, b in itertools.combinations(sorted(texts), 2):
        j = _jaccard(texts[a], texts[b])
        if j >= 0.9:
            assert a in got and b in got and got[a][0] == got[b][0], (a, b, j)
        if j < 0.3:
            assert a not in got or b not in got or got[a][0] != got[b][0], (a, b, j)
    assert got[("youtube", "1")][1] == 3 and got[("facebook", "4")][1] == 2
    assert ("instagram", "6") not in got and ("reddit", "7") not in got


def test_short_copies_cluster_and_rows_without_an_id_stay_apart(spark):
    rows = [("reddit", None, "f.json", "first!"), ("reddit", None, "f.json", "a quiet walk by the river"),
            ("tiktok", "1", "g.json", "FIRST"), ("tiktok", "2", "g.json", "\U0001f600")]
    comments = spark.createDataFrame(rows, "platform STRING, comment_id STRING, source_file STRING, comment_text STRING")
    got = sorted((r.platform, r.cluster, r.cluster_size) for r in near_duplicate_comments(comments).collect())
    assert got == [("reddit", "first", 2), ("tiktok", "first", 2)]
