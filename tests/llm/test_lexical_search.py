"""Ranked lexical search against scores of all documents, with odd rows made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from social_lake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [a + b for a in "amber Brook cedar delta Émber fjord grove heath".split() for b in ("", "s", "ly", "2", "ñ")]


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    lists = [(i, terms_of(t)) for i, t in docs]
    filled, total = sum(bool(t) for _, t in lists), sum(len(t) for _, t in lists)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms_of(text))
    found = {}
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in own for _, own in lists) + 1))) for t in wanted}
        scores = []
        for doc, own in lists:
            m = 50 + 50 * len(own) * filled // total
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weight.items())
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        if scores:
            found[item] = [(doc, -score) for score, doc in sorted(scores)[:k]]
    return found


@pytest.mark.parametrize("branch, block", [(3, 10**6), (128, 50)])
def test_results_equal_the_scores_of_all_documents(spark, monkeypatch, branch, block):
    monkeypatch.setattr(lexical_search, "BRANCH_DOCS", branch)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    r = random.Random(branch)
    text = lambda n: r.choice([" ", "-", ".\n"]).join(r.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=n))
    docs = [(i, text(r.randrange(1, 40))) for i in range(260)]
    docs += [(400 + i, docs[3][1]) for i in range(30)] + [(900, None), (901, ""), (902, " .. "), (903, text(5000)), (None, text(9)), (903, "amber")]
    items = [(i, text(r.randrange(1, 25))) for i in range(12)] + [(12, None), (13, "unheard of"), (None, "amber"), (0, "Fjord fjordly"), (0, "Fjord fjordly")]
    documents = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id LONG, text STRING, terms STRING, n INT").repartition(2)
    found = lexical_search.search_documents(documents, spark.createDataFrame(items, "item_id LONG, text STRING"), 20).collect()
    got = {}
    for row in sorted(found, key=lambda row: (row.item_id, row["rank"])):
        got.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row["rank"] == len(got[row.item_id])
    assert got == brute_force(docs, items, 20)


def test_items_in_several_groups_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", 2)
    docs = spark.createDataFrame([(1, "amber brook"), (2, "brook brook"), (3, "heath")], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(i, w) for i, w in enumerate(["amber", "brook", "heath", "grove", "amber heath"])], "item_id LONG, text STRING")
    got = lexical_search.search_documents(docs, items).collect()
    assert {(r.item_id, r.doc_id) for r in got} == {(0, 1), (1, 1), (1, 2), (2, 3), (4, 1), (4, 3)}
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_weak_branches_are_left_out(monkeypatch):
    """Half of the documents hold only a common term; none of them is scored once better ones are known."""
    monkeypatch.setattr(lexical_search, "BRANCH_DOCS", 10)
    n = 400
    docs = np.concatenate([np.arange(n), np.arange(n // 2, n)])
    terms = np.concatenate([np.zeros(n, np.int64), np.ones(n // 2, np.int64)])
    tree = lexical_search.TermTree(np.arange(n), np.full(n, 100), docs, terms, np.ones(len(docs), np.int64), 2)
    scored, exact = [], tree.scores
    tree.scores = lambda leaf, *rest: scored.append(leaf) or exact(leaf, *rest)
    none = np.empty(0, np.int64)
    ids, _ = tree.search(np.array([0, 1]), np.array([1, 50]), 5, none, none)
    assert ids.tolist() == list(range(200, 205)) and len(scored) <= len(tree.leaves) // 2 + 1
