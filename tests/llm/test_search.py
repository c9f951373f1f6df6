"""Search results against scores of all documents in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from voxtally.llm import search
from voxtally.llm.search import BallTree, search_documents


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(name, Counter(terms(text))) for name, text in docs]
    holding, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    result = []
    for query, text in queries:
        scored = []
        for name, c in counts:
            m = 100 - 25 + 25 * c.total() * holding // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scored += [(-score, name is not None, name or 0, name)] if score else []
        result += [(query, rank, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scored)[:k], 1)]
    return result


@pytest.mark.parametrize(("numbers", "query_bytes"), [(1 << 23, 1 << 18), (4000, 200)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, numbers, query_bytes):
    monkeypatch.setattr(search, "TREE_NUMBERS", numbers)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    draw = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Größe", "日本", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", "...", "same text w1", "same text w1", *(" ".join(draw.choices(words, weights, k=draw.choice([2, 30, 200]))) for _ in range(300)), "w3 " * 50_000]
    docs = [(None if i == 9 else i * 7 % 500, text) for i, text in enumerate(texts)]
    queries = [(1, "w1, w2; W3-a1 w1"), (2, None), (3, "none of these"), (4, "größe Größe 日本"), (1, "w40 w41 w42 w43"), *((10 + i, " ".join(draw.choices(words, k=8))) for i in range(15))]
    found = search_documents(
        spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, score int, number int").repartition(4),
        spark.createDataFrame([(*row, 1) for row in queries], "item_id int, text string, rank int"), k=7,
    )
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(docs, queries, 7)))


def test_balls_far_from_the_results_stay_closed(monkeypatch):
    draw = np.random.default_rng(4)
    centers = draw.integers(0, 900_000, (40, 12))
    points = np.concatenate([np.maximum(center + draw.integers(-500, 500, (100, 12)), 0) for center in centers]).astype(np.float32)
    tree, weights, best = BallTree(points), draw.integers(1, 9000, 12), []
    read = []
    monkeypatch.setattr(search.np, "flatnonzero", lambda found, whole=np.flatnonzero: read.append(len(found)) or whole(found))
    tree.search(np.arange(12), weights, list(range(len(points))), best, 20)
    products = points.astype(np.int64) @ weights
    assert sorted(entry[2] for entry in best) == sorted(np.lexsort((np.arange(len(points)), -products))[:20])
    assert sum(read) < len(points) / 10


@pytest.mark.parametrize("empty", ["docs", "queries"])
def test_empty_tables_have_no_results(spark, empty):
    full, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    docs, queries = (none, full) if empty == "docs" else (full, none)
    assert search_documents(docs, queries.withColumnRenamed("doc_id", "item_id")).count() == 0
