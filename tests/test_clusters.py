"""Complaint clusters and connected groups against comparisons of all pairs in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from voxtally.operators import clusters
from voxtally.operators.clusters import complaint_clusters, linked_sets
from voxtally.operators.components import connected_components

SCHEMA = "review_id string, created_at timestamp_ntz, sentiment string, raw_text string"


def groups(nodes: list, linked) -> dict:
    """The smallest member of each node's group, where ``linked`` tells which pairs belong together."""
    name = {node: node for node in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {node: low if group == high else group for node, group in name.items()}
    return name


@pytest.mark.parametrize("shape", ["chain", "hub", "random", "none"])
def test_connected_components(spark, shape):
    draw = random.Random(2)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "hub": [(50, i) for i in range(40)] + [(70, 71), (71, 71)],
        "random": [(draw.randrange(90), draw.randrange(90)) for _ in range(60)],
        "none": [],
    }[shape]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups(sorted({n for a, b in links if a != b for n in (a, b)}), lambda a, b: (a, b) in links or (b, a) in links)
    assert found == expected


@pytest.mark.parametrize("percent", [70, 85])
def test_linked_sets_equal_all_pairs(spark, percent):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(45)]
    sets = {}
    for base in range(12):
        core = draw.sample(words, draw.choice([3, 7, 10, 20, 40]))
        for copy in range(14):
            kept = draw.sample(core, max(1, len(core) - draw.randrange(4)))
            sets[f"s{base}-{copy}"] = sorted(set(kept + draw.sample(words, draw.randrange(3))))
    long = [f"x{i}" for i in range(100)]  # sets around the size from which single words are keys
    sets |= {f"t{size}": sorted(long[:size]) for size in (44, 45, 46, 60, 64, 65, 66, 90, 100)}
    sets = {name: value for name, value in sets.items() if value not in [v for n, v in sets.items() if n < name]}

    def alike(a: str, b: str) -> bool:
        x, y = set(sets[a]), set(sets[b])
        return 100 * len(x & y) >= percent * len(x | y)

    found = {r.node: r.component for r in linked_sets(spark.createDataFrame(list(sets.items()), "set string, words array<string>"), percent).collect()}
    expected = groups(sorted(sets), alike)
    assert {name: found.get(name, name) for name in sets} == expected
    assert 5 < len(set(expected.values())) < len(sets)


def test_variants_of_a_short_wording_are_not_compared(spark, monkeypatch):
    """Four of six words are too few, which the place of the common words in the sets tells."""
    compared, alike = [], clusters._alike

    def watched(pairs, *given):
        compared.append(pairs.count())
        return alike(pairs, *given)

    monkeypatch.setattr(clusters, "_alike", watched)
    sets = spark.createDataFrame([(f"s{i}", ["a", "b", "c", "d", f"w{i}"]) for i in range(40)], "set string, words array<string>")
    assert linked_sets(sets).count() == 0
    assert compared == [0, 0]


def test_exactly_seven_tenths_is_alike(spark):
    at = dt.datetime(2026, 8, 20)
    late = dt.datetime(2026, 8, 28, 17)
    rows = [
        ("FB-2", at, "negative", "a b c d e f g h i j"),
        ("FB-1", late, "negative", "G, f! E d C b A a 1 2"),  # 7 of the 10 words above
        ("FB-3", at, "negative", "a b c d e f X Y Z W V"),  # 6 of 11, and 6 of 12
        ("FB-4", late, "negative", "123 ?!"),
        ("FB-5", late, "positive", "a b c d e f g h i j"),
        ("FB-6", late, "negative", "É e"),
        ("FB-7", late, "negative", "é É E"),
    ]
    found = complaint_clusters(spark.createDataFrame(rows, SCHEMA), "2026-08-30 17:00:00")
    assert sorted(map(tuple, found.collect())) == [("FB-1", 2, 1, at), ("FB-3", 1, 0, at), ("FB-6", 2, 2, late)]


def test_no_complaints_no_clusters(spark):
    assert complaint_clusters(spark.createDataFrame([], SCHEMA), "2026-08-30 17:00:00").count() == 0
