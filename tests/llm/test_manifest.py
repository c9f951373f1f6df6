"""The manifest against trees built one node at a time in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from voxtally.llm.manifest import dataset_manifest, fold_proof, proof_digest

SCHEMA = "doc_id long, lang string, text string, digest string, row int, n int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root of some leaves, and what each leaf's siblings are, joined."""
    proofs, places, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            run = level[place // 8 * 8 : place // 8 * 8 + 8]
            proofs[leaf] += "".join(run[: place % 8] + run[place % 8 + 1 :])
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        places = [place // 8 for place in places]
    return level[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, record(row))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([record(row) for row in groups[name]]) for name in names]
    root, above = tree([top for top, _ in trees])
    return sorted(
        (str(row[0]), record(row), top, root, digest(proof + upper))
        for name, (top, proofs), upper in zip(names, trees, above, strict=True)
        for row, proof in zip(groups[name], proofs, strict=True)
    )


def rows_of(sizes: dict) -> list[tuple]:
    return [(number * 7 % 1000, lang, f"text {number}", "d", 1, 2) for lang, size in sizes.items() for number in range(size)]


@pytest.mark.parametrize(
    "rows",
    [
        rows_of({"en": 1}),
        rows_of({"en": 9, None: 8, "": 1, "é": 65, "z": 64}),
        rows_of({f"l{i:02}": 1 + i % 3 for i in range(70)}),
        [*rows_of({"en": 20}), *rows_of({"en": 3}), (None, "en", None, None, None, None), (None, None, "", "", 0, 0), (5, "en", "x" * 300_000, "d", 1, 2)],
    ],
    ids=["one leaf", "sizes around powers", "many groups", "nulls, repeats, long text"],
)
def test_manifest_equals_plain_trees(spark, rows):
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA))
    found = found.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof"), fold_proof(F.col("leaf"), F.col("siblings")).alias("folded"))
    got = found.collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame(rows_of({"en": 30, "fr": 5}), SCHEMA).withColumn("other", F.sha2(F.lit("made-up change"), 256))
    found = dataset_manifest(rows, keep=["other"])
    assert found.where(fold_proof(F.col("other"), F.col("siblings")) == F.col("root")).count() == 0


def test_empty_table_has_an_empty_manifest(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
