"""Tags learned from text: never from a row's own labels, and right for most rows."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_sets, tables_dir
from voxtally.functions.labels import LABEL_DOMAINS, ROOT_CAUSES
from voxtally.operators.text_tagger import label_scores, suspect_tags, tag_from_text
from voxtally.plans import jobs

LABELS = [f"_true_{field}" for field in LABEL_DOMAINS]


def test_scores_equal_counts_without_the_row_itself(spark):
    """All texts and labels are made up."""
    rows = [("a", "Refund my invoice", "billing"), ("b", "refund REFUND", "billing"), ("c", "page is slow", "performance"), ("d", "", "performance"), ("e", "slow refund", None), ("f", "new", "Billing")]
    domain = ("billing", "performance", "other")
    found = label_scores(spark.createDataFrame(rows, "review_id string, raw_text string, cause string"), {"cause": domain}, {"cause": "cause"}).collect()
    words = {name: set(re.findall("[a-z]+", text.lower())) for name, text, _ in rows}
    for row in found:
        others = [(words[name], label) for name, _, label in rows if name != row.review_id and label in domain]
        for entry in row.cause:
            own = [held for held, label in others if label == entry.label]
            score = math.log((len(own) + 0.5) / (len(others) + 1.5))
            score += sum(math.log((sum(word in held for held in own) + 0.5) / (len(own) + 1)) for word in words[row.review_id])
            assert entry.score == pytest.approx(1e6 * score, abs=5)
    assert len(found) == len(rows)


def test_own_labels_change_nothing(spark):
    latest = jobs.latest(spark, tables_dir("sf0.001"))
    before = {r.review_id: tuple(r)[1:] for r in tag_from_text(latest).collect()}
    for name in sorted(before)[:3]:
        changed = latest.select(*[F.when(F.col("review_id") == name, "other" if c == LABELS[1] else None).otherwise(F.col(c)).alias(c) if c in LABELS else c for c in latest.columns])
        assert {r.review_id: tuple(r)[1:] for r in tag_from_text(changed).where(F.col("review_id") == name).collect()} == {name: before[name]}


@pytest.mark.parametrize("tables", table_sets())
def test_most_tags_are_right(spark, tables):
    latest = jobs.latest(spark, tables_dir(tables))
    found = jobs.tag_from_text(spark, tables_dir(tables))
    assert found.count() == latest.count()
    both = found.join(latest.select("review_id", *LABELS), "review_id")
    for field, values in LABEL_DOMAINS.items():
        assert found.where(F.col(field).isin(*values)).count() == latest.count()
        right = both.where(F.col(f"_true_{field}").isin(*values)).agg(F.avg((F.col(field) == F.col(f"_true_{field}")).cast("int"))).first()[0]
        assert right >= 0.8


@pytest.mark.parametrize("tables", table_sets())
def test_suspects_are_mostly_wrong_tags(spark, tables):
    truth = jobs.latest(spark, tables_dir(tables)).select("review_id", F.col("_true_root_cause").alias("truth"))
    found = jobs.suspect_tags(spark, tables_dir(tables)).join(truth, "review_id").where(F.col("truth").isin(*ROOT_CAUSES))
    rows = [(r.root_cause != r.truth, r.suggested_cause, r.truth) for r in found.collect()]
    wrong, suggested = [r for r in rows if r[0]], [r for r in rows if r[1]]
    assert sum(r[1] is not None for r in wrong) >= 0.7 * len(wrong) > 0
    assert sum(r[0] for r in suggested) >= 0.7 * len(suggested)
    assert sum(r[1] == r[2] for r in suggested) >= 0.6 * len(suggested)


def test_a_tag_that_fits_is_no_suspect(spark):
    rows = [(f"r{i}", "invoice refund charge", "billing") for i in range(9)] + [(f"s{i}", "page loads slow", "performance") for i in range(9)]
    rows += [("x", "refund the charge", "performance"), ("y", "", "billing")]
    found = suspect_tags(spark.createDataFrame(rows, "review_id string, raw_text string, root_cause string"))
    assert {r.review_id: r.suggested_cause for r in found.where("suggested_cause IS NOT NULL").collect()} == {"x": "billing"}
