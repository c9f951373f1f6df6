"""Word contrasts against counts in plain Python."""

from __future__ import annotations

import datetime as dt
import re

from tests.conftest import tables_dir
from voxtally.operators.contrast import explain_spikes
from voxtally.plans import jobs

SCHEMA = "root_cause string, created_at timestamp_ntz, raw_text string"


def day(number: int, rows: int, text: str, cause: str = "billing") -> list[tuple]:
    return [(cause, dt.datetime(2026, 8, number, 10, i), text) for i in range(rows)]


def test_words_of_a_flagged_cause(spark):
    """Ten quiet days, then a burst about refunds; the texts are made up."""
    rows = [r for d in range(10, 20) for r in day(d, 1 + d % 2, "Invoice is wrong, WRONG")]
    rows += day(29, 9, "refund? Refund my invoice") + day(29, 1, "...")
    rows += day(28, 5, "between the two ranges")  # before 17:00: in neither range
    rows += [r for d in range(10, 30) for r in day(d, 2, "steady", "other")]
    found = {r.word: (r.root_cause, r.n_recent, r.n_baseline, r.lift) for r in explain_spikes(spark.createDataFrame(rows, SCHEMA), "2026-08-30 17:00:00").collect()}
    assert found == {
        "refund": ("billing", 9, 0, None),
        "my": ("billing", 9, 0, None),
        "invoice": ("billing", 9, 15, 0.9),
    }


def test_counts_stay_within_the_detector_s(spark):
    folder = tables_dir("sf0.01")
    alerts = {r.root_cause: r.n_last_48h for r in jobs.detect_anomalies(spark, folder).where("flag <> 'normal'").collect()}
    texts = [(r.root_cause, r.raw_text) for r in jobs.recent_feedback(spark, folder).collect()]
    found = jobs.explain_spikes(spark, folder).collect()
    assert {r.root_cause for r in found} == set(alerts)
    for row in found:
        holding = sum(cause == row.root_cause and row.word in re.findall(r"[^\W\d_]+", text.lower()) for cause, text in texts)
        assert row.n_recent == holding <= alerts[row.root_cause]
