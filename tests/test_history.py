"""Versions of reviews: what the feed said at any offset."""

from __future__ import annotations

import datetime as dt

import pytest

from voxtally.operators.feed import latest_feed_rows
from voxtally.operators.history import VERSIONED_COLUMNS, feedback_history
from voxtally.sources.feed import FEED_COLUMNS

T0 = dt.datetime(2026, 8, 1, 9, 30)
SCHEMA = (
    "feed_offset long, review_id string, created_at timestamp_ntz, source string, product string, raw_text string, "
    "_true_sentiment string, _true_root_cause string, _true_urgency string, ingested_at timestamp_ntz"
)


def delivery(offset: int, name: str, text: str, cause: str | None = "billing") -> tuple:
    return (offset, name, T0, "review", "p", text, "neutral", cause, "low", T0 + dt.timedelta(minutes=offset))


FEED = [
    delivery(3, "FB-00001", "A"),
    delivery(3, "FB-00001", "A"),  # the same delivery twice
    delivery(5, "FB-00001", "A"),
    delivery(6, "FB-00002", "x", None),
    delivery(9, "FB-00001", "B"),
    delivery(12, "FB-00002", "x", None),
    delivery(14, "FB-00001", "A"),
    delivery(15, "FB-00002", "x", ""),
    delivery(21, "FB-00001", "A"),
    delivery(22, "FB-00001", "A", "other"),
]


@pytest.mark.parametrize("block", [1, 4, 10, 1_000_000])
def test_returning_values_open_a_new_version(spark, block):
    found = feedback_history(spark.createDataFrame(FEED, SCHEMA), block).collect()
    spans = sorted((r.review_id, r.version, r.from_offset, r.to_offset, r.raw_text, r._true_root_cause) for r in found)
    assert spans == [
        ("FB-00001", 1, 3, 9, "A", "billing"),
        ("FB-00001", 2, 9, 14, "B", "billing"),
        ("FB-00001", 3, 14, 22, "A", "billing"),
        ("FB-00001", 4, 22, None, "A", "other"),
        ("FB-00002", 1, 6, 15, "x", None),
        ("FB-00002", 2, 15, None, "x", ""),
    ]


def test_history_gives_the_feed_s_state_at_every_offset(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    versions = feedback_history(feed, 4).collect()
    for offset in range(24):
        state = latest_feed_rows(feed.where(f"feed_offset <= {offset}")).select("review_id", *VERSIONED_COLUMNS)
        held = [r for r in versions if r.from_offset <= offset and (r.to_offset is None or r.to_offset > offset)]
        assert sorted(map(repr, map(tuple, state.collect()))) == sorted(repr((r.review_id, *(r[c] for c in VERSIONED_COLUMNS))) for r in held)
    assert set(VERSIONED_COLUMNS) < set(FEED_COLUMNS)
