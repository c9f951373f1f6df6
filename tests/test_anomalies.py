"""Spike detector semantics on small hand-built tables, including a golden histogram."""

from __future__ import annotations

import datetime as dt

import pytest

from voxtally.operators import anomalies, enrich
from voxtally.sources.tables import FEEDBACK, FEEDBACK_TAGS

AS_OF = "2026-08-14 17:00:00"
BASE = dt.datetime(2026, 8, 14)


def _enriched(spark, rows):
    """rows: (created_at, root_cause[, urgency]) -> the enriched view over made-up feedback."""
    fb, tags = [], []
    for i, r in enumerate(rows):
        rid = f"FB-{i:06d}"
        fb.append((rid, r[0], "review", "p", "text"))
        tags.append((rid, "negative", r[1], r[2] if len(r) > 2 else "low", None, None))
    return enrich.enriched_feedback(spark.createDataFrame(fb, FEEDBACK), spark.createDataFrame(tags, FEEDBACK_TAGS))


def _day(days_before: int, hour: int = 10) -> dt.datetime:
    return BASE - dt.timedelta(days=days_before) + dt.timedelta(hours=hour)


def _by_cause(df):
    return {r["root_cause"]: r for r in df.collect()}


def _histogram(cause, counts, start_before=3):
    rows = []
    for k, n in enumerate(counts):
        rows += [(_day(start_before + k), cause)] * n
    return rows


def test_golden_billing_histogram(spark):
    # Baseline days 9 x 1, 4 x 2, 1 x 3, 1 x 4, 1 x 5 and 26 recent rows.
    billing = _histogram("billing", [1] * 9 + [2] * 4 + [3, 4, 5])
    recent = [(dt.datetime(2026, 8, 13, 12) + dt.timedelta(minutes=i), "billing") for i in range(26)]
    # Nine rows on the morning two days before: in neither range.
    gap = [(dt.datetime(2026, 8, 12, 8, i), "billing") for i in range(9)]
    praise = _histogram("feature_praise", [1] * 12 + [2] * 2 + [3]) + [(dt.datetime(2026, 8, 14, 9), "feature_praise")]
    reliability = _histogram("reliability", [1] * 16) + [(dt.datetime(2026, 8, 13, 9), "reliability")] * 2
    request = [(_day(20), "feature_request"), (dt.datetime(2026, 8, 14, 1), "feature_request")]
    got = _by_cause(anomalies.detect_anomalies(_enriched(spark, billing + recent + gap + praise + reliability + request), AS_OF))
    b = got["billing"]
    assert (b["n_last_48h"], b["baseline_daily_mean"], b["baseline_daily_stddev"], b["z_score"]) == (26, 1.81, 1.18, 9.45)
    assert b["flag"] == "ANOMALY - investigate"
    p = got["feature_praise"]
    assert (p["n_last_48h"], p["baseline_daily_mean"], p["baseline_daily_stddev"], p["z_score"]) == (1, 1.27, 0.57, -1.34)
    for cause in ("reliability", "feature_request"):
        assert got[cause]["z_score"] is None and got[cause]["flag"] == "normal"
        assert got[cause]["baseline_daily_stddev"] == 0.0


@pytest.mark.parametrize("recent, z, flag", [(8, 2.0, "normal"), (9, 2.5, "ANOMALY - investigate")])
def test_threshold_is_strict(spark, recent, z, flag):
    rows = [(_day(5), "billing")] + [(_day(6), "billing")] * 3
    rows += [(dt.datetime(2026, 8, 14, 1), "billing")] * recent
    row = _by_cause(anomalies.detect_anomalies(_enriched(spark, rows), AS_OF))["billing"]
    assert row["z_score"] == z and row["flag"] == flag


def test_constant_baseline_gives_null_z(spark):
    rows = _histogram("billing", [2] * 10) + [(dt.datetime(2026, 8, 14, 1), "billing")] * 100
    row = _by_cause(anomalies.detect_anomalies(_enriched(spark, rows), AS_OF))["billing"]
    assert row["z_score"] is None and row["flag"] == "normal"


def test_cause_only_recent_or_only_baseline_has_no_row(spark):
    rows = [(dt.datetime(2026, 8, 14, 1), "new_cause"), (_day(5), "old_cause")]
    assert anomalies.detect_anomalies(_enriched(spark, rows), AS_OF).count() == 0
    alerts = anomalies.new_cause_alerts(_enriched(spark, rows), AS_OF).collect()
    assert [(r["root_cause"], r["n_last_48h"]) for r in alerts] == [("new_cause", 1)]


def test_recent_cut_is_inclusive_and_future_rows_count(spark):
    cut = dt.datetime(2026, 8, 12, 17)
    rows = [(cut, "billing"), (cut - dt.timedelta(seconds=1), "billing"), (dt.datetime(2026, 9, 1), "billing")]
    got = _by_cause(anomalies.recent_counts(_enriched(spark, rows), AS_OF))
    assert got["billing"]["n_last_48h"] == 2


def test_baseline_day_range(spark):
    # Days 33, 32, 3 and 2 before as_of's date: out, in, in, out.
    rows = [(_day(33), "c"), (_day(32), "c"), (_day(32), "c"), (_day(3), "c"), (_day(2), "c")]
    got = _by_cause(anomalies.baseline_stats(_enriched(spark, rows), AS_OF))["c"]
    assert got["baseline_days"] == 2 and got["mean_n"] == 1.5


def test_zero_filled_variant(spark):
    rows = [(_day(5), "billing")] * 30 + [(dt.datetime(2026, 8, 14, 1), "billing")] * 4
    rows += [(dt.datetime(2026, 8, 14, 2), "brand_new")]
    got = _by_cause(anomalies.zero_filled_anomalies(_enriched(spark, rows), AS_OF))
    assert got["billing"]["baseline_daily_mean"] == 1.0
    assert got["billing"]["baseline_daily_stddev"] == round((30 * 900 - 900) ** 0.5 / 30, 2)
    assert got["brand_new"]["baseline_daily_mean"] == 0.0 and got["brand_new"]["z_score"] is None


def test_history_matches_replays(spark):
    rows = _histogram("billing", [1, 2, 1, 3, 1, 2, 2, 1], start_before=2) + [(dt.datetime(2026, 8, 14), "billing")] * 3
    e = _enriched(spark, rows)
    history = {r["as_of_day"]: r for r in anomalies.anomaly_history(e).collect() if r["root_cause"] == "billing"}
    for day, row in history.items():
        as_of = dt.datetime.combine(day, dt.time())
        replay = _by_cause(anomalies.replay_anomalies(e, as_of))
        assert replay["billing"]["n_last_48h"] == row["n_last_48h"]
        assert replay["billing"]["z_score"] == row["z_score"]


def test_headline_prefers_billing_then_highest_z(spark):
    rows = _histogram("billing", [1, 3]) + [(dt.datetime(2026, 8, 14, 1), "billing")] * 4
    rows += _histogram("reliability", [1, 2]) + [(dt.datetime(2026, 8, 14, 1), "reliability")] * 9
    scored = anomalies.scored_anomalies(_enriched(spark, rows), AS_OF)
    assert anomalies.headline_alert(scored).first()["root_cause"] == "billing"
    assert anomalies.headline_alert(scored, prefer="absent").first()["root_cause"] == "reliability"


def test_empty_input_keeps_schema(spark):
    e = _enriched(spark, [])
    out = anomalies.detect_anomalies(e, AS_OF)
    assert out.count() == 0
    assert out.columns == ["root_cause", "n_last_48h", "baseline_daily_mean", "baseline_daily_stddev", "z_score", "flag"]
    assert anomalies.anomaly_history(e).count() == 0
