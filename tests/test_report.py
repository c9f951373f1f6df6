"""The report payload bundles exactly the component queries' rows, in the stated orders."""

from __future__ import annotations

import pytest

from tests.conftest import table_sets, tables_dir
from voxtally.plans import jobs


def _tuples(rows, fields):
    return [tuple(r[f] for f in fields) for r in rows]


@pytest.mark.parametrize("tables", table_sets())
def test_payload_arrays_equal_component_queries(spark, tables):
    folder = tables_dir(tables)
    payload = jobs.report_payload(spark, folder).first()

    daily = sorted(_tuples(jobs.daily_total(spark, folder).collect(), ("day", "n")))
    assert _tuples(payload["daily_total"], ("day", "n")) == daily
    billing = sorted(_tuples(jobs.daily_for_cause(spark, folder).collect(), ("day", "n")))
    assert _tuples(payload["daily_billing"], ("day", "n")) == billing

    mix_fields = ("root_cause", "total", "high_urgency_count", "pct_negative")
    mix = _tuples(jobs.root_cause_mix(spark, folder).collect(), mix_fields)
    assert _tuples(payload["root_cause_mix"], mix_fields) == sorted(mix, key=lambda r: (-r[1], r[0]))

    pain_fields = ("root_cause", "n", "pain_score")
    pain = _tuples(jobs.pain_score(spark, folder).collect(), pain_fields)
    by_cause_desc = sorted(pain, key=lambda r: r[0], reverse=True)
    assert _tuples(payload["pain_score"], pain_fields) == sorted(by_cause_desc, key=lambda r: -r[2])

    alert_fields = ("root_cause", "n_last_48h", "baseline_daily_mean", "baseline_daily_stddev", "z_score")
    alerts = jobs.detect_anomalies(spark, folder).collect()
    ordered = sorted(alerts, key=lambda r: r["root_cause"])
    ordered = sorted(ordered, key=lambda r: (r["z_score"] is None, -(r["z_score"] or 0.0)))
    assert _tuples(payload["anomaly"], alert_fields) == _tuples(ordered, alert_fields)
    assert [a["flag"] for a in payload["anomaly"]] == [int(r["flag"] == "ANOMALY - investigate") for r in ordered]

    ticket_fields = ("review_id", "created_at", "urgency", "summary", "raw_text")
    tickets = sorted(jobs.flagged_tickets(spark, folder).collect(), key=lambda r: r["rank"])
    assert _tuples(payload["sample_tickets"], ticket_fields) == _tuples(tickets, ticket_fields)
    assert payload["total_rows"] == jobs.total_count(spark, folder).first()["total_rows"]
