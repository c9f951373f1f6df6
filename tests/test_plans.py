"""Plan shapes that keep the jobs scalable: checked on the physical plans themselves."""

from __future__ import annotations

import re

import pytest

from tests.conftest import tables_dir
from voxtally.plans import jobs

FOLDER = tables_dir("sf0.001")

# Jobs that only plan (no eager writes, no stream, no classifier calls).
PLANNED_JOBS = (
    "enriched_feedback", "recent_feedback", "daily_volume", "daily_total", "daily_for_cause", "trend_series",
    "display_labels", "root_cause_mix", "pain_score", "pain_score_by_product", "top_pain", "total_count",
    "baseline_stats", "recent_counts", "detect_anomalies", "zero_filled_anomalies", "new_cause_alerts",
    "replay_anomalies", "anomalies_by_product", "headline_alert", "flagged_tickets", "check_constraints",
    "orphan_tags", "untagged_feedback", "tag_domain_audit", "ingest_feed", "feed_quarantine", "latest_feed_rows",
    "tag_offline", "summarize_by_cause", "assign_batches", "build_prompts", "extract_reply", "parse_tags",
    "validate_tags", "default_invalid_tags", "tag_from_replies", "tag_status_summary", "failed_batches",
    "resume_tagging", "tagger_confusion", "tagger_accuracy", "quarantine_summary", "stored_tag_accuracy",
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, FOLDER))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not re.search(r"\bWindow \[.*?\], \[\], \[", plan), name


@pytest.mark.parametrize("name", ["detect_anomalies", "pain_score", "recent_feedback", "flagged_tickets", "recent_counts"])
def test_time_filter_reaches_the_feedback_scan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, FOLDER))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "feedback.parquet" in line)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(created_at", scan), scan


def test_detector_aggregates_partially_before_each_shuffle(spark):
    plan = _plan(jobs.detect_anomalies(spark, FOLDER))
    assert plan.count("partial_count(1)") >= 1 and "partial_stddev_pop" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.detect_anomalies(spark, FOLDER))
    feedback_scan = next(line for line in plan.splitlines() if "FileScan" in line and "feedback.parquet" in line)
    assert "raw_text" not in feedback_scan and "ReadSchema: struct<review_id:string,created_at:timestamp_ntz>" in feedback_scan


def test_current_version_dedupe_limits_before_the_shuffle(spark):
    lines = _plan(jobs.latest_feed_rows(spark, FOLDER)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(review_id" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit [review_id" in line and "Partial" in line)
    assert partial > exchange  # printed below the exchange, so it runs before the shuffle
