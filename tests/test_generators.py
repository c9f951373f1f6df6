"""Stand-in data generation, batching laws on real tables, and the classifier jobs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from voxtally.plans import jobs
from voxtally.sources import tables

FOLDER = tables_dir("sf0.01")
AS_OF = dt.datetime(2026, 8, 30, 17)


def _templates(spark):
    return [r.asDict() for r in tables.read_templates(spark, FOLDER).collect()]


def test_synthesized_rows_follow_templates(spark):
    rows = jobs.synthesize_feedback(spark, FOLDER).collect()
    assert sorted(r["review_id"] for r in rows) == [f"FB-{i:05d}" for i in range(1, 171)]
    templates = _templates(spark)
    for r in rows:
        assert AS_OF - dt.timedelta(days=45) <= r["created_at"] <= AS_OF
        assert r["created_at"].microsecond == 0 and r["product"] == "talora"
        assert any(
            t["text"].replace("{product}", "talora") == r["raw_text"]
            and (t["source"], t["sentiment"], t["root_cause"], t["urgency"])
            == (r["source"], r["_true_sentiment"], r["_true_root_cause"], r["_true_urgency"])
            for t in templates
        )


def test_synthesis_does_not_depend_on_partitioning(spark):
    a = sorted(tuple(r) for r in jobs.synthesize_feedback(spark, FOLDER).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        b = sorted(tuple(r) for r in jobs.synthesize_feedback(spark, FOLDER).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_spike_appends_negative_billing_and_is_flagged(spark):
    rows = {r["review_id"]: r for r in jobs.inject_spike(spark, FOLDER).collect()}
    base = {r["review_id"]: r for r in jobs.synthesize_feedback(spark, FOLDER).collect()}
    assert len(rows) == 204 and all(rows[k] == v for k, v in base.items())
    for i in range(171, 205):
        r = rows[f"FB-{i:05d}"]
        assert r["_true_root_cause"] == "billing" and r["_true_sentiment"] == "negative"
        assert AS_OF - dt.timedelta(days=3) <= r["created_at"] <= AS_OF
    alerts = {r["root_cause"]: r for r in jobs.planted_spike_check(spark, FOLDER).collect()}
    assert alerts["billing"]["flag"] == "ANOMALY - investigate"


def test_batches_on_the_feed_obey_the_laws(spark):
    latest = jobs.latest(spark, FOLDER)
    batches = jobs.assign_batches(spark, FOLDER)
    assert batches.count() == latest.count() == batches.select("review_id").distinct().count()
    joined = batches.join(latest.select("review_id", F.to_date("created_at").alias("day")), "review_id")
    per_batch = joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("size"), F.countDistinct("day").alias("days"),
        F.countDistinct("pos").alias("positions"), F.max("pos").alias("top"), F.first("day").alias("day"),
    ).collect()
    assert all(1 <= b["size"] <= 10 and b["days"] == 1 and b["positions"] == b["size"] == b["top"] + 1 for b in per_batch)
    per_day = {}
    for b in per_batch:
        per_day.setdefault(b["day"], []).append(b["size"])
    for day, sizes in per_day.items():
        assert len(sizes) == math.ceil(sum(sizes) / 10), day


def test_classify_and_retry_jobs(spark):
    replies = jobs.classify_batches(spark, FOLDER)
    recorded = tables.read_replies(spark, FOLDER).select("batch_id").distinct().count()
    assert replies.count() == recorded and replies.filter(F.col("error").isNotNull()).count() == 0
    failed_ids = jobs.failed_batches(spark, FOLDER).select(F.explode("item_ids").alias("review_id"))
    retried = jobs.retry_failed_batches(spark, FOLDER)
    current_failed = jobs.latest(spark, FOLDER).join(failed_ids, "review_id", "left_semi").count()
    assert retried.count() == current_failed
    assert retried.filter(F.col("tag_status") != "ok").count() == 0


def test_live_tagging_agrees_with_labels(spark):
    tagged = jobs.tag_live(spark, FOLDER)
    assert tagged.count() == jobs.latest(spark, FOLDER).count()
    labelled = tagged.join(jobs.latest(spark, FOLDER).select("review_id", "_true_root_cause"), "review_id")
    agree = labelled.filter(F.col("root_cause") == F.col("_true_root_cause")).count()
    assert agree / labelled.filter(F.col("_true_root_cause").isNotNull()).count() > 0.8
