"""Laws that hold whatever the data: partitioning independence, count identities, parsing."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from voxtally.functions.timeutil import parse_strict_timestamp
from voxtally.plans import jobs

FOLDER = tables_dir("sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    names = ("detect_anomalies", "latest_feed_rows", "tag_from_replies", "anomaly_history", "chronological_feed")
    before = {n: _rows(getattr(jobs, n)(spark, FOLDER)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: _rows(getattr(jobs, n)(spark, FOLDER)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for n in names:
        assert before[n] == after[n], n


def test_daily_counts_sum_to_the_enriched_rows(spark):
    total = jobs.enriched_feedback(spark, FOLDER).count()
    assert jobs.daily_volume(spark, FOLDER).agg(F.sum("n")).first()[0] == total
    assert jobs.daily_total(spark, FOLDER).agg(F.sum("n")).first()[0] == total
    mix = jobs.root_cause_mix(spark, FOLDER)
    assert mix.agg(F.sum("total")).first()[0] == total


def test_pain_score_bounds(spark):
    pain = jobs.pain_score(spark, FOLDER).collect()
    assert pain and all(r["n"] <= r["pain_score"] <= 3 * r["n"] for r in pain)


def test_trend_series_cause_never_exceeds_total(spark):
    assert jobs.trend_series(spark, FOLDER).filter(F.col("cause_n") > F.col("total")).count() == 0


def test_ingest_and_quarantine_partition_the_feed(spark):
    feed = spark.read.parquet(f"{FOLDER}/feedback_feed.parquet").count()
    assert jobs.ingest_feed(spark, FOLDER).count() + jobs.feed_quarantine(spark, FOLDER).count() == feed


def test_chronological_seq_is_a_permutation(spark):
    seqs = sorted(r["seq"] for r in jobs.chronological_feed(spark, FOLDER).select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))


def _python_parse(text):
    if len(text) != 19 or not text.isascii():
        return None
    try:
        value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if value.strftime("%Y-%m-%d %H:%M:%S") == text else None


def test_strict_timestamps_agree_with_python(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(3000):
        y = rng.choice(["2026", "2024", "1900", "0000", "20x6"])
        parts = [f"{rng.randint(0, 13):02d}", f"{rng.randint(0, 32):02d}", f"{rng.randint(0, 25):02d}",
                 f"{rng.randint(0, 61):02d}", f"{rng.randint(0, 61):02d}"]
        sep = rng.choice([" ", " ", " ", "T"])
        text = f"{y}-{parts[0]}-{parts[1]}{sep}{parts[2]}:{parts[3]}:{parts[4]}"
        texts.append(text + rng.choice(["", "", "", "\n", "Z", " "]))
    texts += ["2026-02-29 10:00:00", "2024-02-29 10:00:00", "2026-8-01 10:00:00", "", "yesterday", "２０２６-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_strict_timestamp(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == _python_parse(t), t


def test_hot_day_and_hot_id_stay_exact(spark):
    """Made-up feed where one day and one id each hold a third of all rows."""
    from voxtally.operators import feed as feed_ops
    from voxtally.operators import tagging
    from voxtally.sources.tables import FEEDBACK_FEED

    rows = []
    for i in range(900):
        day = "2026-08-01" if i % 3 == 0 else f"2026-08-{2 + i % 20:02d}"
        rid = "FB-00042" if i % 3 == 1 else f"FB-{10000 + i:05d}"
        rows.append((i, rid, f"{day} 10:00:{i % 60:02d}", "review", "p", "t", "negative", "billing", "high",
                     dt.datetime(2026, 8, 25)))
    feed = spark.createDataFrame(rows, FEEDBACK_FEED).repartition(6)
    feed = feed.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    latest = feed_ops.latest_feed_rows(feed)
    hot = latest.filter(F.col("review_id") == "FB-00042").collect()
    assert len(hot) == 1 and hot[0]["feed_offset"] == max(r[0] for r in rows if r[1] == "FB-00042")
    assert latest.count() == 601
    batches = tagging.assign_batches(latest, 10, rows_per_task=40)
    joined = batches.join(latest.select("review_id", F.to_date("created_at").alias("day")), "review_id")
    sizes = joined.groupBy("day", "batch_id").count().groupBy("day").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("count").alias("rows"), F.max("count").alias("biggest")
    ).collect()
    for r in sizes:
        assert r["batches"] == math.ceil(r["rows"] / 10) and r["biggest"] <= 10
    assert sum(r["rows"] for r in sizes) == 601
