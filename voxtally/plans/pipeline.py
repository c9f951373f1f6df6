"""The whole batch job: ingest and quarantine the feed, tag, load the warehouse, detect, report.

Every stage reads what the previous stage wrote, so a failed run can be resumed
from the last written stage and the lineage of each stage stays short.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import anomalies, enrich, report
from voxtally.operators.feed import latest_feed_rows
from voxtally.operators.tagging import tag_offline
from voxtally.sources import feed as feed_source
from voxtally.sources import warehouse


@dataclass
class PipelineResult:
    alerts: DataFrame
    quarantine: DataFrame
    load_counts: DataFrame
    warehouse: str
    reports: str


def run_feedback_pipeline(
    spark: SparkSession,
    feed: DataFrame,
    current_feedback: DataFrame,
    current_tags: DataFrame,
    catalog: DataFrame,
    work_dir: str,
    as_of: str | dt.datetime,
    loaded_at: str | dt.datetime,
    tagger: Callable[[DataFrame], DataFrame] | None = None,
) -> PipelineResult:
    """Run the pipeline, writing every stage under ``work_dir``.

    1. validate the feed once, writing typed rows and the quarantine together;
    2. collapse to the current version of each review and tag it (offline from
       its labels by default; ``tagger`` maps current rows to tagged rows, e.g. a
       live classifier);
    3. upsert both warehouse tables and publish them together;
    4. aggregate the published tables once into a (cause, day) cube;
    5. from the cube, write the daily volume, cause mix, pain score and spike
       alert tables and the report payload.

    A refused load raises :class:`voxtally.sources.warehouse.LoadRefused`, so that no
    report is made from tables that lack the new rows.
    """
    ingested = f"{work_dir}/ingested"
    feed_source.write_ingested(feed, ingested)
    valid, quarantine = feed_source.read_ingested(spark, ingested)

    current = latest_feed_rows(valid)
    tagged = tagger(current) if tagger is not None else tag_offline(current, catalog)
    wh = f"{work_dir}/warehouse"
    counts = warehouse.load_warehouse(spark, current_feedback, current_tags, tagged, wh, loaded_at, strict=True)
    new_feedback, new_tags = warehouse.read_published(spark, wh)
    e = enrich.enriched_feedback(new_feedback, new_tags)

    reports = f"{work_dir}/reports"
    report.report_cube(e, as_of).write.mode("errorifexists").parquet(f"{reports}/cube")
    cube = spark.read.parquet(f"{reports}/cube")
    cube.select("day", "root_cause", F.col("n").cast("long")).write.mode("errorifexists").parquet(
        f"{reports}/daily_volume"
    )
    report.cube_root_cause_mix(cube).write.mode("errorifexists").parquet(f"{reports}/root_cause_mix")
    report.cube_pain_score(cube).write.mode("errorifexists").parquet(f"{reports}/pain_score")
    scored = anomalies.score_day_counts(cube.select("root_cause", "day", "n", "n_recent"), as_of)
    alerts = scored.orderBy(F.desc_nulls_last("z_score"), "root_cause").drop("_z")
    alerts.write.mode("errorifexists").parquet(f"{reports}/anomalies")
    payload = report.report_payload(
        report.cube_daily_total(cube),
        report.cube_daily_for_cause(cube),
        report.cube_root_cause_mix(cube),
        report.cube_pain_score(cube),
        spark.read.parquet(f"{reports}/anomalies"),
        report.flagged_tickets(e, as_of),
        new_feedback.groupBy().count().withColumnRenamed("count", "total_rows"),
    )
    report.write_report_json(payload, f"{reports}/payload")

    return PipelineResult(
        alerts=spark.read.parquet(f"{reports}/anomalies"),
        quarantine=quarantine,
        load_counts=counts,
        warehouse=wh,
        reports=reports,
    )
