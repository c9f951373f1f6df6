"""The alert history as incidents: how long each lasted, how large it was and whom it hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.labels import ANOMALY_FLAG
from voxtally.operators.anomalies import anomaly_history
from voxtally.sources.storage import materialize


def alert_runs(history: DataFrame) -> DataFrame:
    """Unbroken runs of flagged days per root cause: ``root_cause``, ``first_day``, ``last_day``, ``peak_z``.

    A day on which the cause is normal, or has no row, ends a run. Each cause has one row
    per day at most, so its window is small.
    """
    flagged = history.where(F.col("flag") == ANOMALY_FLAG)
    place = F.row_number().over(Window.partitionBy("root_cause").orderBy("as_of_day"))
    runs = flagged.withColumn("_run", F.date_sub("as_of_day", place)).groupBy("root_cause", "_run")
    return runs.agg(F.min("as_of_day").alias("first_day"), F.max("as_of_day").alias("last_day"), F.max("z_score").alias("peak_z")).drop("_run")


def incident_report(enriched: DataFrame, hours: int = 48, newest: int = 6) -> DataFrame:
    """One row per incident, with the feedback behind it.

    An incident's feedback is that of its cause from ``hours`` before its first day to its
    last day's midnight, as the detector saw it. ``top_product`` has most of it (ties: the
    smallest name), ``newest_ids`` are its latest review ids. ``ongoing`` incidents last to
    the end of the history.

    Runs are few, so the planner sends them to the feedback; rows are then reduced to counts
    per product and to the newest few within each task before they are shuffled.
    """
    runs = materialize(alert_runs(anomaly_history(enriched, hours)), "alert-runs")
    last = enriched.agg(F.date_add(F.to_date(F.max("created_at")), 1)).first()[0]
    start = F.col("first_day").cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(hours))
    span = (F.col("created_at") >= start) & (F.col("created_at") <= F.col("last_day").cast("timestamp_ntz"))
    rows = enriched.select("root_cause", "created_at", "review_id", "product", "urgency").join(runs, "root_cause").where(span)
    rows = materialize(rows.select("root_cause", "first_day", "created_at", "review_id", "product", "urgency"), "incident-feedback")

    key = ["root_cause", "first_day"]
    by_product = rows.groupBy(*key, "product").agg(F.count("*").alias("n"), F.count_if(F.col("urgency") == "high").alias("n_high"))
    sizes = by_product.groupBy(*key).agg(
        F.sum("n").alias("n"), F.sum("n_high").alias("n_high"), F.count("*").alias("products"),
        F.min_by("product", F.struct(-F.col("n"), "product")).alias("top_product"),
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("created_at"), F.asc("review_id")))
    latest = rows.withColumn("_place", place).where(F.col("_place") <= newest).groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_place", "review_id"))), lambda row: row["review_id"]).alias("newest_ids")
    )
    ongoing = (F.col("last_day") == F.lit(last)).alias("ongoing")
    return runs.join(sizes, key).join(latest, key).select(
        "root_cause", "first_day", "last_day", ongoing, "peak_z", "n", "n_high", "products", "top_product", "newest_ids"
    )
