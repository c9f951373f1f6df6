"""Ranked lists and the one-row report payload.

Top-k lists are cut with ``orderBy().limit(k)`` (a bounded top-k per task, then
one merge of at most k rows per task); ranks are numbered from the sorted array of
the k kept rows, so no window ever runs without a partition key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.labels import ANOMALY_FLAG, urgency_weight
from voxtally.functions.stats import percent_1dp
from voxtally.functions.timeutil import as_datetime, ts_lit


def _ranked(top: DataFrame, fields: list[str], comparator) -> DataFrame:
    """Number the (at most k) rows of ``top`` from 1 in ``comparator`` order."""
    rows = top.agg(F.array_sort(F.collect_list(F.struct(*fields)), comparator).alias("_rows"))
    exploded = rows.select(F.posexplode("_rows").alias("_pos", "_row"))
    return exploded.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), *[F.col("_row")[f].alias(f) for f in fields]
    )


def _cmp_desc(left: Column, right: Column) -> Column:
    return F.when(left > right, -1).when(left < right, 1).otherwise(0)


def top_pain(pain: DataFrame, k: int = 6) -> DataFrame:
    """The k highest pain scores, ties by root cause descending (binary order)."""
    top = pain.orderBy(F.desc("pain_score"), F.desc("root_cause")).limit(k)

    def order(a, b):
        by_score = _cmp_desc(a["pain_score"], b["pain_score"])
        return F.when(by_score != 0, by_score).otherwise(_cmp_desc(a["root_cause"], b["root_cause"]))

    return _ranked(top, ["root_cause", "n", "pain_score"], order)


def flagged_tickets(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    cause: str = "billing",
    hours: int = 48,
    k: int = 6,
) -> DataFrame:
    """The k newest rows of one cause in the recent range, ties by review id ascending."""
    cut = as_datetime(as_of) - dt.timedelta(hours=hours)
    rows = enriched.filter((F.col("root_cause") == cause) & (F.col("created_at") >= ts_lit(cut)))
    top = rows.orderBy(F.desc("created_at"), F.asc("review_id")).limit(k)

    def order(a, b):
        by_time = _cmp_desc(a["created_at"], b["created_at"])
        by_id = F.when(a["review_id"] < b["review_id"], -1).when(a["review_id"] > b["review_id"], 1).otherwise(0)
        return F.when(by_time != 0, by_time).otherwise(by_id)

    return _ranked(top, ["review_id", "created_at", "urgency", "summary", "raw_text"], order)


def _sorted_list(col: Column, comparator) -> Column:
    return F.array_sort(F.collect_list(col), comparator)


def _asc(a: Column, b: Column) -> Column:
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def _then(first: Column, second: Column) -> Column:
    return F.when(first != 0, first).otherwise(second)


def report_payload(
    daily_total: DataFrame,
    daily_billing: DataFrame,
    mix: DataFrame,
    pain: DataFrame,
    anomalies: DataFrame,
    tickets: DataFrame,
    total_rows: DataFrame,
) -> DataFrame:
    """Bundle the report's datasets into one row of ordered arrays.

    The parts are stacked into one frame, each in its own struct column, and
    folded by a single global aggregation (no join of one-row frames). Every part
    is already aggregated: its size is bounded by days or causes, not by rows.
    """
    parts = {
        "daily_total": daily_total.select(F.struct("day", "n").alias("s")),
        "daily_billing": daily_billing.select(F.struct("day", "n").alias("s")),
        "root_cause_mix": mix.select(
            F.struct("root_cause", "total", "high_urgency_count", "pct_negative").alias("s")
        ),
        "pain_score": pain.select(F.struct("root_cause", "n", "pain_score").alias("s")),
        "anomaly": anomalies.select(
            F.struct(
                "root_cause",
                "n_last_48h",
                "baseline_daily_mean",
                "baseline_daily_stddev",
                "z_score",
                (F.col("flag") == ANOMALY_FLAG).cast("int").alias("flag"),
            ).alias("s")
        ),
        "sample_tickets": tickets.select(
            F.struct("rank", "review_id", "created_at", "urgency", "summary", "raw_text").alias("s")
        ),
    }
    names = list(parts)
    stacked = None
    for name, frame in parts.items():
        cols = []
        for other in names:
            if other == name:
                cols.append(F.col("s").alias(other))
            else:
                cols.append(F.lit(None).cast(parts[other].schema["s"].dataType).alias(other))
        cols.append(F.lit(None).cast("long").alias("total_rows"))
        piece = frame.select(*cols)
        stacked = piece if stacked is None else stacked.unionByName(piece)
    total_cols = [F.lit(None).cast(parts[o].schema["s"].dataType).alias(o) for o in names]
    stacked = stacked.unionByName(total_rows.select(*total_cols, F.col("total_rows").cast("long")))

    def by_day(a, b):
        return _asc(a["day"], b["day"])

    def by_mix(a, b):
        return _then(_cmp_desc(a["total"], b["total"]), _asc(a["root_cause"], b["root_cause"]))

    def by_pain(a, b):
        return _then(_cmp_desc(a["pain_score"], b["pain_score"]), _cmp_desc(a["root_cause"], b["root_cause"]))

    def by_z(a, b):
        za, zb = a["z_score"], b["z_score"]
        nulls = F.when(za.isNull() & zb.isNotNull(), 1).when(za.isNotNull() & zb.isNull(), -1).otherwise(0)
        return _then(nulls, _then(_cmp_desc(za, zb), _asc(a["root_cause"], b["root_cause"])))

    def by_rank(a, b):
        return _asc(a["rank"], b["rank"])

    folded = stacked.agg(
        _sorted_list(F.col("daily_total"), by_day).alias("daily_total"),
        _sorted_list(F.col("daily_billing"), by_day).alias("daily_billing"),
        _sorted_list(F.col("root_cause_mix"), by_mix).alias("root_cause_mix"),
        _sorted_list(F.col("pain_score"), by_pain).alias("pain_score"),
        _sorted_list(F.col("anomaly"), by_z).alias("anomaly"),
        _sorted_list(F.col("sample_tickets"), by_rank).alias("sample_tickets"),
        F.max("total_rows").alias("total_rows"),
    )
    tickets_out = F.transform(
        "sample_tickets",
        lambda t: F.struct(
            t["review_id"].alias("review_id"),
            t["created_at"].alias("created_at"),
            t["urgency"].alias("urgency"),
            t["summary"].alias("summary"),
            t["raw_text"].alias("raw_text"),
        ),
    )
    return folded.select(
        "daily_total",
        "daily_billing",
        "root_cause_mix",
        "pain_score",
        "anomaly",
        tickets_out.alias("sample_tickets"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
    )


def report_cube(
    enriched: DataFrame, as_of: str | dt.datetime, hours: int = 48, pain_days: int = 7
) -> DataFrame:
    """Every figure the report needs per (root_cause, day), from one pass over the view.

    Columns: n, high_urgency, negative, n_recent (at or after as_of - hours),
    n_week and pain_week (at or after as_of - pain_days x 24 h). The cube has
    causes x days rows, so every report dataset is then derived from a small
    table instead of re-joining feedback and tags once per dataset.
    """
    end = as_datetime(as_of)
    recent = F.col("created_at") >= ts_lit(end - dt.timedelta(hours=hours))
    week = F.col("created_at") >= ts_lit(end - dt.timedelta(days=pain_days))
    return enriched.groupBy("root_cause", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("urgency") == "high").alias("high_urgency"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(recent).alias("n_recent"),
        F.count_if(week).alias("n_week"),
        F.sum(F.when(week, urgency_weight(F.col("urgency"))).otherwise(0)).cast("long").alias("pain_week"),
    )


def cube_daily_total(cube: DataFrame) -> DataFrame:
    return cube.groupBy("day").agg(F.sum("n").cast("long").alias("n"))


def cube_daily_for_cause(cube: DataFrame, cause: str = "billing") -> DataFrame:
    return cube.filter(F.col("root_cause") == cause).select("day", F.col("n").cast("long"))


def cube_root_cause_mix(cube: DataFrame) -> DataFrame:
    agg = cube.groupBy("root_cause").agg(
        F.sum("n").cast("long").alias("total"),
        F.sum("high_urgency").cast("long").alias("high_urgency_count"),
        F.sum("negative").cast("long").alias("_negative"),
    )
    return agg.select(
        "root_cause", "total", "high_urgency_count", percent_1dp(F.col("_negative"), F.col("total")).alias("pct_negative")
    )


def cube_pain_score(cube: DataFrame) -> DataFrame:
    agg = cube.groupBy("root_cause").agg(
        F.sum("n_week").cast("long").alias("n"), F.sum("pain_week").cast("long").alias("pain_score")
    )
    return agg.filter(F.col("n") > 0)


def write_report_json(payload: DataFrame, path: str) -> None:
    """Write the one-row payload as a single JSON document (one small file)."""
    doc = payload.select(F.to_json(F.struct(*payload.columns)).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)
