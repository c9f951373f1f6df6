"""Daily volume series and root-cause aggregates over the enriched view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.labels import cause_label, day_label, urgency_weight
from voxtally.functions.stats import percent_1dp
from voxtally.functions.timeutil import as_datetime, day_of, ts_lit



def daily_volume(enriched: DataFrame) -> DataFrame:
    """Rows per (calendar day, root cause); only pairs that occur."""
    return enriched.groupBy(day_of(F.col("created_at")).alias("day"), "root_cause").agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_total(enriched: DataFrame) -> DataFrame:
    """Rows per calendar day across all causes."""
    return enriched.groupBy(day_of(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def daily_for_cause(enriched: DataFrame, cause: str = "billing") -> DataFrame:
    """Rows per calendar day for one exactly matching cause; days without any are absent."""
    return daily_total(enriched.filter(F.col("root_cause") == cause))


def trend_series(enriched: DataFrame, cause: str = "billing") -> DataFrame:
    """Daily total and daily count of one cause in one pass (no join of two series)."""
    return enriched.groupBy(day_of(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("root_cause") == cause).alias("cause_n"),
    )


def display_labels(daily: DataFrame) -> DataFrame:
    """Add display labels to daily volumes: cause with spaces, day as 'MM-dd'."""
    return daily.select(
        "day",
        "root_cause",
        "n",
        cause_label(F.col("root_cause")).alias("cause_label"),
        day_label(F.col("day")).alias("day_label"),
    )


def root_cause_mix(enriched: DataFrame) -> DataFrame:
    """All-time volume, high-urgency count and percent negative per cause."""
    agg = enriched.groupBy("root_cause").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("urgency") == "high").alias("high_urgency_count"),
        F.count_if(F.col("sentiment") == "negative").alias("_negative"),
    )
    return agg.select(
        "root_cause",
        "total",
        "high_urgency_count",
        percent_1dp(F.col("_negative"), F.col("total")).alias("pct_negative"),
    )


def pain_score(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    days: int = 7,
    keys: tuple[str, ...] = ("root_cause",),
) -> DataFrame:
    """Urgency-weighted volume per group over the ``days`` x 24 hours before ``as_of``.

    No upper bound: rows after ``as_of`` count too. The time filter reaches the
    feedback scan; the weights are summed in a partial aggregation before the shuffle.
    """
    cut = as_datetime(as_of) - dt.timedelta(days=days)
    recent = enriched.filter(F.col("created_at") >= ts_lit(cut))
    return recent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(urgency_weight(F.col("urgency"))).cast("long").alias("pain_score"),
    )


def cause_mix_by_source(enriched: DataFrame) -> DataFrame:
    """Per (root_cause, source): volume, high-urgency count and percent negative.

    Tickets and reviews skew differently (tickets run urgent), so the split shows
    which channel a cause's pain arrives through.
    """
    agg = enriched.groupBy("root_cause", "source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("urgency") == "high").alias("high_urgency_count"),
        F.count_if(F.col("sentiment") == "negative").alias("_negative"),
    )
    return agg.select(
        "root_cause",
        "source",
        "total",
        "high_urgency_count",
        percent_1dp(F.col("_negative"), F.col("total")).alias("pct_negative"),
    )


def daily_sentiment(enriched: DataFrame) -> DataFrame:
    """Rows per calendar day by sentiment, and the percent negative.

    A negative share that climbs while volume holds steady is a warning the
    count-based spike detector cannot see.
    """
    agg = enriched.groupBy(day_of(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )
    return agg.select(
        "day",
        "total",
        "positive",
        "neutral",
        "negative",
        percent_1dp(F.col("negative"), F.col("total")).alias("pct_negative"),
    )


def weekly_cause_volume(enriched: DataFrame) -> DataFrame:
    """Rows per ISO week (starting Monday) and root cause: a smoother trend for long ranges."""
    day = day_of(F.col("created_at"))
    # dayofweek is 1 for Sunday .. 7 for Saturday, so this steps back to Monday.
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
    return enriched.groupBy(week.alias("week_start"), "root_cause").agg(F.count(F.lit(1)).alias("n"))
