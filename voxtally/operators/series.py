"""Daily volumes as time series: lasting changes of level, and causes that run ahead of others."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.functions.timeutil import day_of
from voxtally.session import ship_package
from voxtally.sources.storage import materialize

TIE = 1e-6
"""Divisions of a series whose costs differ by no more than this are equally good."""


def daily_counts(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per ``keys`` and day, written once; days without any are absent."""
    return materialize(enriched.groupBy(*keys, day_of(F.col("created_at")).alias("day")).agg(F.count("*").alias("n")), "daily-counts")


def cut_days(counts: np.ndarray) -> list[int]:
    """Where to cut daily counts so that the stretches between the cuts have steady levels.

    Each stretch costs ``-2 * S * ln(S / L)`` for S rows on L days, each cut ``3 * ln(D)`` on
    D days. The cheapest division wins; among ties the one with fewest cuts, then with the
    earliest cuts.
    """
    days = len(counts)
    total, each_cut = np.concatenate([[0.0], np.cumsum(counts)]), 3 * math.log(days)

    def stretches(start: int) -> np.ndarray:
        """Costs of the stretches from ``start`` to every later end."""
        rows, length = total[start + 1 :] - total[start], np.arange(1, days - start + 1)
        return -2 * rows * np.log(np.where(rows > 0, rows, 1) / length) * (rows > 0)

    costs = [stretches(start) for start in range(days)]
    best = np.zeros(days + 1)  # the cheapest division of the days from here on, each stretch with a cut
    for start in range(days - 1, -1, -1):
        best[start] = (costs[start] + best[start + 1 :]).min() + each_cut
    limit = best[0] - each_cut + TIE

    # rest[k][start]: the same with exactly k cuts after ``start``
    rest = [np.array([cost[-1] for cost in costs] + [np.inf])]
    while rest[-1][0] > limit:
        fewer = rest[-1]
        rest.append(np.array([(costs[start] + fewer[start + 1 :]).min() + each_cut for start in range(days)] + [np.inf]))
    cuts, start, spent = [], 0, 0.0
    for fewer in reversed(rest[:-1]):
        fits = spent + costs[start] + each_cut + fewer[start + 1 :] <= limit
        length = int(np.argmax(fits)) + 1 if fits.any() else int(np.argmin(costs[start] + fewer[start + 1 :])) + 1
        spent += costs[start][length - 1] + each_cut
        start += length
        cuts.append(start)
    return cuts


def change_points(enriched: DataFrame, keys: Sequence[str] = ("product", "root_cause")) -> DataFrame:
    """Days on which a series of daily volumes moved to a new level (see :func:`cut_days`).

    A series covers all days from the first to the last of the whole table. Returns the keys,
    ``change_day`` and the rows per day just before and after it. Feedback is counted per day
    first, so a task holds one number per day of a series, however much feedback there is.
    """
    daily = daily_counts(enriched, keys)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    schema = T.StructType([*[daily.schema[key] for key in keys], T.StructField("change_day", T.DateType()), T.StructField("mean_before", T.DoubleType()), T.StructField("mean_after", T.DoubleType())])
    if first is None:
        return enriched.sparkSession.createDataFrame([], schema)
    ship_package(enriched.sparkSession)
    days = (last - first).days + 1
    names = list(keys)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[rows["place"]] = rows["n"]
        edges = [0, *cut_days(counts), days]
        means = [counts[a:b].mean() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        found = [(*rows[names].iloc[0], first + pd.Timedelta(days=at).to_pytimedelta(), *pair) for at, *pair in zip(edges[1:-1], means[:-1], means[1:], strict=True)]
        return pd.DataFrame(found, columns=schema.fieldNames())

    placed = daily.select(*keys, F.datediff("day", F.lit(first)).alias("place"), "n")
    return placed.groupBy(*keys).applyInPandas(search, schema)


def cause_lead_lag(enriched: DataFrame, max_lag: int = 7) -> DataFrame:
    """How closely each root cause's daily volume follows another's some days earlier.

    One row per ordered pair of causes and ``lag_days`` from 1 to ``max_lag``: Pearson's
    correlation of the leader's count on a day with the follower's ``lag_days`` later; null
    for fewer than two such days or a side that never changes. Days without rows count 0.
    """
    daily = daily_counts(enriched, ["root_cause"])
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return enriched.sparkSession.createDataFrame([], "leader string, follower string, lag_days int, correlation double")
    # all series share one more day, which counts for nothing, so every pair meets at every lag
    meeting = F.date_sub(F.lit(first), max_lag + 1)
    days = F.explode(F.concat(F.array(meeting), F.sequence(F.lit(first), F.lit(last)))).alias("day")
    series = daily.select("root_cause").distinct().select("root_cause", days).join(daily, ["root_cause", "day"], "left")
    series = materialize(series.select("root_cause", "day", F.coalesce("n", F.lit(0)).cast("decimal(38,0)").alias("n"), (F.col("day") >= F.lit(first)).alias("counts")), "daily-series")

    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_days")
    leaders = series.select(F.col("root_cause").alias("leader"), "day", "counts", F.col("n").alias("x"), lags)
    leaders = leaders.withColumn("day", F.when(F.col("counts"), F.date_add("day", F.col("lag_days"))).otherwise(F.col("day")))
    followers = series.select(F.col("root_cause").alias("follower"), "day", F.col("n").alias("y"))
    terms = {"sx": "x", "sy": "y", "sxx": "x * x", "syy": "y * y", "sxy": "x * y"}
    sums = leaders.join(followers, "day").where("leader <> follower").groupBy("leader", "follower", "lag_days").agg(
        F.count_if("counts").alias("d"), *[F.sum(F.expr(term)).cast("decimal(38,0)").alias(name) for name, term in terms.items()]
    )
    # whole numbers up to here, so a series that never changes has a spread of exactly 0
    both, x_spread, y_spread = (F.expr(f"CAST(d * {a} - {b} AS DOUBLE)") for a, b in (("sxy", "sx * sy"), ("sxx", "sx * sx"), ("syy", "sy * sy")))
    correlation = F.when((x_spread > 0) & (y_spread > 0), both / (F.sqrt(x_spread) * F.sqrt(y_spread)))
    return sums.select("leader", "follower", "lag_days", correlation.alias("correlation"))
