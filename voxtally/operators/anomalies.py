"""Spike detection: a group's last-48-hour daily rate against its own daily baseline.

For each group (a root cause, or product and cause), the baseline is the
``baseline_days`` calendar days ending ``exclude_days`` before ``date(as_of)``;
only days on which the group has rows count, and the deviation is the
population form. The recent count covers ``created_at >= as_of - hours`` with no
upper bound. ``z = (recent / (hours / 24) - mean) / sd``, null when sd is 0, and a
strictly greater z than ``threshold`` raises the flag.

Plan shape: one filtered scan, grouped by (group, day) into the day's count and
its recent count, then grouped by group. Both aggregations are partial before
their shuffles, so the shuffled data is at most groups x days rows per task,
however hot a single cause is. The lower time bound reaches the feedback scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.labels import NORMAL_FLAG
from voxtally.functions.stats import anomaly_flag, round_half_away, z_score
from voxtally.functions.timeutil import as_datetime, date_lit, day_of, ts_lit
from voxtally.sources.storage import materialize

def baseline_range(as_of: str | dt.datetime, baseline_days: int = 30, exclude_days: int = 2):
    """First baseline day (inclusive) and the day after the last one (exclusive)."""
    day = as_datetime(as_of).date()
    return day - dt.timedelta(days=exclude_days + baseline_days), day - dt.timedelta(days=exclude_days)


def recent_cut(as_of: str | dt.datetime, hours: int = 48) -> dt.datetime:
    return as_datetime(as_of) - dt.timedelta(hours=hours)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def recent_rows(enriched: DataFrame, as_of: str | dt.datetime, hours: int = 48, baseline_days: int = 30, exclude_days: int = 2) -> DataFrame:
    """The rows a detector at ``as_of`` can use, from the first baseline day on."""
    start_day, _ = baseline_range(as_of, baseline_days, exclude_days)
    return enriched.filter(F.col("created_at") >= ts_lit(min(_midnight(start_day), recent_cut(as_of, hours))))


def group_day_counts(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    keys: Sequence[str] = ("root_cause",),
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
) -> DataFrame:
    """(keys..., day, n, n_recent) over the rows a detector at ``as_of`` can use."""
    cut = recent_cut(as_of, hours)
    rows = recent_rows(enriched, as_of, hours, baseline_days, exclude_days)
    return rows.groupBy(*keys, day_of(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("created_at") >= ts_lit(cut)).alias("n_recent"),
    )


def _score(agg: DataFrame, keys: Sequence[str], hours: int, threshold: float) -> DataFrame:
    """Round and flag (keys..., n_last_48h, mean, sd); keeps the unrounded z as ``_z``."""
    z = z_score(F.col("n_last_48h"), F.col("mean"), F.col("sd"), hours)
    scored = agg.withColumn("_z", z)
    return scored.select(
        *keys,
        F.col("n_last_48h").cast("long").alias("n_last_48h"),
        round_half_away(F.col("mean"), 2).alias("baseline_daily_mean"),
        round_half_away(F.col("sd"), 2).alias("baseline_daily_stddev"),
        round_half_away(F.col("_z"), 2).alias("z_score"),
        anomaly_flag(F.col("_z"), threshold).alias("flag"),
        "_z",
    )


def score_day_counts(
    daily: DataFrame,
    as_of: str | dt.datetime,
    keys: Sequence[str] = ("root_cause",),
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
) -> DataFrame:
    """Score a (keys..., day, n, n_recent) table; keeps the unrounded z as ``_z``.

    ``n`` counts a group's rows per day and ``n_recent`` those written at or after
    ``as_of - hours``; any table of that shape will do (see :func:`group_day_counts`).
    """
    keys = tuple(keys)
    start_day, end_day = baseline_range(as_of, baseline_days, exclude_days)
    in_base = (F.col("day") >= date_lit(start_day)) & (F.col("day") < date_lit(end_day))
    agg = daily.groupBy(*keys).agg(
        F.sum("n_recent").alias("n_last_48h"),
        F.count_if(in_base).alias("baseline_days"),
        F.avg(F.when(in_base, F.col("n"))).alias("mean"),
        F.stddev_pop(F.when(in_base, F.col("n"))).alias("sd"),
    )
    both = agg.filter((F.col("n_last_48h") > 0) & (F.col("baseline_days") > 0))
    return _score(both, keys, hours, threshold)


def scored_anomalies(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    keys: Sequence[str] = ("root_cause",),
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
) -> DataFrame:
    """Detector rows with the unrounded z kept as ``_z`` (for ranking)."""
    daily = group_day_counts(enriched, as_of, keys, hours, baseline_days, exclude_days)
    return score_day_counts(daily, as_of, keys, hours, baseline_days, exclude_days, threshold)


def _ordered(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.orderBy(F.desc_nulls_last("z_score"), *[F.asc(k) for k in keys]).drop("_z")


def detect_anomalies(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """One row per group with recent rows and at least one baseline day, by z descending."""
    scored = scored_anomalies(enriched, as_of, keys, hours, baseline_days, exclude_days, threshold)
    return _ordered(scored, keys)


def replay_anomalies(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """The detector as it would have run at a past ``as_of``: later rows are ignored."""
    seen = enriched.filter(F.col("created_at") <= ts_lit(as_of))
    return detect_anomalies(seen, as_of, hours, baseline_days, exclude_days, threshold, keys)


def baseline_stats(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    baseline_days: int = 30,
    exclude_days: int = 2,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """Days with rows, mean and population deviation of daily counts over the baseline."""
    start_day, end_day = baseline_range(as_of, baseline_days, exclude_days)
    rows = enriched.filter(
        (F.col("created_at") >= ts_lit(_midnight(start_day)))
        & (F.col("created_at") < ts_lit(_midnight(end_day)))
    )
    daily = rows.groupBy(*keys, day_of(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("baseline_days"),
        F.avg("n").alias("mean_n"),
        F.stddev_pop("n").alias("stddev_n"),
    )


def recent_counts(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    hours: int = 48,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """Rows per group at or after ``as_of - hours`` (rows after ``as_of`` included)."""
    rows = enriched.filter(F.col("created_at") >= ts_lit(recent_cut(as_of, hours)))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_last_48h"))


def zero_filled_anomalies(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """Detector variant: days without rows count as 0, and groups without a baseline score too.

    Mean and deviation divide by ``baseline_days``. The variance comes from the
    integer sums as (D * sum(n^2) - sum(n)^2) / D^2 in exact decimal arithmetic,
    so a flat series gives exactly 0 and a null z.
    """
    keys = tuple(keys)
    start_day, end_day = baseline_range(as_of, baseline_days, exclude_days)
    daily = group_day_counts(enriched, as_of, keys, hours, baseline_days, exclude_days)
    in_base = (F.col("day") >= date_lit(start_day)) & (F.col("day") < date_lit(end_day))
    agg = daily.groupBy(*keys).agg(
        F.sum("n_recent").alias("n_last_48h"),
        F.coalesce(F.sum(F.when(in_base, F.col("n"))), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.when(in_base, F.col("n") * F.col("n"))), F.lit(0)).alias("_q"),
    ).filter(F.col("n_last_48h") > 0)
    dec = "decimal(38,0)"
    d = F.lit(baseline_days).cast(dec)
    s = F.col("_s").cast(dec)
    q = F.col("_q").cast(dec)
    var = (d * q - s * s).cast("double") / F.lit(float(baseline_days * baseline_days))
    stats = agg.withColumn("mean", F.col("_s") / F.lit(float(baseline_days))).withColumn("sd", F.sqrt(var))
    return _ordered(_score(stats, keys, hours, threshold), keys)


def new_cause_alerts(
    enriched: DataFrame,
    as_of: str | dt.datetime,
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """Groups with recent rows but no baseline rows, which the detector drops.

    ``first_seen`` is the group's earliest row over all time, so this scan is not
    time-bounded; it is still one partial-then-final aggregation.
    """
    start_day, end_day = baseline_range(as_of, baseline_days, exclude_days)
    cut = recent_cut(as_of, hours)
    in_base = (F.col("created_at") >= ts_lit(_midnight(start_day))) & (
        F.col("created_at") < ts_lit(_midnight(end_day))
    )
    agg = enriched.groupBy(*keys).agg(
        F.count_if(F.col("created_at") >= ts_lit(cut)).alias("n_last_48h"),
        F.count_if(in_base).alias("_base_rows"),
        F.min("created_at").alias("first_seen"),
    )
    return agg.filter((F.col("n_last_48h") > 0) & (F.col("_base_rows") == 0)).select(
        *keys, "n_last_48h", "first_seen"
    )


def anomaly_history(
    enriched: DataFrame,
    hours: int = 48,
    baseline_days: int = 30,
    exclude_days: int = 2,
    threshold: float = 2.0,
    keys: Sequence[str] = ("root_cause",),
) -> DataFrame:
    """The detector as of every midnight D from the first day + 1 to the last day + 1.

    At ``as_of = D 00:00`` only rows up to then are seen. Instead of re-running the
    detector once per day, each (group, day) count is sent to the as-of days it
    affects: day d is a baseline day for D in [d + exclude + 1, d + exclude +
    baseline], a recent day for D in [d + 1, d + hours / 24], and its rows written
    exactly at midnight are recent for D = d. One aggregation by (group, D) then
    scores every as-of day at once; the fan-out is a fixed factor over the small
    daily table.
    """
    if hours % 24 or hours // 24 > exclude_days:
        raise ValueError("anomaly_history needs whole recent days inside the excluded days")
    keys = tuple(keys)
    recent_days = hours // 24
    day = day_of(F.col("created_at"))
    # The (group, day) table is small; writing it once makes the join behind it
    # run once for both the day bounds and the fan-out.
    daily = materialize(
        enriched.groupBy(*keys, day.alias("day")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("created_at") == day.cast("timestamp_ntz")).alias("n_midnight"),
        ),
        "alert-history",
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        first_d = last_d = dt.date(1970, 1, 1)
        empty = True
    else:
        first_d = bounds["lo"] + dt.timedelta(days=1)
        last_d = bounds["hi"] + dt.timedelta(days=1)
        empty = False
    horizon = exclude_days + baseline_days
    k = F.col("k")
    fanned = daily.select(
        *keys, "n", "n_midnight", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k"), "day"
    ).withColumn("as_of_day", F.date_add(F.col("day"), k))
    fanned = fanned.filter(
        (F.col("as_of_day") >= date_lit(first_d)) & (F.col("as_of_day") <= date_lit(last_d))
    )
    if empty:
        fanned = fanned.filter(F.lit(False))
    is_base = k > exclude_days
    recent_n = F.when(k == 0, F.col("n_midnight")).when(k <= recent_days, F.col("n")).otherwise(0)
    agg = fanned.groupBy("as_of_day", *keys).agg(
        F.sum(recent_n).alias("n_last_48h"),
        F.count_if(is_base).alias("baseline_days"),
        F.avg(F.when(is_base, F.col("n"))).alias("mean"),
        F.stddev_pop(F.when(is_base, F.col("n"))).alias("sd"),
    )
    both = agg.filter((F.col("n_last_48h") > 0) & (F.col("baseline_days") > 0))
    return _score(both, ("as_of_day", *keys), hours, threshold).drop("_z")


def alert_transitions(history: DataFrame, keys: Sequence[str] = ("root_cause",)) -> DataFrame:
    """From :func:`anomaly_history`: the as-of days on which a group's flag changes.

    ``previous_flag`` is the flag on the day before; null for a group's first day and for
    one that follows days without a row, which are listed only when flagged. A flagged
    group that then has no row (nothing recent to score) goes back to normal on that day,
    with null figures. A window per group, ordered by day, so each group's history is read
    by one task and groups spread out.
    """
    last = history.agg(F.max("as_of_day")).first()[0]
    w = Window.partitionBy(*keys).orderBy("as_of_day")
    day = F.col("as_of_day")
    previous = F.when(F.lag(day).over(w) == F.date_sub(day, 1), F.lag("flag").over(w))
    silent = F.coalesce(F.lead(day).over(w) > F.date_add(day, 1), day < F.lit(last))
    placed = history.withColumn("previous_flag", previous).withColumn("_silent", silent)
    changed = F.when(F.col("previous_flag").isNull(), F.col("flag") != NORMAL_FLAG).otherwise(F.col("flag") != F.col("previous_flag"))
    columns = [*keys, "as_of_day", "previous_flag", "flag", "n_last_48h", "z_score"]
    ended = placed.where(F.col("_silent") & (F.col("flag") != NORMAL_FLAG)).select(
        *keys, F.date_add(day, 1).alias("as_of_day"), F.col("flag").alias("previous_flag"), F.lit(NORMAL_FLAG).alias("flag"),
        F.lit(None).cast("long").alias("n_last_48h"), F.lit(None).cast("double").alias("z_score"),
    )
    return placed.where(changed).select(*columns).unionByName(ended)


def headline_alert(scored: DataFrame, prefer: str = "billing") -> DataFrame:
    """The preferred cause's row, flagged or not; else the highest unrounded z (nulls last).

    ``scored`` carries ``_z`` (see :func:`scored_anomalies`). A top-1 over the small
    detector result.
    """
    return (
        scored.orderBy(
            F.desc(F.coalesce(F.col("root_cause") == prefer, F.lit(False)).cast("int")),
            F.desc_nulls_last("_z"),
            F.asc("root_cause"),
        )
        .limit(1)
        .drop("_z")
    )
