"""Which words tell a cause's recent feedback from its earlier feedback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.labels import ANOMALY_FLAG
from voxtally.functions.text import letter_words
from voxtally.functions.timeutil import date_lit, day_of, ts_lit
from voxtally.operators.anomalies import baseline_range, detect_anomalies, recent_cut
from voxtally.sources.storage import materialize


def word_contrast(rows: DataFrame, key: str = "root_cause") -> DataFrame:
    """Count words in two ranges of feedback and compare their shares, per ``key``.

    ``rows`` holds the key, ``raw_text`` and the booleans ``is_recent`` and ``is_baseline``.
    Returns one row per key and word of a recent row: ``n_recent`` and ``n_baseline`` (rows
    that hold the word) and ``lift``, the word's share of recent rows over its share of
    baseline rows; null for a word that the baseline lacks.

    Each row also counts under a null word, which gives the totals in the same pass. Counts
    are summed within each task before they are shuffled by key and word, so neither a
    dominant key nor a common word gathers in one task.
    """
    words = F.concat(F.array(F.lit(None).cast("string")), letter_words(F.col("raw_text")))
    counted = rows.select(key, "is_recent", "is_baseline", F.explode(words).alias("word")).groupBy(key, "word").agg(
        F.count_if("is_recent").alias("n_recent"), F.count_if("is_baseline").alias("n_baseline")
    )
    counted = materialize(counted.where("n_recent > 0"), "word-counts")
    totals = counted.where("word IS NULL").select(F.col(key).alias("_key"), F.col("n_recent").alias("_recent"), F.col("n_baseline").alias("_baseline"))
    found = counted.where("word IS NOT NULL").join(totals, F.col(key).eqNullSafe(F.col("_key")))
    in_baseline = F.when(F.col("n_baseline") > 0, F.col("n_baseline") / F.col("_baseline"))
    return found.select(key, "word", "n_recent", "n_baseline", (F.col("n_recent") / F.col("_recent") / in_baseline).alias("lift"))


def explain_spikes(enriched: DataFrame, as_of: str | dt.datetime, hours: int = 48, baseline_days: int = 30, exclude_days: int = 2) -> DataFrame:
    """:func:`word_contrast` of every root cause that the spike detector flags at ``as_of``.

    Recent and baseline rows are those that the detector counts for its verdict.
    """
    alerts = detect_anomalies(enriched, as_of, hours, baseline_days, exclude_days)
    flagged = materialize(alerts.where(F.col("flag") == ANOMALY_FLAG).select("root_cause"), "flagged-causes")
    start, end = baseline_range(as_of, baseline_days, exclude_days)
    cut, day = recent_cut(as_of, hours), day_of(F.col("created_at"))
    rows = enriched.select(
        "root_cause", "raw_text", (F.col("created_at") >= ts_lit(cut)).alias("is_recent"),
        ((day >= date_lit(start)) & (day < date_lit(end))).alias("is_baseline"),
    )
    return word_contrast(rows.where("is_recent OR is_baseline").join(flagged, "root_cause", "left_semi"))
