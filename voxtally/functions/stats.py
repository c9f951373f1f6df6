"""Scoring and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.labels import ANOMALY_FLAG, NORMAL_FLAG


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(col, places)


def percent_1dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to one decimal, exactly.

    Both inputs are non-negative counts, so the rounding is done in integer
    arithmetic, floor((2000 * part + whole) / (2 * whole)) tenths, which never
    suffers from binary floating-point ties. Null when ``whole`` is 0.
    """
    num = F.lit(2000) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    tenths = (num - F.pmod(num, den)) / den
    return F.when(whole > 0, tenths.cast("long") / F.lit(10.0))


def z_score(recent_n: Column, mean: Column, stddev: Column, hours: int) -> Column:
    """(recent daily rate - mean) / stddev; null when the deviation is 0 or null."""
    rate = recent_n / F.lit(hours / 24.0)
    return F.when(stddev != 0, (rate - mean) / stddev)


def anomaly_flag(z: Column, threshold: float) -> Column:
    """Flag a strictly greater z; a null z is 'normal'."""
    return F.when(z > F.lit(float(threshold)), F.lit(ANOMALY_FLAG)).otherwise(F.lit(NORMAL_FLAG))
