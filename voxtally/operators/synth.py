"""Labelled stand-in feedback generated from the template table.

Draws are pure functions of (seed, row number, purpose) through a 64-bit hash,
so the same parameters give the same rows however Spark partitions the work,
and the generator scales to any ``n`` with ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.timeutil import as_datetime, ts_lit
from voxtally.operators.feed import number_rows

SYNTH_COLUMNS = (
    "review_id",
    "created_at",
    "source",
    "product",
    "raw_text",
    "_true_sentiment",
    "_true_root_cause",
    "_true_urgency",
)


def _draw(seed: int, row: Column, purpose: str, modulus: Column | int) -> Column:
    """A uniform draw in [0, modulus) from the hash of (seed, row, purpose)."""
    h = F.xxhash64(F.lit(seed), row, F.lit(purpose))
    return F.pmod(h, F.lit(modulus) if isinstance(modulus, int) else modulus)


def _indexed_templates(templates: DataFrame) -> tuple[DataFrame, int]:
    """Templates numbered 0..T-1 by template_id, and T."""
    numbered = number_rows(templates, "template_id").withColumn("_idx", F.col("seq") - 1).drop("seq")
    return numbered, numbered.count()


def _generate(
    templates: DataFrame,
    first_id: int,
    n: int,
    start: dt.datetime,
    seconds: int,
    product: str,
    seed: int,
) -> DataFrame:
    indexed, size = _indexed_templates(templates)
    spark = templates.sparkSession
    rows = spark.range(first_id, first_id + n).withColumnRenamed("id", "_row")
    if size == 0:
        rows = rows.filter(F.lit(False))
    rows = rows.withColumn("_idx", _draw(seed, F.col("_row"), "template", max(size, 1))).withColumn(
        "_sec", _draw(seed, F.col("_row"), "second", seconds + 1)
    )
    joined = rows.join(indexed, "_idx")
    created = F.timestamp_add("SECOND", F.col("_sec"), ts_lit(start))
    return joined.select(
        F.format_string("FB-%05d", F.col("_row")).alias("review_id"),
        created.cast("timestamp_ntz").alias("created_at"),
        F.col("source"),
        F.lit(product).alias("product"),
        F.replace(F.col("text"), F.lit("{product}"), F.lit(product)).alias("raw_text"),
        F.col("sentiment").alias("_true_sentiment"),
        F.col("root_cause").alias("_true_root_cause"),
        F.col("urgency").alias("_true_urgency"),
    )


def synthesize_feedback(
    templates: DataFrame,
    as_of: str | dt.datetime,
    n: int = 170,
    days: int = 45,
    product: str = "talora",
    seed: int = 42,
) -> DataFrame:
    """``n`` rows FB-00001.., each a uniformly drawn template at a uniform whole second
    in [as_of - days, as_of]; ``{product}`` in the text becomes ``product``."""
    end = as_datetime(as_of)
    return _generate(templates, 1, n, end - dt.timedelta(days=days), days * 86400, product, seed)


def inject_spike(
    base: DataFrame,
    templates: DataFrame,
    as_of: str | dt.datetime,
    base_n: int = 170,
    cause: str = "billing",
    n: int = 34,
    days: int = 3,
    product: str = "talora",
    seed: int = 42,
) -> DataFrame:
    """Append ``n`` negative rows of ``cause`` in the last ``days``, ids continuing after ``base_n``."""
    end = as_datetime(as_of)
    pool = templates.filter((F.col("root_cause") == cause) & (F.col("sentiment") == "negative"))
    spike = _generate(pool, base_n + 1, n, end - dt.timedelta(days=days), days * 86400, product, seed)
    return base.select(*SYNTH_COLUMNS).unionByName(spike)
