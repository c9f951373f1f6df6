"""Every version that a review has had in the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.sources.feed import FEED_COLUMNS

VERSIONED_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in ("feed_offset", "review_id", "ingested_at"))


def _changed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that differ from the one before them, by offset within ``keys``, and each first row."""
    values = F.struct(*VERSIONED_COLUMNS)
    before = F.lag(values).over(Window.partitionBy(*keys).orderBy("feed_offset"))
    return rows.withColumn("_before", before).where(~values.eqNullSafe(F.col("_before"))).drop("_before")


def feedback_history(valid: DataFrame, block_offsets: int = 1_000_000) -> DataFrame:
    """One row per version of each review, with the span of feed offsets in which it held.

    A delivery opens a version when any value but its offset and arrival time differs from
    the delivery before it (null equals null); one that repeats the present values changes
    nothing. ``to_offset`` is the offset at which the next version begins, null for the
    current one. The state of the feed at offset x is thus ``from_offset <= x`` and
    ``to_offset`` null or greater.

    Repeats are dropped within blocks of ``block_offsets`` first and over the whole feed
    after that, so a review that is re-sent without end still spreads over many tasks and
    only its changes meet in one.
    """
    blocks = valid.withColumn("_block", F.floor(F.col("feed_offset") / block_offsets))
    opened = _changed(_changed(blocks, ("review_id", "_block")), ("review_id",))
    order = Window.partitionBy("review_id").orderBy("feed_offset")
    return opened.select(
        "review_id",
        F.row_number().over(order).cast("long").alias("version"),
        F.col("feed_offset").alias("from_offset"),
        F.lead("feed_offset").over(order).alias("to_offset"),
        *VERSIONED_COLUMNS,
        "ingested_at",
    )
