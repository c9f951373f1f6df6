"""What a load changed in the view that the analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.enrich import ENRICHED_COLUMNS


def enriched_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``insert``) or has with other values (``update``).

    Both hold enriched feedback, one row per review id; ``after`` may be limited to the ids
    that a load wrote. Values compare exactly, null equals null. Beside the new values come
    the day and cause under which the row counted until now, so a daily total is brought up
    to date by taking one from the old day and cause and adding one to the new.
    """
    new = after.select("review_id", F.struct(*ENRICHED_COLUMNS[1:]).alias("new"))
    old = before.select("review_id", F.struct(*ENRICHED_COLUMNS[1:]).alias("old"))
    both = new.join(old, "review_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(
        "review_id",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("old.created_at").alias("old_created_at"),
        F.col("old.root_cause").alias("old_root_cause"),
        *[f"new.{name}" for name in ENRICHED_COLUMNS[1:]],
    )
