"""The enriched view every analysis reads: feedback text joined to its tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.timeutil import as_datetime, ts_lit

ENRICHED_COLUMNS = (
    "review_id",
    "created_at",
    "source",
    "product",
    "raw_text",
    "sentiment",
    "root_cause",
    "urgency",
    "summary",
)


def enriched_feedback(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner equi-join on ``review_id``: one row per review present in both tables.

    Untagged feedback and orphan tags drop out. Both sides are large, so the join
    is left to the planner (a shuffle join on the id, whose values are unique and
    spread evenly); queries that read only a few columns or a recent time range
    get those pruned and pushed into the Parquet scans below the join.
    """
    f = feedback.select("review_id", "created_at", "source", "product", "raw_text")
    t = tags.select("review_id", "sentiment", "root_cause", "urgency", "summary")
    return f.join(t, "review_id", "inner").select(*ENRICHED_COLUMNS)


def recent_feedback(enriched: DataFrame, as_of: str | dt.datetime, hours: int = 48) -> DataFrame:
    """Rows written at or after ``as_of - hours``; no upper bound, so later rows stay."""
    cut = as_datetime(as_of) - dt.timedelta(hours=hours)
    return enriched.filter(F.col("created_at") >= ts_lit(cut))


def untagged_feedback(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Feedback rows without a tag: invisible to every analysis."""
    return feedback.join(tags.select("review_id"), "review_id", "left_anti")


def orphan_tags(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows whose review id has no feedback row (the foreign key is not enforced)."""
    return tags.join(feedback.select("review_id"), "review_id", "left_anti")
