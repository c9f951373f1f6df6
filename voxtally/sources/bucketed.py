"""Warehouse tables bucketed by ``review_id``, so the enrichment join needs no shuffle.

Every analysis starts from feedback joined to its tags on ``review_id``; with both
tables hashed into the same number of buckets on that key (and sorted within each
bucket), Spark joins bucket i with bucket i directly: the plan has no exchange on
either side. The buckets are plain Parquet files under a folder; the bucket layout
lives in the session catalog as external tables, and :func:`register_bucketed`
declares it again in a new session from the same files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators.enrich import ENRICHED_COLUMNS
from voxtally.sources.tables import FEEDBACK, FEEDBACK_TAGS

DEFAULT_BUCKETS = 64


def _names(prefix: str) -> tuple[str, str]:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", prefix):
        raise ValueError(f"table prefix {prefix!r} must be a plain identifier")
    return f"{prefix}_feedback", f"{prefix}_feedback_tags"


def write_bucketed(
    feedback: DataFrame, tags: DataFrame, out: str, prefix: str, buckets: int = DEFAULT_BUCKETS
) -> tuple[str, str]:
    """Write both tables bucketed and sorted by ``review_id`` under ``out``; returns the table names.

    Choose ``buckets`` so one bucket of the larger table fits a task comfortably
    (for example total size / 256 MiB); both tables must use the same count.
    """
    names = _names(prefix)
    for frame, schema, name, sub in ((feedback, FEEDBACK, names[0], "feedback"), (tags, FEEDBACK_TAGS, names[1], "feedback_tags")):
        (
            frame.select(*schema.fieldNames())
            .write.format("parquet")
            .bucketBy(buckets, "review_id")
            .sortBy("review_id")
            .option("path", f"{out}/{sub}")
            .mode("errorifexists")
            .saveAsTable(name)
        )
    return names


def register_bucketed(spark: SparkSession, out: str, prefix: str, buckets: int = DEFAULT_BUCKETS) -> tuple[str, str]:
    """Declare tables written by :func:`write_bucketed` in this session's catalog."""
    names = _names(prefix)
    for name, schema, sub in ((names[0], FEEDBACK, "feedback"), (names[1], FEEDBACK_TAGS, "feedback_tags")):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{out}/{sub}".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (review_id) SORTED BY (review_id) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return names


def enriched_bucketed(spark: SparkSession, names: tuple[str, str]) -> DataFrame:
    """The enriched view over bucketed tables: a bucket-to-bucket join, no shuffle."""
    feedback = spark.table(names[0]).select("review_id", "created_at", "source", "product", "raw_text")
    tags = spark.table(names[1]).select("review_id", "sentiment", "root_cause", "urgency", "summary")
    return feedback.join(tags, "review_id", "inner").select(*ENRICHED_COLUMNS)
