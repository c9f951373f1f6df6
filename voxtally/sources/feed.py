"""Ingest of the raw feedback feed: validate, type, and quarantine what fails.

The feed arrives as text exactly as delivered. A row is valid when

* ``review_id`` is exactly ``FB-`` followed by five or more ASCII digits,
* ``created_at`` is exactly ``YYYY-MM-DD HH:MM:SS`` naming a real date and time,
* ``source``, ``product`` and ``raw_text`` are not null (empty text is valid).

Nothing is trimmed or case-folded. Every invalid row gets the first rule it
breaks as its reason. Validation is a pure projection, so it runs inside the
scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.functions.timeutil import parse_strict_timestamp
from voxtally.sources.tables import FEEDBACK_FEED

# Accepted review id: 'FB-' and five or more ASCII digits, the whole text.
REVIEW_ID_PATTERN = r"\AFB-[0-9]{5,}\z"

# Quarantine reasons, in the order rules are checked.
REASONS = ("bad_review_id", "bad_created_at", "missing_source", "missing_product", "missing_raw_text")

FEED_COLUMNS = (
    "feed_offset",
    "review_id",
    "created_at",
    "source",
    "product",
    "raw_text",
    "_true_sentiment",
    "_true_root_cause",
    "_true_urgency",
    "ingested_at",
)


def valid_review_id(review_id: Column) -> Column:
    return F.coalesce(review_id.rlike(REVIEW_ID_PATTERN), F.lit(False))


def validate_feed(feed: DataFrame) -> DataFrame:
    """The feed with ``_created_ts`` (parsed instant) and ``_reason`` (null when valid)."""
    ts = parse_strict_timestamp(F.col("created_at"))
    reason = (
        F.when(~valid_review_id(F.col("review_id")), F.lit(REASONS[0]))
        .when(ts.isNull(), F.lit(REASONS[1]))
        .when(F.col("source").isNull(), F.lit(REASONS[2]))
        .when(F.col("product").isNull(), F.lit(REASONS[3]))
        .when(F.col("raw_text").isNull(), F.lit(REASONS[4]))
    )
    return feed.withColumn("_created_ts", ts).withColumn("_reason", reason)


def _typed(validated: DataFrame) -> DataFrame:
    cols = [F.col("_created_ts").alias("created_at") if c == "created_at" else F.col(c) for c in FEED_COLUMNS]
    return validated.select(*cols)


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Valid feed rows, typed (``created_at`` becomes ``timestamp_ntz``); repeats kept."""
    return _typed(validate_feed(feed).filter(F.col("_reason").isNull()))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid feed rows as received, with the first rule each one breaks."""
    bad = validate_feed(feed).filter(F.col("_reason").isNotNull())
    return bad.select("feed_offset", "review_id", "created_at", F.col("_reason").alias("reason"))


def write_ingested(feed: DataFrame, path: str) -> tuple[str, str]:
    """Validate once and write both outcomes in a single pass.

    Rows land in one Parquet dataset partitioned by ``status`` (``valid`` or
    ``quarantine``); typed columns and the raw ``created_at`` text are both kept,
    so each side is read back by partition pruning alone. Returns the two
    partition paths.
    """
    validated = validate_feed(feed)
    out = validated.select(
        *[c for c in FEED_COLUMNS if c != "created_at"],
        F.col("created_at").alias("created_at_text"),
        F.col("_created_ts").alias("created_at"),
        F.col("_reason").alias("reason"),
        F.when(F.col("_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    return f"{path}/status=valid", f"{path}/status=quarantine"


INGESTED_SCHEMA = T.StructType(
    [f for f in FEEDBACK_FEED.fields if f.name != "created_at"]
    + [
        T.StructField("created_at_text", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_ingested(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """The typed valid rows and the quarantine rows written by :func:`write_ingested`."""
    both = spark.read.schema(INGESTED_SCHEMA).parquet(path)
    valid = both.filter(F.col("status") == "valid").select(*FEED_COLUMNS)
    quarantine = both.filter(F.col("status") == "quarantine").select(
        "feed_offset", "review_id", F.col("created_at_text").alias("created_at"), "reason"
    )
    return valid, quarantine
