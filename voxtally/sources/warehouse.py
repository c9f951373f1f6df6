"""The warehouse: a feedback table and a tag table, upserted together and published atomically.

Plain Parquet has no ``MERGE``, and a path cannot be overwritten while it is
being read, so every load writes both new tables under a fresh version folder
and publishes them with one marker file::

    <warehouse>/versions/<version>/feedback/
    <warehouse>/versions/<version>/feedback_tags/
    <warehouse>/_published/<version>          (created last, atomically)

Readers take the newest published version, so they see both new tables or
neither. A load whose required values are null, or whose new tables break a
not-null or primary-key rule, publishes nothing. An upsert is an anti join on
the key plus a union: one shuffle on ``review_id`` per table, with no hot key.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.functions.timeutil import ts_lit
from voxtally.operators.feed import latest_feed_rows
from voxtally.operators.quality import FEEDBACK_REQUIRED, TAGS_REQUIRED, blocking_violations, key_checks
from voxtally.sources import storage
from voxtally.sources.tables import FEEDBACK, FEEDBACK_TAGS

FEEDBACK_COLUMNS = tuple(FEEDBACK.fieldNames())
TAG_COLUMNS = tuple(FEEDBACK_TAGS.fieldNames())
REQUIRED_INCOMING = ("review_id", "created_at", "source", "product", "raw_text", "sentiment", "root_cause", "urgency")


def upsert_feedback(current: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Insert or replace feedback rows by id; the delivery with the largest offset wins whole.

    Current rows whose id is not incoming stay as they are. Applying the same
    input twice gives the same table.
    """
    return replace_feedback(current, latest_feed_rows(incoming_valid))


def replace_feedback(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The current rows, with ``incoming`` ones (one per id) in place of those with their ids."""
    kept = current.select(*FEEDBACK_COLUMNS).join(incoming.select("review_id"), "review_id", "left_anti")
    return kept.unionByName(incoming.select(*FEEDBACK_COLUMNS))


def upsert_tags(current: DataFrame, tagged: DataFrame, loaded_at: str | dt.datetime) -> DataFrame:
    """Insert or replace tag rows by id from tagged rows (one per id), stamping ``loaded_at``."""
    incoming = tagged.select(
        "review_id", "sentiment", "root_cause", "urgency", "summary", ts_lit(loaded_at).alias("tagged_at")
    )
    kept = current.select(*TAG_COLUMNS).join(incoming.select("review_id"), "review_id", "left_anti")
    return kept.unionByName(incoming)


def _new_version(spark: SparkSession, warehouse: str) -> str:
    """A version name sorting after every existing one (millisecond clock, bumped if needed)."""
    stamps = [int(n[1:16]) for n in storage.list_names(spark, f"{warehouse}/versions") if n[1:16].isdigit()]
    stamp = max([int(time.time() * 1000), *[t + 1 for t in stamps]])
    return f"v{stamp:015d}-{uuid.uuid4().hex[:8]}"


def published_version(spark: SparkSession, warehouse: str) -> str | None:
    """The newest published version, or None."""
    names = storage.list_names(spark, f"{warehouse}/_published")
    return names[-1] if names else None


def read_published(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """(feedback, feedback_tags) as last published."""
    version = published_version(spark, warehouse)
    if version is None:
        raise FileNotFoundError(f"no version published under {warehouse}")
    base = f"{warehouse}/versions/{version}"
    return spark.read.schema(FEEDBACK).parquet(f"{base}/feedback"), spark.read.schema(FEEDBACK_TAGS).parquet(f"{base}/feedback_tags")


def load_warehouse(
    spark: SparkSession,
    current_feedback: DataFrame,
    current_tags: DataFrame,
    incoming: DataFrame,
    warehouse: str,
    loaded_at: str | dt.datetime,
    trust_current: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Upsert tagged rows into both tables and publish them together.

    ``incoming`` holds tagged rows, one per review id (review_id, created_at,
    source, product, raw_text, sentiment, root_cause, urgency, summary). Returns
    (table_name, row_count) of the tables as published afterwards, which are the
    unchanged current tables when the load is refused; with ``strict`` a refused
    load raises :class:`LoadRefused` instead.

    Everything is checked before a table is written: the incoming rows, and the
    current rows that the load keeps, by the not-null and primary-key rules. With
    ``trust_current`` the current tables are taken as already valid (for instance a
    version this module published), so only the incoming rows are checked: the anti
    join keeps every kept id out of the incoming ids, so no other violation can arise.
    """
    version = _new_version(spark, warehouse)
    base = f"{warehouse}/versions/{version}"
    # Stage the incoming rows once: the checks and both tables read the staged
    # copy, so the work that produced them (dedupe, tagging) runs once.
    incoming.select(*FEEDBACK_COLUMNS, "sentiment", "root_cause", "urgency", "summary").write.mode(
        "errorifexists"
    ).parquet(f"{base}/_incoming")
    staged = spark.read.parquet(f"{base}/_incoming")
    checks = key_checks(staged, "incoming", REQUIRED_INCOMING)
    if not trust_current:
        for table, name, required in ((current_feedback, "feedback", FEEDBACK_REQUIRED), (current_tags, "feedback_tags", TAGS_REQUIRED)):
            kept = table.join(staged.select("review_id"), "review_id", "left_anti")
            checks = checks.unionByName(key_checks(kept, name, required))
    broken = blocking_violations(checks).collect()  # one row per rule at most
    if broken:
        storage.remove_own_dir(spark, base)
        if strict:
            raise LoadRefused([(r["table_name"], r["rule"], r["violations"]) for r in broken])
        return _counts(spark, current_feedback, current_tags)

    replace_feedback(current_feedback, staged).write.mode("errorifexists").parquet(f"{base}/feedback")
    upsert_tags(current_tags, staged, loaded_at).write.mode("errorifexists").parquet(f"{base}/feedback_tags")
    storage.create_marker(spark, f"{warehouse}/_published/{version}")
    return _counts(spark, *read_published(spark, warehouse))


class LoadRefused(Exception):
    """A load would break rules of the warehouse; nothing was published."""

    def __init__(self, broken: list[tuple[str, str, int]]):
        super().__init__("; ".join(f"{table} {rule}: {rows} rows" for table, rule, rows in broken))
        self.broken = broken


def read_incoming(spark: SparkSession, warehouse: str) -> DataFrame:
    """The tagged rows that the last published load brought, as they now stand in both tables."""
    version = published_version(spark, warehouse)
    if version is None:
        raise FileNotFoundError(f"no version published under {warehouse}")
    return spark.read.parquet(f"{warehouse}/versions/{version}/_incoming")


def _counts(spark: SparkSession, feedback: DataFrame, tags: DataFrame) -> DataFrame:
    f = feedback.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("feedback").alias("table_name"), "row_count")
    t = tags.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("feedback_tags").alias("table_name"), "row_count")
    return f.unionByName(t).withColumn("row_count", F.col("row_count").cast("long"))


def write_partitioned(feedback: DataFrame, tags: DataFrame, out: str, rows_per_file: int = 1_000_000) -> str:
    """Lay feedback out by day and tags clustered by cause and urgency; returns ``out``.

    Feedback goes to ``<out>/feedback/day=YYYY-MM-DD/``, so a filter on ``day``
    prunes whole folders. Each day is spread over ceil(rows / rows_per_file) hash
    buckets of the id before the write, so a hot day is written by many tasks and
    no day becomes one huge file; rows without a time form a day of their own. Tags are range-partitioned on (root_cause,
    urgency, review_id) and sorted within each file, so Parquet min/max
    statistics let cause and urgency filters skip files and row groups; the id in
    the range key splits a hot cause over several files.
    """
    day = F.to_date("created_at")
    dated = feedback.withColumn("day", day)
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("_m")).select(
        F.col("day").alias("_day"), F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(float(rows_per_file)))).cast("long").alias("_nb")
    )
    salted = dated.join(F.broadcast(per_day), F.col("day").eqNullSafe(F.col("_day"))).withColumn("_bucket", F.pmod(F.xxhash64("review_id"), F.col("_nb")))
    (
        salted.repartition("day", "_bucket")
        .sortWithinPartitions("day", "created_at")
        .drop("_day", "_nb", "_bucket")
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(f"{out}/feedback")
    )
    (
        tags.repartitionByRange("root_cause", "urgency", "review_id")
        .sortWithinPartitions("root_cause", "urgency")
        .write.mode("errorifexists")
        .parquet(f"{out}/feedback_tags")
    )
    return out


def read_partitioned_feedback(spark: SparkSession, out: str) -> DataFrame:
    """Feedback as laid out by :func:`write_partitioned`, with its ``day`` partition column."""
    schema = T.StructType([*FEEDBACK.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/feedback").select(*FEEDBACK_COLUMNS, "day")
