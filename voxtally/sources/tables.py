"""Declared schemas of the warehouse and feed tables, and their readers.

Tables are read with an explicit schema: types are never inferred, and the
reader only has to open the footers of the files it actually scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

FEEDBACK = T.StructType(
    [
        T.StructField("review_id", S),
        T.StructField("created_at", TS),
        T.StructField("source", S),
        T.StructField("product", S),
        T.StructField("raw_text", S),
    ]
)

FEEDBACK_TAGS = T.StructType(
    [
        T.StructField("review_id", S),
        T.StructField("sentiment", S),
        T.StructField("root_cause", S),
        T.StructField("urgency", S),
        T.StructField("summary", S),
        T.StructField("tagged_at", TS),
    ]
)

FEEDBACK_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("review_id", S),
        T.StructField("created_at", S),
        T.StructField("source", S),
        T.StructField("product", S),
        T.StructField("raw_text", S),
        T.StructField("_true_sentiment", S),
        T.StructField("_true_root_cause", S),
        T.StructField("_true_urgency", S),
        T.StructField("ingested_at", TS),
    ]
)

CONTENT_BLOCKS = T.ArrayType(T.StructType([T.StructField("type", S), T.StructField("text", S)]))

MODEL_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("item_ids", T.ArrayType(S)),
        T.StructField("content", CONTENT_BLOCKS),
        T.StructField("error", S),
        T.StructField("responded_at", TS),
    ]
)

CAUSE_CATALOG = T.StructType(
    [
        T.StructField("cause_no", T.IntegerType()),
        T.StructField("root_cause", S),
        T.StructField("summary", S),
    ]
)

FEEDBACK_TEMPLATES = T.StructType(
    [
        T.StructField("template_id", T.IntegerType()),
        T.StructField("text", S),
        T.StructField("sentiment", S),
        T.StructField("root_cause", S),
        T.StructField("urgency", S),
        T.StructField("source", S),
    ]
)

SCHEMAS = {
    "feedback": FEEDBACK,
    "feedback_tags": FEEDBACK_TAGS,
    "feedback_feed": FEEDBACK_FEED,
    "model_replies": MODEL_REPLIES,
    "cause_catalog": CAUSE_CATALOG,
    "feedback_templates": FEEDBACK_TEMPLATES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_feedback(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback")


def read_tags(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_tags")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_feed")


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cause_catalog")


def read_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_templates")
