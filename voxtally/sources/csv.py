"""CSV exchange of feedback: RFC 4180 output, and a reader that keeps text byte for byte.

Written files have a header row; a field holding a comma, quote, CR or LF is
quoted with quotes doubled, an empty string is written as ``""`` and a null as
an empty field; nothing is trimmed. The reader needs ``multiLine`` to keep
quoted line breaks, which makes each file one unsplittable task, so exports are
written as files of limited length.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.functions.timeutil import format_timestamp, parse_strict_timestamp

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``df`` to ``path`` as headered RFC 4180 CSV; timestamps as 'yyyy-MM-dd HH:mm:ss'.

    Files hold up to ``rows_per_file`` rows, since one task must read a whole file back. An export replaces its target folder: whatever ``path`` held is overwritten.
    """
    cols = [
        format_timestamp(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").options(**_WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


TAGGED_CSV_COLUMNS = (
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


def write_feedback_csv(tagged: DataFrame, path: str) -> None:
    """Export tagged feedback (the nine tagged columns, in order) as CSV, replacing ``path``."""
    write_csv(tagged.select(*TAGGED_CSV_COLUMNS), path)


def read_csv_strings(spark: SparkSession, path: str, empty_as_null: bool, multi_line: bool = True) -> DataFrame:
    """Every column of headered CSV as text, by header name.

    With ``empty_as_null`` an empty field reads as null and ``""`` as an empty
    string; otherwise both read as an empty string, as standard CSV readers do.
    ``multi_line=False`` lets Spark split large files, for data known to have no
    line breaks inside quoted fields.
    """
    options = dict(_READ_OPTIONS, multiLine=str(multi_line).lower())
    # stands for a quoted empty field while reading, so that "" can be told from an
    # empty (null) field; drawn anew for each read, so no text can hold it
    empty = f"empty-{uuid.uuid4().hex}"
    raw = spark.read.options(**options).option("emptyValue", empty).csv(path)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        if empty_as_null:
            cols.append(F.when(c == empty, F.lit("")).otherwise(c).alias(name))
        else:
            cols.append(F.when(c.isNull() | (c == empty), F.lit("")).otherwise(c).alias(name))
    return raw.select(*cols)


FEEDBACK_CSV_COLUMNS = (
    "review_id",
    "created_at",
    "source",
    "product",
    "raw_text",
    "_true_sentiment",
    "_true_root_cause",
    "_true_urgency",
)


def read_feedback_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = FEEDBACK_CSV_COLUMNS, multi_line: bool = True
) -> DataFrame:
    """Feedback CSV read by header name with the declared types; other columns are ignored.

    ``created_at`` must be 'yyyy-MM-dd HH:mm:ss' and becomes ``timestamp_ntz``;
    every other column stays text exactly as written (CR, LF, quotes, outer spaces).
    """
    text = read_csv_strings(spark, path, empty_as_null=True, multi_line=multi_line)
    missing = [c for c in columns if c not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(
        *[parse_strict_timestamp(F.col(c)).alias(c) if c == "created_at" else F.col(c) for c in columns]
    )
