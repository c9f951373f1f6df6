"""Data-quality jobs over the warehouse, and classifier accuracy against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.labels import LABEL_DOMAINS, LABEL_FIELDS, in_domain

FEEDBACK_REQUIRED = ("review_id", "created_at", "source", "product", "raw_text")
TAGS_REQUIRED = ("review_id", "sentiment", "root_cause", "urgency")


def key_checks(df: DataFrame, table: str, required: tuple[str, ...]) -> DataFrame:
    """not_null per required column and primary_key, from one grouping by the key.

    Rows are grouped by ``review_id`` once (partial aggregation keeps even a hot
    or null key cheap); a second, global aggregation sums the per-key figures.
    primary_key counts every copy of a non-null id that occurs more than once.
    """
    per_key = df.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
    )
    totals = per_key.agg(
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in required],
        F.sum(F.when(F.col("review_id").isNotNull() & (F.col("_c") > 1), F.col("_c"))).alias("_pk"),
    )
    checks = [F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(f"_null_{c}").alias("v")) for c in required]
    checks.append(F.struct(F.lit("primary_key").alias("rule"), F.col("_pk").alias("v")))
    rows = totals.select(F.explode(F.array(*checks)).alias("_r"))
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col("_r.rule").alias("rule"),
        F.coalesce(F.col("_r.v"), F.lit(0)).cast("long").alias("violations"),
    )


def check_constraints(feedback: DataFrame, tags: DataFrame) -> DataFrame:
    """The declared rules as counts: 12 rows (table_name, rule, violations), zeros included.

    foreign_key counts tag rows with a non-null id that has no feedback row.
    """
    orphans = tags.filter(F.col("review_id").isNotNull()).join(
        feedback.select("review_id"), "review_id", "left_anti"
    )
    fk = orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit("feedback_tags").alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"
    )
    return (
        key_checks(feedback, "feedback", FEEDBACK_REQUIRED)
        .unionByName(key_checks(tags, "feedback_tags", TAGS_REQUIRED))
        .unionByName(fk)
    )


def blocking_violations(checks: DataFrame) -> DataFrame:
    """The failed rules that must stop a publication (not_null and primary_key)."""
    return checks.filter((F.col("rule") != "foreign_key") & (F.col("violations") > 0))


def _stack_labels(df: DataFrame, value_cols: dict[str, str], keep: tuple[str, ...]) -> DataFrame:
    """One row per (row, label field): ``field`` plus the named value columns."""
    structs = [
        F.struct(F.lit(field).alias("field"), *[F.col(src.format(field=field)).alias(dst) for dst, src in value_cols.items()])
        for field in LABEL_FIELDS
    ]
    return df.select(*keep, F.explode(F.array(*structs)).alias("_s")).select(
        *keep, "_s.field", *[f"_s.{dst}" for dst in value_cols]
    )


def tag_domain_audit(tags: DataFrame) -> DataFrame:
    """Stored labels outside their domain, one row per (review_id, field)."""
    stacked = _stack_labels(tags, {"value": "{field}"}, ("review_id",))
    outside = F.lit(False)
    for field, values in LABEL_DOMAINS.items():
        outside = outside | ((F.col("field") == field) & ~in_domain(F.col("value"), values))
    return stacked.filter(outside)


def label_pairs(tagged: DataFrame) -> DataFrame:
    """(field, truth, predicted) for every tagged row and label field; truth may be null.

    ``tagged`` carries the tags and the ``_true_*`` ground-truth columns.
    """
    return _stack_labels(tagged, {"truth": "_true_{field}", "predicted": "{field}"}, ())


def tagger_confusion(tagged: DataFrame) -> DataFrame:
    """Rows per (field, truth, predicted); rows without truth are left out."""
    pairs = label_pairs(tagged).filter(F.col("truth").isNotNull())
    return pairs.groupBy("field", "truth", "predicted").agg(F.count(F.lit(1)).alias("n"))


def tagger_accuracy(tagged: DataFrame) -> DataFrame:
    """Per label field: rows with truth, exact matches and their share (null when none)."""
    pairs = label_pairs(tagged)
    has_truth = F.col("truth").isNotNull()
    agg = pairs.groupBy("field").agg(
        F.count_if(has_truth).alias("n"),
        F.count_if(has_truth & (F.col("truth") == F.col("predicted"))).alias("correct"),
    )
    every_field = tagged.sparkSession.createDataFrame([(f, 0, 0) for f in LABEL_FIELDS], "field string, n long, correct long")
    agg = agg.unionByName(every_field).groupBy("field").agg(
        F.sum("n").cast("long").alias("n"), F.sum("correct").cast("long").alias("correct")
    )
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))
