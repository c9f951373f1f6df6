"""The tag taxonomy and column expressions over it.

Labels are compared exactly: no trimming or case folding, so ``Billing`` and
``billing `` are values outside the domain and form their own groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed tag values. Root causes are listed in catalogue order (cause_no 0 to 9).
SENTIMENTS = ("positive", "neutral", "negative")
ROOT_CAUSES = (
    "billing",
    "reliability",
    "performance",
    "ui_ux",
    "integration",
    "support_responsiveness",
    "onboarding",
    "feature_request",
    "feature_praise",
    "other",
)
URGENCIES = ("low", "medium", "high")

LABEL_FIELDS = ("sentiment", "root_cause", "urgency")
LABEL_DOMAINS = {"sentiment": SENTIMENTS, "root_cause": ROOT_CAUSES, "urgency": URGENCIES}

# The safe tag that replaces a classifier reply that cannot be used.
DEFAULT_SENTIMENT = "neutral"
DEFAULT_ROOT_CAUSE = "other"
DEFAULT_URGENCY = "low"
DEFAULT_SUMMARY = "(validation failed, defaulted)"

# Summary for a root cause that the cause catalogue does not list.
UNKNOWN_CAUSE_SUMMARY = "General feedback."

# Alert flags of the spike detector.
ANOMALY_FLAG = "ANOMALY - investigate"
NORMAL_FLAG = "normal"


def in_domain(col: Column, values: Iterable[str]) -> Column:
    """True when ``col`` is exactly one of ``values``; false for null."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def labels_valid(sentiment: Column, root_cause: Column, urgency: Column) -> Column:
    """True when all three labels lie in their domains."""
    return (
        in_domain(sentiment, SENTIMENTS)
        & in_domain(root_cause, ROOT_CAUSES)
        & in_domain(urgency, URGENCIES)
    )


def urgency_weight(urgency: Column) -> Column:
    """Pain-score weight: 3 for exactly 'high', 2 for exactly 'medium', 1 for anything else."""
    return F.when(urgency == "high", 3).when(urgency == "medium", 2).otherwise(1)


def cause_label(root_cause: Column) -> Column:
    """Display form of a cause name: every underscore becomes a space."""
    return F.translate(root_cause, "_", " ")


def day_label(day: Column) -> Column:
    """Display form of a date: two-digit month, '-', two-digit day."""
    return F.date_format(day, "MM-dd")
