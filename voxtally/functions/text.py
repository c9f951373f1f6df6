"""Column expressions over the words of feedback texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_words(text: Column) -> Column:
    """The distinct words of a text: runs of letters of any script, lower-cased, in order.

    Digits, punctuation, case and repeats make no difference; accents do.
    """
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))))
