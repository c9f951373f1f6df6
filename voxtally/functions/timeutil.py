"""Time handling.

All instants are zone-less (``timestamp_ntz``), so results never depend on the
session time zone. Relative ranges are anchored at an explicit ``as_of`` instead
of the wall clock; the range bounds are computed once on the driver and enter
the plan as literals, which lets Parquet scans skip row groups by ``created_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"

# Text form accepted for a feed timestamp: 'YYYY-MM-DD HH:MM:SS' with ASCII
# digits, hour 00-23, minute and second 00-59. \A and \z anchor the whole text
# (a plain '$' would also accept a trailing newline).
STRICT_TS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    """Accept 'YYYY-MM-DD HH:MM:SS' text or a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.strptime(value, TS_TEXT_FORMAT)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; casting from text keeps it free of any time zone."""
    return F.lit(as_datetime(value).strftime(TS_TEXT_FORMAT)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def strict_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' naming a real date and time; null for anything else.

    The pattern fixes the shape; ``try_to_date`` rejects impossible dates such as
    Feb 30; year 0000 is rejected as no calendar date. Valid text is then cast,
    which is exact and time-zone free.
    """
    shape_ok = F.coalesce(text.rlike(STRICT_TS_PATTERN), F.lit(False))
    year_ok = F.substring(text, 1, 4) != "0000"
    date_ok = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(shape_ok & year_ok, date_ok).otherwise(F.lit(False))


def parse_strict_timestamp(text: Column) -> Column:
    """The instant named by valid text (see :func:`strict_timestamp`), else null."""
    return F.when(strict_timestamp(text), text.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
