"""Reading and writing calendar days.

Dates arrive as text in ``year-month-day`` form with padded or unpadded month and
day (``2024-01-05`` or ``2024-1-5``), sometimes with surrounding blanks. Anything
else - ``01/15/2024``, ``n/a``, ``2024-02-30``, empty text - is not a day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a readable day: four-digit year, one- or two-digit month and day.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
ISO_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """Trimmed ``year-month-day`` text to a DATE; null when it names no real day."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DAY_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def iso_day(c) -> Column:
    """A DATE as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), ISO_FORMAT)


def day_start(c) -> Column:
    """The instant a DATE begins in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * 86400)


def parse_day_param(value, name: str = "date", required: bool = True) -> dt.date | None:
    """Validate a day parameter on the driver before any job starts.

    Accepts a ``datetime.date`` or the same text forms as :func:`parse_day`.
    Raises ``ValueError`` for blank (when required), malformed or impossible days.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = "" if value is None else str(value).strip()
    if not text:
        if required:
            raise ValueError(f"{name} is required")
        return None
    if not re.match(DAY_SHAPE, text):
        raise ValueError(f"{name} {value!r} is not a year-month-day date")
    year, month, day = (int(part) for part in text.split("-"))
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"{name} {value!r} is not a real date") from exc


def day_sql(column: str) -> str:
    """The same rule as :func:`parse_day` in DuckDB SQL, for expected-result queries."""
    return (f"CASE WHEN regexp_full_match(trim({column}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime(trim({column}), '%Y-%m-%d') AS DATE) END")
