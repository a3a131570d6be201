"""Run-date and lookback filters over text event dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day, parse_day_param


def run_window(run_date=None, lookback_days: int | None = 7, default_offset: int = -1,
               today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Inclusive ``(start, end)`` window ending on ``run_date``.

    A blank ``run_date`` means ``today + default_offset`` days (yesterday by
    default; the starter runs use +1, tomorrow). A negative lookback is an error.
    """
    lookback = 7 if lookback_days is None else int(lookback_days)
    if lookback < 0:
        raise ValueError(f"lookback_days must not be negative, got {lookback}")
    end = parse_day_param(run_date, "run_date", required=False)
    if end is None:
        end = (today or dt.datetime.now(dt.timezone.utc).date()) + dt.timedelta(days=default_offset)
    return end - dt.timedelta(days=lookback), end


def run_date_filter(df: DataFrame, date_column: str, run_date) -> DataFrame:
    """Rows whose text date names ``run_date`` (required, validated on the driver)."""
    day = parse_day_param(run_date, "run_date", required=True)
    return df.where(parse_day(date_column) == F.lit(day))


def lookback_filter(df: DataFrame, date_column: str, run_date=None, lookback_days: int | None = 7,
                    default_offset: int = -1, today: dt.date | None = None) -> DataFrame:
    """Rows whose text date falls in the inclusive lookback window."""
    start, end = run_window(run_date, lookback_days, default_offset, today)
    return df.where(parse_day(date_column).between(F.lit(start), F.lit(end)))
