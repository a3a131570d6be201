"""Run metadata and load-time stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _instant(now) -> Column:
    """A fixed instant when ``now`` is given, else the query's current timestamp.

    ``current_timestamp()`` has one value per query, so every row of one write
    shares it; pass ``now`` to make a run reproducible.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def add_run_metadata(df: DataFrame, run_date: str, environment: str, now=None) -> DataFrame:
    """Append ``run_date``, ``environment`` (as given, unvalidated) and ``processed_at``.

    Other columns pass through unchanged; existing columns of these names are replaced.
    """
    return df.withColumns(
        {
            "run_date": F.lit(run_date).cast("string"),
            "environment": F.lit(environment).cast("string"),
            "processed_at": _instant(now),
        }
    )


def stamp_load_time(df: DataFrame, column: str = "order_date", now=None) -> DataFrame:
    """Stamp every row of a batch with the batch's load time."""
    return df.withColumn(column, _instant(now))
