"""Date series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import iso_day


def date_list(start, end, step_days) -> Column:
    """``array<date>`` start, start+step, ... not after end; null when the bounds are invalid.

    Invalid means a null bound, start after end, or a step below 1 (a zero step
    would never finish and a negative one would run backwards).
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    step = F.col(step_days) if isinstance(step_days, str) else F.lit(step_days)
    safe_step = F.when(step >= 1, step)
    ok = start.isNotNull() & end.isNotNull() & (start <= end) & safe_step.isNotNull()
    n = F.floor(F.datediff(end, start) / safe_step).cast("int")
    return F.when(ok, F.transform(F.sequence(F.lit(0), n), lambda k: F.date_add(start, k * safe_step)))


def date_spine(df: DataFrame, start_column: str, end_column: str, step_days: int = 1,
               out: str = "run_date") -> DataFrame:
    """One row per date of each row's inclusive range, as ``yyyy-MM-dd`` text in ``out``.

    The expansion is row-local (no shuffle); rows with invalid ranges yield nothing.
    """
    if step_days < 1:
        raise ValueError("step_days must be at least 1")
    days = date_list(start_column, end_column, step_days)
    return df.withColumn(out, F.explode(days)).withColumn(out, iso_day(out))
