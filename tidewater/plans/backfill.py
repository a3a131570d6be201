"""Recomputing daily totals for selected dates and replacing exactly those partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.functions.dates import iso_day, parse_day, parse_day_param
from tidewater.operators.totals import category_totals
from tidewater.sinks.tables import overwrite_partitions

TOTALS_SCHEMA = StructType([
    StructField("category", StringType(), True),
    StructField("total_amount", DoubleType(), True),
    StructField("record_count", LongType(), True),
    StructField("run_date", StringType(), True),
])


def selected_dates(start, end, step_days=1) -> list[dt.date]:
    """Validate backfill bounds and list the dates start + k*step not after end."""
    first = parse_day_param(start, "start_date")
    last = parse_day_param(end, "end_date")
    step = 1 if step_days is None else int(step_days)
    if first > last:
        raise ValueError(f"start_date {first} is after end_date {last}")
    if step < 1:
        raise ValueError(f"step_days must be at least 1, got {step}")
    return [first + dt.timedelta(days=k) for k in range(0, (last - first).days + 1, step)]


def daily_totals(entries: DataFrame, date_column: str = "event_date", by=("category",),
                 amount: str = "amount", days: DataFrame | None = None) -> DataFrame:
    """Totals per readable day and group, with ``run_date`` as ISO text.

    ``days`` (a one-column DataFrame of DATE values named ``day``) restricts the
    result to those days with a semi join, which Spark broadcasts when the day
    list is small.
    """
    dated = entries.withColumn("__day", parse_day(date_column)).where(F.col("__day").isNotNull())
    if days is not None:
        dated = dated.join(days.select(F.col("day").alias("__day")), on="__day", how="left_semi")
    totals = category_totals(dated, ["__day", *by], amount)
    return totals.withColumn("run_date", iso_day("__day")).drop("__day")


def ensure_totals_table(spark: SparkSession, table: str, schema: StructType = TOTALS_SCHEMA) -> None:
    """Create the daily totals table, partitioned by ``run_date``, when it is missing."""
    if not spark.catalog.tableExists(table):
        (spark.createDataFrame([], schema).write.format("parquet")
         .partitionBy("run_date").saveAsTable(table))


def backfill(entries: DataFrame, table: str, start, end, step_days=1, date_column: str = "event_date",
             by=("category",), amount: str = "amount") -> dict:
    """Recompute totals for each selected date and replace exactly those partitions.

    Bounds and step are validated before anything is written. One job computes
    every selected date (rather than one task per date); a selected date with no
    entries has its partition cleared. Re-running, or resuming after a stop,
    gives the same table because each selected partition is replaced whole.
    """
    spark = entries.sparkSession
    dates = selected_dates(start, end, step_days)
    first, step = dates[0], (1 if step_days is None else int(step_days))
    ensure_totals_table(spark, table)
    day = parse_day(date_column)
    chosen = entries.where(
        day.between(F.lit(first), F.lit(dates[-1]))
        & (F.pmod(F.datediff(day, F.lit(first)), F.lit(step)) == 0)
    )
    fresh = daily_totals(chosen, date_column, by, amount)
    result = overwrite_partitions(fresh, table, expected=[d.isoformat() for d in dates])
    result["dates"] = [d.isoformat() for d in dates]
    return result
