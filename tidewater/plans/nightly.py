"""Nightly runs that each recompute a lookback window, caught up in one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_sql, day_start, iso_day, parse_day, parse_day_param
from tidewater.plans.backfill import daily_totals
from tidewater.session import Workspace, new_workspace
from tidewater.sinks.tables import overwrite_partitions, write_managed
from tidewater.sources.tables import read_source


def catch_up_nightly_runs(entries: DataFrame, table: str, late_table: str, runs_table: str, first_run, last_run, lookback_days: int = 7) -> list[dt.date]:
    """Bring daily totals to where a run at 00:00 UTC of each date would leave them, and return those days.

    A run recomputes the ``lookback_days`` days before the day before it, and that day, from the
    entries that have arrived. Only the last run that covers a day decides its totals, so each day is
    computed once, as of that run. Entries that arrive later go to ``late_table``. Finished runs are
    noted in ``runs_table``: a repeated call starts at the first run that is not among them.
    """
    spark = entries.sparkSession
    first, last = parse_day_param(first_run, "first_run"), parse_day_param(last_run, "last_run")
    if lookback_days < 0:
        raise ValueError(f"lookback_days must not be negative, got {lookback_days}")
    if spark.catalog.tableExists(runs_table):
        done = spark.table(runs_table).agg(F.max("last_run")).first()[0]
        first = max(first, done + dt.timedelta(days=1)) if done else first
    if first > last:
        return []
    days = [first + dt.timedelta(days=n) for n in range(-lookback_days - 1, (last - first).days)]
    day = parse_day("event_date")
    decided_at = day_start(F.least(F.date_add(day, lookback_days + 1), F.lit(last)))
    covered = entries.where(day.between(F.lit(days[0]), F.lit(days[-1])))
    expected = [d.isoformat() for d in days]
    late = covered.where(F.col("loaded_at") >= decided_at).withColumn("run_date", iso_day(day))
    if not spark.catalog.tableExists(late_table):
        write_managed(late.limit(0), late_table, partition_by="run_date")
    overwrite_partitions(late, late_table, expected=expected)
    overwrite_partitions(daily_totals(covered.where(F.col("loaded_at") < decided_at)), table, expected=expected)
    spark.createDataFrame([(first, last)], "first_run date, last_run date").coalesce(1).write.format("parquet").mode("append").saveAsTable(runs_table)
    return days


def nightly_lookback_job(spark: SparkSession, data_dir: str, first_run: str = "2024-01-09", last_run: str = "2024-04-08", lookback_days: int = 7,
                         workspace: Workspace | None = None) -> DataFrame:
    """The stored daily totals after a quarter of nightly runs. Given the workspace of a stopped call, it goes on from there."""
    ws = workspace or new_workspace(spark, "nightly_lookback_job")
    table = ws.table("category_daily")
    if not spark.catalog.tableExists(table):
        write_managed(read_source(spark, data_dir, "category_daily"), table, partition_by="run_date")
    catch_up_nightly_runs(read_source(spark, data_dir, "amount_entries"), table, ws.table("late_entries"), ws.table("finished_runs"),
                          first_run, last_run, lookback_days)
    return spark.table(table).select("category", "total_amount", "record_count", "run_date")


TOTALS_AFTER_RUNS_TO_2024_04_08_SQL = f"""
WITH e AS (SELECT *, {day_sql("event_date")} AS day FROM amount_entries)
SELECT category, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount, COUNT(*) AS record_count, strftime(day, '%Y-%m-%d') AS run_date
FROM e WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-04-07'
  AND epoch_us(loaded_at) < epoch_us(CAST(least(day + 8, DATE '2024-04-08') AS TIMESTAMP)) GROUP BY day, category
UNION ALL
SELECT category, total_amount, record_count, run_date FROM category_daily WHERE run_date NOT BETWEEN '2024-01-01' AND '2024-04-07'
"""
