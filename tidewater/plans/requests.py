"""Run requests: run windows and backfill date lists handed to per-date runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_sql, iso_day, parse_day, parse_day_param
from tidewater.functions.text import strip_blanks
from tidewater.operators.totals import window_totals
from tidewater.plans.amounts import request_date_lists
from tidewater.session import new_workspace
from tidewater.sinks.tables import write_managed
from tidewater.sources.tables import read_source


def run_windows(requests: DataFrame, today: str, default_offset: int = -1, default_env: str = "dev") -> DataFrame:
    """Each request's run date and inclusive lookback window, with a validity flag.

    A null or blank run date means ``today + default_offset``; a null lookback
    means 7; a negative lookback or an unreadable run date makes the request
    invalid and nulls its dates.
    """
    base = parse_day_param(today, "today") + dt.timedelta(days=default_offset)
    blank = F.col("run_date").isNull() | (F.trim("run_date") == "")
    run_date = F.when(blank, F.lit(base)).otherwise(parse_day("run_date"))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(7))
    valid = run_date.isNotNull() & (lookback >= 0)
    env = strip_blanks("env")
    return requests.select(
        "request_id",
        F.when(valid, run_date).alias("run_date"),
        F.when(valid, F.date_sub(run_date, lookback)).alias("start_date"),
        F.when(valid, run_date).alias("end_date"),
        lookback.cast("int").alias("lookback_days"),
        F.when(env.isNull() | (env == ""), F.lit(default_env)).otherwise(env).alias("env"),
        valid.alias("valid"),
    )


def run_window_params(spark: SparkSession, data_dir: str, today: str = "2024-03-01") -> DataFrame:
    """The run date and lookback window of every request."""
    return run_windows(read_source(spark, data_dir, "run_requests"), today)


def lookback_reports_job(spark: SparkSession, data_dir: str, today: str = "2024-03-01") -> DataFrame:
    """Category totals over the window of every lookback report request, stamped with its run metadata.

    Entries are summed once for all requests. Rejected requests are listed with a reason in a
    table of their own.
    """
    windows = run_windows(read_source(spark, data_dir, "run_requests").where(F.col("job_name") == "lookback_report"), today)
    reason = F.when(F.col("lookback_days") < 0, "lookback_days is negative").otherwise("run_date is not a date")
    write_managed(windows.where(~F.col("valid")).select("request_id", reason.alias("reason")), new_workspace(spark, "lookback_reports").table("rejected_requests"))
    entries = read_source(spark, data_dir, "amount_entries").withColumn("day", parse_day("event_date"))
    totals = window_totals(entries, windows.where("valid").select("request_id", "run_date", "env", "start_date", "end_date"), "category")
    return totals.select(
        "request_id", "category", "total_amount", "record_count", iso_day("run_date").alias("run_date"),
        F.col("env").alias("environment"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("processed_at"))


def backfill_date_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON array of ISO dates each backfill request hands to its per-date runs."""
    requests = request_date_lists(
        read_source(spark, data_dir, "run_requests").where(F.col("job_name") == "backfill"))
    as_text = F.transform("dates", lambda d: F.concat(F.lit('"'), F.date_format(d, "yyyy-MM-dd"), F.lit('"')))
    return requests.select(
        "request_id",
        F.concat(F.lit("["), F.array_join(as_text, ", "), F.lit("]")).alias("date_list"),
        F.when(F.col("dates").isNotNull(), F.size("dates")).cast("int").alias("n_dates"),
        F.col("dates")[0].alias("first_date"),
        F.try_element_at("dates", F.lit(-1)).alias("last_date"),
        F.col("dates").isNotNull().alias("valid"),
    )


# Expected-result SQL (DuckDB) for the request reports, with today = 2024-03-01.
RUN_WINDOWS_TODAY_2024_03_01_SQL = f"""
WITH p AS (
  SELECT request_id, COALESCE(lookback_days, 7) AS lb,
         CASE WHEN run_date IS NULL OR trim(run_date) = '' THEN DATE '2024-02-29'
              ELSE {day_sql("run_date")} END AS rd,
         regexp_replace(env, '^\\s+|\\s+$', '', 'g') AS e
  FROM run_requests)
SELECT request_id,
       CASE WHEN rd IS NOT NULL AND lb >= 0 THEN rd END AS run_date,
       CASE WHEN rd IS NOT NULL AND lb >= 0 THEN CAST(rd - lb AS DATE) END AS start_date,
       CASE WHEN rd IS NOT NULL AND lb >= 0 THEN rd END AS end_date,
       CAST(lb AS INTEGER) AS lookback_days,
       CASE WHEN e IS NULL OR e = '' THEN 'dev' ELSE e END AS env,
       (rd IS NOT NULL AND lb >= 0) AS valid
FROM p
"""

BACKFILL_DATE_LISTS_SQL = f"""
WITH r AS (
  SELECT request_id, {day_sql("start_date")} AS s, {day_sql("end_date")} AS e,
         COALESCE(step_days, 1) AS step FROM run_requests WHERE job_name = 'backfill'),
v AS (SELECT *, (s IS NOT NULL AND e IS NOT NULL AND s <= e AND step >= 1) AS ok FROM r),
l AS (SELECT *, CASE WHEN ok THEN generate_series(s, e, to_days(CASE WHEN step >= 1 THEN step ELSE 1 END)) END AS ds
      FROM v)
SELECT request_id,
       CASE WHEN ok THEN '[' || array_to_string(list_transform(ds, lambda x: '"' || strftime(x, '%Y-%m-%d') || '"'), ', ')
            || ']' END AS date_list,
       CASE WHEN ok THEN CAST(len(ds) AS INTEGER) END AS n_dates,
       CAST(ds[1] AS DATE) AS first_date, CAST(ds[-1] AS DATE) AS last_date, ok AS valid
FROM l
"""

# All columns but the processing time.
LOOKBACK_REPORTS_SQL = f"""
WITH w AS ({RUN_WINDOWS_TODAY_2024_03_01_SQL})
SELECT w.request_id, e.category, CAST(SUM(CAST(e.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount, COUNT(*) AS record_count,
       strftime(w.run_date, '%Y-%m-%d') AS run_date, w.env AS environment
FROM w JOIN run_requests r ON r.request_id = w.request_id AND r.job_name = 'lookback_report'
JOIN (SELECT *, {day_sql("event_date")} AS day FROM amount_entries) e ON e.day BETWEEN w.start_date AND w.end_date
WHERE w.valid GROUP BY ALL
"""
