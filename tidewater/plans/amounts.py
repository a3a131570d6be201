"""Daily category totals from amount entries: reports, backfills and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import day_sql, parse_day
from tidewater.functions.text import fold_key
from tidewater.operators.dedup import drop_redelivered
from tidewater.operators.ingest import split_by
from tidewater.operators.spine import date_list
from tidewater.operators.totals import category_totals, money_sum
from tidewater.plans.backfill import TOTALS_SCHEMA, backfill, daily_totals
from tidewater.session import new_workspace
from tidewater.sinks.tables import overwrite_partitions, replace_where, write_managed
from tidewater.sources.tables import read_source

TOTALS_COLUMNS = [f.name for f in TOTALS_SCHEMA.fields]


def _entries(spark, data_dir):
    return read_source(spark, data_dir, "amount_entries")


def category_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount and row count per exact category over all entries."""
    return category_totals(_entries(spark, data_dir), "category", "amount")


def normalised_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per category with case and surrounding blanks ignored.

    ``n_spellings`` counts the raw spellings merged into each key.
    """
    entries = _entries(spark, data_dir).withColumn("key", fold_key("category"))
    return entries.groupBy(F.col("key").alias("category")).agg(
        money_sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("category").alias("n_spellings"),
    )


def monthly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per category and each category's share of the month's amount."""
    entries = _entries(spark, data_dir).select("entry_id", "event_date", "category", "amount")
    dated = drop_redelivered(entries.withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull()),
                             "entry_id")
    monthly = dated.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "category").agg(
        F.sum(F.col("amount").cast("decimal(18,2)")).alias("total"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    month_sum = F.sum("total").over(Window.partitionBy("month")).cast("double")
    total = F.col("total").cast("double")
    return monthly.select(
        "month", "category", total.alias("total_amount"), "n_entries",
        F.when(month_sum != 0, total / month_sum).alias("share"),
    )


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored and recomputed (run_date, category): same, changed, missing, orphan."""
    stored = read_source(spark, data_dir, "category_daily").select(
        "run_date", "category", F.col("total_amount").alias("stored_total"),
        F.col("record_count").alias("stored_count"), F.lit(True).alias("in_stored"))
    fresh = daily_totals(_entries(spark, data_dir)).select(
        F.col("run_date").alias("f_run_date"), F.col("category").alias("f_category"),
        F.col("total_amount").alias("fresh_total"), F.col("record_count").alias("fresh_count"),
        F.lit(True).alias("in_fresh"))
    joined = stored.join(
        fresh,
        (stored["run_date"] == fresh["f_run_date"]) & stored["category"].eqNullSafe(fresh["f_category"]),
        "full_outer",
    )
    both = F.col("in_stored").isNotNull() & F.col("in_fresh").isNotNull()
    equal = F.col("stored_count").eqNullSafe(F.col("fresh_count")) & F.col("stored_total").eqNullSafe(F.col("fresh_total"))
    status = (F.when(both & equal, "same").when(both, "changed")
              .when(F.col("in_fresh").isNotNull(), "missing").otherwise("orphan"))
    return joined.select(
        F.coalesce("run_date", "f_run_date").alias("run_date"),
        F.when(F.col("in_stored").isNotNull(), F.col("category")).otherwise(F.col("f_category")).alias("category"),
        "stored_total", "stored_count", "fresh_total", "fresh_count", status.alias("status"),
    )


def category_trend_forecast(spark: SparkSession, data_dir: str, span_start: str = "2024-01-01",
                            span_end: str = "2024-03-31") -> DataFrame:
    """Least-squares line through each category's daily totals, forecast for the day after the span."""
    dated = (_entries(spark, data_dir)
             .withColumn("day", parse_day("event_date"))
             .where(F.col("day").between(F.lit(span_start).cast("date"), F.lit(span_end).cast("date"))
                    & F.col("category").isNotNull() & F.col("amount").isNotNull()))
    daily = dated.groupBy("category", "day").agg(money_sum("amount").alias("total"))
    x = F.datediff("day", F.lit(span_start).cast("date")).cast("double")
    horizon = F.datediff(F.date_add(F.lit(span_end).cast("date"), 1), F.lit(span_start).cast("date"))
    fit = daily.groupBy("category").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.regr_slope(F.col("total"), x).alias("slope"),
        F.regr_intercept(F.col("total"), x).alias("intercept"),
    ).where(F.col("n_days") >= 2)
    return fit.withColumn("forecast", F.col("intercept") + F.col("slope") * horizon)


def typed_entry_ingest(spark: SparkSession, data_dir: str, workspace=None) -> DataFrame:
    """Entries with a real ``event_day`` DATE; unreadable dates go to a quarantine table."""
    ws = workspace or new_workspace(spark, "typed_entry_ingest")
    entries = _entries(spark, data_dir).withColumn("event_day", parse_day("event_date"))
    good, bad = split_by(entries, F.col("event_day").isNotNull())
    write_managed(bad.drop("event_day"), ws.table("amount_entries_quarantine"))
    return good.select("entry_id", "event_day", "category", "amount", "loaded_at")


def replace_where_amounts(spark: SparkSession, data_dir: str, category: str = "fuel",
                          factor: float = 2.0) -> DataFrame:
    """Replace the stored rows of one category with re-scaled copies, keeping all other rows."""
    ws = new_workspace(spark, "replace_where_amounts")
    table = ws.table("amount_entries")
    write_managed(_entries(spark, data_dir), table)
    predicate = F.col("category") == F.lit(category)
    target = spark.table(table)
    incoming = target.where(predicate).withColumn("amount", F.col("amount") * F.lit(factor))
    replace_where(incoming, table, predicate)
    return spark.table(table)


def _load_totals(spark: SparkSession, data_dir: str, table: str) -> None:
    write_managed(read_source(spark, data_dir, "category_daily").select(*TOTALS_COLUMNS), table,
                  partition_by="run_date")


def daily_backfill_job(spark: SparkSession, data_dir: str, start_date: str = "2024-01-04",
                       end_date: str = "2024-03-31", step_days: int = 3) -> DataFrame:
    """Backfill the stored daily totals for every selected date between two bounds."""
    ws = new_workspace(spark, "daily_backfill_job")
    table = ws.table("category_daily")
    _load_totals(spark, data_dir, table)
    backfill(_entries(spark, data_dir), table, start_date, end_date, step_days)
    return spark.table(table).select(*TOTALS_COLUMNS)


def request_date_lists(requests: DataFrame) -> DataFrame:
    """Validate backfill requests and attach their selected dates.

    Adds ``start``, ``end``, ``step``, ``dates`` (null when invalid) and
    ``reason`` (null when valid).
    """
    parsed = requests.withColumns({
        "start": parse_day("start_date"),
        "end": parse_day("end_date"),
        "step": F.coalesce(F.col("step_days"), F.lit(1)),
    })
    reason = (F.when(F.col("start").isNull(), "unreadable start_date")
              .when(F.col("end").isNull(), "unreadable end_date")
              .when(F.col("start") > F.col("end"), "start_date after end_date")
              .when(F.col("step") < 1, "step_days below 1"))
    return parsed.withColumn("reason", reason).withColumn(
        "dates", F.when(F.col("reason").isNull(), date_list("start", "end", "step")))


def backfill_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every valid backfill request to the totals table; rejected ones are listed.

    Fresh totals do not depend on the order of requests, so all selected dates are
    recomputed in one job and their partitions replaced in one write; a selected
    date without entries is cleared.
    """
    ws = new_workspace(spark, "backfill_all_requests")
    table = ws.table("category_daily")
    _load_totals(spark, data_dir, table)
    requests = request_date_lists(
        read_source(spark, data_dir, "run_requests").where(F.col("job_name") == "backfill"))
    write_managed(requests.where(F.col("reason").isNotNull())
                  .select("request_id", "start_date", "end_date", "step_days", "reason"),
                  ws.table("rejected_requests"))
    days = requests.select(F.explode("dates").alias("day")).distinct()
    selected = [r["day"].isoformat() for r in days.collect()]
    fresh = daily_totals(_entries(spark, data_dir), days=days)
    overwrite_partitions(fresh, table, expected=selected)
    return spark.table(table).select(*TOTALS_COLUMNS)


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add totals for every day that has entries but no partition.

    One pass fills them all, as each such day has at least one entry to write.
    """
    ws = new_workspace(spark, "backfill_missing_days")
    table = ws.table("category_daily")
    _load_totals(spark, data_dir, table)
    entries = _entries(spark, data_dir)
    entry_days = entries.select(parse_day("event_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    present = spark.table(table).select(F.try_to_date("run_date").alias("day")).distinct()
    # The missing days are a calendar-bounded list; materialise it so the
    # partition write below does not read the table it replaces.
    missing = [(r["day"],) for r in entry_days.join(present, on="day", how="left_anti").collect()]
    if missing:
        overwrite_partitions(daily_totals(entries, days=spark.createDataFrame(missing, "day date")), table)
    return spark.table(table).select(*TOTALS_COLUMNS)


def late_entry_rate_by_category(spark: SparkSession, data_dir: str, grace_days: int = 1) -> DataFrame:
    """Per month and category: distinct entries, how many arrived after their day had closed, and how late.

    An entry is late when it is loaded at or after the start (UTC) of day
    ``grace_days + 1`` after its business day. The late share and the largest
    delay in whole days tell how far back a backfill has to reach.
    """
    from tidewater.functions.dates import day_start
    entries = _entries(spark, data_dir).select("entry_id", "event_date", "category", "loaded_at")
    dated = drop_redelivered(entries.withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull()),
                             "entry_id")
    start = day_start("day")
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")
    late = F.col("loaded_at") >= start + F.make_dt_interval(F.lit(grace_days + 1))
    per = dated.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )
    return per.withColumn("late_share", F.col("n_late") / F.col("n_entries")) \
        .select("month", "category", "n_entries", "n_late", "late_share", "max_delay_days")


def backfill_window_advice(spark: SparkSession, data_dir: str, percent: float = 95) -> DataFrame:
    """Per category, the smallest lookback in days that catches ``percent`` % of its late entries, and how many it catches.

    An entry is late from the start (UTC) of the second day after its own. The entries are counted
    per delay before the running count, so a category has one row a delay there.
    """
    from decimal import Decimal
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, got {percent}")
    entries = _entries(spark, data_dir).select("entry_id", "event_date", "category", "loaded_at")
    dated = drop_redelivered(entries.withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull()), "entry_id")
    delay = F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int") - F.unix_date("day")
    late = dated.groupBy("category", F.when(delay >= 2, delay).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    n = F.when(F.col("delay").isNotNull(), F.col("n"))
    category = Window.partitionBy("category")
    counted = late.select("category", "delay", F.sum(n).over(category).alias("n_late"), F.sum(n).over(category.orderBy("delay")).alias("caught"))
    enough = F.col("delay").isNotNull() & (F.col("caught") * 100 >= F.col("n_late") * F.lit(Decimal(str(percent))))
    none = F.lit(0)
    return counted.groupBy("category").agg(
        F.coalesce(F.max("n_late"), none).alias("n_late"), F.coalesce(F.min(F.when(enough, F.col("delay"))), none).alias("lookback_days"),
        F.coalesce(F.min(F.when(enough, F.col("caught"))), none).alias("n_caught"))


# Expected-result SQL (DuckDB, over the source tables as views) for the exact reports.
_ENTRY_DAY = day_sql("event_date")
_MONEY = "CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE)"

CATEGORY_TOTALS_SQL = f"""
SELECT category, {_MONEY} AS total_amount, COUNT(*) AS record_count
FROM amount_entries GROUP BY category
"""

NORMALISED_CATEGORY_TOTALS_SQL = f"""
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
       {_MONEY} AS total_amount, COUNT(*) AS record_count, COUNT(DISTINCT category) AS n_spellings
FROM amount_entries GROUP BY 1
"""

MONTHLY_CATEGORY_ROLLUP_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM amount_entries),
d AS (SELECT *, {_ENTRY_DAY} AS day FROM e),
m AS (SELECT strftime(day, '%Y-%m') AS month, category, SUM(CAST(amount AS DECIMAL(18,2))) AS total,
             COUNT(*) AS n_entries
      FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CAST(SUM(total) OVER (PARTITION BY month) AS DOUBLE) AS month_sum FROM m)
SELECT month, category, CAST(total AS DOUBLE) AS total_amount, n_entries,
       CASE WHEN month_sum <> 0 THEN CAST(total AS DOUBLE) / month_sum END AS share
FROM s
"""

_FRESH_TOTALS = f"""
SELECT strftime(d, '%Y-%m-%d') AS run_date, category, {_MONEY} AS fresh_total, COUNT(*) AS fresh_count
FROM (SELECT *, {_ENTRY_DAY} AS d FROM amount_entries) WHERE d IS NOT NULL GROUP BY d, category
"""

BACKFILL_RECONCILIATION_SQL = f"""
WITH fresh AS ({_FRESH_TOTALS})
SELECT COALESCE(s.run_date, f.run_date) AS run_date,
       CASE WHEN s.run_date IS NOT NULL THEN s.category ELSE f.category END AS category,
       s.total_amount AS stored_total, s.record_count AS stored_count, f.fresh_total, f.fresh_count,
       CASE WHEN s.run_date IS NOT NULL AND f.run_date IS NOT NULL
                 AND s.record_count IS NOT DISTINCT FROM f.fresh_count
                 AND s.total_amount IS NOT DISTINCT FROM f.fresh_total THEN 'same'
            WHEN s.run_date IS NOT NULL AND f.run_date IS NOT NULL THEN 'changed'
            WHEN f.run_date IS NOT NULL THEN 'missing' ELSE 'orphan' END AS status
FROM category_daily s FULL JOIN fresh f
  ON s.run_date = f.run_date AND s.category IS NOT DISTINCT FROM f.category
"""

TYPED_ENTRY_INGEST_SQL = f"""
SELECT entry_id, {_ENTRY_DAY} AS event_day, category, amount, loaded_at
FROM amount_entries WHERE {_ENTRY_DAY} IS NOT NULL
"""

FUEL_DOUBLED_SQL = """
SELECT entry_id, event_date, category, amount, loaded_at FROM amount_entries
WHERE category IS DISTINCT FROM 'fuel'
UNION ALL
SELECT entry_id, event_date, category, amount * 2, loaded_at FROM amount_entries WHERE category = 'fuel'
"""

_DAY_TOTALS = f"""
SELECT category, {_MONEY} AS total_amount, COUNT(*) AS record_count, strftime(d, '%Y-%m-%d') AS run_date
FROM (SELECT *, {_ENTRY_DAY} AS d FROM amount_entries) e
"""

BACKFILL_JAN04_MAR31_STEP3_SQL = f"""
WITH sel AS (SELECT strftime(CAST(x AS DATE), '%Y-%m-%d') AS run_date
             FROM (SELECT unnest(generate_series(DATE '2024-01-04', DATE '2024-03-31', INTERVAL 3 DAY)) AS x))
SELECT category, total_amount, record_count, run_date FROM category_daily
WHERE run_date NOT IN (SELECT run_date FROM sel)
UNION ALL
{_DAY_TOTALS} WHERE strftime(d, '%Y-%m-%d') IN (SELECT run_date FROM sel) GROUP BY d, category
"""

BACKFILL_ALL_REQUESTS_SQL = f"""
WITH r AS (SELECT {day_sql("start_date")} AS s, {day_sql("end_date")} AS e, COALESCE(step_days, 1) AS step
           FROM run_requests WHERE job_name = 'backfill'),
v AS (SELECT * FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e AND step >= 1),
sel AS (SELECT DISTINCT strftime(CAST(x AS DATE), '%Y-%m-%d') AS run_date
        FROM (SELECT unnest(generate_series(s, e, to_days(step))) AS x FROM v))
SELECT category, total_amount, record_count, run_date FROM category_daily
WHERE run_date NOT IN (SELECT run_date FROM sel)
UNION ALL
{_DAY_TOTALS} WHERE strftime(d, '%Y-%m-%d') IN (SELECT run_date FROM sel) GROUP BY d, category
"""

BACKFILL_MISSING_DAYS_SQL = f"""
SELECT category, total_amount, record_count, run_date FROM category_daily
UNION ALL
{_DAY_TOTALS} WHERE d IS NOT NULL AND strftime(d, '%Y-%m-%d') NOT IN (SELECT run_date FROM category_daily)
GROUP BY d, category
"""

LATE_ENTRY_RATE_SQL = f"""
WITH e AS (SELECT *, {_ENTRY_DAY} AS day FROM (SELECT DISTINCT entry_id, event_date, category, loaded_at
                                                FROM amount_entries)),
t AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', day) AS BIGINT) * 86400000000 AS start_us,
             epoch_us(loaded_at) AS at_us FROM e WHERE day IS NOT NULL)
SELECT strftime(day, '%Y-%m') AS month, category, COUNT(*) AS n_entries,
       COUNT(*) FILTER (WHERE at_us >= start_us + 2 * 86400000000) AS n_late,
       COUNT(*) FILTER (WHERE at_us >= start_us + 2 * 86400000000) / COUNT(*) AS late_share,
       CAST(MAX(floor((at_us - start_us) / 86400000000)) AS INTEGER) AS max_delay_days
FROM t GROUP BY 1, 2
"""

WINDOW_ADVICE_95_PERCENT_SQL = f"""
WITH e AS (SELECT category, CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) - date_diff('day', DATE '1970-01-01', day) AS delay
           FROM (SELECT *, {_ENTRY_DAY} AS day FROM (SELECT DISTINCT entry_id, event_date, category, loaded_at FROM amount_entries))
           WHERE day IS NOT NULL),
c AS (SELECT category, CASE WHEN delay >= 2 THEN delay END AS late_by, COUNT(*) AS n FROM e GROUP BY 1, 2),
r AS (SELECT category, late_by, SUM(n) FILTER (WHERE late_by IS NOT NULL) OVER (PARTITION BY category) AS late,
             SUM(n) FILTER (WHERE late_by IS NOT NULL) OVER (PARTITION BY category ORDER BY late_by NULLS FIRST) AS caught FROM c)
SELECT category, CAST(COALESCE(MAX(late), 0) AS BIGINT) AS n_late,
       CAST(COALESCE(MIN(late_by) FILTER (WHERE caught * 100 >= 95 * late), 0) AS INTEGER) AS lookback_days,
       CAST(COALESCE(MIN(caught) FILTER (WHERE late_by IS NOT NULL AND caught * 100 >= 95 * late), 0) AS BIGINT) AS n_caught
FROM r GROUP BY category
"""
