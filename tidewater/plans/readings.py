"""Device readings: run jobs, daily loads and reports.

Readings arrive more than once (a re-delivered reading repeats the whole row),
carry their event day as text, and one hub device sends a large share of all
rows. Reports that count readings deduplicate by ``reading_id`` first; every
aggregation is partial before its shuffle, so the hub device is reduced on the
map side, and joins to the registry happen after aggregation.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import day_sql, day_start, iso_day, parse_day, parse_day_param
from tidewater.functions.json import json_is_object
from tidewater.operators.dedup import deduplicate_by_key, drop_redelivered
from tidewater.operators.filters import lookback_filter, run_date_filter, run_window
from tidewater.operators.ingest import split_by
from tidewater.operators.joins import existing_keys, stage
from tidewater.operators.json_lookup import json_key_lookup
from tidewater.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tidewater.operators.spine import date_spine
from tidewater.operators.stamping import add_run_metadata
from tidewater.session import Workspace, new_workspace
from tidewater.sinks.tables import clustered, overwrite_partitions, staging_path, table_append, write_managed
from tidewater.sources.tables import read_source

READING_COLUMNS = ["reading_id", "device_id", "event_date", "metric", "recorded_at",
                   "ingested_at", "firmware", "attrs"]
REGISTRY_COLUMNS = ["device_id", "site", "model", "environment", "installed_at", "fault_reported"]


def _readings(spark, data_dir) -> DataFrame:
    return read_source(spark, data_dir, "device_readings")


def _registry(spark, data_dir) -> DataFrame:
    return read_source(spark, data_dir, "device_registry")


def _dated(df: DataFrame, name: str = "event_day") -> DataFrame:
    return df.withColumn(name, parse_day("event_date")).where(F.col(name).isNotNull())


def latest_per_device(readings: DataFrame) -> DataFrame:
    """The latest reading of each device: greatest event day, then recorded_at, then reading_id.

    Unreadable days and null recorded_at rank last; null device ids form one group.
    """
    return deduplicate_by_key(
        readings.withColumn("__day", parse_day("event_date")),
        ["device_id"], F.col("__day").desc_nulls_last(), ["recorded_at", "reading_id"],
    ).drop("__day")


def newest_config_path(spark: SparkSession, data_dir: str) -> str:
    """The path whose latest upload is the newest among those that hold a JSON object."""
    latest = deduplicate_by_key(read_source(spark, data_dir, "config_docs"), ["path"], "uploaded_at", ["doc_id"])
    newest = latest.where(json_is_object("body")).orderBy(F.col("uploaded_at").desc_nulls_last(), F.col("doc_id").desc()).first()
    if newest is None:
        raise FileNotFoundError("no config uploaded that is a JSON object")
    return newest["path"]


def load_run_config(spark: SparkSession, data_dir: str, config_path: str) -> dict:
    """The latest uploaded version of one config file, parsed as a JSON object.

    Raises when no upload exists for the path or its body is not a JSON object.
    A config is one small document, so it is read to the driver as a parameter.
    """
    docs = read_source(spark, data_dir, "config_docs").where(F.col("path") == config_path)
    latest = deduplicate_by_key(docs, [], "uploaded_at", ["doc_id"]).select("body").collect()
    if not latest:
        raise FileNotFoundError(f"no config uploaded at {config_path}")
    try:
        config = json.loads(latest[0]["body"] or "")
    except json.JSONDecodeError as exc:
        raise ValueError(f"config at {config_path} is not valid JSON: {exc}") from exc
    if not isinstance(config, dict):
        raise ValueError(f"config at {config_path} is not a JSON object")
    return config


def device_run_job(spark: SparkSession, data_dir: str, run_date: str | None = "",
                   environment: str = "dev",
                   config_path: str | None = None,
                   today: dt.date | None = None, now=None) -> DataFrame:
    """Parameterised daily run: load config, stamp every reading, return the latest per device.

    A blank ``run_date`` means tomorrow, no ``config_path`` the newest config. The stamped readings are written to a
    table of the run's workspace; the returned rows are the unstamped latest
    readings, which do not depend on the parameters.
    """
    config_path = config_path or newest_config_path(spark, data_dir)
    config = load_run_config(spark, data_dir, config_path)
    day = parse_day_param(run_date, "run_date", required=False)
    if day is None:
        day = (today or dt.datetime.now(dt.timezone.utc).date()) + dt.timedelta(days=1)
    ws = new_workspace(spark, "device_run_job")
    # The run's parameters and config are recorded beside its output, one row per setting.
    settings = [("run_date", day.isoformat()), ("environment", environment), ("config_path", config_path)]
    settings += [(f"config.{key}", json.dumps(value)) for key, value in config.items()]
    write_managed(spark.createDataFrame(settings, "name string, value string"), ws.table("run_parameters"))
    readings = _readings(spark, data_dir)
    stamped = add_run_metadata(readings, day.isoformat(), environment, now)
    write_managed(stamped, ws.table("stamped_readings"))
    return latest_per_device(readings).select(*READING_COLUMNS)


def stamp_run_metadata(spark: SparkSession, data_dir: str, run_date: str = "2024-03-05",
                       environment: str = "staging", now="2024-03-05T06:00:00+00:00") -> DataFrame:
    """Every reading with run_date, environment (as given) and processed_at appended."""
    return add_run_metadata(_readings(spark, data_dir), run_date, environment, now)


def run_date_readings(spark: SparkSession, data_dir: str, run_date: str = "2024-02-14") -> DataFrame:
    """Readings of one validated run date; event_date is returned as stored."""
    return run_date_filter(_readings(spark, data_dir), "event_date", run_date).select(
        "reading_id", "device_id", "event_date", "metric")


def lookback_readings(spark: SparkSession, data_dir: str, run_date: str | None = "2024-03-10",
                      lookback_days: int = 7, today: dt.date | None = None) -> DataFrame:
    """Readings whose event day lies in the inclusive lookback window ending on run_date."""
    rows = lookback_filter(_readings(spark, data_dir), "event_date", run_date, lookback_days, -1, today)
    return rows.select("reading_id", "device_id", "metric", parse_day("event_date").alias("event_day"))


def readings_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading_id (re-delivered copies are identical)."""
    return drop_redelivered(_readings(spark, data_dir), "reading_id")


def bad_date_quarantine(spark: SparkSession, data_dir: str, workspace=None) -> DataFrame:
    """Write clean readings (ISO event_date) and a quarantine of unusable dates; return the quarantine."""
    ws = workspace or new_workspace(spark, "bad_date_quarantine")
    readings = _readings(spark, data_dir).withColumn("__day", parse_day("event_date"))
    clean, bad = split_by(readings, F.col("__day").isNotNull())
    write_managed(clean.withColumn("event_date", iso_day("__day")).drop("__day"), ws.table("readings_clean"))
    reason = F.when(F.col("event_date").isNull() | (F.trim("event_date") == ""), "missing").otherwise("invalid")
    write_managed(bad.select("reading_id", "device_id", "event_date", reason.alias("reason")),
                  ws.table("readings_quarantine"))
    return spark.table(ws.table("readings_quarantine"))


def _unique_dated(spark, data_dir, *columns) -> DataFrame:
    """Distinct readings with a readable event day, projected to ``columns`` before the shuffle."""
    cols = ["reading_id", *columns]
    return drop_redelivered(_dated(_readings(spark, data_dir).select(*cols)), "reading_id")


def device_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings, metric sum and max per device and event day."""
    rows = _unique_dated(spark, data_dir, "device_id", "event_date", "metric")
    return rows.groupBy("device_id", iso_day("event_day").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("metric").alias("metric_sum"),
        F.max("metric").alias("metric_max"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: readings, readings arriving from the second day after, and the largest delay."""
    rows = _unique_dated(spark, data_dir, "event_date", "ingested_at")
    start = day_start("event_day")
    late = F.col("ingested_at") >= start + F.expr("INTERVAL 2 DAYS")
    delay_hours = (F.unix_micros("ingested_at") - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    return rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def firmware_rollout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per event day and firmware, and their share of the day's devices."""
    triples = _dated(_readings(spark, data_dir).select("device_id", "event_date", "firmware")) \
        .select("event_day", "firmware", "device_id").distinct()
    per_fw = triples.groupBy("event_day", "firmware").agg(F.count("device_id").alias("n_devices"))
    per_day = triples.select("event_day", "device_id").distinct().groupBy("event_day") \
        .agg(F.count("device_id").alias("day_devices"))
    return per_fw.join(per_day, "event_day").select(
        "event_day", "firmware", "n_devices",
        F.when(F.col("day_devices") > 0, F.col("n_devices") / F.col("day_devices")).alias("share"))


def site_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and metric totals per site and model (registered flag for unknown devices).

    Readings are first reduced to one row per (day, device); only that small
    aggregate is joined to the registry.
    """
    rows = _unique_dated(spark, data_dir, "device_id", "event_date", "metric")
    per_device = rows.groupBy("event_day", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("metric").alias("s"))
    registry = _registry(spark, data_dir).select("device_id", "site", "model", F.lit(True).alias("hit"))
    joined = per_device.join(registry, "device_id", "left")
    return joined.groupBy(
        iso_day("event_day").alias("run_date"),
        F.coalesce("hit", F.lit(False)).alias("registered"), "site", "model",
    ).agg(
        F.count("device_id").alias("n_devices"),
        F.sum("n").alias("n_readings"),
        F.sum("s").alias("metric_sum"),
    )


def silent_devices(spark: SparkSession, data_dir: str, run_date: str = "2024-03-31",
                   lookback_days: int = 7) -> DataFrame:
    """Registered devices with no reading in the lookback window, with their last day seen."""
    start, end = run_window(run_date, lookback_days)
    seen = (_dated(_readings(spark, data_dir).select("device_id", "event_date"))
            .where(F.col("event_day") <= F.lit(end))
            .groupBy("device_id").agg(F.max("event_day").alias("last_seen_day")))
    registry = _registry(spark, data_dir).select("device_id", "site", "model")
    joined = registry.join(seen, "device_id", "left")
    return joined.where(F.col("last_seen_day").isNull() | (F.col("last_seen_day") < F.lit(start))) \
        .select("device_id", "site", "model", "last_seen_day")


def metric_exact_percentiles(spark: SparkSession, data_dir: str, percents=(50, 95)) -> DataFrame:
    """Exact nearest-rank percentiles of each device's metric over distinct readings.

    Uses a distributed prefix sum over (device, value) counts, so the hub
    device's values are ranked by many tasks rather than one.
    """
    from tidewater.operators.percentiles import nearest_rank_percentiles
    rows = drop_redelivered(_readings(spark, data_dir).select("reading_id", "device_id", "metric")
                            .where(F.col("device_id").isNotNull() & F.col("metric").isNotNull()), "reading_id")
    return nearest_rank_percentiles(rows, "device_id", "metric", percents)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 per device from mergeable quantile sketches; exact n_values."""
    rows = drop_redelivered(_readings(spark, data_dir).select("reading_id", "device_id", "metric")
                            .where(F.col("device_id").isNotNull() & F.col("metric").isNotNull()), "reading_id")
    q = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_values"), approx_quantiles("metric").alias("q"))
    return q.select("device_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per event day (HLL sketch per day)."""
    rows = _dated(_readings(spark, data_dir).select("device_id", "event_date"))
    return rows.groupBy("event_day").agg(approx_distinct("device_id").alias("approx_devices"))


def approx_heavy_devices(spark: SparkSession, data_dir: str, top: int = 20, min_share: float = 0.0075) -> DataFrame:
    """The devices sending the most readings, from one mergeable sketch.

    Reporting estimates of at least ``min_share`` of all rows keeps every device
    above 1% and none below 0.5%.
    """
    # One more than asked for, as readings without a device may be among them.
    found = _readings(spark, data_dir).agg(F.count(F.lit(1)).alias("total"), heavy_hitters("device_id", top + 1).alias("found"))
    ranked = found.select("total", F.inline("found")).where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * F.lit(min_share)))
    return ranked.orderBy(F.col("count").desc(), "item").limit(top).select(
        F.col("item").alias("device_id"), F.col("count").alias("approx_count"), (F.col("count") / F.col("total")).alias("share"))


def battery_low_days(spark: SparkSession, data_dir: str, threshold: int = 15) -> DataFrame:
    """Device days whose JSON battery value went below ``threshold``."""
    rows = _dated(_readings(spark, data_dir).select("reading_id", "device_id", "event_date", "attrs"))
    # Parsed as a typed field: only a JSON number is a battery level (a quoted
    # "15" is not), and a repeated key keeps its last value.
    battery = F.from_json("attrs", "struct<battery: double>")["battery"]
    low = rows.withColumn("battery", battery) \
        .where(F.col("device_id").isNotNull() & (F.col("battery") < F.lit(threshold))) \
        .select("reading_id", "device_id", "event_day", "battery")
    return drop_redelivered(low, "reading_id").groupBy("device_id", "event_day").agg(
        F.min("battery").cast("int").alias("min_battery"),
        F.count(F.lit(1)).alias("n_low"),
    )


def attrs_key_lookup(spark: SparkSession, data_dir: str, key: str = "mode", default: str = "n/a") -> DataFrame:
    """One top-level attrs key per reading, the default when absent, and a validity flag."""
    readings = _readings(spark, data_dir).select("reading_id", "attrs")
    return json_key_lookup(readings, "attrs", key, default, "value", "is_valid").drop("attrs")


def device_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device and date from its first to its last event day."""
    ranges = _dated(_readings(spark, data_dir).select("device_id", "event_date")) \
        .where(F.col("device_id").isNotNull()) \
        .groupBy("device_id").agg(F.min("event_day").alias("first"), F.max("event_day").alias("last"))
    return date_spine(ranges, "first", "last").select("device_id", "run_date")


def metric_spike_days(spark: SparkSession, data_dir: str, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Device days whose distinct reading count exceeds the device's mean by ``sigmas`` deviations."""
    rows = _unique_dated(spark, data_dir, "device_id", "event_date").where(F.col("device_id").isNotNull())
    daily = rows.groupBy("device_id", "event_day").agg(F.count(F.lit(1)).alias("n_readings"))
    per_device = Window.partitionBy("device_id")
    stats = daily.withColumns({
        "days": F.count(F.lit(1)).over(per_device),
        "mean": F.avg("n_readings").over(per_device),
        "sd": F.stddev_pop("n_readings").over(per_device),
    })
    spikes = stats.where((F.col("days") >= min_days) & (F.col("sd") > 0)
                         & (F.col("n_readings") > F.col("mean") + F.lit(sigmas) * F.col("sd")))
    return spikes.select("device_id", "event_day", "n_readings",
                         ((F.col("n_readings") - F.col("mean")) / F.col("sd")).alias("z"))


def new_device_rows(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for devices that send readings but are not registered (exact ids)."""
    candidates = readings.where(F.col("device_id").isNotNull()).groupBy("device_id") \
        .agg(F.min("recorded_at").alias("installed_at"))
    fresh = candidates.join(registry.select("device_id"), "device_id", "left_anti")
    return fresh.select(
        "device_id", F.lit(None).cast("string").alias("site"), F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("environment"), "installed_at",
        F.lit(None).cast("boolean").alias("fault_reported"))


def register_new_devices(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Insert unregistered reporting devices into the registry; existing rows stay untouched."""
    ws = new_workspace(spark, "register_new_devices")
    table = ws.table("device_registry")
    write_managed(_registry(spark, data_dir).select(*REGISTRY_COLUMNS), table)
    for _ in range(runs):
        # Stage the new rows: the insert below must not read the table it appends to.
        staged = ws.path("staging", f"new_devices_{_}")
        new_device_rows(_readings(spark, data_dir), spark.table(table)).write.mode("overwrite").parquet(staged)
        table_append(spark.read.parquet(staged), table)
    return spark.table(table)


def device_totals_for(readings: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Distinct readings and metric sum per device and run_date (ISO), optionally for some days."""
    rows = _dated(readings.select("reading_id", "device_id", "event_date", "metric"))
    if days is not None:
        rows = rows.join(days.select(F.col("day").alias("event_day")), "event_day", "left_semi")
    rows = drop_redelivered(rows, "reading_id")
    return rows.groupBy("device_id", iso_day("event_day").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("metric").alias("metric_sum"))


def late_day_reprocess(spark: SparkSession, data_dir: str, last_run_at: str = "2024-03-01T00:00:00+00:00",
                       before: str = "2024-03-01") -> DataFrame:
    """Recompute device totals for the event days touched by readings that arrived after the last run.

    Only the touched run_date partitions of the totals table are replaced; the
    returned rows are those partitions.
    """
    cutoff = dt.datetime.fromisoformat(last_run_at)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    limit = parse_day_param(before, "before")
    readings = _readings(spark, data_dir)
    touched = _dated(readings.where(F.col("ingested_at") > F.lit(cutoff)).select("event_date")) \
        .where(F.col("event_day") < F.lit(limit)).select(F.col("event_day").alias("day")).distinct()
    # Touched days are a calendar-bounded list: materialise it before the write.
    days = [r["day"] for r in touched.collect()]
    ws = new_workspace(spark, "late_day_reprocess")
    table = ws.table("device_daily_totals")
    spark.sql(f"CREATE TABLE {table} (device_id STRING, n_readings BIGINT, metric_sum BIGINT, run_date STRING) "
              "USING parquet PARTITIONED BY (run_date)")
    day_frame = spark.createDataFrame([(d,) for d in days], "day date")
    totals = device_totals_for(readings, day_frame)
    overwrite_partitions(totals, table, expected=[d.isoformat() for d in days])
    return spark.table(table).select("device_id", "run_date", "n_readings", "metric_sum")


def scan_readings_partitions(spark: SparkSession, path: str, table: str, first: str, last: str) -> DataFrame:
    """Register the run_date folders from ``first`` to ``last`` under ``path`` and read them.

    Folders outside the range stay on storage but are not part of the table.
    """
    from tidewater.sources.tables import partitioned_table_scan
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    start, end = parse_day_param(first, "first"), parse_day_param(last, "last")
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    schema = StructType([StructField("reading_id", LongType()), StructField("device_id", StringType()),
                         StructField("metric", LongType()), StructField("run_date", StringType())])
    scanned = partitioned_table_scan(spark, table, path, schema, "run_date",
                                     partitions=[{"run_date": d.isoformat()} for d in days])
    return scanned.select("reading_id", "device_id", "metric", "run_date")


def write_readings_by_day(readings: DataFrame, path: str) -> None:
    """Store readings in ``run_date=yyyy-MM-dd`` folders; rows without a readable day are left out."""
    rows = _dated(readings.select("reading_id", "device_id", "event_date", "metric"))
    (clustered(rows.select("reading_id", "device_id", "metric", iso_day("event_day").alias("run_date")), "run_date")
     .write.mode("overwrite").partitionBy("run_date").parquet(path))


def replace_daily_counts(readings: DataFrame, table: str, first: str = "2024-02-01", last: str = "2024-02-07",
                         expected_last: str = "2024-02-08") -> dict:
    """Recount rows per device and run_date for ``first..last`` and replace those partitions.

    Every date from ``first`` to ``expected_last`` is this write's responsibility:
    one that gets no rows is cleared. Other partitions are kept.
    """
    start, end = parse_day_param(first, "first"), parse_day_param(last, "last")
    until = parse_day_param(expected_last, "expected_last")
    rows = _dated(readings.select("device_id", "event_date")).where(F.col("event_day").between(F.lit(start), F.lit(end)))
    counts = rows.groupBy("device_id", iso_day("event_day").alias("run_date")).agg(F.count(F.lit(1)).alias("n_readings"))
    expected = [(start + dt.timedelta(days=k)).isoformat() for k in range((until - start).days + 1)]
    return overwrite_partitions(counts, table, expected=expected)


def load_device_day(readings: DataFrame, table: str, run_date: str, environment: str, now=None) -> dict:
    """Daily load: one run date's device totals, stamped, replacing only that run_date partition."""
    day = parse_day_param(run_date, "run_date")
    rows = drop_redelivered(readings.where(parse_day("event_date") == F.lit(day))
                            .select("reading_id", "device_id", "metric"), "reading_id")
    totals = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_readings"), F.sum("metric").alias("metric_sum"))
    stamped = add_run_metadata(totals, day.isoformat(), environment, now)
    return overwrite_partitions(stamped, table, expected=[day.isoformat()], cluster=False)


def incremental_load(source: DataFrame, table: str, marks: str, cutoff, staging: str) -> int:
    """Load rows with ``ingested_at`` after the stored high-water mark and at or before ``cutoff``.

    Readings already in the target (by ``reading_id``) and copies within the run
    load once. The new mark is stored only after the append commits, so a run
    that stops is repeated from the old mark and the anti join keeps it exact.
    """
    spark = source.sparkSession
    mark = spark.table(marks).agg(F.max("high_water_mark")).first()[0]
    window = F.col("ingested_at") <= F.lit(cutoff)
    if mark is not None:
        window = window & (F.col("ingested_at") > F.lit(mark))
    batch = stage(drop_redelivered(source.where(window), "reading_id"), staging)
    # Copies of a reading arrive at one time, so only what a stopped run loaded after the mark can be there.
    loaded = existing_keys(spark.table(table).where(window), batch, ["reading_id"])
    added = table_append(batch.join(loaded, "reading_id", "left_anti"), table)
    spark.createDataFrame([(cutoff, added)], "high_water_mark timestamp, rows_loaded long").write.insertInto(marks)
    return added


def incremental_readings_load(spark: SparkSession, data_dir: str,
                              cutoffs=("2024-01-15", "2024-02-01", "2024-03-01", "2024-04-30"),
                              workspace: Workspace | None = None) -> DataFrame:
    """Load readings by arrival time in several runs, resuming from the stored high-water mark.

    Given the workspace of a stopped call, it goes on from the mark stored there.
    """
    ws = workspace or new_workspace(spark, "incremental_readings_load")
    readings = _readings(spark, data_dir)
    table, marks = ws.table("device_readings"), ws.table("load_marks")
    readings.limit(0).write.format("parquet").mode("ignore").saveAsTable(table)
    spark.createDataFrame([], "high_water_mark timestamp, rows_loaded long").write.format("parquet").mode("ignore").saveAsTable(marks)
    done = spark.table(marks).agg(F.unix_seconds(F.max("high_water_mark"))).first()[0]
    for cutoff in cutoffs:
        instant = dt.datetime.combine(parse_day_param(cutoff, "cutoff"), dt.time(), tzinfo=dt.timezone.utc)
        if done is None or instant.timestamp() > done:
            incremental_load(readings, table, marks, instant, staging_path(spark, "load"))
    return spark.table(table).select(*READING_COLUMNS)


def device_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, its first and last day with readings and the longest run of days without any between them.

    Of equally long gaps the earliest counts. Readings are reduced to distinct days first, so a
    device's rows in the window are at most the days of its span.
    """
    days = _dated(_readings(spark, data_dir).select("device_id", "event_date").where(F.col("device_id").isNotNull())).select("device_id", "event_day").distinct()
    before = F.lag("event_day").over(Window.partitionBy("device_id").orderBy("event_day"))
    gap = F.struct((F.coalesce(F.datediff("event_day", "before"), F.lit(1)) - 1).alias("days"), (-F.unix_date("event_day")).alias("early"))
    longest = days.withColumn("before", before).groupBy("device_id").agg(
        F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day"), F.max(gap).alias("gap"))
    gap_days, end = F.col("gap.days"), F.date_from_unix_date(-F.col("gap.early") - 1)
    return longest.select("device_id", "first_day", "last_day", gap_days.alias("gap_days"),
                          F.when(gap_days > 0, F.date_sub(end, gap_days - 1)).alias("gap_start"), F.when(gap_days > 0, end).alias("gap_end"))


# Expected-result SQL (DuckDB, over the source tables as views) for the exact reports,
# with the sample-run parameters of the functions above.
_DAY = day_sql("event_date")
_UNIQUE = "(SELECT DISTINCT * FROM device_readings)"
_READING_COLUMNS = ", ".join(READING_COLUMNS)

LATEST_READING_PER_DEVICE_SQL = f"""
SELECT {_READING_COLUMNS} FROM device_readings
QUALIFY row_number() OVER (PARTITION BY device_id
                           ORDER BY {_DAY} DESC NULLS LAST, recorded_at DESC NULLS LAST, reading_id DESC) = 1
"""

STAMPED_READINGS_SQL = """
SELECT *, '2024-03-05' AS run_date, 'staging' AS environment,
       TIMESTAMPTZ '2024-03-05 06:00:00+00' AS processed_at
FROM device_readings
"""

READINGS_OF_2024_02_14_SQL = f"""
SELECT reading_id, device_id, event_date, metric FROM device_readings WHERE {_DAY} = DATE '2024-02-14'
"""

READINGS_WEEK_TO_2024_03_10_SQL = f"""
SELECT reading_id, device_id, metric, {_DAY} AS event_day FROM device_readings
WHERE {_DAY} BETWEEN DATE '2024-03-03' AND DATE '2024-03-10'
"""

UNIQUE_READINGS_SQL = "SELECT DISTINCT * FROM device_readings"

BAD_DATE_QUARANTINE_SQL = f"""
SELECT reading_id, device_id, event_date,
       CASE WHEN event_date IS NULL OR trim(event_date) = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM device_readings WHERE {_DAY} IS NULL
"""

DEVICE_DAILY_TOTALS_SQL = f"""
SELECT device_id, strftime(day, '%Y-%m-%d') AS run_date, COUNT(*) AS n_readings,
       CAST(SUM(metric) AS BIGINT) AS metric_sum, MAX(metric) AS metric_max
FROM (SELECT *, {_DAY} AS day FROM {_UNIQUE}) WHERE day IS NOT NULL GROUP BY device_id, day
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, {_DAY} AS day FROM {_UNIQUE}),
e AS (SELECT day, epoch_us(ingested_at) AS at_us,
             CAST(date_diff('day', DATE '1970-01-01', day) AS BIGINT) * 86400000000 AS start_us
      FROM d WHERE day IS NOT NULL)
SELECT day AS event_day, COUNT(*) AS n_readings,
       COUNT(*) FILTER (WHERE at_us >= start_us + 2 * 86400000000) AS n_late,
       MAX((at_us - start_us) / 3600000000.0) AS max_delay_hours
FROM e GROUP BY day
"""

FIRMWARE_ROLLOUT_SQL = f"""
WITH d AS (SELECT DISTINCT {_DAY} AS event_day, firmware, device_id FROM device_readings WHERE {_DAY} IS NOT NULL),
f AS (SELECT event_day, firmware, COUNT(device_id) AS n_devices FROM d GROUP BY ALL),
t AS (SELECT event_day, COUNT(DISTINCT device_id) AS day_devices FROM d GROUP BY ALL)
SELECT f.event_day, firmware, n_devices, CASE WHEN day_devices > 0 THEN n_devices / day_devices END AS share
FROM f JOIN t USING (event_day)
"""

SITE_DAILY_METRICS_SQL = f"""
WITH d AS (SELECT *, {_DAY} AS day FROM {_UNIQUE})
SELECT strftime(day, '%Y-%m-%d') AS run_date, (g.device_id IS NOT NULL) AS registered, g.site, g.model,
       COUNT(DISTINCT d.device_id) AS n_devices, COUNT(*) AS n_readings, CAST(SUM(metric) AS BIGINT) AS metric_sum
FROM d LEFT JOIN device_registry g ON d.device_id = g.device_id
WHERE day IS NOT NULL GROUP BY ALL
"""

SILENT_DEVICES_MARCH_24_31_SQL = f"""
WITH s AS (SELECT device_id, MAX({_DAY}) AS last_seen_day FROM device_readings
           WHERE {_DAY} <= DATE '2024-03-31' GROUP BY device_id)
SELECT g.device_id, g.site, g.model, s.last_seen_day
FROM device_registry g LEFT JOIN s ON g.device_id = s.device_id
WHERE s.last_seen_day IS NULL OR s.last_seen_day < DATE '2024-03-24'
"""

NEAREST_RANK_PERCENTILES_SQL = f"""
WITH v AS (SELECT device_id, metric FROM {_UNIQUE} WHERE device_id IS NOT NULL AND metric IS NOT NULL),
r AS (SELECT device_id, metric, row_number() OVER (PARTITION BY device_id ORDER BY metric) AS rn,
             COUNT(*) OVER (PARTITION BY device_id) AS n FROM v)
SELECT device_id, MAX(n) AS n_values,
       MIN(metric) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       MIN(metric) FILTER (WHERE rn * 100 >= n * 95) AS p95
FROM r GROUP BY device_id
"""

DEVICE_ACTIVE_DAYS_SQL = f"""
WITH r AS (SELECT device_id, MIN({_DAY}) AS f, MAX({_DAY}) AS l FROM device_readings
           WHERE device_id IS NOT NULL AND {_DAY} IS NOT NULL GROUP BY device_id)
SELECT device_id, strftime(CAST(x AS DATE), '%Y-%m-%d') AS run_date
FROM (SELECT device_id, unnest(generate_series(f, l, INTERVAL 1 DAY)) AS x FROM r)
"""

REGISTRY_WITH_NEW_DEVICES_SQL = """
SELECT device_id, site, model, environment, installed_at, fault_reported FROM device_registry
UNION ALL
SELECT device_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), MIN(recorded_at),
       CAST(NULL AS BOOLEAN)
FROM device_readings
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM device_registry)
GROUP BY device_id
"""

LATE_DAYS_AFTER_MARCH_1_SQL = f"""
WITH t AS (SELECT DISTINCT {_DAY} AS day FROM device_readings
           WHERE ingested_at > TIMESTAMPTZ '2024-03-01 00:00:00+00' AND {_DAY} < DATE '2024-03-01'),
d AS (SELECT *, {_DAY} AS day FROM {_UNIQUE})
SELECT device_id, strftime(day, '%Y-%m-%d') AS run_date, COUNT(*) AS n_readings,
       CAST(SUM(metric) AS BIGINT) AS metric_sum
FROM d WHERE day IN (SELECT day FROM t) GROUP BY device_id, day
"""

READINGS_INGESTED_BY_APRIL_30_SQL = """
SELECT DISTINCT * FROM device_readings WHERE ingested_at <= TIMESTAMPTZ '2024-04-30 00:00:00+00'
"""

REPLACED_FEBRUARY_COUNTS_SQL = f"""
WITH d AS (SELECT device_id, {_DAY} AS day FROM device_readings WHERE {_DAY} IS NOT NULL)
SELECT DISTINCT device_id, CAST(0 AS BIGINT) AS n_readings, strftime(day, '%Y-%m-%d') AS run_date
FROM d WHERE day NOT BETWEEN DATE '2024-02-01' AND DATE '2024-02-08'
UNION ALL
SELECT device_id, COUNT(*), strftime(day, '%Y-%m-%d') FROM d
WHERE day BETWEEN DATE '2024-02-01' AND DATE '2024-02-07' GROUP BY device_id, day
"""

DEVICE_LOAD_2024_02_20_SQL = f"""
SELECT DISTINCT device_id, CAST(0 AS BIGINT) AS n_readings, CAST(NULL AS BIGINT) AS metric_sum,
       'old' AS environment, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS processed_at, '2024-02-19' AS run_date
FROM device_readings WHERE {_DAY} = DATE '2024-02-19'
UNION ALL
SELECT device_id, COUNT(*), CAST(SUM(metric) AS BIGINT), 'prod', TIMESTAMPTZ '2024-02-21 02:00:00+00', '2024-02-20'
FROM {_UNIQUE} WHERE {_DAY} = DATE '2024-02-20' GROUP BY device_id
"""

READINGS_JAN_10_TO_20_SQL = f"""
SELECT reading_id, device_id, metric, strftime({_DAY}, '%Y-%m-%d') AS run_date FROM device_readings
WHERE {_DAY} BETWEEN DATE '2024-01-10' AND DATE '2024-01-20'
"""

DEVICE_READING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, {day_sql("event_date")} AS day FROM device_readings WHERE device_id IS NOT NULL),
g AS (SELECT *, COALESCE(date_diff('day', lag(day) OVER w, day) - 1, 0) AS gap, MIN(day) OVER (PARTITION BY device_id) AS first_day,
             MAX(day) OVER (PARTITION BY device_id) AS last_day
      FROM d WHERE day IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY day))
SELECT device_id, first_day, last_day, CAST(gap AS INTEGER) AS gap_days,
       CASE WHEN gap > 0 THEN day - CAST(gap AS INTEGER) END AS gap_start, CASE WHEN gap > 0 THEN day - 1 END AS gap_end
FROM g QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY gap DESC, day) = 1
"""
