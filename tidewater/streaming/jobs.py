"""Streaming jobs. Each ``start_*`` returns the running query; ``run_*`` drains what is available.

Sources are landing folders where Parquet files arrive in order; the schema is
passed in, as a stream cannot infer it. ``trigger`` takes the keyword forms of
``DataStreamWriter.trigger`` (``{"availableNow": True}`` drains and stops,
``{"processingTime": "1 minute"}`` keeps running). ``files_per_batch`` sets how many files a
micro-batch takes, and ``buckets`` into how many parts a keyed table is divided.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.dates import day_start, iso_day, parse_day
from tidewater.functions.json import json_entries, json_map
from tidewater.sinks.tables import existing_partitions, overwrite_partitions
from tidewater.streaming.keyed import BUCKETS, create_keyed_table, upsert_latest

DRAIN = {"availableNow": True}
# Enough that the few days still open share a bucket with few of the closed ones.
DAY_BUCKETS = 128


def landing_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Read a landing folder as a stream, oldest files first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_sink(table_of_batches: str):
    """foreachBatch writer that stores each micro-batch in its own ``stream_batch`` partition.

    Replaying a batch id after a restart replaces that partition, so the sink is
    idempotent and the table holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("stream_batch", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(rows, table_of_batches, expected=[str(batch_id)], cluster=False)
    return write


def _create_batch_table(spark: SparkSession, table: str, schema: StructType) -> None:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, stream_batch BIGINT) USING parquet "
              "PARTITIONED BY (stream_batch)")


# Readings ingest -------------------------------------------------------------

def start_readings_ingest(spark: SparkSession, source_dir: str, schema: StructType, table: str,
                          checkpoint: str, trigger=DRAIN, files_per_batch: int = 1) -> StreamingQuery:
    """Append each new reading once; a copy of a seen reading_id is dropped however late it comes.

    The set of seen ids is streaming state keyed by ``reading_id`` (spread over
    the shuffle partitions; use the RocksDB state store for large id sets).
    """
    _create_batch_table(spark, table, schema)
    readings = landing_stream(spark, source_dir, schema, files_per_batch).dropDuplicates(["reading_id"])
    return (readings.writeStream.foreachBatch(_batch_sink(table))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def run_readings_ingest(spark, source_dir, schema, table, checkpoint, files_per_batch: int = 1) -> DataFrame:
    _drain(start_readings_ingest(spark, source_dir, schema, table, checkpoint, files_per_batch=files_per_batch))
    return spark.table(table).drop("stream_batch")


# Daily counts with a lateness limit -----------------------------------------

def _dated_readings(stream: DataFrame, allowed_days: int) -> DataFrame:
    day = parse_day("event_date")
    dated = stream.withColumn("event_day", day).where(F.col("event_day").isNotNull())
    start = day_start("event_day")
    arrival_day = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 86400) * 86400)
    return dated.withColumns({
        "closes_at": start + F.make_dt_interval(F.lit(allowed_days + 1)),
        # Event time for the watermark: the day's start, but never later than the
        # arrival day, so a reading dated ahead of its arrival cannot push the
        # watermark past readings that are still on time.
        "event_time": F.least(start, arrival_day),
    })


def start_device_daily_counts(spark: SparkSession, source_dir: str, schema: StructType, counts_table: str,
                              late_table: str, checkpoint: str, allowed_days: int = 2,
                              trigger=DRAIN, files_per_batch: int = 1, buckets: int = DAY_BUCKETS,
                              closed_table: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Count readings per device and event day, accepting rows that arrive within ``allowed_days``.

    A reading counts when it arrives before the start (UTC) of the day
    ``allowed_days + 1`` after its event day; later ones go to ``late_table``.
    Each reading_id counts once (copies arrive together). The aggregation runs
    in update mode: every micro-batch upserts the groups it changed, so the
    counts table always holds the current count of every day, and a day's row
    is final once arrivals pass its closing time. Its counts then go to
    ``closed_table`` (when given), once, as a partition of their own. The
    watermark (event day start, clamped to the arrival day) only evicts state of
    closed days; an on-time reading can never fall behind it in an
    arrival-ordered stream.
    """
    dated = _dated_readings(landing_stream(spark, source_dir, schema, files_per_batch), allowed_days)
    on_time = F.col("ingested_at") < F.col("closes_at")
    # Late readings count nowhere, but their arrival moves the clock. They form a group without a day.
    clocked = dated.withColumns({"event_time": F.when(on_time, F.col("event_time")).otherwise(F.date_trunc("day", "ingested_at")),
                                 "device_id": F.when(on_time, F.col("device_id")), "event_day": F.when(on_time, F.col("event_day"))})
    counts = (clocked.withWatermark("event_time", f"{allowed_days + 1} days")
              .dropDuplicatesWithinWatermark(["reading_id"])
              .groupBy("device_id", "event_day", "event_time")
              .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("metric").alias("metric_sum"), F.max("ingested_at").alias("last_arrival")))
    create_keyed_table(spark, counts_table, "device_id STRING, event_day DATE, event_time TIMESTAMP, "
                                            "n_readings BIGINT, metric_sum BIGINT", buckets, bucket_by=["event_day"])
    _create_batch_table(spark, late_table, schema)

    if closed_table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {closed_table} (device_id STRING, n_readings BIGINT, metric_sum BIGINT, event_day DATE) "
                  "USING parquet PARTITIONED BY (event_day)")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each use would count the micro-batch anew
        try:
            upsert_latest(batch.where("event_day is not null"), counts_table, ["device_id", "event_day", "event_time"], None)
            if closed_table:
                close_days(batch.sparkSession, counts_table, closed_table, batch.agg(F.max("last_arrival").cast("date")).first()[0], allowed_days)
        finally:
            batch.unpersist()

    q1 = (counts.writeStream.outputMode("update").foreachBatch(upsert)
          .option("checkpointLocation", f"{checkpoint}/counts").trigger(**trigger).start())
    # Without a watermark: it would drop the very rows that belong here.
    late = dated.where(~on_time).dropDuplicates(["reading_id"]).select(*schema.fieldNames())
    q2 = (late.writeStream.foreachBatch(_batch_sink(late_table))
          .option("checkpointLocation", f"{checkpoint}/late").trigger(**trigger).start())
    return q1, q2


def close_days(spark: SparkSession, counts_table: str, closed_table: str, clock: dt.date | None, allowed_days: int) -> None:
    """Emit the counts of the days that closed before the day ``clock``, but for those emitted earlier."""
    closed = [dt.date.fromisoformat(day) for day, in existing_partitions(spark, closed_table)]
    last = clock and clock - dt.timedelta(days=allowed_days + 1)
    if last and (not closed or max(closed) < last):
        due = F.col("event_day") <= F.lit(last)
        due = due & (F.col("event_day") > F.lit(max(closed))) if closed else due
        overwrite_partitions(device_daily_counts(spark, counts_table).where(due), closed_table)


def device_daily_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Final counts per device and day (a day split by the watermark clamp is summed)."""
    return spark.table(counts_table).groupBy("device_id", "event_day").agg(
        F.sum("n_readings").alias("n_readings"), F.sum("metric_sum").alias("metric_sum"))


# Latest reading per device ---------------------------------------------------

def reading_order() -> list:
    """Greatest readable event day, then recorded_at, then reading_id; nulls last."""
    return [F.col("__day").desc_nulls_last(), F.col("recorded_at").desc_nulls_last(),
            F.col("reading_id").desc_nulls_last()]


def start_latest_per_device(spark: SparkSession, source_dir: str, schema: StructType, table: str,
                            checkpoint: str, trigger=DRAIN, files_per_batch: int = 1, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the latest reading of each device in a keyed table, one upsert per micro-batch.

    Latest: greatest readable event day, then recorded_at, then reading_id
    (nulls last). Older readings that arrive late never replace newer ones.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ", `__day` DATE"
    create_keyed_table(spark, table, ddl, buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("__day", parse_day("event_date"))
        upsert_latest(rows, table, ["device_id"], reading_order())

    stream = landing_stream(spark, source_dir, schema, files_per_batch)
    return (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# Order changes as keyed upserts ---------------------------------------------

def start_order_change_upsert(spark: SparkSession, source_dir: str, schema: StructType, table: str,
                              quarantine_table: str, checkpoint: str,
                              trigger=DRAIN, files_per_batch: int = 1) -> StreamingQuery:
    """Apply order changes as upserts where the greatest change_seq per order wins.

    ``table`` must already hold the starting rows with ``change_seq`` (use -1 for
    the snapshot). Null order ids go to ``quarantine_table``; re-delivered
    changes and replays lose to the stored change_seq and change nothing.
    """
    _create_batch_table(spark, quarantine_table, schema)
    sink_quarantine = _batch_sink(quarantine_table)
    columns = spark.table(table).columns

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink_quarantine(batch.where(F.col("order_id").isNull()), batch_id)
            keyed = batch.where(F.col("order_id").isNotNull()).select(*[c for c in columns if c != "key_bucket"])
            upsert_latest(keyed, table, ["order_id"], ["change_seq"])
        finally:
            batch.unpersist()

    stream = landing_stream(spark, source_dir, schema, files_per_batch)
    return (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# Running totals per day and category ----------------------------------------

def start_category_running_totals(spark: SparkSession, source_dir: str, schema: StructType, table: str,
                                  checkpoint: str, trigger=DRAIN, files_per_batch: int = 1, buckets: int = BUCKETS) -> StreamingQuery:
    """Running totals per run_date and category, updated every micro-batch, no lateness limit.

    Each entry_id counts once, however late its file comes; the aggregation state holds one row per day and category and
    its updated rows replace the stored ones.
    """
    create_keyed_table(spark, table, "run_date STRING, category STRING, total_amount DOUBLE, record_count BIGINT", buckets)
    entries = (landing_stream(spark, source_dir, schema, files_per_batch)
               .dropDuplicates(["entry_id"])
               .withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull()))
    totals = entries.groupBy(iso_day("day").alias("run_date"), "category").agg(
        F.sum(F.col("amount").cast("decimal(18,2)")).alias("total"), F.count(F.lit(1)).alias("record_count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_date", "category", F.col("total").cast("double").alias("total_amount"),
                            "record_count").persist()
        try:
            upsert_latest(rows, table, ["run_date", "category"], None)
        finally:
            rows.unpersist()

    return (totals.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# Late entry alerts -----------------------------------------------------------

def start_late_entry_alerts(spark: SparkSession, source_dir: str, schema: StructType, alerts_dir: str,
                            checkpoint: str, trigger=DRAIN, files_per_batch: int = 1) -> StreamingQuery:
    """One alert per entry loaded from the start of the second day after its business day.

    Stateless apart from the copy filter; the Parquet file sink with its
    checkpoint writes each alert exactly once.
    """
    entries = (landing_stream(spark, source_dir, schema, files_per_batch)
               .dropDuplicates(["entry_id"])
               .withColumn("event_day", parse_day("event_date")).where(F.col("event_day").isNotNull()))
    start = day_start("event_day")
    late = entries.where(F.col("loaded_at") >= start + F.make_dt_interval(F.lit(2)))
    alerts = late.select(
        "entry_id", "event_day", "category", "amount", "loaded_at",
        F.floor((F.unix_micros("loaded_at") - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")
        .alias("delay_days"))
    return (alerts.writeStream.format("parquet").option("path", alerts_dir)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# Config reload ---------------------------------------------------------------

def config_order() -> list:
    """Latest upload first: greatest uploaded_at, then greatest doc_id."""
    return [F.col("uploaded_at").desc_nulls_last(), F.col("doc_id").desc_nulls_last()]


def start_config_reload(spark: SparkSession, source_dir: str, schema: StructType, table: str,
                        rejected_table: str, checkpoint: str,
                        trigger=DRAIN, files_per_batch: int = 1, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the current parsed version of every config path; unparseable uploads are rejected."""
    create_keyed_table(spark, table, "path STRING, doc_id BIGINT, uploaded_at TIMESTAMP, body STRING", buckets)
    _create_batch_table(spark, rejected_table, StructType([schema["doc_id"], schema["path"], schema["uploaded_at"]]))
    sink_rejected = _batch_sink(rejected_table)

    def reload(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("__ok", json_map("body").isNotNull())
        parsed.persist()
        try:
            sink_rejected(parsed.where(~F.col("__ok")).select("doc_id", "path", "uploaded_at"), batch_id)
            accepted = parsed.where(F.col("__ok")).select("path", "doc_id", "uploaded_at", "body")
            upsert_latest(accepted, table, ["path"], config_order())
        finally:
            parsed.unpersist()

    stream = landing_stream(spark, source_dir, schema, files_per_batch)
    return (stream.writeStream.foreachBatch(reload).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def current_settings(spark: SparkSession, table: str) -> DataFrame:
    """Top-level settings of each path's current version, values as text."""
    current = spark.table(table)
    return current.select("path", "doc_id", F.explode(json_entries("body")).alias("e")) \
        .select("path", "doc_id", F.col("e.key").alias("key"), F.col("e.value").alias("value"))


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and re-raise its failure."""
    _drain(query)
