"""High-water-mark loads: repeated and interrupted runs neither lose nor double rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans.readings import incremental_load
from tidewater.session import new_workspace
from tidewater.sources.tables import read_source

UTC = dt.timezone.utc


def _setup(spark, sf_dir, name):
    ws = new_workspace(spark, name)
    source = read_source(spark, sf_dir, "device_readings")
    table, marks = ws.table("readings"), ws.table("marks")
    source.limit(0).write.format("parquet").saveAsTable(table)
    spark.createDataFrame([], "high_water_mark timestamp, rows_loaded long").write.format("parquet").saveAsTable(marks)
    return ws, source, table, marks


def expected_count(source, cutoff):
    return source.where(F.col("ingested_at") <= F.lit(cutoff)).select("reading_id").distinct().count()


def test_rerun_with_same_cutoff_loads_nothing(spark, sf_dir):
    ws, source, table, marks = _setup(spark, sf_dir, "incremental_rerun")
    cut = dt.datetime(2024, 2, 1, tzinfo=UTC)
    first = incremental_load(source, table, marks, cut, ws.path("s1"))
    again = incremental_load(source, table, marks, cut, ws.path("s2"))
    assert first == expected_count(source, cut) and again == 0


def test_stop_between_write_and_mark_is_repaired(spark, sf_dir):
    ws, source, table, marks = _setup(spark, sf_dir, "incremental_stop")
    cut1, cut2 = dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC)
    incremental_load(source, table, marks, cut1, ws.path("s1"))
    # A run that appended part of its window and stopped before storing its mark.
    partial = source.where((F.col("ingested_at") > F.lit(cut1)) & (F.col("ingested_at") <= F.lit(cut2))).distinct()
    partial.where(F.col("reading_id") % 2 == 0).write.mode("append").saveAsTable(table)
    incremental_load(source, table, marks, cut2, ws.path("s2"))
    loaded = spark.table(table)
    assert loaded.count() == loaded.select("reading_id").distinct().count() == expected_count(source, cut2)
