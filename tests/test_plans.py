"""Physical plan shapes that the jobs rely on for scale."""

from pyspark.sql import functions as F

from tidewater.operators.dedup import deduplicate_by_key
from tidewater.operators.merge import upsert_rows
from tidewater.operators.totals import category_totals
from tidewater.plans import readings
from tidewater.session import new_workspace
from tidewater.sources.tables import read_source


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_aggregate_before_the_shuffle(spark, sf_dir):
    plan = plan_of(category_totals(read_source(spark, sf_dir, "amount_entries"), "category"))
    assert "partial_sum" in plan and "partial_count" in plan


def test_latest_row_is_limited_before_the_shuffle(spark, sf_dir):
    plan = plan_of(deduplicate_by_key(read_source(spark, sf_dir, "device_readings"), ["device_id"], "reading_id"))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(readings.device_daily_totals(spark, sf_dir))
    assert "ReadSchema: struct<reading_id:bigint,device_id:string,event_date:string,metric:bigint>" in plan
    assert "SortAggregate" not in plan


def test_filters_reach_the_parquet_scan(spark, sf_dir):
    df = read_source(spark, sf_dir, "order_batches").where(F.col("batch_no") == 2)
    assert "PushedFilters: [IsNotNull(batch_no), EqualTo(batch_no,2)]" in plan_of(df)


def test_partition_filters_prune_folders(spark, sf_dir):
    ws = new_workspace(spark, "plan_partitions")
    path = ws.path("by_day")
    readings.write_readings_by_day(read_source(spark, sf_dir, "device_readings"), path)
    table = readings.scan_readings_partitions(spark, path, ws.table("by_day"), "2024-01-10", "2024-01-20")
    plan = plan_of(table.where(F.col("run_date") == "2024-01-12"))
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_small_merge_source_is_broadcast(spark, sf_dir):
    target = read_source(spark, sf_dir, "shop_orders")
    source = target.where(F.col("order_id") % 100 == 0).withColumn("quantity", F.lit(1))
    plan = plan_of(upsert_rows(target, source, ["order_id"], check=False))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
