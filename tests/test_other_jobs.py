"""Jobs without an exact expected-result query: they run on the odd tables and keep their invariants."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import catalog, orders


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stamp_batch_load_time_orders_batches(spark, odd):
    stamped = orders.stamp_batch_load_time(spark, odd)
    assert tuple(stamped.columns) == ("change_seq", "batch_no", "batch_kind", "order_id", "customer_name", "product",
                                      "quantity", "price", "landed_at", "order_date")
    per_batch = stamped.groupBy("batch_no").agg(F.countDistinct("order_date").alias("n"), F.min("order_date").alias("t"))
    rows = sorted(per_batch.collect())
    assert all(r.n == 1 for r in rows)
    assert [r.t for r in rows] == sorted(r.t for r in rows)
    assert stamped.count() == orders.read_source(spark, odd, "order_batches").count()


def test_history_counts_match_table(spark, odd):
    report = orders.write_history_report(spark, odd)
    assert tuple(report.columns) == ("version", "operation", "batch_no", "rows_inserted", "rows_updated", "written_at")
    history = report.collect()
    assert [r.version for r in history] == list(range(len(history)))
    assert history[0].operation == "CREATE" and history[0].batch_no is None
    final = orders.final_orders(spark, odd).count()
    assert sum(r.rows_inserted for r in history) == final


def test_table_inventory_counts(spark, odd):
    inv = {r.table_name: r for r in catalog.table_inventory(spark, odd).collect()}
    assert len(inv) == 8
    assert inv["device_readings"].kind == "EXTERNAL"
    assert all(r.kind == "MANAGED" for n, r in inv.items() if n != "device_readings")
    assert all(r.format == "parquet" for r in inv.values())
    assert inv["amount_entries"].row_count == orders.read_source(spark, odd, "amount_entries").count()
