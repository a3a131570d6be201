"""Orders lifecycle: the hand-worked batches, resume, and the one-pass replay."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidewater.operators.replay import replay_order_changes
from tidewater.plans.orders import ORDER_COLUMNS, run_lifecycle
from tidewater.session import new_workspace
from tidewater.sinks.history import write_history
from tidewater.sources.tables import read_source

SNAPSHOT_SCHEMA = "order_id bigint, customer_name string, product string, quantity int, price double"
CHANGE_SCHEMA = ("change_seq bigint, batch_no int, batch_kind string, order_id bigint, customer_name string, "
                 "product string, quantity int, price double")


def content(df):
    return sorted((r.order_id, r["product"], r.quantity) for r in df.collect())


def test_appends_add_rows_and_merges_replace_them(spark):
    ws = new_workspace(spark, "orders_steps")
    snapshot = spark.createDataFrame([(70, "u", "old", 1, 2.0), (90, "v", "old", 1, 2.0)], SNAPSHOT_SCHEMA)
    changes = spark.createDataFrame([(1, 4, "append", 80, "w", "added", 1, 2.0), (2, 9, "merge", 90, "v", "changed", 3, 2.0),
                                     (3, 9, "merge", 95, "x", "merged in", 1, None)], CHANGE_SCHEMA)
    orders = run_lifecycle(spark, snapshot, changes, ws.table("orders"))
    expected = [(70, "old", 1), (80, "added", 1), (90, "changed", 3), (95, "merged in", 1)]
    assert content(orders.content()) == content(replay_order_changes(snapshot, changes)) == expected
    history = [(r.version, r.operation, r.batch_no, r.rows_inserted, r.rows_updated)
               for r in write_history(spark, orders.table).collect()]
    assert history == [(0, "CREATE", None, 2, 0), (1, "APPEND", 4, 1, 0), (2, "MERGE", 9, 1, 1)]


def test_odd_batches(spark):
    # Repeated change rows, null keys, an append of an existing id, two changes to one id in a merge,
    # and a merge that inserts an id that a later append repeats.
    snapshot = spark.createDataFrame([(1, "a", "p", 1, 1.0)], SNAPSHOT_SCHEMA)
    changes = spark.createDataFrame([
        (1, 1, "append", 1, "a2", "p", 2, 1.0), (1, 1, "append", 1, "a2", "p", 2, 1.0),
        (2, 1, "append", None, "n", "p", 1, 1.0),
        (3, 2, "merge", 1, "m1", "p", 3, None), (4, 2, "merge", 1, "m2", "p", 4, None),
        (5, 2, "merge", 9, "new", "q", 1, 2.0),
        (6, 3, "append", 9, "again", "q", 5, 2.0),
        (7, 4, "merge", 9, "last", "q", 7, 2.0),
    ], CHANGE_SCHEMA)
    ws = new_workspace(spark, "orders_odd")
    orders = run_lifecycle(spark, snapshot, changes, ws.table("orders"))
    expected = sorted([(1, "m2", "p", 4, None), (1, "m2", "p", 4, None), (9, "last", "q", 7, 2.0),
                       (9, "last", "q", 7, 2.0)], key=str)
    assert sorted(rows_of(orders.content().select(*ORDER_COLUMNS).toPandas()), key=str) == expected
    assert sorted(rows_of(replay_order_changes(snapshot, changes).select(*ORDER_COLUMNS).toPandas()),
                  key=str) == expected


def test_resume_after_stop_matches_full_run(spark, sf_dir):
    snapshot = read_source(spark, sf_dir, "shop_orders")
    changes = read_source(spark, sf_dir, "order_batches").where(F.col("batch_no") <= 12)
    ws = new_workspace(spark, "orders_resume")
    table = ws.table("orders")
    # A run that stopped after the first six batches...
    run_lifecycle(spark, snapshot, changes.where(F.col("batch_no") <= 6), table)
    # ...is resumed with the full list and continues at the first batch not yet applied.
    resumed = run_lifecycle(spark, snapshot, changes, table)
    versions = [r.version for r in write_history(spark, table).collect()]
    assert versions == list(range(13))
    got = sorted(rows_of(resumed.content().select(*ORDER_COLUMNS).toPandas()), key=str)
    want = sorted(rows_of(replay_order_changes(snapshot, changes).select(*ORDER_COLUMNS).toPandas()), key=str)
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_replay_equals_sequential_writes(spark, data_root, data):
    import os
    folder = os.path.join(data_root, data)
    snapshot = read_source(spark, folder, "shop_orders")
    changes = read_source(spark, folder, "order_batches")
    ws = new_workspace(spark, "orders_replay")
    sequential = run_lifecycle(spark, snapshot, changes, ws.table("orders")).content()
    one_pass = replay_order_changes(snapshot, changes)
    got = sorted(rows_of(one_pass.select(*ORDER_COLUMNS).toPandas()), key=str)
    want = sorted(rows_of(sequential.select(*ORDER_COLUMNS).toPandas()), key=str)
    assert got == want


def test_replay_splits_many_copies_into_chunks(spark):
    # One id appended many times before a merge: the merge is repeated for every row.
    snapshot = spark.createDataFrame([(1, "a", "p", 1, 1.0)], SNAPSHOT_SCHEMA)
    appends = [(i, 1, "append", 1, "a", "p", 1, 1.0) for i in range(10, 35)]
    changes = spark.createDataFrame(appends + [(99, 2, "merge", 1, "m", "p", 2, 2.0)], CHANGE_SCHEMA)
    out = replay_order_changes(snapshot, changes, copies_per_task=4).collect()
    assert len(out) == 26 and {(r.customer_name, r.quantity) for r in out} == {("m", 2)}
