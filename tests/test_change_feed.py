"""The order change feed against batches applied row by row."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.change_feed import apply_change_feed, change_feed
from tidewater.operators.replay import replay_order_changes
from tidewater.plans.orders import ORDER_COLUMNS, run_lifecycle
from tidewater.session import new_workspace
from tidewater.sinks.history import write_history
from tidewater.sources.tables import read_source


def row_by_row(snapshot, changes):
    """``(feed, final rows)`` of a plain simulation; rows are ``ORDER_COLUMNS`` tuples."""
    table, feed = [tuple(r) for r in snapshot], []
    batches = {}
    for change in {r.change_seq: r for r in changes if r.order_id is not None}.values():
        batches.setdefault((change.batch_no, change.batch_kind), []).append(change)
    for (batch, kind), rows in sorted(batches.items()):
        rows.sort(key=lambda r: r.change_seq)
        new = [tuple(r[c] for c in ORDER_COLUMNS) for r in rows]
        if kind == "merge":
            last = {row[0]: row for row in new}
            hit = {row[0] for row in table if row[0] in last}
            for row in table:
                if row[0] in hit:
                    feed += [(batch, "update_before", *row), (batch, "update_after", *last[row[0]])]
            table = [last.get(row[0], row) for row in table]
            new = [row for k, row in last.items() if k not in hit]
        table += new
        feed += [(batch, "insert", *row) for row in new]
    return Counter(feed), Counter(table)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_feed_equals_applying_row_by_row(spark, data_root, data):
    folder = os.path.join(data_root, data)
    snapshot, changes = read_source(spark, folder, "shop_orders").select(*ORDER_COLUMNS), read_source(spark, folder, "order_batches")
    feed = change_feed(snapshot, changes)
    expected, final = row_by_row(snapshot.collect(), changes.collect())
    assert Counter(map(tuple, feed.collect())) == expected
    assert {"insert", "update_before", "update_after"} == {kind for _, kind, *_ in expected}
    assert Counter(map(tuple, apply_change_feed(snapshot, feed).collect())) == final
    assert Counter(map(tuple, replay_order_changes(snapshot, changes).select(*ORDER_COLUMNS).collect())) == final


def test_stored_changes_give_the_same_table(spark, data_root):
    """Batches applied in three calls, with compactions between them."""
    folder = os.path.join(data_root, "odd")
    snapshot, changes = read_source(spark, folder, "shop_orders").select(*ORDER_COLUMNS), read_source(spark, folder, "order_batches")
    feed, final = row_by_row(snapshot.collect(), changes.collect())
    table = new_workspace(spark, "stored_changes").table("orders")
    for until in (3, 25, 40):
        orders = run_lifecycle(spark, snapshot, changes.where(F.col("batch_no") <= until), table, compact_after=10)
    assert Counter(map(tuple, orders.content().select(*ORDER_COLUMNS).collect())) == final
    assert orders.as_of() == 40 and spark.table(table).count() == final.total()
    counted = {(r.batch_no, r.rows_inserted, r.rows_updated) for r in write_history(spark, table).where("version > 0").collect()}
    per_batch = lambda kind, batch: sum(n for (b, k, *_), n in feed.items() if (b, k) == (batch, kind))
    assert counted == {(b, per_batch("insert", b), per_batch("update_after", b)) for b in range(1, 41)}


def test_repeated_ids_have_an_image_for_each_row(spark):
    schema = "change_seq long, batch_no int, batch_kind string, order_id long, customer_name string, product string, quantity int, price double"
    change = lambda seq, batch, kind, name, key=1: (seq, batch, kind, key, name, None, None, None)
    changes = spark.createDataFrame([change(1, 1, "merge", "a"), change(2, 2, "append", "b"), change(3, 2, "append", "b"), change(3, 2, "append", "b"),
                                     change(4, 3, "merge", "old"), change(5, 3, "merge", None), change(6, 4, "merge", "c"), change(7, 4, "merge", "n", None)], schema)
    feed = change_feed(changes.limit(0), changes)
    got = Counter((r.batch_no, r.change_type, r.customer_name) for r in feed.collect())
    assert got == {(1, "insert", "a"): 1, (2, "insert", "b"): 2, (3, "update_before", "a"): 1, (3, "update_before", "b"): 2, (3, "update_after", None): 3,
                   (4, "update_before", None): 3, (4, "update_after", "c"): 3}
