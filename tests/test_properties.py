"""Properties over generated rows: idempotence, per-day equivalence, replay equals sequential writes."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tidewater.operators.dedup import deduplicate_by_key
from tidewater.operators.merge import ACTION, upsert_rows
from tidewater.operators.replay import replay_order_changes
from tidewater.plans.backfill import backfill, ensure_totals_table
from tidewater.plans.orders import ORDER_COLUMNS, run_lifecycle
from tidewater.session import new_workspace

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 4))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


def bag(df):
    return sorted(rows_of(df.toPandas()), key=str)


@SLOW
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 1000)), max_size=12))
def test_dedup_is_idempotent_and_keeps_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, t int")
    once = deduplicate_by_key(df, ["k"], "o", ["t"])
    assert bag(deduplicate_by_key(once, ["k"], "o", ["t"])) == bag(once)
    assert once.count() == len({r[0] for r in rows})


@SLOW
@given(st.lists(st.tuples(keys, values), max_size=8),
       st.dictionaries(st.integers(0, 4), values, max_size=4))
def test_upsert_with_unique_keys_is_idempotent(spark, target_rows, source_map):
    target = spark.createDataFrame(target_rows, "k int, v string")
    source = spark.createDataFrame(list(source_map.items()), "k int, v string")
    once = upsert_rows(target, source, ["k"]).drop(ACTION)
    twice = upsert_rows(once, source, ["k"]).drop(ACTION)
    assert bag(twice) == bag(once)
    assert once.count() == len(target_rows) + len([k for k in source_map if k not in {r[0] for r in target_rows}])


days = st.sampled_from(["2024-01-01", "2024-1-2", " 2024-01-03", "2024-01-04", "bad", None])
entries = st.lists(st.tuples(days, st.sampled_from(["x", "y", None]),
                             st.one_of(st.none(), st.integers(-500, 500).map(lambda c: c / 100))), max_size=15)


@SLOW
@given(entries)
def test_backfill_equals_single_day_runs(spark, rows):
    df = spark.createDataFrame(rows, "event_date string, category string, amount double")
    ws = new_workspace(spark, "prop_backfill")
    whole, daily = ws.table("whole"), ws.table("daily")
    for table in (whole, daily):
        ensure_totals_table(spark, table)
    backfill(df, whole, "2024-01-01", "2024-01-04")
    for day in range(1, 5):
        d = dt.date(2024, 1, day).isoformat()
        backfill(df, daily, d, d)
    assert bag(spark.table(whole)) == bag(spark.table(daily))
    backfill(df, whole, "2024-01-01", "2024-01-04")
    assert bag(spark.table(whole)) == bag(spark.table(daily))


change = st.tuples(st.sampled_from(["append", "merge"]), st.one_of(st.none(), st.integers(1, 4)),
                   st.sampled_from(["p", "q", None]), st.one_of(st.none(), st.integers(-1, 3)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(change, min_size=1, max_size=4), min_size=1, max_size=3), st.booleans())
def test_replay_equals_sequential_writes(spark, batches, repeat_first):
    snapshot = spark.createDataFrame([(1, "s", "p", 1, 1.0), (2, "s", "q", 2, 2.0)],
                                     "order_id bigint, customer_name string, product string, quantity int, "
                                     "price double")
    rows, seq = [], 0
    for batch_no, batch in enumerate(batches, start=1):
        kind = batch[0][0]
        for _, key, name, qty in batch:
            seq += 1
            rows.append((seq, batch_no, kind, key, name, "p", qty, 1.5))
    if repeat_first:
        rows.append(rows[0])
    changes = spark.createDataFrame(rows, "change_seq bigint, batch_no int, batch_kind string, order_id bigint, "
                                          "customer_name string, product string, quantity int, price double")
    ws = new_workspace(spark, "prop_replay")
    sequential = run_lifecycle(spark, snapshot, changes, ws.table("orders")).content()
    assert bag(replay_order_changes(snapshot, changes).select(*ORDER_COLUMNS)) == bag(
        sequential.select(*ORDER_COLUMNS))
