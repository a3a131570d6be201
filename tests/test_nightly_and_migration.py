"""Caught-up nightly runs against runs in sequence, and moved databases with planted faults."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidewater.functions.dates import parse_day
from tidewater.plans import nightly
from tidewater.plans.migration import REPORT, compare_tables, migrate_database
from tidewater.session import new_workspace
from tidewater.sinks.tables import write_managed
from tidewater.sources.tables import read_source


def runs_in_sequence(totals, entries, first, last, lookback):
    """The totals after one run a night: ``{(run_date, category): (total, count)}``."""
    for n in range((last - first).days + 1):
        start = first + dt.timedelta(days=n)
        window = [start - dt.timedelta(days=k) for k in range(1, lookback + 2)]
        totals = {k: v for k, v in totals.items() if k[0] not in {str(d) for d in window}}
        fresh = defaultdict(list)
        for e in entries:
            if e.day in window and e.loaded_at < dt.datetime.combine(start, dt.time()):
                fresh[str(e.day), e.category].append(e.amount)
        for key, amounts in fresh.items():
            known = [Decimal(str(a)).quantize(Decimal("0.01")) for a in amounts if a is not None]
            totals[key] = (float(sum(known)) if known else None, len(amounts))
    return totals


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_catching_up_equals_runs_in_sequence(spark, data_root, data):
    folder = os.path.join(data_root, data)
    entries = read_source(spark, folder, "amount_entries").withColumns({"day": parse_day("event_date"), "loaded_at": F.col("loaded_at").cast("timestamp_ntz")})
    stored = {(r.run_date, r.category): (r.total_amount, r.record_count) for r in read_source(spark, folder, "category_daily").collect()}
    expected = runs_in_sequence(stored, entries.select("day", "category", "amount", "loaded_at").collect(), dt.date(2024, 1, 9), dt.date(2024, 4, 8), 7)
    ws = new_workspace(spark, "nightly_test")
    nightly.nightly_lookback_job(spark, folder, last_run="2024-02-20", workspace=ws)  # stopped here, then continued
    got = nightly.nightly_lookback_job(spark, folder, workspace=ws)
    assert {(r.run_date, r.category): (r.total_amount, r.record_count) for r in got.collect()} == expected
    assert_same_rows(got, duck(folder, nightly.TOTALS_AFTER_RUNS_TO_2024_04_08_SQL))
    assert nightly.catch_up_nightly_runs(entries, ws.table("category_daily"), ws.table("late_entries"), ws.table("finished_runs"), "2024-01-09", "2024-04-08") == []
    # Each entry of a covered day is either counted or listed as late.
    n_days = entries.where(F.col("day").between("2024-01-01", "2024-04-07")).count()
    covered = got.where(F.col("run_date").between("2024-01-01", "2024-04-07")).agg(F.sum("record_count")).first()[0]
    assert spark.table(ws.table("late_entries")).count() == n_days - covered > 0


ROWS = [(1, "a", float("nan"), [1, None]), (1, "a", float("nan"), [1, None]), (2, None, None, None), (None, "b", 0.5, [])]
DDL = "k int, name string, x double, items array<int>"


def test_every_fault_of_a_copy_is_found(spark):
    ws = new_workspace(spark, "compare_test")
    write_managed(spark.createDataFrame(ROWS, DDL), ws.table("old"))
    faults = {"same": (ROWS[::-1], 0, 0), "lost": (ROWS[1:], 1, 0), "doubled": ([*ROWS, ROWS[2]], 0, 1), "changed": ([*ROWS[:3], (None, "b", 0.25, [])], 1, 1),
              "moved_null": ([*ROWS[:2], (None, "b", None, None), (2, None, 0.5, [])], 2, 2)}
    for name, (rows, missing, extra) in faults.items():
        write_managed(spark.createDataFrame(rows, DDL), ws.table(name))
        assert compare_tables(spark, ws.table("old"), ws.table(name)) == (4, len(rows), missing, extra, not missing + extra)
    write_managed(spark.createDataFrame(ROWS, DDL).withColumn("k", F.col("k").cast("long")), ws.table("wider"))
    assert not compare_tables(spark, ws.table("old"), ws.table("wider"))[-1]


def test_migration_goes_on_with_unverified_tables(spark):
    ws = new_workspace(spark, "migration_test")
    target = f"{ws.database}_new"
    write_managed(spark.createDataFrame(ROWS, DDL), ws.table("a"), partition_by="k")
    write_managed(spark.createDataFrame(ROWS, DDL).limit(0), ws.table("empty"))
    first = migrate_database(spark, ws.database, target, ws.path("new")).collect()
    assert [tuple(r) for r in first] == [("a", 4, 4, 0, 0, True), ("empty", 0, 0, 0, 0, True)]
    write_managed(spark.createDataFrame(ROWS, DDL), ws.table("b"))
    spark.table(f"{target}.{REPORT}")
    write_managed(spark.createDataFrame([(1,)], "kept int"), f"{target}.a")  # verified before, so not copied again
    assert [r.table_name for r in migrate_database(spark, ws.database, target).collect()] == ["a", "b", "empty"]
    assert spark.table(f"{target}.a").columns == ["kept"] and spark.table(f"{target}.b").count() == 4
