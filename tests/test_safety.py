"""Jobs that stop halfway, plans that change, late files and malformed text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidewater.operators.percentiles import nearest_rank_percentiles
from tidewater.session import new_workspace
from tidewater.sinks import tables
from tidewater.sinks.history import write_history
from tidewater.streaming import jobs

ROWS = "k int, v string, day string"
WRITES = {
    "create": lambda df, table, **how: tables.write_managed(df, table, "day", **how),
    "append": tables.table_append,
    "overwrite": lambda df, table, **how: tables.overwrite_partitions(df, table, ["d2", "d3"], **how),
    "replace": lambda df, table, **how: tables.replace_where(df, table, F.col("day").isin("d1", "d3"), **how),
    "merge": lambda df, table, **how: tables.merge_upsert(df, table, ["k"], **how),
}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("operation", WRITES)
def test_write_stopped_at_any_step_happens_once(spark, monkeypatch, operation):
    """A write is stopped before, and after, each thing it does to storage or catalog, then repeated."""
    ws = new_workspace(spark, f"stopped_{operation}")
    rows = spark.createDataFrame([(2, "new", "d3"), (9, "new", "d3")], ROWS)
    content = lambda table: sorted(tuple(r) for r in spark.table(table).select("k", "v", "day").collect())
    facts = lambda table: [(r.version, r.operation, r.rows_inserted, r.rows_updated, r.rows_removed) for r in write_history(spark, table).collect()]

    def start(name):
        tables.write_managed(spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (3, "c", "d3")], ROWS), ws.table(name), "day", history=True)
        return ws.table(name)

    whole = start("whole")
    WRITES[operation](rows, whole, write_id="w", history=True)
    steps = {"append": ["_take_in"], "create": ["write_managed"]}.get(operation, ["overwrite_partitions"]) + ["record_write", "remove_staged"]
    for step in steps:
        for after in (False, True):
            table, real, calls = start(f"{step.strip('_')}_{after}".lower()), getattr(tables, step), []

            def stop(*args, **kwargs):
                if kwargs.get("write_id"):
                    return real(*args, **kwargs)  # the write itself, not what it does
                calls.append(real(*args, **kwargs) if after else None)
                raise Stopped

            monkeypatch.setattr(tables, step, stop)
            with pytest.raises(Stopped):
                WRITES[operation](rows, table, write_id="w", history=True)
            monkeypatch.setattr(tables, step, real)
            for _ in range(2):
                WRITES[operation](rows, table, write_id="w", history=True)
            assert calls and (content(table), facts(table)) == (content(whole), facts(whole)), (step, after)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_percentiles_do_not_need_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(300_000).select(F.lit("g").alias("g"), (F.col("id") * 7919 % 300_000).alias("v"))
        row = nearest_rank_percentiles(values, "g", "v").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (row.n_values, row.p50, row.p95) == (300_000, 149_999, 284_999)


def test_every_late_reading_is_kept(spark):
    ws = new_workspace(spark, "late_readings")
    schema = "reading_id long, device_id string, event_date string, metric long, ingested_at timestamp"
    day = lambda n, hour=12: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)
    for n in range(12):  # one file a day; each also brings a reading that is n days old
        rows = [(2 * n, "d", f"{day(n):%Y-%m-%d}", 1, day(n)), (2 * n + 1, "d", "2024-01-01", 1, day(n))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(ws.path("landing"))
    queries = jobs.start_device_daily_counts(spark, ws.path("landing"), spark.createDataFrame([], schema).schema, ws.table("counts"), ws.table("late"),
                                             ws.path("checkpoint"))
    for query in queries:
        jobs.drain(query)
    assert sorted(r.reading_id for r in spark.table(ws.table("late")).collect()) == [2 * n + 1 for n in range(3, 12)]
    assert jobs.device_daily_counts(spark, ws.table("counts")).agg(F.sum("n_readings")).first()[0] == 15
