"""Small hand-made inputs with their expected results, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day_param
from tidewater.operators.dedup import deduplicate_by_key
from tidewater.operators.filters import run_window
from tidewater.operators.merge import ACTION, upsert_rows
from tidewater.operators.spine import date_list, date_spine
from tidewater.operators.stamping import add_run_metadata
from tidewater.operators.totals import category_totals
from tidewater.plans.backfill import backfill, ensure_totals_table, selected_dates
from tidewater.session import new_workspace
from tidewater.sinks.tables import overwrite_partitions, replace_where, write_managed


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=str)


def test_run_metadata_appends_three_columns(spark):
    df = spark.range(3).withColumn("value", F.lit("x"))
    now = dt.datetime(2024, 3, 5, 6, 0, tzinfo=dt.timezone.utc)
    out = add_run_metadata(df, "2024-03-05", "staging", now)
    assert out.columns == ["id", "value", "run_date", "environment", "processed_at"]
    assert out.count() == 3
    assert {(r.run_date, r.environment) for r in out.collect()} == {("2024-03-05", "staging")}
    assert out.select("processed_at").distinct().count() == 1


def test_dedup_odd_cases(spark):
    schema = "k string, o bigint, t bigint, _rn bigint"
    df = spark.createDataFrame([
        ("a", 1, 1, 9), ("a", 1, 2, 9),          # tie on the order value, broken by t
        (None, 5, 0, 9), (None, 7, 0, 9),        # null keys form one group
        ("b", None, 0, 9), ("b", None, 1, 9),    # all-null order values: one row survives
        ("c", None, 0, 9), ("c", 3, 0, 9),       # a null order value ranks last
    ], schema)
    out = rows(deduplicate_by_key(df, ["k"], "o", ["t"]))
    assert out == sorted([("a", 1, 2, 9), (None, 7, 0, 9), ("b", None, 1, 9), ("c", 3, 0, 9)], key=str)
    assert deduplicate_by_key(df, [], "o").count() == 1
    assert deduplicate_by_key(df.limit(0), ["k"], "o").count() == 0
    assert "_rn" in deduplicate_by_key(df, ["k"], "o").columns


# Upsert --------------------------------------------------------------------

UPSERT_CASES = [
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(2, "c")], [(2, None)], [(2, None)]),
    ([], [(3, "y"), (3, "z")], [(3, "y"), (3, "z")]),
    ([(4, "d")], [], [(4, "d")]),
    ([(None, "e")], [(None, "w")], [(None, "e"), (None, "w")]),
]


@pytest.mark.parametrize("target,source,expected", UPSERT_CASES)
def test_upsert_edge_cases(spark, target, source, expected):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    assert rows(upsert_rows(t, s, ["k"]).drop(ACTION)) == sorted(expected, key=str)


def test_upsert_ambiguous_match_fails(spark):
    t = spark.createDataFrame([(5, "f")], "k int, v string")
    s = spark.createDataFrame([(5, "p"), (5, "q")], "k int, v string")
    with pytest.raises(ValueError):
        upsert_rows(t, s, ["k"]).collect()


# Dates ---------------------------------------------------------------------

@pytest.mark.parametrize("start,end,step,expected", [
    ("2024-01-01", "2024-01-03", 1, ["2024-01-01", "2024-01-02", "2024-01-03"]),
    ("2024-02-27", "2024-03-03", 2, ["2024-02-27", "2024-02-29", "2024-03-02"]),
    ("2024-01-01", "2024-01-01", 1, ["2024-01-01"]),
])
def test_selected_dates(spark, start, end, step, expected):
    assert [d.isoformat() for d in selected_dates(start, end, step)] == expected
    df = spark.createDataFrame([(parse_day_param(start), parse_day_param(end))], "s date, e date")
    assert [r.run_date for r in date_spine(df, "s", "e", step).collect()] == expected


@pytest.mark.parametrize("start,end,step", [("2024-01-03", "2024-01-01", 1), ("", "2024-01-01", 1),
                                            ("2024-01-01", "2024-01-03", 0)])
def test_selected_dates_rejects(start, end, step):
    with pytest.raises(ValueError):
        selected_dates(start, end, step)


def test_date_list_is_null_for_bad_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3), dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), None, 1),
                                (dt.date(2024, 1, 1), dt.date(2024, 1, 3), 0),
                                (dt.date(2024, 1, 1), dt.date(2024, 1, 3), -1)], "s date, e date, k int")
    assert [r.d for r in df.select(date_list("s", "e", "k").alias("d")).collect()] == [None] * 4


@pytest.mark.parametrize("run_date,lookback,start,end", [
    ("2024-01-15", 7, "2024-01-08", "2024-01-15"),
    ("", 7, "2024-02-22", "2024-02-29"),
    ("2024-1-5", 0, "2024-01-05", "2024-01-05"),
])
def test_run_window(run_date, lookback, start, end):
    s, e = run_window(run_date, lookback, -1, dt.date(2024, 3, 1))
    assert (s.isoformat(), e.isoformat()) == (start, end)


@pytest.mark.parametrize("run_date,lookback", [("2024-02-30", 7), ("2024-01-15", -1), ("01/15/2024", 7)])
def test_run_window_rejects(run_date, lookback):
    with pytest.raises(ValueError):
        run_window(run_date, lookback, -1, dt.date(2024, 3, 1))


# JSON ----------------------------------------------------------------------


# Totals and backfill -------------------------------------------------------

SOURCE = [("2024-01-01", "a", 10.0), ("2024-01-01", "a", 5.0), ("2024-01-01", "a", None), ("2024-01-01", "b", 2.5),
          ("2024-01-03", "b", None), ("2024-01-04", "a", 1.0), (" 2024-1-1 ", None, 1.25)]


def test_category_totals_counts_null_amounts(spark):
    df = spark.createDataFrame(SOURCE[:5], "event_date string, category string, amount double")
    assert rows(category_totals(df, "category")) == [("a", 15.0, 3), ("b", 2.5, 2)]


def test_backfill_replaces_only_selected_dates(spark):
    ws = new_workspace(spark, "fixture_backfill")
    table = ws.table("totals")
    ensure_totals_table(spark, table)
    stale = spark.createDataFrame([("old", 9.0, 9, d) for d in ("2024-01-01", "2024-01-02", "2024-01-03",
                                                                "2024-01-04")],
                                  "category string, total_amount double, record_count bigint, run_date string")
    overwrite_partitions(stale, table)
    src = spark.createDataFrame(SOURCE[:6], "event_date string, category string, amount double")
    backfill(src, table, "2024-01-01", "2024-01-03")
    expected = [("a", 15.0, 3, "2024-01-01"), ("b", 2.5, 1, "2024-01-01"), ("b", None, 1, "2024-01-03"),
                ("old", 9.0, 9, "2024-01-04")]
    assert rows(spark.table(table), "category", "total_amount", "record_count", "run_date") == sorted(expected, key=str)
    backfill(src, table, "2024-01-01", "2024-01-03")  # a re-run changes nothing
    assert rows(spark.table(table), "category", "total_amount", "record_count", "run_date") == sorted(expected, key=str)


def test_partition_overwrite_refuses_unpartitioned(spark):
    ws = new_workspace(spark, "fixture_unpartitioned")
    write_managed(spark.createDataFrame([(1, "x")], "k int, v string"), ws.table("flat"))
    with pytest.raises(ValueError):
        overwrite_partitions(spark.createDataFrame([(2, "y")], "k int, v string"), ws.table("flat"))


def test_replace_where_keeps_null_predicate_rows_and_rejects_bad_rows(spark):
    ws = new_workspace(spark, "fixture_replace_where")
    table = ws.table("amounts")
    write_managed(spark.createDataFrame([(1, "fuel", 1.0), (2, None, 2.0), (3, "food", 3.0)],
                                        "id int, category string, amount double"), table)
    pred = F.col("category") == "fuel"
    with pytest.raises(ValueError):
        replace_where(spark.createDataFrame([(4, "food", 4.0)], "id int, category string, amount double"), table, pred)
    assert spark.table(table).count() == 3
    replace_where(spark.createDataFrame([(5, "fuel", 5.0)], "id int, category string, amount double"), table, pred)
    assert rows(spark.table(table)) == sorted([(2, None, 2.0), (3, "food", 3.0), (5, "fuel", 5.0)], key=str)
    replace_where(spark.createDataFrame([], "id int, category string, amount double"), table, pred)
    assert rows(spark.table(table)) == sorted([(2, None, 2.0), (3, "food", 3.0)], key=str)


def test_battery_must_be_a_json_number(spark, tmp_path):
    from tidewater.plans.readings import battery_low_days
    rows = [(1, "d", "2024-01-01", 1, None, None, "1", '{"battery": 10, "battery": 12}'),
            (2, "d", "2024-01-01", 1, None, None, "1", '{"battery": "5"}'),
            (3, "d", "2024-01-01", 1, None, None, "1", '{"battery": 3'),
            (4, "d", "2024-1-1", 1, None, None, "1", '{"battery": 14.5, "rssi": null}'),
            (4, "d", "2024-1-1", 1, None, None, "1", '{"battery": 14.5, "rssi": null}'),
            (5, None, "2024-01-01", 1, None, None, "1", '{"battery": 1}')]
    schema = ("reading_id long, device_id string, event_date string, metric long, recorded_at timestamp, "
              "ingested_at timestamp, firmware string, attrs string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "device_readings.parquet"))
    out = [tuple(r) for r in battery_low_days(spark, str(tmp_path)).collect()]
    assert out == [("d", dt.date(2024, 1, 1), 12, 2)]
