"""Streams over small landing folders built by the tests, checked against brute force."""

import datetime as dt

from tidewater.session import new_workspace
from tidewater.streaming import jobs
from tidewater.streaming.keyed import create_keyed_table, upsert_latest
from tidewater.streaming.orders import seed_orders_table

UTC = dt.timezone.utc
READING_SCHEMA = ("reading_id long, device_id string, event_date string, metric long, recorded_at timestamp, "
                  "ingested_at timestamp, firmware string, attrs string")


def at(day, hour=12):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def reading(rid, device, date, metric, arrived, recorded=None):
    return (rid, device, date, metric, recorded or arrived, arrived, "1.0", '{"battery": 50}')


# Readings in arrival order, one list per landed file; copies repeat the whole row.
FILES = [
    [reading(1, "a", "2024-01-01", 5, at(1)), reading(2, "a", "2024-01-01", 7, at(1, 13)),
     reading(2, "a", "2024-01-01", 7, at(1, 13)), reading(3, None, "2024-1-1", None, at(1, 14))],
    [reading(4, "b", " 2024-01-02 ", 1, at(2)), reading(5, "a", "2024-01-02", 2, at(3)),
     reading(6, "b", "bad", 3, at(3, 1))],
    [reading(7, "a", "2024-01-01", 9, at(4), recorded=at(1, 20)),      # arrives on day 4: too late for 01-01
     reading(8, "b", "2024-01-03", 4, at(5)), reading(5, "a", "2024-01-02", 2, at(3))],
    [reading(9, "c", "2024-01-09", 1, at(10)), reading(10, "b", "2024-01-01", 1, at(10))],
]


def land(spark, path, batches):
    for rows in batches:
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def schema(spark):
    return spark.createDataFrame([], READING_SCHEMA).schema


def test_ingest_appends_each_reading_once_across_restarts(spark):
    ws = new_workspace(spark, "stream_ingest_test")
    land(spark, ws.path("landing"), FILES[:2])
    jobs.run_readings_ingest(spark, ws.path("landing"), schema(spark), ws.table("t"), ws.path("ck"))
    land(spark, ws.path("landing"), FILES[2:])
    out = jobs.run_readings_ingest(spark, ws.path("landing"), schema(spark), ws.table("t"), ws.path("ck"))
    assert sorted(r.reading_id for r in out.collect()) == list(range(1, 11))


def test_ingest_takes_several_files_a_batch(spark):
    ws = new_workspace(spark, "stream_files_test")
    land(spark, ws.path("landing"), FILES)
    out = jobs.run_readings_ingest(spark, ws.path("landing"), schema(spark), ws.table("t"), ws.path("ck"), files_per_batch=2)
    assert sorted(r.reading_id for r in out.collect()) == list(range(1, 11))
    assert sorted(r.stream_batch for r in spark.table(ws.table("t")).select("stream_batch").distinct().collect()) == [0, 1]


def test_daily_counts_accept_two_days_late_and_side_table_the_rest(spark):
    ws = new_workspace(spark, "stream_counts_test")
    land(spark, ws.path("landing"), FILES)
    for q in jobs.start_device_daily_counts(spark, ws.path("landing"), schema(spark), ws.table("counts"),
                                            ws.table("late"), ws.path("ck")):
        jobs.drain(q)
    got = sorted((r.device_id or "", str(r.event_day), r.n_readings, r.metric_sum)
                 for r in jobs.device_daily_counts(spark, ws.table("counts")).collect())
    assert got == sorted([("a", "2024-01-01", 2, 12), ("", "2024-01-01", 1, None), ("b", "2024-01-02", 1, 1),
                          ("a", "2024-01-02", 1, 2), ("b", "2024-01-03", 1, 4), ("c", "2024-01-09", 1, 1)])
    assert sorted(r.reading_id for r in spark.table(ws.table("late")).collect()) == [7, 10]


def test_each_day_is_emitted_once_when_it_closes(spark):
    ws = new_workspace(spark, "stream_closing_test")
    emitted = lambda: {(str(r.event_day), r.device_id): (r.n_readings, r.metric_sum, r.file) for r in spark.table(ws.table("closed")).selectExpr("*", "_metadata.file_path file").collect()}
    seen = []
    for files in (FILES[:2], FILES[2:3], FILES[3:]):
        land(spark, ws.path("landing"), files)
        for q in jobs.start_device_daily_counts(spark, ws.path("landing"), schema(spark), ws.table("counts"), ws.table("late"), ws.path("ck"), closed_table=ws.table("closed")):
            jobs.drain(q)
        spark.catalog.refreshTable(ws.table("closed"))
        seen.append(emitted())
    # The first day closes at the start of the fourth, which a reading of that day arrives too late for.
    assert [sorted({day for day, _ in s}) for s in seen] == [[], ["2024-01-01", "2024-01-02"], ["2024-01-01", "2024-01-02", "2024-01-03"]]
    assert seen[1].items() <= seen[2].items()  # not written again
    assert {k: v[:2] for k, v in seen[2].items()} == {("2024-01-01", "a"): (2, 12), ("2024-01-01", None): (1, None), ("2024-01-02", "a"): (1, 2),
                                                      ("2024-01-02", "b"): (1, 1), ("2024-01-03", "b"): (1, 4)}


def test_upsert_rewrites_only_the_days_of_the_batch(spark):
    ws = new_workspace(spark, "keyed_days_test")
    create_keyed_table(spark, ws.table("t"), "device_id STRING, day STRING, n BIGINT", 128, bucket_by=["day"])
    upsert = lambda day, n: upsert_latest(spark.range(50).selectExpr("string(id) device_id", f"'{day}' day", f"{n}L n"), ws.table("t"), ["device_id", "day"])
    files = lambda day: {r[0] for r in spark.table(ws.table("t")).where(f"day = '{day}'").select("_metadata.file_path").collect()}
    upsert("2024-01-01", 1)
    first = files("2024-01-01")
    upsert("2024-01-02", 1)
    upsert("2024-01-02", 2)
    assert files("2024-01-01") == first
    assert sorted((r.day, r.n, r["count"]) for r in spark.table(ws.table("t")).groupBy("day", "n").count().collect()) == [("2024-01-01", 1, 50), ("2024-01-02", 2, 50)]


def test_latest_per_device_ignores_older_late_readings(spark):
    ws = new_workspace(spark, "stream_latest_test")
    land(spark, ws.path("landing"), FILES)
    jobs.drain(jobs.start_latest_per_device(spark, ws.path("landing"), schema(spark), ws.table("latest"),
                                            ws.path("ck")))
    got = {r.device_id: r.reading_id for r in spark.table(ws.table("latest")).collect()}
    assert got == {"a": 5, None: 3, "b": 8, "c": 9}


def test_order_upserts_latest_change_wins_and_replays_change_nothing(spark):
    ws = new_workspace(spark, "stream_orders_test")
    snapshot = spark.createDataFrame([(1, "s1", "p", 1, 1.0), (2, "s2", "p", 2, 2.0)],
                                     "order_id long, customer_name string, product string, quantity int, price double")
    seed_orders_table(snapshot, ws.table("orders"))
    change_schema = ("change_seq long, batch_no int, batch_kind string, order_id long, customer_name string, "
                     "product string, quantity int, price double, landed_at timestamp")
    files = [[(10, 1, "merge", 1, "c10", "p", None, 1.0, at(1)), (11, 1, "merge", None, "q", "p", 1, 1.0, at(1))],
             [(13, 2, "append", 3, "c13", "p", 3, 3.0, at(2)), (12, 2, "merge", 1, "c12", "p", 5, 1.0, at(2))],
             [(10, 1, "merge", 1, "c10", "p", None, 1.0, at(1))]]
    for rows in files:
        spark.createDataFrame(rows, change_schema).coalesce(1).write.mode("append").parquet(ws.path("landing"))
    stream_schema = spark.createDataFrame([], change_schema).schema
    jobs.drain(jobs.start_order_change_upsert(spark, ws.path("landing"), stream_schema, ws.table("orders"),
                                              ws.table("quarantine"), ws.path("ck")))
    got = sorted(tuple(r) for r in spark.table(ws.table("orders"))
                 .select("order_id", "customer_name", "quantity").collect())
    assert got == [(1, "c12", 5), (2, "s2", 2), (3, "c13", 3)]
    assert [r.change_seq for r in spark.table(ws.table("quarantine")).collect()] == [11]


def test_running_totals_and_late_alerts(spark):
    ws = new_workspace(spark, "stream_entries_test")
    entry_schema = "entry_id long, event_date string, category string, amount double, loaded_at timestamp"
    files = [[(1, "2024-01-01", "a", 1.25, at(1)), (2, "2024-01-01", "a", None, at(1)), (2, "2024-01-01", "a", None, at(1))],
             [(3, "2024-1-1", None, 2.0, at(2)), (4, "2024-01-02", "a", 3.0, at(3, 23))],
             [(5, "2024-01-01", "a", 4.0, at(6)), (6, "nope", "a", 1.0, at(6))]]
    for rows in files:
        spark.createDataFrame(rows, entry_schema).coalesce(1).write.mode("append").parquet(ws.path("landing"))
    stream_schema = spark.createDataFrame([], entry_schema).schema
    jobs.drain(jobs.start_category_running_totals(spark, ws.path("landing"), stream_schema, ws.table("totals"),
                                                  ws.path("ck")))
    got = sorted((r.run_date, r.category or "", r.total_amount, r.record_count)
                 for r in spark.table(ws.table("totals")).collect())
    assert got == [("2024-01-01", "", 2.0, 1), ("2024-01-01", "a", 5.25, 3), ("2024-01-02", "a", 3.0, 1)]
    jobs.drain(jobs.start_late_entry_alerts(spark, ws.path("landing"), stream_schema, ws.path("alerts"),
                                            ws.path("ck_alerts")))
    alerts = sorted((r.entry_id, r.delay_days) for r in spark.read.parquet(ws.path("alerts")).collect())
    assert alerts == [(5, 5)]


def test_config_reload_keeps_latest_parseable_version(spark):
    ws = new_workspace(spark, "stream_config_test")
    doc_schema = "doc_id long, path string, env string, body string, uploaded_at timestamp"
    files = [[(1, "/p", "dev", '{"a": 1, "a": 2}', at(1)), (2, "/q", "dev", '{"x": "y"}', at(1))],
             [(3, "/p", "dev", '{"a": 3', at(2))],
             # doc 5 lands last but was uploaded before doc 2, so doc 2 stays current for /q
             [(4, "/p", "dev", '{"b": {"c": null}}', at(3)), (5, "/q", "dev", '{"x": "z"}', at(1, 1))]]
    for rows in files:
        spark.createDataFrame(rows, doc_schema).coalesce(1).write.mode("append").parquet(ws.path("landing"))
    stream_schema = spark.createDataFrame([], doc_schema).schema
    jobs.drain(jobs.start_config_reload(spark, ws.path("landing"), stream_schema, ws.table("current"),
                                        ws.table("rejected"), ws.path("ck")))
    got = sorted(tuple(r) for r in jobs.current_settings(spark, ws.table("current")).collect())
    assert got == [("/p", 4, "b", '{"c":null}'), ("/q", 2, "x", "y")]
    assert [r.doc_id for r in spark.table(ws.table("rejected")).collect()] == [3]
