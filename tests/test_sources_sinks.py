"""Scans and sinks on small rows built by the tests."""

import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tidewater.session import new_workspace, shared_root
from tidewater.sinks.history import record_write, write_history
from tidewater.sinks.tables import merge_upsert, overwrite_partitions, replace_where, table_append, write_external, write_managed
from tidewater.sources.tables import json_document_scan, ordered_scan, partitioned_table_scan


def test_json_document_scan(spark, tmp_path):
    docs = {
        "a.json": '{\n  "config_setting_1": "x",\n  "config_setting_2": "y"\n}\n',
        "b.json": '{"k": 1,\r\n "k": 2, "n": {"z": [1, 2]}}',
        "c.json": '{"truncated": ',
        "d.json": "[1, 2]",
    }
    for name, text in docs.items():
        (tmp_path / name).write_text(text)
    got = {r.file_name: r for r in json_document_scan(spark, str(tmp_path)).collect()}
    assert got["a.json"].parsed and dict((e.key, e.value) for e in got["a.json"].entries) == {
        "config_setting_1": "x", "config_setting_2": "y"}
    assert dict((e.key, e.value) for e in got["b.json"].entries) == {"k": "2", "n": '{"z":[1,2]}'}
    assert not got["c.json"].parsed and not got["d.json"].parsed
    assert got["b.json"].document == docs["b.json"]


def test_partitioned_table_scan_registers_only_named(spark):
    ws = new_workspace(spark, "partition_scan")
    path = ws.path("by_day")
    rows = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-02"), (3, "c", "2024-01-03")],
                                 "id long, v string, run_date string")
    rows.write.partitionBy("run_date").parquet(path)
    schema = StructType([StructField("id", LongType()), StructField("v", StringType()),
                         StructField("run_date", StringType())])
    named = partitioned_table_scan(spark, ws.table("some"), path, schema, "run_date",
                                   partitions=[{"run_date": "2024-01-01"}, {"run_date": "2024-01-03"}])
    assert sorted((r.id, r.run_date) for r in named.collect()) == [(1, "2024-01-01"), (3, "2024-01-03")]
    everything = partitioned_table_scan(spark, ws.table("every"), path, schema, "run_date")
    assert everything.count() == 3
    assert dict(everything.dtypes)["run_date"] == "string"


def test_external_table_files_outlive_the_name(spark):
    ws = new_workspace(spark, "external")
    path = ws.path("ext")
    write_external(spark.createDataFrame([(1, "x")], "k int, v string"), ws.table("ext"), path)
    spark.sql(f"DROP TABLE {ws.table('ext')}")
    assert spark.read.parquet(path).count() == 1


def test_managed_write_replaces_and_append_matches_by_name(spark):
    ws = new_workspace(spark, "managed")
    table = ws.table("t")
    write_managed(spark.createDataFrame([(1, "x")], "k int, v string"), table)
    write_managed(spark.createDataFrame([(1, "x")], "k int, v string"), table)
    assert spark.table(table).count() == 1
    assert table_append(spark.createDataFrame([("y", 2)], "v string, k int"), table) == 1
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(Exception):
        table_append(spark.createDataFrame([(3,)], "k int"), table)
    assert [tuple(r) for r in ordered_scan(spark, table, "k").collect()] == [(1, "x"), (2, "y")]


def test_merge_upsert_table(spark):
    ws = new_workspace(spark, "merge_table")
    table = ws.table("orders")
    write_managed(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "e")], "k int, v string"), table)
    result = merge_upsert(spark.createDataFrame([(1, "x"), (3, "y"), (None, "w")], "k int, v string"), table, ["k"])
    assert (result["inserted"], result["updated"]) == (2, 2)
    got = sorted((tuple(r) for r in spark.table(table).collect()), key=str)
    assert got == sorted([(1, "x"), (1, "x"), (2, "c"), (None, "e"), (3, "y"), (None, "w")], key=str)
    with pytest.raises(ValueError):
        merge_upsert(spark.createDataFrame([(2, "p"), (2, "q")], "k int, v string"), table, ["k"])
    assert spark.table(table).count() == 6


def test_write_history_numbers_from_zero(spark):
    ws = new_workspace(spark, "history")
    table = ws.table("t")
    for version, op in enumerate(["CREATE", "APPEND", "MERGE"]):
        record_write(spark, table, version, op, None if version == 0 else version, 5, 1 if op == "MERGE" else 0)
    hist = write_history(spark, table).collect()
    assert [(r.version, r.operation) for r in hist] == [(0, "CREATE"), (1, "APPEND"), (2, "MERGE")]


def test_partition_writes_touch_only_their_partitions(spark):
    ws = new_workspace(spark, "narrow_writes")
    table = ws.table("t")
    staging = pathlib.Path(shared_root(spark).removeprefix("file:"), "tidewater", "staging")
    already_staged = set(staging.glob("*"))
    schema = "k int, v string, day string"
    write_managed(spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (3, "c", "d3"), (4, "d", None)], schema), table, "day", history=True)
    files = lambda: {r[0]: r[1] for r in spark.table(table).select("day", "_metadata.file_path").distinct().collect()}
    before = files()
    # Row 2 moves to another day and leaves its own empty; row 5 is new.
    counts = merge_upsert(spark.createDataFrame([(2, "x", "d4"), (5, "y", "d4")], schema), table, ["k"], write_id="one", history=True)
    assert (counts["inserted"], counts["updated"]) == (1, 1)
    again = merge_upsert(spark.createDataFrame([(2, "x", "d4"), (5, "y", "d4")], schema), table, ["k"], write_id="one", history=True)
    assert again == counts
    replace_where(spark.createDataFrame([(7, "z", None)], schema), table, F.col("day").isNull(), history=True)
    after = files()
    assert set(after) == {"d1", "d3", "d4", None} and all(after[d] == before[d] for d in ("d1", "d3"))
    assert sorted(tuple(r) for r in spark.table(table).select("k", "v").collect()) == [(1, "a"), (2, "x"), (3, "c"), (5, "y"), (7, "z")]
    overwrite_partitions(spark.createDataFrame([(8, "w", "d1")], schema), table, expected=["d1", "d3"], history=True)
    history = [(r.operation, r.rows_inserted, r.rows_updated, r.rows_removed) for r in write_history(spark, table).collect()]
    assert history == [("CREATE", 4, 0, 0), ("MERGE", 1, 1, 0), ("REPLACE", 1, 0, 1), ("OVERWRITE", 1, 0, 2)]
    assert set(staging.glob("*")) == already_staged
