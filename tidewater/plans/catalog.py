"""Catalog tables: managed and external writes, registered reads and the table inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.stamping import stamp_load_time
from tidewater.session import new_workspace
from tidewater.sinks.tables import NO_VALUE, sync_partitions, write_external, write_managed
from tidewater.sources.tables import read_source, table_scan

ORDER_COLUMNS = ["order_id", "customer_name", "product", "quantity", "price"]
SOURCE_TABLES = ["device_readings", "device_registry", "shop_orders", "order_batches",
                 "amount_entries", "category_daily", "run_requests", "config_docs"]


def managed_table_write(spark: SparkSession, data_dir: str, writes: int = 1) -> DataFrame:
    """Create the database if absent and create or replace a managed Parquet table of the snapshot."""
    ws = new_workspace(spark, "managed_table_write")
    table = ws.table("orders")
    snapshot = read_source(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)
    for _ in range(writes):
        write_managed(snapshot, table)
    return table_scan(spark, table)


def external_table_write(spark: SparkSession, data_dir: str, location: str | None = None, now=None) -> DataFrame:
    """Write the stamped snapshot to ``location`` and register it by name; the files outlive the name."""
    ws = new_workspace(spark, "external_table_write")
    path = location or ws.path("external", "orders")
    snapshot = stamp_load_time(read_source(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS), "order_date", now)
    write_external(snapshot, ws.table("orders"), path)
    return table_scan(spark, ws.table("orders"))


def registered_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the device registry under a database and read it back by name."""
    ws = new_workspace(spark, "registered_table_read")
    write_managed(read_source(spark, data_dir, "device_registry"), ws.table("device_registry"))
    return table_scan(spark, ws.table("device_registry"))


def synced_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Mend the registrations of a partitioned table and report on each partition, with the rows that the table now has there."""
    found = sync_partitions(spark, table)
    parts = [name for name in found.columns if name != "status"]
    counts = spark.table(table).groupBy(*[F.coalesce(F.col(p).cast("string"), F.lit(NO_VALUE)).alias(p) for p in parts]).agg(F.count(F.lit(1)).alias("n_rows"))
    return found.join(counts, parts, "left").select(*found.columns, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def describe(spark: SparkSession, table: str) -> dict:
    """Type, provider and location of a table from ``DESCRIBE TABLE EXTENDED`` (catalog metadata)."""
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return {"kind": info.get("Type"), "format": (info.get("Provider") or "").lower(), "location": info.get("Location")}


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database``: kind, format, location and row count.

    Metadata comes from the catalog; the row counts are one job - a union of
    per-table count aggregates, each answered from Parquet footers where possible.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    meta = [(database, n, *describe(spark, f"{database}.{n}").values()) for n in names]
    if not names:
        return spark.createDataFrame([], "database string, table_name string, kind string, format string, location string, row_count bigint")
    meta_df = spark.createDataFrame(meta, "database string, table_name string, kind string, format string, location string")
    counts = reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n))
        for n in names])
    return meta_df.join(counts, "table_name").select("database", "table_name", "kind", "format", "location", "row_count")


def column_inventory(spark: SparkSession) -> DataFrame:
    """One row per database, table and column of the catalog, from its metadata alone. A database without tables has one row."""
    rows = []
    for database in spark.catalog.listDatabases():
        tables = [t.name for t in spark.catalog.listTables(database.name) if not t.isTemporary]
        for name in tables:
            table = f"`{database.name}`.`{name}`"
            about = describe(spark, table)
            rows += [(database.name, name, about["kind"], about["format"], i, c.name, c.dataType.lower(), c.isPartition)
                     for i, c in enumerate(spark.catalog.listColumns(table), start=1)]
        if not tables:
            rows.append((database.name, *[None] * 7))
    return spark.createDataFrame(rows, "database string, table_name string, kind string, format string, position int, "
                                       "column_name string, data_type string, is_partition boolean")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight source tables into one database (readings external) and list them."""
    ws = new_workspace(spark, "table_inventory")
    for name in SOURCE_TABLES:
        df = read_source(spark, data_dir, name)
        if name == "device_readings":
            write_external(df, ws.table(name), ws.path("external", name))
        else:
            write_managed(df, ws.table(name))
    return inventory(spark, ws.database)


# Expected-result SQL (DuckDB) for the catalog round trips.
SNAPSHOT_SQL = "SELECT order_id, customer_name, product, quantity, price FROM shop_orders"
REGISTRY_SQL = "SELECT * FROM device_registry"
