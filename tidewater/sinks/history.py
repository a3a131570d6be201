"""An audit table of writes: version, operation and row counts per write.

Parquet tables keep no log of their own, so each job that writes a table appends
one row here right after the write commits. Versions count from 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

HISTORY_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("operation", StringType(), False),
    StructField("batch_no", IntegerType(), True),
    StructField("rows_inserted", LongType(), False),
    StructField("rows_updated", LongType(), False),
    StructField("written_at", TimestampType(), False),
    StructField("rows_removed", LongType(), False),
])


def history_table(table: str) -> str:
    return f"{table}__history"


def _ensure(spark: SparkSession, table: str) -> str:
    name = history_table(table)
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], HISTORY_SCHEMA).write.format("parquet").saveAsTable(name)
    return name


def record_writes(spark: SparkSession, table: str, writes: list[tuple]) -> None:
    """Append the audit rows of committed writes of ``table`` at once.

    Each is ``(version, operation, batch_no, rows_inserted, rows_updated, rows_removed)``.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(version, operation, batch_no, inserted, updated, now, removed) for version, operation, batch_no, inserted, updated, removed in writes]
    spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.insertInto(_ensure(spark, table))


def record_write(spark: SparkSession, table: str, version: int, operation: str, batch_no: int | None,
                 rows_inserted: int, rows_updated: int = 0, rows_removed: int = 0) -> None:
    """Append the audit row of one committed write of ``table``."""
    record_writes(spark, table, [(int(version), operation, batch_no, int(rows_inserted), int(rows_updated), int(rows_removed))])


def write_history(spark: SparkSession, table: str) -> DataFrame:
    """The writes made to ``table``, one row per version (``DESCRIBE HISTORY`` for Parquet)."""
    name = _ensure(spark, table)
    return spark.table(name).orderBy("version")


def database_history(spark: SparkSession, database: str) -> DataFrame:
    """The recorded writes of all tables of ``database``, with their ``table_name``."""
    found = spark.createDataFrame([], HISTORY_SCHEMA).withColumn("table_name", F.lit(""))
    for table in spark.catalog.listTables(database):
        if table.name.endswith(history_table("")):
            found = found.union(spark.table(f"{database}.{table.name}").withColumn("table_name", F.lit(table.name.removesuffix(history_table("")))))
    return found


def last_version(spark: SparkSession, table: str) -> int | None:
    """Highest recorded version, or None when nothing was recorded."""
    name = history_table(table)
    if not spark.catalog.tableExists(name):
        return None
    row = spark.table(name).agg({"version": "max"}).first()
    return None if row[0] is None else int(row[0])
