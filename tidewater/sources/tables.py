"""Scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.json import json_entries


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a managed or external catalog table by name."""
    return spark.table(table)


def ordered_scan(spark: SparkSession, table: str, by) -> DataFrame:
    """Read a table sorted ascending by ``by`` (a global, range-partitioned sort)."""
    by = [by] if isinstance(by, str) else list(by)
    return spark.table(table).orderBy(*[F.col(c).asc() for c in by])


def json_document_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one JSON document.

    Returns ``file_name``, ``document`` (the whole text, lines joined as stored),
    ``parsed`` (true when the text is one JSON object) and ``entries`` (distinct
    top-level keys with their last values as text). Files are parsed on the
    executors; nothing is collected to the driver.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("document")
    )
    return docs.withColumns({
        "entries": json_entries("document"),
    }).withColumn("parsed", F.col("entries").isNotNull())


def partitioned_table_scan(spark: SparkSession, table: str, path: str, schema: StructType,
                           partition_by, partitions=None) -> DataFrame:
    """Expose existing partition folders under ``path`` as a table and read it.

    With ``partitions=None`` every folder is registered (``RECOVER PARTITIONS``);
    otherwise only the listed partitions, each a dict of partition column to
    value, are added. Partition columns keep the types declared in ``schema``
    (a ``run_date`` string stays a string rather than being inferred as a date).
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'"
    )
    if partitions is None:
        spark.catalog.recoverPartitions(table)
    else:
        specs = []
        for spec in partitions:
            inner = ", ".join(f"`{k}` = '{str(v)}'" for k, v in spec.items())
            specs.append(f"PARTITION ({inner})")
        if specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
    return spark.table(table)
