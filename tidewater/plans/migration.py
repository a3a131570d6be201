"""Moving a database: every table is copied, and every copy compared with its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tidewater.sinks.tables import partition_columns, write_managed

REPORT = "migration_report"
REPORT_DDL = "table_name string, source_rows long, target_rows long, missing_rows long, extra_rows long, verified boolean"


def comparable(df: DataFrame) -> list[Column]:
    """The columns of ``df`` as values that can be grouped and hashed; nested ones as JSON text."""
    as_text = lambda name: F.when(F.col(name).isNotNull(), F.to_json(F.struct(name), {"ignoreNullFields": "false"}))
    return [(F.col(f"`{f.name}`") if isinstance(f.dataType, AtomicType) else as_text(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema)]


def digest(df: DataFrame) -> tuple[int, tuple]:
    """``(rows, sums)``: the number of rows, and the sums of two hashes of each. Equal tables have equal digests.

    The sums don't depend on the order of rows, and need no shuffle of them.
    """
    values = [part for i in range(len(df.columns)) for part in (F.col(f"c{i}").isNull(), F.col(f"c{i}"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    rows, *found = df.select(*comparable(df)).agg(F.count(F.lit(1)), *sums).first()
    return rows, tuple(found)


def row_differences(source: DataFrame, copy: DataFrame) -> tuple[int, int]:
    """Rows of ``source`` without a counterpart in ``copy``, and the reverse.

    Null equals null and NaN equals NaN; a repeated row needs as many counterparts.
    """
    both = source.select(*comparable(source), F.lit(1).alias("n")).union(copy.select(*comparable(copy), F.lit(-1)))
    left = both.groupBy(*[f"c{i}" for i in range(len(source.columns))]).agg(F.sum("n").alias("n"))
    return left.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0))).first()[:]


def compare_tables(spark: SparkSession, source: str, copy: str) -> tuple[int, int, int, int, bool]:
    """``(source rows, copied rows, missing rows, extra rows, verified)`` of a stored table and its copy.

    Rows are matched one by one only where the digests differ.
    """
    old, new = spark.table(source), spark.table(copy)
    shape = lambda df, table: ([(f.name, f.dataType) for f in df.schema], partition_columns(spark, table))
    same_shape = shape(old, source) == shape(new, copy)
    (old_rows, old_sums), (new_rows, new_sums) = digest(old), digest(new)
    if (old_rows, old_sums) == (new_rows, new_sums):
        missing, extra = 0, 0
    elif [f.dataType for f in old.schema] == [f.dataType for f in new.schema]:
        missing, extra = row_differences(old, new)
    else:
        missing, extra = old_rows, new_rows
    return old_rows, new_rows, missing, extra, same_shape and missing == extra == 0


def migrate_database(spark: SparkSession, source: str, target: str, location: str | None = None) -> DataFrame:
    """Copy every table of ``source`` to a managed table of ``target`` and report on each.

    ``target`` is created if absent, at ``location`` if given. Verified tables are noted in a report
    table there. A repeated call copies only the others, so it goes on where a stopped one left off.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}" + (f" LOCATION '{location}'" if location else ""))
    report = f"{target}.{REPORT}"
    done = {r["table_name"]: tuple(r) for r in spark.table(report).collect()} if spark.catalog.tableExists(report) else {}
    rows = []
    for name in sorted(t.name for t in spark.catalog.listTables(source) if t.tableType in ("MANAGED", "EXTERNAL") and t.name != REPORT):
        if name not in done:
            old, new = f"{source}.{name}", f"{target}.{name}"
            write_managed(spark.table(old), new, partition_by=partition_columns(spark, old))
            found = (name, *compare_tables(spark, old, new))
            if found[-1]:
                spark.createDataFrame([found], REPORT_DDL).coalesce(1).write.format("parquet").mode("append").saveAsTable(report)
            done[name] = found
        rows.append(done[name])
    return spark.createDataFrame(rows, REPORT_DDL)
