"""Keyed tables maintained from micro-batches.

A keyed table is Parquet, partitioned by ``key_bucket`` (a hash of the key or of a
part of it), so a micro-batch rewrites only the buckets its keys fall in. Each bucket rewrite is
computed from the old bucket plus the batch, staged, then swapped in with a
dynamic partition overwrite; replaying a batch gives the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import deduplicate_by_key
from tidewater.sinks.tables import overwrite_partitions, remove_staged, staging_path

BUCKET = "key_bucket"
BUCKETS = 16
_COUNT = "tidewater.buckets"
_BY = "tidewater.bucket_by"


def bucket_of(keys, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def create_keyed_table(spark: SparkSession, table: str, schema_ddl: str, buckets: int = BUCKETS, bucket_by=()) -> None:
    """Create an empty keyed table with the given columns plus ``key_bucket``.

    Choose ``buckets`` by the table's expected size: a micro-batch rewrites those that its keys fall in.
    Where a batch changes few values of some key columns, such as the latest days, name these in
    ``bucket_by``, and it rewrites few buckets.
    """
    by = f", '{_BY}' = '{','.join(bucket_by)}'" if bucket_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, {BUCKET} INT) USING parquet "
              f"PARTITIONED BY ({BUCKET}) TBLPROPERTIES ('{_COUNT}' = '{buckets}'{by})")


def upsert_latest(batch: DataFrame, table: str, keys, order=None) -> None:
    """Merge ``batch`` into ``table``, keeping per key the row that ranks highest by ``order``.

    ``order`` is a list of column names (descending, nulls last) or sort
    expressions; an incoming row that ranks below the stored one never replaces
    it, so late or re-delivered rows change nothing. Without ``order`` (or on a
    tie) the incoming row wins, which replaces keys by their newest value.
    """
    spark = batch.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    target = spark.table(table)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    by = properties[_BY].split(",") if _BY in properties else keys
    incoming = batch.withColumn(BUCKET, bucket_of(by, int(properties[_COUNT]))).select(*target.columns)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = target.where(F.col(BUCKET).isin(touched))
    both = current.withColumn(_INCOMING, F.lit(0)).unionByName(incoming.withColumn(_INCOMING, F.lit(1)))
    ranking = [*(order or []), F.col(_INCOMING).desc()]
    merged = deduplicate_by_key(both, keys, ranking[0], ranking[1:]).drop(_INCOMING)
    stage = staging_path(spark, "upsert")
    merged.write.parquet(stage)
    overwrite_partitions(spark.read.schema(target.schema).parquet(stage), table,
                         expected=[str(b) for b in touched])
    remove_staged(spark, stage)


_INCOMING = "__tidewater_incoming"
