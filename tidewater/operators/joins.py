"""Helpers for joining a small batch with a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    Later uses read the files, not the plan that made them, and Spark knows
    their size in bytes when it chooses how to join them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def existing_keys(table_keys: DataFrame, batch_keys: DataFrame, keys) -> DataFrame:
    """The batch keys that already occur in a large table; at most as many rows as the batch has."""
    keys = list(keys)
    return table_keys.select(*keys).join(batch_keys.select(*keys).distinct(), on=keys, how="left_semi").distinct()
