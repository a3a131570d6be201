"""Applying a declared schema and routing rows that break it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def split_by(df: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)`` where a null ``keep`` counts as rejected; together they are ``df``."""
    flag = F.coalesce(keep, F.lit(False))
    return df.where(flag), df.where(~flag)


def typed_ingest(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``schema``; rows with a null in a required field are quarantined.

    Returns ``(typed, quarantine)``. ``typed`` has exactly the declared columns in
    declared order, with required fields guarded by ``raise_error`` so a null can
    never be written into a not-null field. ``quarantine`` keeps the raw rows.
    """
    required = [f.name for f in schema.fields if not f.nullable]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    good, quarantine = split_by(df, complete)
    columns = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.when(value.isNull(), F.raise_error(F.lit(f"null in required field {field.name}"))).otherwise(value)
        columns.append(value.alias(field.name))
    typed = good.select(*columns)
    return typed, quarantine
