"""Keyed upsert with update-all and insert-all semantics, as a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import existing_keys

_HIT = "__tidewater_matched"
ACTION = "__tidewater_action"


def _src(name: str) -> str:
    return f"__tidewater_src_{name}"


def _match(target: DataFrame, source: DataFrame, keys) -> object:
    return reduce(lambda a, b: a & b, [target[k] == source[_src(k)] for k in keys])


def check_unambiguous(target: DataFrame, source: DataFrame, keys) -> None:
    """Fail when a target row would match more than one source row.

    Null keys never match, so only non-null source keys that occur twice and are
    present in the target count.
    """
    keys = list(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = source.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    clash = repeated.join(target.select(*keys), on=keys, how="left_semi")
    if clash.limit(1).count() > 0:
        sample = clash.limit(5).collect()
        raise ValueError(f"several source rows match one target row for keys {[tuple(r) for r in sample]}")


def matched_partitions(target: DataFrame, source: DataFrame, keys, partition_by) -> DataFrame:
    """The partitions that a merge changes: those of matched target rows and those of the source's rows."""
    matched = target.join(source.select(*keys).distinct(), list(keys), "left_semi")
    return matched.select(*partition_by).union(source.select(*partition_by)).distinct()


def upsert_rows(target: DataFrame, source: DataFrame, keys, check: bool = True) -> DataFrame:
    """The target after a merge of ``source`` on ``keys``.

    * A target row whose key equals a source key takes every source column, nulls
      included (no per-column coalesce).
    * Source rows with no matching target row are inserted, all of them, including
      rows with null keys (null keys never match) and repeated new keys.
    * Other target rows, repeated keys included, stay as they are.

    The updates are a left join of the target to the source, so repeated target
    keys are each updated. Spark broadcasts the source if its size in bytes allows;
    stage a computed source first, so that it is evaluated once and its size is known.
    The output carries an ``ACTION`` column (``keep``, ``update`` or ``insert``) for
    write metrics; callers drop it before storing.
    """
    keys = list(keys)
    columns = target.columns
    if check:
        check_unambiguous(target, source, keys)
    src = source.select(*[F.col(c).alias(_src(c)) for c in columns]).withColumn(_HIT, F.lit(True))
    joined = target.join(src, on=_match(target, src, keys), how="left")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    updated = joined.select(
        *[F.when(hit, F.col(_src(c))).otherwise(target[c]).alias(c) for c in columns],
        F.when(hit, F.lit("update")).otherwise(F.lit("keep")).alias(ACTION),
    )
    inserted = source.select(*columns).join(existing_keys(target, source, keys), keys, "left_anti").select(*columns)
    return updated.unionByName(inserted.withColumn(ACTION, F.lit("insert")))
