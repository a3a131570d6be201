"""Latest-row and copy deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__tidewater_rank"


def _desc(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c).desc_nulls_last()


def deduplicate_by_key(df: DataFrame, key_columns, order_column, tie_breakers=()) -> DataFrame:
    """Keep the row with the greatest ``order_column`` per key.

    Null order values rank last and null keys form one group; ``tie_breakers``
    (also descending) settle ties. Column expressions may be passed for custom
    orderings. An empty key list keeps one row for the whole input.

    ``row_number() == 1`` lets Spark insert a partial top-1 before the shuffle,
    so a key holding a large share of the rows is reduced map-side.
    """
    keys = [key_columns] if isinstance(key_columns, str) else list(key_columns)
    orders = [_desc(order_column)] + [_desc(c) for c in tie_breakers]
    window = Window.partitionBy(*keys).orderBy(*orders) if keys else Window.orderBy(*orders)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def drop_redelivered(df: DataFrame, id_column: str, identical: bool = True) -> DataFrame:
    """Drop re-delivered copies so that each ``id_column`` value occurs once.

    When rows sharing an id are whole copies (``identical``), a ``distinct`` over
    the columns at hand is the same thing and runs as a hash aggregation with a
    map-side combine; project first so that only the needed columns are hashed
    and shuffled. Otherwise one arbitrary row per id is kept.
    """
    return df.distinct() if identical else df.dropDuplicates([id_column])
