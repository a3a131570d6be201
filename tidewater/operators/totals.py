"""Totals per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def money_sum(c) -> Column:
    """Exact sum of two-decimal amounts, returned as DOUBLE.

    Summing as DECIMAL makes the total independent of row and partition order;
    nulls are ignored and an all-null group gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(18,2)")).cast("double")


def category_totals(df: DataFrame, by, amount: str = "amount") -> DataFrame:
    """``total_amount`` (sum of non-null amounts) and ``record_count`` (all rows) per group.

    Group keys are compared exactly and null forms one group. Spark aggregates
    partially before the shuffle, so a hot group costs one row per map task.
    """
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        money_sum(amount).alias("total_amount"),
        F.count(F.lit(1)).alias("record_count"),
    )


def window_totals(entries: DataFrame, windows: DataFrame, by: str, day: str = "day", amount: str = "amount") -> DataFrame:
    """Totals per group over the days from ``start_date`` to ``end_date`` of each row of ``windows``.

    The totals up to a window's end less those up to the day before its start: two lookups a
    group, however long the window. Groups without entries in a window have no row.
    """
    daily = entries.groupBy(day, by).agg(F.sum(F.col(amount).cast("decimal(18,2)")).alias("total"), F.count(amount).alias("n_amounts"), F.count(F.lit(1)).alias("n"))
    ends = windows.select(*windows.columns, F.explode(F.array(
        F.struct(F.col("end_date").alias("at"), F.lit(1).alias("sign")), F.struct(F.date_sub("start_date", 1).alias("at"), F.lit(-1).alias("sign")))).alias("edge"))
    low, high = ends.agg(F.min("edge.at"), F.max("edge.at")).first()
    in_order = Window.partitionBy(by).orderBy(day)
    sums = {name: F.sum(name).over(in_order) for name in ("total", "n_amounts", "n")}
    until = F.least(F.coalesce(F.date_sub(F.lead(day).over(in_order), 1), F.lit(high)), F.lit(high))
    running = daily.where(F.col(day).isNotNull()).withColumns(sums | {"since": F.greatest(F.col(day), F.lit(low)), "until": until})
    running = running.where("since <= until").select(F.explode(F.sequence("since", "until")).alias("at"), by, *sums)
    signed = lambda name: F.sum(F.when(F.col("edge.sign") == 1, F.col(name)).otherwise(-F.col(name)))
    joined = ends.join(running, F.col("edge.at") == running["at"])
    found = joined.groupBy(*windows.columns, by).agg(signed("total").alias("total"), signed("n_amounts").alias("n_amounts"), signed("n").alias("record_count"))
    total = F.when(F.col("n_amounts") > 0, F.col("total")).cast("double").alias("total_amount")
    return found.where("record_count > 0").select(*windows.columns, by, total, "record_count")
