"""Exact nearest-rank percentiles per group without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import keep

_PART = "__tidewater_part"


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents=(50, 95),
                             partitions: int | None = None) -> DataFrame:
    """Per group: ``n_values`` and, for each q in ``percents``, the smallest value ``v`` with
    at least q% of the group's values at most ``v`` (column ``p<q>``).

    The work is a distributed prefix sum: values are counted per (group, value),
    range-partitioned by (group, value) so that a group with very many distinct
    values spans several tasks, counted cumulatively inside each task, and
    shifted by the totals of the earlier tasks of the same group. Comparisons
    use integer arithmetic (``cum * 100 >= n * q``).
    """
    spark = values.sparkSession
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("k"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept, as another run of the range partitioning may cut elsewhere.
    ranged = keep(counts.repartitionByRange(n_parts, group, value).withColumn(_PART, F.spark_partition_id()))
    within = Window.partitionBy(_PART, group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("local_cum", F.sum("k").over(within))
    totals = ranged.groupBy(_PART, group).agg(F.sum("k").alias("part_total"))
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumns({
        "offset": F.coalesce(F.sum("part_total").over(earlier), F.lit(0)),
        "n": F.sum("part_total").over(Window.partitionBy(group)),
    }).drop("part_total")
    ranked = local.join(offsets, [_PART, group]).withColumn("cum", F.col("offset") + F.col("local_cum"))
    aggs = [F.max("n").alias("n_values")]
    for q in percents:
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("n") * q, F.col(value))).alias(f"p{q}"))
    return ranked.groupBy(group).agg(*aggs)
