"""The orders table after a sequence of append and merge batches, in one pass.

Applying batches one write at a time is what the table job does; reports that
only need the final content can compute it directly. For each order id the
history is: an optional snapshot row, appended rows (each batch adds rows with no
key check) and merges (every row with the id takes the change's values, or one
row is inserted when none exists). The final rows of an id are therefore:

* no merge: the snapshot row and every appended row;
* last merge in batch ``m``: ``N`` copies of that merge's values, where ``N`` is
  the number of rows the id had just before ``m`` (at least one), followed by the
  rows appended after ``m``.

``N`` equals ``snapshot + appends before m + inserted``, where ``inserted`` is 1
when the first merge met no row (no snapshot row and nothing appended before it).
All counts come from per-(id, batch) aggregates, so the window per id holds at
most one row per batch, whatever the number of rows of a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dedup import deduplicate_by_key

VALUE_COLUMNS = ("customer_name", "product", "quantity", "price")


def effective_changes(changes: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """``(appends, merges)``: null keys skipped, each change_seq once, merges reduced per key.

    Rows sharing a change_seq are whole copies, so a ``distinct`` applies each change once.
    """
    usable = changes.where(F.col(key).isNotNull()).distinct()
    appends = usable.where(F.col("batch_kind") == "append")
    merges = deduplicate_by_key(usable.where(F.col("batch_kind") == "merge"), ["batch_no", key], "change_seq")
    return appends, merges


def batch_events(snapshot: DataFrame, appends: DataFrame, merges: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per id and batch: rows of the snapshot (batch 0), rows appended, whether it was merged."""
    none, one = F.lit(0), F.lit(1)
    return (
        snapshot.select(key, none.alias("batch_no"), one.alias("snap"), none.alias("n_app"), none.alias("merge"))
        .unionByName(appends.groupBy(key, "batch_no").agg(F.count(one).alias("n_app"))
                     .select(key, "batch_no", none.alias("snap"), "n_app", none.alias("merge")))
        .unionByName(merges.select(key, "batch_no", none.alias("snap"), none.alias("n_app"), one.alias("merge")))
        .groupBy(key, "batch_no")
        .agg(F.sum("snap").alias("snap"), F.sum("n_app").alias("n_app"), F.max("merge").alias("merge"))
    )


def repeated(rows: DataFrame, key: str, copies_per_task: int = 1_000_000) -> DataFrame:
    """Each row as often as its column ``copies`` says.

    The copies are split into chunks and these are spread over tasks before they are
    expanded, so one row repeated very often is written by many tasks.
    """
    chunk = F.lit(int(copies_per_task))
    return (rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), ((F.col("copies") - 1) / chunk).cast("long"))))
            .repartition(key, "chunk")
            .withColumn("n", F.least(chunk, F.col("copies") - F.col("chunk") * chunk))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
            .drop("chunk", "n", "copy", "copies"))


def replay_order_changes(snapshot: DataFrame, changes: DataFrame, key: str = "order_id",
                         value_columns=VALUE_COLUMNS, copies_per_task: int = 1_000_000) -> DataFrame:
    """Final table rows with ``last_batch``, the batch that last wrote each row (0 = snapshot)."""
    cols = [key, *value_columns]
    appends, merges = effective_changes(changes, key)
    events = batch_events(snapshot, appends, merges, key)
    per_id = Window.partitionBy(key)
    marked = events.withColumns({
        "m": F.max(F.when(F.col("merge") == 1, F.col("batch_no"))).over(per_id),
        "f": F.min(F.when(F.col("merge") == 1, F.col("batch_no"))).over(per_id),
    })
    per_key = marked.groupBy(key).agg(
        F.first("m").alias("m"),
        F.max("snap").alias("snap"),
        F.sum(F.when(F.col("batch_no") < F.col("m"), F.col("n_app")).otherwise(0)).alias("before_m"),
        F.sum(F.when(F.col("batch_no") < F.col("f"), F.col("n_app")).otherwise(0)).alias("before_f"),
    ).withColumn(
        "copies",
        F.col("snap") + F.col("before_m")
        + F.when((F.col("snap") == 0) & (F.col("before_f") == 0), 1).otherwise(0),
    )

    last_merges = merges.join(per_key.where(F.col("m").isNotNull()), on=key).where(F.col("batch_no") == F.col("m"))
    merged = repeated(last_merges.select(*cols, F.col("batch_no").alias("last_batch"), "copies"), key, copies_per_task)
    later_appends = (
        appends.join(per_key.select(key, "m"), on=key, how="left")
        .where(F.col("m").isNull() | (F.col("batch_no") > F.col("m")))
        .select(*cols, F.col("batch_no").alias("last_batch"))
    )
    kept_snapshot = (
        snapshot.join(per_key.where(F.col("m").isNotNull()).select(key), on=key, how="left_anti")
        .select(*cols, F.lit(0).alias("last_batch"))
    )
    return kept_snapshot.unionByName(later_appends).unionByName(merged)
