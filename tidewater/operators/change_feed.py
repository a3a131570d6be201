"""Row changes of a table under append and merge batches, for tables that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.replay import VALUE_COLUMNS, batch_events, effective_changes, repeated

INSERT, OLD, NEW = "insert", "update_before", "update_after"


def merge_matches(snapshot: DataFrame, appends: DataFrame, merges: DataFrame, key: str) -> DataFrame:
    """One row per id and batch with the number of rows that the batch ``found`` and the ``next_merge`` of the id.

    Counts per id and batch suffice, so a window holds at most one row per batch.
    """
    in_order = Window.partitionBy(key).orderBy("batch_no")
    earlier, later = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    is_merge, zero = F.col("merge") == 1, F.lit(0)
    counted = batch_events(snapshot, appends, merges, key).withColumns({
        "given": F.coalesce(F.sum(F.col("snap") + F.col("n_app")).over(earlier), zero),
        "next_merge": F.first(F.when(is_merge, F.col("batch_no")), ignorenulls=True).over(later),
    })
    # A merge that finds no row inserts one, which the later merges find.
    made = F.coalesce(F.max(F.when(is_merge & (F.col("given") == 0), 1).otherwise(0)).over(earlier), zero)
    return counted.withColumn("found", F.col("given") + made).select(key, "batch_no", "n_app", "merge", "found", "next_merge")


def batch_counts(snapshot: DataFrame, changes: DataFrame, key: str = "order_id") -> DataFrame:
    """``batch_no``, ``inserted`` and ``updated``: the rows that each batch adds to the table and those that it matches."""
    updated = F.col("merge") * F.col("found")
    inserted = F.col("n_app") + F.when((F.col("merge") == 1) & (F.col("found") == 0), 1).otherwise(0)
    matches = merge_matches(snapshot, *effective_changes(changes, key), key)
    return matches.where("batch_no > 0").groupBy("batch_no").agg(F.sum(inserted).alias("inserted"), F.sum(updated).alias("updated"))


def change_feed(snapshot: DataFrame, changes: DataFrame, key: str = "order_id", value_columns=VALUE_COLUMNS) -> DataFrame:
    """Every row that the batches insert, and the old and new image of every row that they update.

    All batches are read in one pass. A row keeps its values until the next merge of its id,
    which then has as many old and new images as the table had rows of that id.
    """
    cols = [key, *value_columns]
    appends, merges = effective_changes(changes, key)
    timeline = merge_matches(snapshot, appends, merges, key).drop("n_app")
    is_merge, zero = F.col("merge") == 1, F.lit(0)
    written = snapshot.select(F.lit(0).alias("batch_no"), *cols).unionByName(appends.select("batch_no", *cols)).unionByName(merges.select("batch_no", *cols))
    found_some = is_merge & (F.col("found") > 0)
    images = F.array(
        F.struct(F.nullif(F.col("batch_no"), zero).alias("batch_no"), F.when(found_some, NEW).otherwise(INSERT).alias("change_type")),
        F.struct(F.col("next_merge").alias("batch_no"), F.lit(OLD).alias("change_type")))
    fed = written.join(timeline, [key, "batch_no"]).select(
        F.explode(images).alias("image"), *cols, F.when(found_some, F.col("found")).otherwise(1).alias("copies"))
    fed = fed.where("image.batch_no is not null").select(F.col("image.batch_no").cast("int").alias("batch_no"), "image.change_type", *cols, "copies")
    return repeated(fed, key)


def apply_change_feed(rows: DataFrame, feed: DataFrame, key: str = "order_id") -> DataFrame:
    """``rows`` after the changes of ``feed``: inserted rows and new images come in, old images go out."""
    gain = F.when(F.col("change_type") == OLD, -1).otherwise(1)
    counted = rows.withColumn("copies", F.lit(1)).unionByName(feed.select(*rows.columns, gain.alias("copies")))
    return repeated(counted.groupBy(*rows.columns).agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0), key)
