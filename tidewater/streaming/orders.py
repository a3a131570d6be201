"""Starting state for the streamed order upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.streaming.keyed import create_keyed_table, upsert_latest


def seed_orders_table(snapshot: DataFrame, table: str) -> None:
    """Create the keyed orders table from the snapshot; snapshot rows carry change_seq -1.

    Any streamed change (change_seq >= 0) therefore outranks the snapshot value.
    """
    spark = snapshot.sparkSession
    create_keyed_table(spark, table, "order_id BIGINT, customer_name STRING, product STRING, quantity INT, "
                                     "price DOUBLE, change_seq BIGINT")
    rows = snapshot.select("order_id", "customer_name", "product", "quantity", "price",
                           F.lit(-1).cast("bigint").alias("change_seq"))
    upsert_latest(rows, table, ["order_id"], ["change_seq"])
