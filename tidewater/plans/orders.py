"""The orders table: create from a snapshot, then apply append and merge batches.

The table is stored as its rows after some batch and the changes of the batches since.
A batch thus writes its own rows only, however large the table is. Readers get both
resolved; from time to time the result becomes the new stored rows.

The writes of a call are recorded in the write history at once, after the changes are
stored. A call that stops before that is simply repeated, which stores the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from tidewater.operators.change_feed import batch_counts, change_feed
from tidewater.operators.dedup import deduplicate_by_key
from tidewater.operators.ingest import typed_ingest
from tidewater.operators.joins import existing_keys
from tidewater.operators.replay import effective_changes, replay_order_changes
from tidewater.operators.stamping import stamp_load_time
from tidewater.session import Workspace, new_workspace
from tidewater.sinks.history import last_version, record_writes, write_history
from tidewater.sinks.tables import clear_partitions, existing_partitions, merge_upsert, overwrite_partitions, table_append, write_managed
from tidewater.sources.tables import ordered_scan, read_source

ORDER_COLUMNS = ["order_id", "customer_name", "product", "quantity", "price"]
KEY = "order_id"
LOADED_AT = "order_date"
AS_OF = "as_of_batch"

ORDER_SCHEMA = StructType([
    StructField("order_id", LongType(), False),
    StructField("customer_name", StringType(), True),
    StructField("product", StringType(), True),
    StructField("quantity", IntegerType(), True),
    StructField("price", DoubleType(), True),
])


class OrdersTable:
    """An orders table in the catalog; ``table`` holds its rows as of one batch, ``changes`` those of later ones."""

    def __init__(self, spark: SparkSession, table: str, compact_after: int = 20):
        self.spark, self.table, self.changes, self.compact_after = spark, table, f"{table}_changes", compact_after

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def create(self, snapshot: DataFrame) -> None:
        rows = stamp_load_time(snapshot.select(*ORDER_COLUMNS), LOADED_AT).withColumn(AS_OF, F.lit(0))
        write_managed(rows.select(*rows.columns[:-1]).limit(0).select(
            F.lit(0).cast("long").alias("change_seq"), F.lit("").alias("batch_kind"), "*", F.lit(0).alias("batch_no")), self.changes, partition_by="batch_no")
        write_managed(rows, self.table, partition_by=AS_OF, history={"version": 0})

    def as_of(self) -> int:
        return max(int(value) for value, in existing_partitions(self.spark, self.table))

    def stored(self) -> tuple[DataFrame, DataFrame]:
        """The rows as of the last compaction, and the changes since."""
        as_of = self.as_of()
        return self.spark.table(self.table).where(F.col(AS_OF) == as_of).drop(AS_OF), self.spark.table(self.changes).where(F.col("batch_no") > as_of)

    def content(self) -> DataFrame:
        return replay_order_changes(*self.stored(), value_columns=[*ORDER_COLUMNS[1:], LOADED_AT]).drop("last_batch")

    def apply(self, changes: DataFrame, batches: dict[int, str]) -> None:
        """Store the changes of ``batches`` (number to kind) and record one write for each, in order."""
        appends, merges = effective_changes(changes.select("change_seq", "batch_no", "batch_kind", *ORDER_COLUMNS).where(F.col("batch_no").isin(list(batches))), KEY)
        overwrite_partitions(stamp_load_time(appends.unionByName(merges), LOADED_AT), self.changes, expected=[str(b) for b in batches])
        rows, since = self.stored()
        met = existing_keys(rows, since.where(F.col("batch_no").isin(list(batches))), [KEY])
        counts = {r.batch_no: (r.inserted, r.updated) for r in batch_counts(rows.join(met, KEY, "left_semi"), since, KEY).collect()}
        version = last_version(self.spark, self.table) + 1
        record_writes(self.spark, self.table, [(version + n, kind.upper(), batch, *counts.get(batch, (0, 0)), 0) for n, (batch, kind) in enumerate(sorted(batches.items()))])
        if len([value for value, in existing_partitions(self.spark, self.changes) if int(value) > self.as_of()]) >= self.compact_after:
            self.compact(max(batches))

    def compact(self, batch: int) -> None:
        """Store the table's rows as of ``batch``, its last one. They count from when their partition is registered."""
        old = self.as_of()
        overwrite_partitions(self.content().withColumn(AS_OF, F.lit(batch)), self.table, cluster=False)
        clear_partitions(self.spark, self.table, [{AS_OF: old}], self.spark.table(self.table))


def run_lifecycle(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, table: str,
                  kinds=("append", "merge"), quarantine: str | None = None, compact_after: int = 20) -> OrdersTable:
    """Create ``table`` from ``snapshot`` and apply every change batch in ``batch_no`` order.

    Rows with a null ``order_id`` are written to ``quarantine`` (when given) and
    skipped; each ``change_seq`` applies once; a merge keeps the greatest
    ``change_seq`` per order id. Batches already in the history are skipped, so
    calling this again after a stop, or when new batches have come, goes on from there.
    """
    orders = OrdersTable(spark, table, compact_after)
    if quarantine is not None:
        write_managed(changes.where(F.col(KEY).isNull()), quarantine)
    if last_version(spark, table) is None or not orders.exists():
        orders.create(snapshot)
    done = write_history(spark, table).agg(F.max("batch_no")).first()[0]
    pending = {r["batch_no"]: r["batch_kind"] for r in changes.select("batch_no", "batch_kind").distinct().collect()
               if r["batch_kind"] in kinds and (done is None or r["batch_no"] > done)}
    if pending:
        orders.apply(changes, pending)
    return orders


def _sources(spark, data_dir):
    return read_source(spark, data_dir, "shop_orders"), read_source(spark, data_dir, "order_batches")


def orders_lifecycle_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Create the orders table, apply all change batches in order, return the final rows.

    Given the workspace of an earlier call, it applies the batches that are not in the table yet.
    """
    ws = workspace or new_workspace(spark, "orders_lifecycle_job")
    snapshot, changes = _sources(spark, data_dir)
    orders = run_lifecycle(spark, snapshot, changes, ws.table("orders"),
                           quarantine=ws.table("order_changes_quarantine"))
    return orders.content()


def write_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write history of the orders table after the full lifecycle."""
    ws = new_workspace(spark, "write_history_report")
    snapshot, changes = _sources(spark, data_dir)
    orders = run_lifecycle(spark, snapshot, changes, ws.table("orders"))
    return write_history(spark, orders.table).drop("rows_removed")


def append_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the orders table and apply only the append batches (no key check)."""
    ws = new_workspace(spark, "append_order_batches")
    snapshot, changes = _sources(spark, data_dir)
    orders = run_lifecycle(spark, snapshot, changes, ws.table("orders"), kinds=("append",))
    return orders.content().select(*ORDER_COLUMNS)


def batch_source(changes: DataFrame, batch_no: int) -> DataFrame:
    """The rows that one batch merges: the greatest change_seq of each order id, and all rows without one."""
    batch = changes.where(F.col("batch_no") == batch_no).distinct()
    keyed = deduplicate_by_key(batch.where(F.col(KEY).isNotNull()), [KEY], "change_seq")
    return keyed.unionByName(batch.where(F.col(KEY).isNull()))


def appended_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rows of all append batches at once to a plain catalog table of the snapshot."""
    table = new_workspace(spark, "appended_orders").table("orders")
    snapshot, changes = _sources(spark, data_dir)
    write_managed(snapshot.select(*ORDER_COLUMNS), table)
    table_append(effective_changes(changes, KEY)[0].select(*ORDER_COLUMNS), table)
    return spark.table(table)


def merge_order_changes(spark: SparkSession, data_dir: str, batch_no: int = 2) -> DataFrame:
    """Upsert one batch into the snapshot on order_id (update-all, insert-all).

    The batch is reduced to its greatest change_seq per order id; rows with a
    null order id stay in the source and are inserted. The ambiguity check runs
    before anything is written.
    """
    table = new_workspace(spark, "merge_order_changes").table("orders")
    snapshot, changes = _sources(spark, data_dir)
    write_managed(snapshot.select(*ORDER_COLUMNS), table)
    merge_upsert(batch_source(changes, batch_no), table, [KEY])
    return spark.table(table)


def final_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table content after all batches, computed in one pass (no writes)."""
    snapshot, changes = _sources(spark, data_dir)
    return replay_order_changes(snapshot, changes)


def orders_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row change that the batches make to the orders table, with old and new values."""
    return change_feed(*_sources(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, quantity and revenue per product in the final orders table."""
    orders = final_orders(spark, data_dir)
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    revenue = F.when(both, F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(18,2)"))
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(revenue).cast("double").alias("revenue"),
    )


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one row of the final table, with their value variants."""
    orders = final_orders(spark, data_dir)
    variant = F.struct(*[F.col(c) for c in ORDER_COLUMNS[1:]])
    per_variant = orders.groupBy(KEY, variant.alias("v")).agg(F.count(F.lit(1)).alias("k"))
    return per_variant.groupBy(KEY).agg(
        F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")).where(F.col("n_rows") > 1)


def ordered_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order snapshot sorted ascending by order_id (through a catalog table)."""
    ws = new_workspace(spark, "ordered_orders_scan")
    table = ws.table("orders")
    write_managed(read_source(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS), table)
    return ordered_scan(spark, table, KEY)


def stamp_batch_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all change batches in one write, which gives them one load time (``order_date``)."""
    ws = new_workspace(spark, "stamp_batch_load_time")
    changes = read_source(spark, data_dir, "order_batches")
    loaded = write_managed(stamp_load_time(changes), ws.table("order_batches_loaded"), partition_by="batch_no")
    return loaded.select(*changes.columns, "order_date")


def typed_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows cast to the declared order schema; null order ids are quarantined."""
    ws = new_workspace(spark, "typed_order_ingest")
    schema = StructType([StructField("change_seq", LongType(), True), StructField("batch_no", IntegerType(), True),
                         *ORDER_SCHEMA.fields])
    typed, quarantine = typed_ingest(read_source(spark, data_dir, "order_batches"), schema)
    write_managed(quarantine, ws.table("order_changes_quarantine"))
    return typed


def order_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: raw rows, re-delivered copies, null keys, superseded and effective changes."""
    changes = read_source(spark, data_dir, "order_batches")
    raw = changes.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_rows"), F.max("batch_kind").alias("batch_kind"))
    distinct = changes.select("change_seq", "batch_no", KEY).distinct().groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col(KEY).isNull(), 1)).alias("n_null_keys"),
        F.count_distinct(KEY).alias("n_effective"),
    )
    return raw.join(distinct, "batch_no").select(
        "batch_no", "batch_kind", "n_rows",
        (F.col("n_rows") - F.col("n_changes")).alias("n_repeats"),
        "n_null_keys",
        (F.col("n_changes") - F.col("n_null_keys") - F.col("n_effective")).alias("n_superseded"),
        "n_effective",
    )


def top_customers_by_spend(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The customers with the largest snapshot order value, names trimmed and case-folded."""
    from tidewater.functions.text import fold_key
    orders = read_source(spark, data_dir, "shop_orders").withColumn("customer", fold_key("customer_name"))
    orders = orders.where(F.col("customer").isNotNull() & (F.col("customer") != ""))
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    spend = F.when(both, F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(18,2)"))
    per_customer = orders.groupBy("customer").agg(
        F.coalesce(F.sum(spend), F.lit(0)).cast("double").alias("spend"), F.count(F.lit(1)).alias("n_orders"))
    ranked = per_customer.orderBy(F.col("spend").desc(), F.col("customer").asc()).limit(top)
    from pyspark.sql import Window
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer").asc()))) \
        .select(F.col("rank").cast("int"), "customer", "spend", "n_orders")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customer names per product (HLL sketch per product)."""
    from tidewater.operators.sketches import approx_distinct
    orders = read_source(spark, data_dir, "shop_orders")
    return orders.groupBy("product").agg(approx_distinct("customer_name").alias("approx_customers"))


# Expected-result SQL (DuckDB, over the source tables as views) for the exact order reports.
ORDERS_BY_ID_SQL = "SELECT order_id, customer_name, product, quantity, price FROM shop_orders ORDER BY order_id"

ORDER_SNAPSHOT_SQL = "SELECT order_id, customer_name, product, quantity, price FROM shop_orders"

TYPED_ORDER_CHANGES_SQL = """
SELECT change_seq, batch_no, order_id, customer_name, product, quantity, price
FROM order_batches WHERE order_id IS NOT NULL
"""

ORDER_BATCH_QUALITY_SQL = """
WITH raw AS (SELECT batch_no, COUNT(*) AS n_rows, MAX(batch_kind) AS batch_kind FROM order_batches GROUP BY batch_no),
c AS (SELECT batch_no, COUNT(*) AS n_changes, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null_keys,
             COUNT(DISTINCT order_id) AS n_effective
      FROM (SELECT DISTINCT * FROM order_batches) GROUP BY batch_no)
SELECT raw.batch_no, batch_kind, n_rows, n_rows - n_changes AS n_repeats, n_null_keys,
       n_changes - n_null_keys - n_effective AS n_superseded, n_effective
FROM raw JOIN c USING (batch_no)
"""

TOP_TEN_CUSTOMERS_SQL = """
WITH o AS (SELECT lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')) AS customer, quantity, price
           FROM shop_orders),
s AS (SELECT customer,
             COALESCE(CAST(SUM(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL
                                    THEN CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,2)) END)
                           AS DOUBLE), 0) AS spend,
             COUNT(*) AS n_orders
      FROM o WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer) AS INTEGER) AS rank, customer, spend, n_orders
FROM s ORDER BY rank LIMIT 10
"""

MERGE_OF_BATCH_2_SQL = """
WITH b AS (SELECT DISTINCT * FROM order_batches WHERE batch_no = 2),
k AS (SELECT * FROM b WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1)
SELECT t.order_id,
       CASE WHEN k.order_id IS NULL THEN t.customer_name ELSE k.customer_name END AS customer_name,
       CASE WHEN k.order_id IS NULL THEN t.product ELSE k.product END AS product,
       CASE WHEN k.order_id IS NULL THEN t.quantity ELSE k.quantity END AS quantity,
       CASE WHEN k.order_id IS NULL THEN t.price ELSE k.price END AS price
FROM shop_orders t LEFT JOIN k ON t.order_id = k.order_id
UNION ALL
SELECT order_id, customer_name, product, quantity, price FROM k
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT order_id, customer_name, product, quantity, price FROM b WHERE order_id IS NULL
"""

SNAPSHOT_PLUS_APPENDS_SQL = """
SELECT order_id, customer_name, product, quantity, price FROM shop_orders
UNION ALL
SELECT order_id, customer_name, product, quantity, price FROM (SELECT DISTINCT * FROM order_batches)
WHERE batch_kind = 'append' AND order_id IS NOT NULL
"""
