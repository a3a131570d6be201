"""Session settings and the per-run workspace used by jobs that write tables."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tidewater", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build a local session with the settings the jobs assume (UTC, AQE, no UI).

    On a cluster, create the session with the cluster's own settings instead; the
    jobs only need ``spark.checkpoint.dir`` (or a warehouse directory) to point at
    shared storage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: the checkpoint directory, else the warehouse.

    Never a machine-local temporary folder: on a cluster both settings name
    storage that every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark, Arrow and Python each hold a batch of their own for every running task.
SMALL_BATCH = 4_000_000


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later uses read those files, also when the executors that made them are lost.
    Rows meanwhile go to Python in small batches, however long their texts are.
    """
    spark, context = df.sparkSession, df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(spark)}/tidewater/checkpoints")
    previous = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, SMALL_BATCH)
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(_BATCH_BYTES, previous)


@dataclass(frozen=True)
class Workspace:
    """A folder and a database owned by one run of one job.

    ``root`` holds table files, staging copies, checkpoints and high-water marks;
    ``database`` is a catalog database located under it.
    """

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh workspace (folder and database) for one run of ``job``."""
    token = uuid.uuid4().hex[:12]
    slug = re.sub(r"[^a-z0-9_]", "_", job.lower())
    root = f"{shared_root(spark)}/tidewater/{slug}-{token}"
    database = f"tw_{slug}_{token}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")
    return Workspace(root=root, database=database)
