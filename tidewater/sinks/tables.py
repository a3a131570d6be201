"""Creating, appending to and overwriting Parquet catalog tables.

Parquet tables have no transaction log, so the rewrites here follow one rule:
compute the new rows, stage them in a fresh folder, then replace the target from
the staged copy. A stop mid-way leaves either the old content or the staged copy
to retry from; a reader may see a partial result while a replace runs, and only
one writer per table is assumed.

Every write takes ``history``: True adds a row to the table's write history, and a
dict does so with the given ``version`` or ``batch_no``. Every write also takes a
``write_id``. Callers that must go on after a stop pass one that names the write: repeated
with it, a stopped write is finished from its staged rows, a finished one changes nothing,
and either way it is in the history once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import ACTION, matched_partitions, upsert_rows
from tidewater.session import shared_root
from tidewater.sinks.history import last_version, record_write, write_history

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how folders and the catalog name a null partition value
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _db_of(table: str) -> str | None:
    parts = table.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _columns(partition_by) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def clustered(df: DataFrame, partition_by) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    The ``rebalance`` hint hash-partitions by the partition columns, so each
    task writes few partition folders, and lets adaptive execution split an
    oversized partition value across tasks and merge small ones.
    """
    cols = _columns(partition_by)
    return df.hint("rebalance", *cols) if cols else df


def _log(spark: SparkSession, table: str, operation: str, history, inserted: int, updated: int = 0, removed: int = 0) -> None:
    if not history:
        return
    given = history if isinstance(history, dict) else {}
    last = last_version(spark, table)
    version = given.get("version", 0 if last is None else last + 1)
    record_write(spark, table, version, operation, given.get("batch_no"), inserted, updated, removed)


def _create(df: DataFrame, writer_of: Callable, table: str, partition_by, history) -> DataFrame:
    spark, obs = df.sparkSession, Observation()
    writer = writer_of(clustered(df, partition_by).observe(obs, F.count(F.lit(1)).alias("rows")) if history else clustered(df, partition_by))
    if partition_by:
        writer = writer.partitionBy(*_columns(partition_by))
    writer.saveAsTable(table)
    if history:
        _log(spark, table, "CREATE", history, int(obs.get["rows"]))
    return spark.table(table)


def write_managed(df: DataFrame, table: str, partition_by=(), history=False, write_id: str | None = None) -> DataFrame:
    """Create the database if absent, then create or replace a managed Parquet table."""
    spark = df.sparkSession
    db = _db_of(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if write_id:
        _once(spark, table, "CREATE", write_id, history, lambda: _staged(df, staging_path(spark, "create")),
              lambda folder, _: write_managed(spark.read.schema(df.schema).parquet(folder), table, partition_by))
        return spark.table(table)
    return _create(df, lambda rows: rows.write.format("parquet").mode("overwrite"), table, partition_by, history)


def write_external(df: DataFrame, table: str, path: str, format: str = "parquet", partition_by=(),
                   history=False) -> DataFrame:
    """Create or replace a table whose files live at ``path``; dropping it keeps the files."""
    spark = df.sparkSession
    db = _db_of(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return _create(df, lambda rows: rows.write.format(format).mode("overwrite").option("path", path), table, partition_by, history)


def table_append(df: DataFrame, table: str, history=False, write_id: str | None = None) -> int:
    """Append rows, matching columns by name (a missing column is an error); no key check.

    Returns the number of rows appended, observed during the write itself.
    """
    if write_id:
        spark, target = df.sparkSession, df.sparkSession.table(table)
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in target.schema])
        # In a hidden folder of the table itself, so that the files need only be renamed.
        beside = f"{_location(spark, table)}/_append-{uuid.uuid4().hex[:12]}"
        return _once(spark, table, "APPEND", write_id, history, lambda: _staged(typed, beside, partition_columns(spark, table)),
                     lambda folder, _: _take_in(spark, table, folder))["inserted"]
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").mode("append").saveAsTable(table)
    _log(df.sparkSession, table, "APPEND", history, int(obs.get["rows"]))
    return int(obs.get["rows"])


def existing_partitions(spark: SparkSession, table: str) -> set[tuple]:
    """Partition values registered for ``table`` (catalog metadata, no data scan)."""
    parts = partition_columns(spark, table)
    found = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        values = dict(item.split("=", 1) for item in row[0].split("/"))
        found.add(tuple(_unescape(values[p]) for p in parts))
    return found


def sync_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register the folders of ``table`` that have no partition and drop partitions without a folder; no file changes.

    Returns each partition that had a folder or a registration, with its ``status``: added, removed or kept.
    """
    before = existing_partitions(spark, table)
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    after = existing_partitions(spark, table)
    status = lambda values: "kept" if values in before & after else "added" if values in after else "removed"
    ddl = ", ".join(f"`{name}` string" for name in partition_columns(spark, table))
    return spark.createDataFrame([(*values, status(values)) for values in sorted(before | after)], f"{ddl}, status string")


def _unescape(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)


def _text(value) -> str:
    return NO_VALUE if value is None else str(value)


def _spec_sql(spec: dict) -> str:
    quoted = lambda v: "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION ({', '.join(f'`{k}` = {quoted(v)}' for k, v in spec.items())})"


def clear_partitions(spark: SparkSession, table: str, specs, target: DataFrame) -> None:
    """Empty the given partitions.

    A managed table drops them in one statement (its files go with them); an
    external table gets an empty static overwrite per partition, which removes
    the files the table would otherwise find again on a partition recovery.
    """
    specs = list(specs)
    if not specs:
        return
    if spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_spec_sql(s) for s in specs)}")
        return
    parts = partition_columns(spark, table)
    data_columns = [c for c in target.columns if c not in parts]
    view = f"tidewater_empty_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([], target.schema).select(*data_columns).createOrReplaceTempView(view)
    try:
        for spec in specs:
            spark.sql(f"INSERT OVERWRITE TABLE {table} {_spec_sql(spec)} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, table: str, expected=None, cluster: bool = True, history=False, write_id: str | None = None) -> dict:
    """Replace the partitions present in ``df`` and keep every other partition.

    ``expected`` lists partition values (a value, or a dict for several partition
    columns) that this write is responsible for: any of them that receives no
    rows is cleared, so a day whose rows disappeared does not keep stale rows.
    Refuses an unpartitioned target, where a dynamic overwrite would replace
    the whole table. Columns are matched by name and put in the target's order.
    Rows are clustered by partition value first (see :func:`clustered`); pass
    ``cluster=False`` when the write targets a single partition value, where
    there is no fan-out of small files to prevent.

    Returns ``{"rows": n, "partitions": [...]}`` observed during the write; of a write that
    was finished before, ``partitions`` is empty.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned; refusing a partition overwrite")
    target = spark.table(table)
    ordered = df.select(*target.columns)
    if write_id:
        written = []

        def stage() -> tuple:
            folder, _, counts = _staged(ordered, staging_path(spark, "overwrite"))
            specs = [value if isinstance(value, dict) else {parts[0]: value} for value in expected or ()]
            touched = [r.asDict() for r in spark.read.schema(target.schema).parquet(folder).select(*parts).distinct().collect()] + specs
            return folder, specs, counts | {"removed": target.where(_in_partitions(touched)).count() if history else 0}

        def put(folder: str, specs: list) -> None:
            written.extend(overwrite_partitions(spark.read.schema(target.schema).parquet(folder), table, specs, cluster)["partitions"])

        return {"rows": _once(spark, table, "OVERWRITE", write_id, history, stage, put)["inserted"], "partitions": written}
    if cluster:
        ordered = clustered(ordered, parts)
    as_text = [F.col(p).cast("string") for p in parts]
    stored = {tuple(map(_text, r[:-1])): r[-1] for r in target.groupBy(*as_text).count().collect()} if history else {}
    obs = Observation()
    observed = ordered.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct(*as_text)).alias("parts"),
    )
    previous = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        observed.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)
    metrics = obs.get
    written = {tuple(map(_text, r)) for r in metrics["parts"]}
    missing = []
    for value in expected or ():
        spec = value if isinstance(value, dict) else {parts[0]: value}
        if tuple(_text(spec[p]) for p in parts) not in written:
            missing.append(spec)
    stale = []
    if missing:
        existing = existing_partitions(spark, table)
        stale = [spec for spec in missing if tuple(_text(spec[p]) for p in parts) in existing]
    clear_partitions(spark, table, stale, target)
    gone = written | {tuple(_text(spec[p]) for p in parts) for spec in stale}
    _log(spark, table, "OVERWRITE", history, int(metrics["rows"]), removed=sum(stored.get(values, 0) for values in gone))
    return {"rows": int(metrics["rows"]), "partitions": sorted(written)}


def staging_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for staged rows, under the session's shared root."""
    return f"{shared_root(spark)}/tidewater/staging/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_staged(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder. Pass only one that the same run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _in_partitions(specs: list[dict]) -> Column:
    """Whether a row lies in one of the partitions, as a filter that prunes the others' folders."""
    if specs and len(specs[0]) == 1:
        (name,) = specs[0]
        values = [s[name] for s in specs if s[name] is not None]
        inside = F.col(name).isin(values)
        return inside | F.col(name).isNull() if len(values) < len(specs) else inside
    one = lambda spec: reduce(Column.__and__, [F.col(p).eqNullSafe(F.lit(v)) for p, v in spec.items()])
    return reduce(Column.__or__, map(one, specs), F.lit(False))


def _location(spark: SparkSession, table: str) -> str:
    return next(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r["col_name"] == "Location")


def _staged(rows: DataFrame, folder: str, partition_by=()) -> tuple[str, list, dict]:
    """Write ``rows`` to a new folder; returns it, no partitions to clear, and the number of rows."""
    obs = Observation()
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(folder)
    return folder, [], {"inserted": int(obs.get["rows"]), "updated": 0, "removed": 0}


def _take_in(spark: SparkSession, table: str, folder: str) -> None:
    """Move staged files into the table. Those that a stopped call has moved are no longer in ``folder``."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path_of(folder), _location(spark, table)
    system = source.getFileSystem(spark._jsc.hadoopConfiguration())
    files = system.listFiles(source, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith("part-"):
            inside = file.toString().split(f"/{source.getName()}/", 1)[1]
            moved = path_of(f"{target}/{inside}")
            system.mkdirs(moved.getParent())
            if not system.rename(file, moved):
                raise OSError(f"could not move {file} to {moved}")
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _once(spark: SparkSession, table: str, operation: str, write_id: str | None, history, stage: Callable, put: Callable) -> dict:
    """Stage the rows of a write, then ``put`` them into the table, in a way that can be repeated, and record it.

    ``stage`` returns the folder, the partitions to clear and the counts. With a ``write_id``
    these are noted before the table changes, together with the version in the history, so
    that a repeated call does what is left and records no version twice.
    """
    notes, made = f"{table}__swaps", None
    found = spark.table(notes).where(F.col("write_id") == write_id).collect() if write_id and spark.catalog.tableExists(notes) else []
    note = lambda *values: spark.createDataFrame([(write_id, *values)], "write_id string, result string, partitions string, counts string, history string").coalesce(1) \
        .write.format("parquet").mode("append").saveAsTable(notes)
    if found:
        folder, partitions, counts, history = next((n.result, json.loads(n.partitions), json.loads(n.counts), json.loads(n.history)) for n in found if n.result)
        if len(found) > 1:
            return counts
    else:
        folder, partitions, counts = stage()
        made = folder
        if history:
            last = last_version(spark, table)
            history = {"version": 0 if last is None else last + 1} | (history if isinstance(history, dict) else {})
        if write_id:
            note(folder, json.dumps(partitions, default=str), json.dumps(counts), json.dumps(history))
    put(folder, partitions)
    if history and (made or write_history(spark, table).where(F.col("version") == history["version"]).isEmpty()):
        _log(spark, table, operation, history, **counts)
    if write_id:
        note(None, None, None, None)
    if made:
        remove_staged(spark, made)
    return counts


def _swap(spark: SparkSession, table: str, operation: str, write_id: str | None, history, plan: Callable) -> dict:
    """Replace rows by new ones in the partitions that hold any of either.

    ``plan`` gives the rows with an ACTION, and the partitions to replace; rows of
    action ``remove`` are counted only.
    """
    def stage() -> tuple:
        rows, partitions = plan()
        folder, obs = staging_path(spark, operation.lower()), Observation()
        observed = rows.observe(obs, *[F.count_if(F.col(ACTION) == a).alias(n) for n, a in (("inserted", "insert"), ("updated", "update"), ("removed", "remove"))])
        observed.where(F.col(ACTION) != "remove").drop(ACTION).write.parquet(folder)
        return folder, partitions, {name: int(obs.get[name]) for name in ("inserted", "updated", "removed")}

    def put(folder: str, partitions: list) -> None:
        staged = spark.read.schema(spark.table(table).schema).parquet(folder)
        if partition_columns(spark, table):
            overwrite_partitions(staged, table, expected=partitions)
            return
        previous = spark.conf.get(_OVERWRITE_MODE)
        spark.conf.set(_OVERWRITE_MODE, "static")
        try:
            staged.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(_OVERWRITE_MODE, previous)

    return _once(spark, table, operation, write_id, history, stage, put)


def replace_where(df: DataFrame, table: str, predicate: Column, write_id: str | None = None, history=False) -> dict:
    """Replace the rows of ``table`` that satisfy ``predicate`` with ``df``.

    Rows whose predicate is null are kept. Every incoming row must satisfy the
    predicate; otherwise nothing is written. An empty ``df`` deletes the matching
    rows. On a partitioned table only partitions that hold matching or incoming rows
    are rewritten. Pass a ``write_id`` to finish the write when it is repeated after a
    stop. Returns the counts of ``inserted`` and ``removed`` rows.
    """
    spark = df.sparkSession
    matches = F.coalesce(predicate, F.lit(False))

    def plan() -> tuple[DataFrame, list[dict]]:
        target = spark.table(table)
        incoming = df.select(*target.columns)
        if not incoming.where(~matches).isEmpty():
            raise ValueError("incoming rows do not satisfy the replace predicate; table unchanged")
        parts, touched = partition_columns(spark, table), []
        if parts:
            touched = [r.asDict() for r in target.where(matches).select(*parts).union(incoming.select(*parts)).distinct().collect()]
            target = target.where(_in_partitions(touched))
        old = target.withColumn(ACTION, F.when(matches, "remove").otherwise("keep"))
        return old.unionByName(incoming.withColumn(ACTION, F.lit("insert"))), touched

    return _swap(spark, table, "REPLACE", write_id, history, plan)


def merge_upsert(source: DataFrame, table: str, keys, check: bool = True, write_id: str | None = None, history=False) -> dict:
    """Merge ``source`` into ``table`` on ``keys``: update-all for matches, insert-all otherwise.

    Several source rows matching one target row is an error raised before
    anything is written. On a partitioned table only partitions that hold matched or
    incoming rows are rewritten; a matched row may move to another. Pass a ``write_id``
    to finish the merge when it is repeated after a stop. Returns the counts of
    ``inserted`` and ``updated`` rows.
    """
    spark, copies = source.sparkSession, []

    def plan() -> tuple[DataFrame, list[dict]]:
        target = spark.table(table)
        # Each step below reads the staged source, whose size decides how it is joined.
        copies.append(staging_path(spark, "source"))
        source.select(*target.columns).write.parquet(copies[0])
        incoming = spark.read.schema(target.schema).parquet(copies[0])
        parts, touched = partition_columns(spark, table), []
        if parts:
            touched = [r.asDict() for r in matched_partitions(target, incoming, keys, parts).collect()]
            target = target.where(_in_partitions(touched))
        return upsert_rows(target, incoming, keys, check), touched

    counts = _swap(spark, table, "MERGE", write_id, history, plan)
    for folder in copies:
        remove_staged(spark, folder)
    return counts
