"""Token files: ids of documents in ascending order, entropy-coded in independent blocks.

A folder of token files holds ``table`` (the slots of each id) and ``blocks``,
Parquet files whose names follow the order of the documents. A row of ``blocks``
is one block: whole documents, their lengths, the coded ids, where the block
starts within its file, and a checksum. Any block can be decoded by itself.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.llm.entropy_coding import Table, decode, encode, share_slots
from tidewater.llm.tokens import bpe_words, vocabulary_path
from tidewater.session import shared_root

END_ID = 1
BLOCK_TOKENS = 1 << 20
BLOCK = ("file int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, states binary, words binary, crc32 long")


def encode_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int = END_ID) -> Iterator[pa.RecordBatch]:
    """Ids of each text and the end id, as unsigned 32-bit little-endian integers; then rows that count each id."""
    encoder, end, counts = bpe_words(path), np.array([end_id], "<u4"), np.zeros(end_id + 1, np.int64)
    for batch in batches:
        docs, first = batch.column(0).cast(pa.int64()), 0
        for ids, starts in encoder.of_slices(batch.column(1)):
            more = np.bincount(ids, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
            counts[end_id] += len(starts) - 1
            coded = pa.array([ids[a:b].tobytes() + end.tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
            none = pa.nulls(len(coded), pa.int64())
            yield pa.RecordBatch.from_arrays([docs.slice(first, len(coded)), coded, none, none], names=["doc_id", "ids", "id", "n"])
            first += len(coded)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array(counts[seen])],
                                     names=["doc_id", "ids", "id", "n"])


def code_blocks(table: Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents of one file, which come in order."""
    file, first, docs, held = TaskContext.get().partitionId(), 0, [], []

    def block() -> pa.RecordBatch:
        nonlocal first
        lengths = [len(ids) // 4 for ids in held]
        whole = b"".join(held)
        states, words = encode(np.frombuffer(whole, np.uint32), table)
        row = {"file": file, "first": first, "n_tokens": sum(lengths), "doc_ids": list(docs), "lengths": lengths,
               "states": states, "words": words, "crc32": zlib.crc32(whole)}
        first += sum(lengths)
        docs.clear(), held.clear()
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    size = 0
    for batch in batches:
        for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(doc)
            held.append(ids.as_py())
            size += len(held[-1]) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                size = 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID, files: int | None = None) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``folder``, in ``files`` files at most.

    The ids are found and counted once and staged beside the files, as the table
    needs the counts of all of them; that copy is deleted at the end.
    """
    spark = docs.sparkSession
    staged = f"{folder}/staged-{uuid.uuid4().hex}"
    rows = "doc_id long, ids binary, id long, n long"
    docs.select("doc_id", "text").mapInArrow(lambda batches: encode_texts(batches, path, end_id), rows).write.option("compression", "zstd").parquet(staged)
    found = spark.read.schema(rows).parquet(staged)
    counts = found.where("id is not null").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids = found.where("ids is not null").select("doc_id", "ids")
    slots = share_slots(np.bincount(counts["id"].astype(int), counts["n"].astype(float)) if len(counts) else np.zeros(1))
    spark.createDataFrame([(slots.astype("<u4").tobytes(),)], "slots binary").coalesce(1).write.parquet(f"{folder}/table")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(slots)
    in_order = ids.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    in_order.mapInArrow(lambda batches: code_blocks(Table.of(table.value), batches), BLOCK).write.parquet(f"{folder}/blocks")
    made = spark._jvm.org.apache.hadoop.fs.Path(staged)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document in ``folder``.

    Raises if a block's checksum doesn't fit.
    """
    slots = np.frombuffer(spark.read.parquet(f"{folder}/table").head().slots, "<u4")
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    # One short row a file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    table = spark.sparkContext.broadcast(slots)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Table.of(table.value)
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = decode(b["states"], b["words"], b["n_tokens"], codes)
                if zlib.crc32(ids) != b["crc32"]:
                    raise ValueError(f"block at {b['first']} of file {b['file']} is damaged")
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(b["before"] + b["first"] + starts), pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(files), "file").mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, length and checksum."""
    folder = f"{shared_root(spark)}/tidewater/token-files-{uuid.uuid4().hex}"
    write_token_files(read_texts(spark, data_dir), folder, vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
