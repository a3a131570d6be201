"""Packing of documents into token sequences of fixed length by best-two-fit."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.llm.tokens import bpe_words, vocabulary_path
from tidewater.session import keep

SEQUENCE_TOKENS = 2048
END_ID = 0
SALTS = 64


def token_pieces(text: Column, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """Pieces of at most ``size`` token ids of ``text`` and its end id, as (piece, start, length, ids_crc32)."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder, end, rows = bpe_words(path), np.array([end_id], np.uint32), []
        for ids, starts in encoder.of_slices(texts):
            for first, last in zip(starts[:-1], starts[1:]):
                own = np.concatenate([ids[first:last], end])
                rows.append([{"piece": i, "start": at, "length": min(size, len(own) - at), "ids_crc32": zlib.crc32(own[at:at + size])}
                             for i, at in enumerate(range(0, len(own), size))])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return pieces(text)


def best_two_fit(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Bins for ``counts[length]`` items of each length up to ``size``, without looking at single items.

    Each bin is filled with the longest items that still fit. Then its shortest
    item makes way for two unpacked ones if together they fill the bin better.
    As many like bins as the counts allow are made at once, so the work and the
    result depend on the number of lengths, not of items.

    A row places the items of one length whose ranks run from ``first_rank``:
    ``each`` of them a bin, in bins from ``first_bin`` on, from ``place`` on.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, lengths, bins, rows = np.zeros_like(left), np.arange(size + 1), 0, []
    while left.any():
        free, gap, chosen = left.copy(), size, {}
        while len(fitting := np.flatnonzero(free[:gap + 1])):
            length = int(fitting[-1])
            times = min(int(free[length]), gap // length)
            chosen[length] = times
            free[length] -= times
            gap -= times * length
            if gap <= 0:
                break
        shortest = min(chosen)
        if gap and sum(chosen.values()) > 1:
            room = gap + shortest
            largest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            a = np.flatnonzero(free[:room])
            b = largest[np.minimum(room - a, np.where(free[a] > 1, a, a - 1))]
            both = np.where(b > 0, a + b, 0)
            if len(a) and both.max() > shortest:
                best = int(both.argmax())
                chosen[shortest] -= 1
                for length in (int(a[best]), int(b[best])):
                    chosen[length] = chosen.get(length, 0) + 1
        chosen = {length: times for length, times in chosen.items() if times}
        repeats = min(int(left[length]) // times for length, times in chosen.items())
        place = 0
        for length, times in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], repeats * times, times, bins, place))
            used[length] += repeats * times
            left[length] -= repeats * times
            place += length * times
        bins += repeats
    return pd.DataFrame(rows, columns=["length", "first_rank", "ranks", "each", "first_bin", "place"]).astype("int64")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` (1 to ``size``) and any other
    columns, and must give the same rows each time it is read. The driver sees only
    how many pieces have each length. Pieces of one length are ranked in ``SALTS``
    groups, as one length may be that of very many.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    in_group = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", *[c for c in pieces.columns if c not in ("doc_id", "piece")])
    ranked = (salted.withColumn("in_group", F.row_number().over(in_group) - 1)
              .join(F.broadcast(groups), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("in_group")))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = F.broadcast(pieces.sparkSession.createDataFrame(best_two_fit(counts, size), "length long, first_rank long, ranks long, each long, first_bin long, place long"))
    nth = F.col("rank") - F.col("first_rank")
    placed = ranked.join(plan, (ranked["length"] == plan["length"]) & (nth >= 0) & (nth < F.col("ranks")))
    return placed.select(*[ranked[c] for c in pieces.columns], (F.col("first_bin") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + nth % F.col("each") * ranked["length"]).alias("offset"))


def pack_documents(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes. Null text is empty and gives its end id alone; repeated rows are packed each."""
    pieces = docs.select("doc_id", F.inline(token_pieces(F.col("text"), path, size)))
    return pack(keep(pieces), size)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_texts(spark, data_dir), vocabulary_path("word_bpe_49k.json"))
