"""Removal of passages that occur in an earlier document, to the byte.

Two documents that share a passage of PASSAGE bytes also share an anchor in it:
of each PASSAGE bytes, the run of ANCHOR bytes with the smallest hash. Only the
surroundings of anchors that several documents have are compared. Those of one
group of anchors are short strings of one length, which are sorted together
column by column from the last: each round puts one more symbol before every
string and updates their order. Where neighbours in that order begin alike for
PASSAGE bytes, the passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import NO_ID, by_document, original_id, read_texts
from tidewater.llm.near_duplicates import mix
from tidewater.llm.words import text_slices

PASSAGE = 50
ANCHOR = 20
STARTS = PASSAGE - ANCHOR + 1  # passages around one anchor, by their start
AROUND = STARTS - 1 + PASSAGE
SLICE = 1_000_000
GROUP_BYTES = 2_000_000


def slide(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` over each run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, ends, place, hash)``: all bytes, where each text ends in them, and the places and hashes of the anchors."""
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    ends = np.cumsum([len(t.as_buffer()) for t in texts], dtype=np.int64)
    if len(data) < PASSAGE:
        return data, ends, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    run = mix(eight[:-12])
    run = mix(run + eight[8:-4])
    run = mix(run + eight[12:]) >> np.uint64(1)
    for end in ends[:-1]:  # no run reaches into the next text
        run[max(0, end - ANCHOR + 1):end] = np.iinfo(np.uint64).max
    least = slide(run, STARTS, np.minimum)
    edge = np.zeros(STARTS - 1, np.uint64)
    chosen = run == slide(np.concatenate([edge, least, edge]), STARTS, np.maximum)
    place = np.flatnonzero(chosen & (run != np.iinfo(np.uint64).max))
    return data, ends, place, run[place]


def document_anchors(batches: Iterator[pa.RecordBatch], mask: int) -> Iterator[pa.RecordBatch]:
    """Each anchor of each document once, as those bits of its hash that are in ``mask``.

    Of the documents in one slice that have an anchor, two are enough to show others that it is shared.
    The rest have a ``spread`` above 0: theirs is known to be shared, and needn't meet the others.
    """
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text"), SLICE):
            _, ends, place, run = anchors(part)
            doc = batch.column("doc_id").slice(at, len(part))
            at += len(part)
            run &= np.uint64(mask)
            owner = np.searchsorted(ends, place, side="right")
            order = np.lexsort((owner, run))
            owner, run = owner[order], run[order]
            new = changes(owner) | changes(run)
            owner, run = owner[new], run[new]
            spread = np.maximum(rank_in_runs(changes(run)) - 1, 0)
            order = np.argsort(owner, kind="stable")
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(owner[order])), pa.array(run[order].view(np.int64)), pa.array(spread[order])],
                                             names=["doc_id", "anchor", "spread"])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def rank_in_runs(new: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, in a run that begins wherever ``new`` is true."""
    at = np.arange(len(new))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def surroundings(batches: Iterator[pa.RecordBatch], mask: int, groups: int) -> Iterator[pa.RecordBatch]:
    """AROUND bytes round each anchor that is among the document's ``shared`` ones.

    ``at`` holds the place of those bytes in the document, which may begin before it, and five bits each
    for the first and last start of a passage that lies inside it. Equal surroundings in
    one slice are reduced to one row, that of the smallest ``doc_id``, with its further places in
    ``more``. Other documents that have them get a row without bytes: all their passages repeat.
    """
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text"), SLICE):
            data, ends, place, run = anchors(part)
            doc, shared = (batch.column(c).slice(at, len(part)) for c in ("doc_id", "shared"))
            at += len(part)
            owner = np.searchsorted(ends, place, side="right")
            counts = np.diff(shared.offsets.to_numpy())
            known = mix(shared.flatten().to_numpy().view(np.uint64)) + np.repeat(np.arange(len(part), dtype=np.uint64), counts)
            kept = np.isin(mix(run & np.uint64(mask)) + owner.astype(np.uint64), known)
            place, run, owner = place[kept], run[kept], owner[kept]
            begin = np.concatenate([[0], ends[:-1]])[owner]
            first = place - (STARTS - 1)
            low = np.maximum(begin - first, 0)
            high = np.minimum(ends[owner] - PASSAGE - first, STARTS - 1)
            padded = np.concatenate([np.zeros(STARTS, np.uint8), data, np.zeros(PASSAGE, np.uint8)])
            around = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, AROUND)[first + STARTS])

            # Equal surroundings next to each other, by document.
            ids = doc.to_numpy()[owner]
            _, text = np.unique(around.view(f"V{AROUND}").ravel(), return_inverse=True)
            same = (text * STARTS + low) * STARTS + high
            order = np.lexsort((first, ids, same))
            new = changes(same[order])
            new_doc = new | changes(ids[order])
            rows = order[new_doc]
            sizes = np.diff(np.append(np.flatnonzero(new_doc), len(order)))
            places = (first - begin)[order][~new_doc]
            ends_of_more = np.concatenate([[0], np.cumsum(sizes - 1)]).astype(np.int32)
            more = pa.ListArray.from_arrays(pa.array(ends_of_more), pa.array(places), mask=pa.array(sizes == 1))
            smallest = new[new_doc]
            back = np.argsort(owner[rows], kind="stable")
            rows, smallest = rows[back], smallest[back]
            size = np.concatenate([[0], np.cumsum(np.where(smallest, AROUND, 0))]).astype(np.int32)
            packed = (first - begin)[rows] << 10 | low[rows] << 5 | high[rows]
            valid = pa.py_buffer(np.packbits(smallest, bitorder="little"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array((run[rows] % np.uint64(groups)).astype(np.int64)), pa.array(packed), more.take(pa.array(back)),
                 pa.Array.from_buffers(pa.binary(), len(rows), [valid, pa.py_buffer(size), pa.py_buffer(around[rows[smallest]])])],
                names=["doc_id", "bucket", "at", "more", "around"])


def repeated_starts(strings: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each string a number whose bit ``s`` tells that the passage from ``s`` on is also in an earlier document's string."""
    order, found = np.arange(len(strings)), np.zeros(len(strings), np.int64)
    columns = np.ascontiguousarray(strings.T)
    for column in range(AROUND - 1, -1, -1):
        order = order[np.argsort(columns[column][order], kind="stable")]
        if column < STARTS:
            inside = order[(low[order] <= column) & (column <= high[order])]
            if len(inside):
                passage = strings[inside, column:column + PASSAGE]
                new = np.flatnonzero(np.concatenate([[True], (passage[1:] != passage[:-1]).any(axis=1)]))
                earliest = np.repeat(np.minimum.reduceat(doc[inside], new), np.diff(np.append(new, len(inside))))
                found[inside[earliest < doc[inside]]] |= 1 << column
    return found


def compare_group(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    doc, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
    first, low, high = at >> 10, at >> 5 & 31, at & 31
    starts = (np.int64(2) << high) - (np.int64(1) << low)
    compared = table["around"].is_valid().to_numpy()
    strings = np.frombuffer(b"".join(table["around"].drop_null().to_pylist()), np.uint8).reshape(-1, AROUND)
    starts[compared] = repeated_starts(strings, doc[compared], low[compared], high[compared])
    more = pc.fill_null(pc.list_value_length(table["more"]), 0).to_numpy()
    doc, starts = (np.concatenate([c, np.repeat(c, more)]) for c in (doc, starts))
    first = np.concatenate([first, pc.list_flatten(table["more"]).to_numpy()])
    some = starts > 0
    return pa.table({"doc_id": doc[some], "first": first[some], "starts": starts[some]})


def repeats_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the bytes that are left, how many went, and in how many runs."""
    for batch in batches:
        rows = []
        for doc, text, copy, found in zip(*(batch.column(c) for c in ("doc_id", "text", "copy", "found"))):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if copy.is_valid and len(data) >= PASSAGE:
                edge[0] = 1
            for bit in range(STARTS) if found.is_valid else ():
                first, starts = (found.values.field(i).to_numpy() for i in range(2))
                start = np.unique(first[starts >> bit & 1 > 0]) + bit
                edge[start] += 1
                edge[start + PASSAGE] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append({"doc_id": doc.as_py(), "kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": runs})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the text's bytes without repeated passages), ``n_removed`` and ``n_spans`` for each document.

    A byte goes if a passage of PASSAGE bytes over it also starts in a document with
    a smaller id. Null text is empty. ``doc_id`` must be
    unique; a null one counts as the smallest.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    # All of a copy repeats, so only the first of equal texts is looked into.
    marked = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.md5("text").alias("mark"))
    firsts = marked.groupBy("mark").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = marked.join(firsts, "mark").where("doc_id != first").select("doc_id", F.lit(True).alias("copy"))
    by_doc = by_document(docs).join(copies, "doc_id", "left")
    # Hashes as long as the corpus needs: about one anchor in 200 is taken for another's, and found out when bytes are compared.
    mask = (1 << min(size.bit_length() + 4, 63)) - 1
    same = Window.partitionBy("anchor", "spread")
    shared = (by_doc.where("copy is null").select("doc_id", "text").mapInArrow(partial(document_anchors, mask=mask), "doc_id long, anchor long, spread long")
              .select("doc_id", "anchor", ((F.col("spread") > 0) | (F.min("doc_id").over(same) < F.max("doc_id").over(same))).alias("shared")).where("shared")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")))
    found = (by_doc.join(shared, "doc_id")
             .mapInArrow(partial(surroundings, mask=mask, groups=size // GROUP_BYTES + 1),
                         "doc_id long, bucket long, at long, more array<long>, around binary")
             .groupBy("bucket").applyInArrow(compare_group, "doc_id long, first long, starts long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts")).alias("found")))
    left = by_doc.join(found, "doc_id", "left").mapInArrow(repeats_removed, "doc_id long, kept binary, n_removed long, n_spans long")
    return left.withColumn("doc_id", original_id())


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    left = remove_repeated_passages(read_texts(spark, data_dir))
    return left.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
