"""Near duplicates by weighted minimum hashing with darts.

A text is a set of shingles, runs of five words, weighted by how often each
occurs. Darts fall on the area over all shingles, at places and times fixed by
hashes; a text is hit by those within its weights. Each dart names one of
COORDINATES, and the earliest dart of each makes the signature. Two texts agree
at a coordinate with a probability equal to their weighted Jaccard similarity.
A long text needs to look only at the first moments, so the work is little more
than one pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.llm.words import slices_of, split_words, text_slices
from tidewater.session import keep

SHINGLE = 5
SIMILAR = 0.8
COORDINATES = 128
# Texts of similarity 0.8 agree in all rows of some band with a probability of 0.9998.
BAND_ROWS = 5
# Signatures that agree in fewer coordinates don't belong to texts of similarity 0.8, but once in 10,000 times.
LIKELY = 0.65
# Most characters of the texts of a band that are compared with one another in one go; larger bands are cut into blocks that meet in pairs.
BLOCK = 20_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, shingle)``: hashes of all shingles with the number of their text, in order of both.

    A text of fewer than five words is one shingle; one without words has none.
    """
    import xxhash

    vocabulary, codes, starts = split_words(texts)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))[codes]
    counts = np.diff(starts)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(starts[:-1], runs)
    end = np.repeat(starts[1:], runs)
    run = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        inside = at + i < end
        run = mix(run + np.uint64(1)) + np.where(inside, hashes[np.where(inside, at + i, 0)], np.uint64(0)) if len(hashes) else run
    order = np.lexsort((run, text))
    return text[order], mix(run[order])


def occurrences(text: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """How often each shingle has come before in its text."""
    if not len(text):
        return np.zeros(0, np.int64)
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])
    first = np.flatnonzero(new)
    return np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))


def signatures(texts: pa.Array, k: int = COORDINATES) -> np.ndarray:
    """The signature of each text as ``k`` 32-bit numbers; all 0 for a text without words."""
    text, shingle = shingles(texts)
    weight = np.bincount(text, minlength=len(texts))
    # Each occurrence is a unit of area, hit by darts of its own at intervals of mean length 1.
    state = mix(shingle + occurrences(text, shingle).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    moment = np.zeros(len(text))
    none = np.iinfo(np.uint64).max
    earliest = np.full(len(texts) * k, none, np.uint64)

    def throw(units: np.ndarray) -> None:
        state[units] = mix(state[units] + np.uint64(0x9E3779B97F4A7C15))
        moment[units] -= np.log(((state[units] >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))

    until = k * (np.log(k) + 1.5) / np.maximum(weight, 1)
    units = np.arange(len(text))
    throw(units)
    while len(units):
        hits = units[moment[units] <= until[text[units]]]
        while len(hits):
            mark = mix(state[hits] ^ np.uint64(0x2545F4914F6CDD1D))
            cell = text[hits] * k + (mark >> np.uint64(32)).astype(np.int64) % k
            when = moment[hits].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(earliest, cell, when << np.uint64(32) | mark & np.uint64(0xFFFFFFFF))
            throw(hits)
            hits = hits[moment[hits] <= until[text[hits]]]
        # A text with a coordinate not yet hit is looked at for twice as long.
        missing = (earliest.reshape(-1, k) == none).any(axis=1) & (weight > 0)
        until[missing] *= 2
        units = units[missing[text[units]]]
    marks = (earliest.reshape(-1, k) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return np.where(weight[:, None] > 0, marks, np.uint32(0))


def text_signature(text: Column) -> Column:
    """Signature of ``text``, the last byte of each of its numbers, and the hashes of its bands. Null counts as empty."""

    @F.arrow_udf("struct<signature: binary, short: binary, bands: array<long>>")
    def signed(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            marks = signatures(part)
            keys = []
            for first in range(0, COORDINATES - BAND_ROWS + 1, BAND_ROWS):
                key = np.full(len(marks), first, np.uint64)
                for column in range(first, first + BAND_ROWS):
                    key = mix(key + marks[:, column])
                keys.append(key.view(np.int64))
            rows += [{"signature": m.tobytes(), "short": m.astype(np.uint8).tobytes(), "bands": b} for m, b in zip(marks, np.stack(keys, 1))]
        return pa.array(rows, pa.struct([("signature", pa.binary()), ("short", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    return signed(text)


def agreement(a: Column, b: Column) -> Column:
    """Share of coordinates in which two signatures agree."""

    @F.arrow_udf("double")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        marks = [np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, COORDINATES) for x in (a, b)]
        return pa.array((marks[0] == marks[1]).mean(axis=1))

    return agree(a, b)


def agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many coordinates each short signature of ``left`` agrees with each of ``right``."""
    if len(left) * len(right) < 500:
        return (left[:, None] == right[None]).sum(axis=2)
    counts = np.zeros((len(left), len(right)), np.uint8)
    for x, y in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        counts += x[:, None] == y
    return counts


def text_units(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingles of each text as hashes; the second and later occurrences of one have hashes of their own."""
    text, shingle = shingles(texts)
    keys = mix(shingle + occurrences(text, shingle).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = keys[np.lexsort((keys, text))]
    return np.split(keys, np.searchsorted(text, np.arange(1, len(texts))))


def units_similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts by their units; 1 for two without any."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 1.0


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of the shingles of two texts."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b, found = pc.fill_null(a, ""), pc.fill_null(b, ""), []
        for first, last in slices_of(pc.add(pc.binary_length(a), pc.binary_length(b)).to_numpy()):
            found += map(units_similarity, *(text_units(side.slice(first, last - first)) for side in (a, b)))
        return pa.array(found, pa.float64())

    return compare(a, b)


def similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a`` and ``b``, classes that similar texts in one ``meeting`` join, each linked to the smallest of those it is joined to.

    Rows come in order of ``meeting``. Those of side 0 meet those of side 1, and those of side 2 one
    another. Short signatures sort out most pairs, and the units of the texts decide on the rest.
    """
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        group, side, meeting = (rows[c].to_numpy() for c in ("class_id", "side", "meeting"))
        marks = np.frombuffer(b"".join(rows["short"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        units = [np.frombuffer(u.as_buffer(), np.uint64) for u in rows["units"]]
        edges = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
        for first, last in zip(edges[:-1], edges[1:]):
            here, joined = np.arange(first, last), {}

            def class_of(text: int) -> int:
                known = int(group[text])
                while known in joined:
                    known = joined[known]
                return known

            left, right = here[side[here] != 1], here[side[here] != 0]
            step = max(1, 200_000 // max(1, len(right)))
            for at in range(0, len(left), step):
                x = left[at:at + step]
                y = right[right > x[0]] if side[x[0]] == 2 else right
                i, j = np.nonzero((agreeing(marks[x], marks[y]) >= LIKELY * COORDINATES) & (group[x][:, None] != group[y]))
                for m, n in zip(x[i], y[j]):
                    low, high = sorted((class_of(m), class_of(n)))
                    if low != high and units_similarity(units[m], units[n]) >= SIMILAR:
                        joined[high] = low
            if joined:
                texts = {int(group[t]): t for t in here}
                links = [(class_of(texts[c]), c) for c in joined]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        meeting = held["meeting"].to_numpy()
        whole = int(np.searchsorted(meeting, meeting[-1])) if len(meeting) else 0
        if whole:
            yield from compare(held.slice(0, whole))
            held = held.slice(whole)
    if held:
        yield from compare(held)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id that ``links`` (``a``, ``b``) join it to, for every id in them.

    Each round every id takes the smallest class among its neighbours', and then that class's own.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = keep(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("class_id")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class_id").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("class_id", "near").alias("next"), F.col("class_id").alias("old"))
        above = labels.select(F.col("id").alias("next"), F.col("class_id").alias("top"))
        labels = keep(lower.join(above, "next").select("id", F.least("next", "top").alias("class_id"), "old"))
        if labels.where("class_id != old").isEmpty():
            return labels.select("id", "class_id")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents that it is a near duplicate of, directly or through others.

    Texts with one signature count as copies and are handled as one. The others
    meet in the bands they share. There each is first compared with two members,
    the one of smallest id and one drawn by a hash, which joins most of a class
    with few pairs. Members of a band that are then still in different classes
    are all compared with one another, by their shingles' hashes. Texts without words are copies of one another. Rows
    with one ``doc_id`` count as one.
    """
    signed = keep(docs.select("doc_id", text_signature(F.col("text")).alias("s")).select("doc_id", "s.*"))
    mark = F.xxhash64("signature")
    copies = signed.groupBy(mark.alias("mark")).agg(F.min("doc_id").alias("first"))
    members = keep(signed.select("doc_id", mark.alias("mark")).join(copies, "mark").select("doc_id", "first").distinct())
    singles = signed.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = [docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")).dropDuplicates([c]) for c in "ab"]

    def similar(pairs: DataFrame) -> DataFrame:
        return keep(pairs.join(texts[0], "a").join(texts[1], "b").where(similarity(F.col("text_a"), F.col("text_b")) >= SIMILAR).select("a", "b"))

    filed = singles.select("doc_id", F.explode("bands").alias("band"))
    heads = (filed.groupBy("band").agg(F.min("doc_id").alias("least"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("drawn"), F.count(F.lit(1)).alias("n"))
             .where("n > 1"))
    shared = keep(filed.join(heads, "band"))
    met = (shared.select("doc_id", F.explode(F.array("least", "drawn")).alias("head")).where("doc_id != head")
           .select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct())
    sides = [signed.select(F.col("doc_id").alias(c), F.col("signature").alias(f"sign_{c}")).dropDuplicates([c]) for c in "ab"]
    links = similar(keep(met.join(sides[0], "a").join(sides[1], "b").where(agreement(F.col("sign_a"), F.col("sign_b")) >= LIKELY).select("a", "b")))

    classes = components(links)
    others = (shared.where("n > 3 or least = drawn").where("doc_id != least and doc_id != drawn").select("doc_id", "band")
              .join(classes, F.col("doc_id") == F.col("id"), "left").select("doc_id", "band", F.coalesce("class_id", "doc_id").alias("class_id")))
    unlinked = others.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("band")
    open_members = keep(others.join(unlinked, "band"))

    @F.arrow_udf("binary")
    def units(texts: pa.Array) -> pa.Array:
        return pa.array([u.tobytes() for part in text_slices(texts) for u in text_units(part)], pa.binary())

    compared = keep(docs.join(open_members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                    .select("doc_id", units("text").alias("units"), F.coalesce(F.char_length("text"), F.lit(0)).alias("size"))
                    .join(singles.select("doc_id", "short"), "doc_id"))
    blocks = (open_members.join(compared.select("doc_id", "size"), "doc_id").groupBy("band")
              .agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("n")).select("band", F.greatest("n", F.lit(1)).alias("blocks")))
    block, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    meetings = (open_members.join(blocks, "band").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("doc_id", "class_id", F.xxhash64("band", F.least(block, other), F.greatest(block, other)).alias("meeting"),
                        F.when(block == other, 2).when(block < other, 0).otherwise(1).alias("side"))
                .join(compared.drop("size"), "doc_id").repartition("meeting").sortWithinPartitions("meeting"))
    more = keep(meetings.mapInArrow(similar_pairs, "a long, b long").distinct())
    if not more.isEmpty():
        classes = components(links.union(more))
    return (members.join(classes, F.col("first") == F.col("id"), "left")
            .select("doc_id", F.coalesce("class_id", "first").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest id of each class of near duplicates."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_texts(spark, data_dir))
