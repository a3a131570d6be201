"""Rare spellings of frequent words, found among all words of a corpus.

Two words one edit apart agree outside a short segment. So words meet in groups that
share all but one segment, and a sorted list of that segment's spellings is searched
for each of them. The edit distances of a beginning are computed once for all spellings
that share it, and all of them are left out as soon as it is two edits away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import split_words, text_slices
from tidewater.session import keep

BETWEEN_WORDS = r"[^a-z\x{C0}-\x{FF}]+"
SHORTEST = 7
FEWEST = 2
TIMES_AS_FREQUENT = 10
SEGMENT = 4  # letters; longer in words of more than 16 segments
MOST_SEGMENTS = 16

GROUP_ROWS = 50_000
SEARCHED_AT_ONCE = 10_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the texts and how often each occurs in a slice of them."""
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            vocabulary, codes, _ = split_words(pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_WORDS, " "))
            words = pa.array(vocabulary, pa.string())
            counted = pa.RecordBatch.from_arrays([words, pa.array(np.bincount(codes, minlength=len(words)))], names=["word", "n"])
            yield counted.filter(pc.greater_equal(pc.utf8_length(words), SHORTEST))


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in all texts, only A-Z lower-cased, that are long and not unique."""
    return docs.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def by_segment(words: DataFrame) -> DataFrame:
    """A row for each segment of each word, with what the word has around it.

    Words cut at the places of a word one letter shorter also meet that word: ``longer`` marks them.
    """
    size = F.char_length("word")
    cut = words.withColumn("size", F.explode(F.array(size, size - 1))).where(F.col("size") >= SHORTEST) \
        .withColumn("segments", F.least(F.ceil(F.col("size") / SEGMENT), F.lit(MOST_SEGMENTS)).cast("int")) \
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
    at = lambda number: F.floor(number * F.col("size") / F.col("segments")).cast("int")
    longer = (size > F.col("size"))
    cut = cut.withColumns({"start": at(F.col("segment")), "end": at(F.col("segment") + 1) + longer.cast("int")})
    return cut.select(
        F.concat(F.substr("word", F.lit(1), "start"), F.lit("|"), F.substr("word", F.col("end") + 1), "size").alias("around"),
        F.substr("word", F.col("start") + 1, F.col("end") - F.col("start")).alias("spelling"),
        longer.alias("longer"), (F.col("segment") == F.col("segments") - 1).alias("last"), "word", "n")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted ``batches`` in tables that cut no group of equal ``key``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= GROUP_ROWS:
            rows = pa.Table.from_batches(held)
            start = pc.index(rows[key], rows[key][-1]).as_py()
            if start:
                yield rows.slice(0, start)
                held, size = rows.slice(start).to_batches(), len(rows) - start
    if held:
        yield pa.Table.from_batches(held)


class SortedSpellings:
    """Spellings sorted within their groups, with the length of the beginning that each shares with the one before."""

    def __init__(self, spellings: pa.Array, first_of_group: np.ndarray):
        self.length = pc.utf8_length(spellings).to_numpy().astype(np.int64)
        self.letters = np.append(np.frombuffer("".join(spellings.to_pylist()).encode("utf-32-le"), np.uint32), np.uint32(0))
        self.offset = np.cumsum(self.length) - self.length
        self.shared = np.where(first_of_group, -1, 0)
        same, depth = np.flatnonzero(~first_of_group), 0
        while len(same):
            here, before = self.letter(same, depth, 1), self.letter(same - 1, depth, 2)
            same = same[here == before]
            depth += 1
            self.shared[same] = depth

    def letter(self, rows: np.ndarray, at: int, none: int) -> np.ndarray:
        """The letter of each row at one place, or ``none`` where it has none."""
        inside = (at >= 0) & (at < self.length[rows])
        return np.where(inside, self.letters[np.where(inside, self.offset[rows] + at, -1)], none)

    def one_edit_apart(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and one of the spellings from ``low`` to ``high`` that is one edit away from it.

        Each step goes one letter deeper. It holds ranges of spellings that share a beginning, and its
        distances to the row's beginning that is one shorter, as long and one longer.
        """
        pairs, depth = [], 0
        shorter, equal, longer = (np.full(len(rows), d, np.int8) for d in (2, 0, 1))
        while len(rows):
            ends, more = self.length[low] == depth, self.length[rows] - depth
            distance = np.select([more == -1, more == 0, more == 1], [shorter, equal, longer], 2)
            found = ends & (distance == 1)
            pairs.append((rows[found], low[found]))
            low = low + ends
            starts = np.append(np.flatnonzero(self.shared <= depth), len(self.shared))
            first = np.searchsorted(starts, low)
            count = np.searchsorted(starts, high) - first
            part = np.repeat(np.arange(len(rows)), count)
            child = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count) + first[part]
            rows, low, high = rows[part], starts[child], np.minimum(starts[child + 1], high[part])
            shorter, equal, longer = shorter[part], equal[part], longer[part]
            letter = self.letter(low, depth, 1)
            differs = lambda at: (self.letter(rows, at, 2) != letter).astype(np.int8)
            shorter = np.minimum(equal + 1, shorter + differs(depth - 1))
            equal = np.minimum(np.minimum(longer + 1, equal + differs(depth)), shorter + 1)
            longer = np.minimum(longer + differs(depth + 1), equal + 1)
            near = np.minimum(np.minimum(shorter, equal), longer) <= 1
            rows, low, high, shorter, equal, longer = (x[near] for x in (rows, low, high, shorter, equal, longer))
            depth += 1
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group that has near words in it: their number, and the most frequent of them."""
    for rows in whole_groups(batches, "around"):
        around = rows["around"].combine_chunks()
        first = np.append(True, pc.not_equal(around[1:], around[:-1]).to_numpy(zero_copy_only=False)) if len(rows) > 1 else np.array([True])
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(rows)))
        rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes))).combine_chunks()
        if not len(rows):
            continue
        sizes = sizes[sizes > 1]
        low = np.repeat(np.cumsum(sizes) - sizes, sizes)
        high = low + np.repeat(sizes, sizes)
        spelling, words = rows["spelling"].combine_chunks(), rows["word"].combine_chunks()
        n, longer, last = (rows[name].to_numpy() for name in ("n", "longer", "last"))
        listed = SortedSpellings(spelling, low == np.arange(len(rows)))
        rank = pc.rank(words).to_numpy()
        for begin in range(0, len(rows), SEARCHED_AT_ONCE):
            part = np.arange(begin, min(begin + SEARCHED_AT_ONCE, len(rows)))
            row, other = listed.one_edit_apart(part, low[part], high[part])
            # Two longer words meet again where they are cut at their own places. A letter added at the
            # end of a segment may also be added at the start of the next, where the two meet again.
            counted = ~(longer[row] & longer[other])
            doubtful = np.flatnonzero(counted & ~last[row] & (longer[row] != longer[other]))
            texts = zip(spelling.take(pa.array(row[doubtful])).to_pylist(), spelling.take(pa.array(other[doubtful])).to_pylist())
            counted[doubtful] = [not (a.startswith(b) or b.startswith(a)) for a, b in texts]
            row, other = row[counted], other[counted]
            order = np.lexsort((rank[other], -n[other], row))
            row, other = row[order], other[order]
            found, at, times = np.unique(row, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(times), pa.array(n[other[at]]), words.take(pa.array(other[at]))],
                                             names=["word", "n_near", "near_n", "near"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the form reached from the word's ``form`` by going from form to form.

    Each form is far more frequent than the one before it, so that there are few steps and no circles.
    Every round doubles the steps taken.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of ``docs`` with the frequent word that it is a rare spelling of.

    ``n`` counts the word, ``n_near`` the words that one inserted, deleted or replaced letter
    makes of it. The most frequent of these is its ``form`` if it is ten times as frequent;
    ``root`` is the last of the forms reached in this way, or the word itself. Null and empty
    texts have no words, and repeated rows count each time.
    """
    words = keep(frequent_words(docs))
    cut = by_segment(words).repartition("around").sortWithinPartitions("around", "spelling")
    near = cut.mapInArrow(near_words, "word string, n_near long, near_n long, near string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("near"))
    is_form = -F.col("near.n") >= TIMES_AS_FREQUENT * F.col("n")
    judged = keep(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("near.n")).alias("form_n")))
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
