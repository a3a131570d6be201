"""Ranked lexical search: the documents that share the most telling terms with each of many texts.

Documents are searched in shards. A shard lists the documents of each term by falling
impact, and a search reads these lists in step, from the top. What it has read bounds
every document's score from below, what it has not from above. It reads on until no
document can enter, leave or change places among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import NO_ID, original_id, read_texts
from tidewater.llm.words import gather_runs, in_batches, split_words
from tidewater.session import keep
from tidewater.sources.tables import read_source

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 200_000  # terms of the texts searched for in one pass over the documents
FIRST_DEPTH = 64  # how far each list is read before the bounds are first compared

COUNTS = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
COUNTS_DDL = "struct<n: long, terms: array<int>, times: array<int>>"


class Search(NamedTuple):
    """One text to search for: its numbered terms and how often it has each."""

    item: int
    terms: np.ndarray
    times: np.ndarray


def split_terms(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(vocabulary, codes, starts)`` of terms: letters, digits and all beyond ASCII, with only A-Z lower-cased."""
    return split_words(pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_TERMS, " "))


def counted_terms(texts: pa.Array, wanted: pa.Array) -> pa.StructArray:
    """Of each text the number of its terms, and how often it has each of the ``wanted`` ones."""
    vocabulary, codes, starts = split_terms(texts)
    number = pc.fill_null(pc.index_in(pa.array(vocabulary, pa.string()), value_set=wanted), -1).to_numpy()[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs, times = np.unique((text * len(wanted) + number)[number >= 0], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(wanted)).astype(np.int32)
    as_lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
    return pa.StructArray.from_arrays([pa.array(np.diff(starts)), as_lists(pairs % max(len(wanted), 1)), as_lists(times)], fields=list(COUNTS))


def blocks_of_items(items: DataFrame, most: int) -> Iterator[tuple[list, pa.Array, list[Search]]]:
    """``(item ids, terms, searches)`` for some of the ``items`` at a time, so that a block's terms stay few."""
    ids, searches, numbers, size = [], [], {}, 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        vocabulary, codes, _ = split_terms(pa.array([row["text"]]))
        if ids and size + len(vocabulary) > most:
            yield ids, pa.array(numbers, pa.string()), searches
            ids, searches, numbers, size = [], [], {}, 0
        terms = np.array([numbers.setdefault(term, len(numbers)) for term in vocabulary], np.int64)
        searches.append(Search(len(ids), terms, np.bincount(codes, minlength=len(terms))))
        ids.append(row["item_id"])
        size += len(vocabulary)
    if ids:
        yield ids, pa.array(numbers, pa.string()), searches


class Shard:
    """Some documents, listed for each term by falling impact."""

    def __init__(self, n_terms: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int):
        order = np.lexsort((-impact, term))
        self.size, self.document, self.impact = size, document[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, search: Search, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, scores)``: all whose score is above 0, at least ``least`` and among the ``k`` highest, ties included."""
        first, lengths = self.starts[search.terms], self.starts[search.terms + 1] - self.starts[search.terms]
        depth = FIRST_DEPTH
        while True:
            read = np.minimum(lengths, depth)
            more = read < lengths
            # What a document still unread in a list can gain there at most.
            unread = np.zeros(len(read), np.int64)
            unread[more] = self.impact[(first + read)[more]] * search.times[more]
            document = gather_runs(self.document, first, read)
            low, settled = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
            np.add.at(low, document, gather_runs(self.impact, first, read) * np.repeat(search.times, read))
            np.add.at(settled, document, np.repeat(unread, read))
            high = low + unread.sum() - settled
            bar = max(least, 1, int(np.partition(low, -k)[-k]) if self.size >= k else 0)
            able = np.flatnonzero(high >= bar)
            if (low[able] == high[able]).all():
                return able, low[able]
            depth *= 4


def search_shards(batches: Iterator[pa.RecordBatch], searches: list[Search], weights: np.ndarray, n_documents: int, n_terms: int,
                  k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of all ``batches`` for each search; each batch is a shard, held to what the ones before it reached."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searches)
    for batch in batches:
        ids, n = (batch.column(name).to_numpy() for name in ("doc_id", "n"))
        terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(n)), pc.list_value_length(terms).to_numpy())
        term = terms.flatten().to_numpy()
        length = 75 + 25 * n * n_documents // max(n_terms, 1)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[document]))
        shard = Shard(len(weights), document, term, impact, len(n))
        for search in searches:
            old_ids, old_scores = best[search.item]
            found, scores = shard.best(search, k, int(old_scores[-1]) if len(old_ids) == k else 0)
            new_ids, new_scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            order = np.lexsort((new_ids, -new_scores))[:k]
            best[search.item] = new_ids[order], new_scores[order]
    yield pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]), pa.int32()),
        pa.array(np.concatenate([ids for ids, _ in best]), pa.int64()),
        pa.array(np.concatenate([scores for _, scores in best]), pa.int64())], names=["item", "doc_id", "score"])


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score`` of the ``k`` best documents for each text of ``items``.

    A term weighs more the fewer documents hold it, and counts less and less as it is
    repeated and as the document is longer. Equal scores rank by ``doc_id``, null first.
    Null and empty texts hold no term, find nothing and are not found. Repeated rows of
    ``docs`` are documents of their own; repeated rows of ``items`` count once.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for ids, wanted, searches in blocks_of_items(items, BLOCK_TERMS):
        count_terms = F.arrow_udf(lambda texts, wanted=wanted: in_batches(lambda part: counted_terms(part, wanted), texts), COUNTS_DDL)
        counted = keep(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), count_terms("text").alias("c")).select("doc_id", "c.*"))
        n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(wanted), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        def search(batches, searches=searches, weights=weights, n_documents=n_documents, n_terms=n_terms):
            return search_shards(batches, searches, weights, n_documents, n_terms, k)

        found = counted.where(F.size("terms") > 0).mapInArrow(search, "item int, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
        result = result.union(ranked.select("item_id", "rank", original_id(), "score"))
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item, the first place to look for leaked test questions."""
    return search_documents(read_texts(spark, data_dir), read_source(spark, data_dir, "benchmark"))
