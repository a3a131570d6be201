"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.session import keep

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
DRAWS = 4096


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources by code point, null last,
    take the ``weights`` in turn and share the total size by them. No target
    exceeds ``most`` times its source's size: with the sources ordered by size
    for their weight, the first ones are held at that limit and the others
    share what is left. The windows see one short row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    in_order = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(most)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(held), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(left * F.col("weight") / weight_left < limit, left / weight_left)
    return (totals.withColumn("level", level).withColumn("level", F.first("level", ignorenulls=True).over(in_order))
            .select("source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def draw(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(DRAWS)).cast("int")


def repeat_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often to take a source's documents: ``source``, ``source_size``, ``target``, ``whole``, ``bound``.

    ``sizes`` has ``source``, ``size`` and ``draw``, and is read twice. A source's rate is
    its target over its size. Each document is taken floor(rate) times, and once more if its
    draw, a hash of its id, is within the bound that gives the rate's fraction. As a few long
    documents could carry the source far from its target, the bound lies where the words
    taken come nearest to it.
    """
    rate = F.col("target") / F.col("source_size")
    targets = (source_targets(sizes, weights, most)
               .withColumn("whole", F.when(F.col("source_size") > 0, F.least(F.floor(rate), F.lit(most))).otherwise(0).cast("int"))
               .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("draw")
    drawn = sizes.groupBy("source", "draw").agg(F.sum("size").alias("size")).withColumn("extra", F.sum("size").over(so_far))
    off = F.abs(F.col("extra") - F.col("missing"))
    nearest = (drawn.alias("s").join(F.broadcast(targets.alias("t")), F.col("s.source").eqNullSafe(F.col("t.source")))
               .where(off < F.col("missing")).groupBy("s.source").agg(F.min_by("draw", off).alias("bound")))
    return (targets.alias("t").join(nearest.alias("s"), F.col("s.source").eqNullSafe(F.col("t.source")), "left")
            .select("t.source", "source_size", "target", "whole", F.coalesce("bound", F.lit(-1)).alias("bound")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Null text has size 0; each of several rows with one ``doc_id`` counts.
    """
    sizes = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), seed).alias("draw")))
    plan = F.broadcast(repeat_plan(sizes, weights, most).alias("t"))  # one short row a source
    return (sizes.alias("s").join(plan, F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "s.source", "size", "source_size", "target", (F.col("whole") + (F.col("draw") <= F.col("bound")).cast("int")).alias("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Documents without words are taken as the others."""
    own = draw(F.col("d.doc_id"), seed)
    sizes = keep(docs.alias("d").select("source", word_count(F.col("text")).alias("size"), own.alias("draw")))
    plan = F.broadcast(repeat_plan(sizes, weights, most).alias("t"))
    copies = F.col("t.whole") + (own <= F.col("t.bound")).cast("int")
    return (docs.alias("d").join(plan, F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", F.explode(F.array_repeat(F.lit(0), copies)).alias("one more")).drop("one more"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of each document, beside its source's size and target."""
    mix = mix_sources(read_texts(spark, data_dir, "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
