"""Removal of repeated and nearly repeated lines, with Spark SQL functions alone.

Two lines one edit apart share one of their two halves unchanged. Each line is
thus filed under its own halves and asks for those that a line shorter by one
character would have. Where they meet, the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import by_document, original_id, read_texts

# Shorter lines must be equal to count as repeated: one edit makes another word of them.
SHORTEST = 20


def half_keys(line: Column) -> Column:
    """Keys of what surrounds each half, by part: 0 and 1 are the line's first and second half, and 2 and 3 those it has without one of its characters.

    Lines one edit apart share the key of the half with the edit, in parts 0 or 1 if they are equally
    long. Otherwise the longer line has it in part 2 or 3.
    """
    keys = []
    for longer in (0, 1):
        length = F.char_length(line) - longer
        half = F.floor(length / 2).cast("int")
        for last, rest in enumerate((F.substring(line, half + 1 + longer, length), F.substring(line, F.lit(1), half))):
            keys.append(F.xxhash64(rest, length, F.lit(last)))
    return F.array(*keys)


def stretches(line: Column, part: Column) -> Column:
    """The half that ``part`` names in stretches, as ``around``, a hash of all that surrounds one, and its characters ``inside``."""
    longer, last = F.floor(part / 2).cast("int"), part % 2
    length = F.char_length(line) - longer
    half = F.floor(length / 2).cast("int")
    first, end = last * half, F.when(last == 1, length).otherwise(half)
    size = F.ceil(F.sqrt(end - first)).cast("int")

    def stretch(start: Column) -> Column:
        width = F.least(size, end - start) + longer
        around = F.xxhash64(length, start, F.substring(line, F.lit(1), start), F.substring(line, start + width + 1, length))
        return F.struct(around.alias("around"), F.substring(line, start + 1, width).alias("inside"))

    return F.transform(F.sequence(first, end - 1, size), stretch)


def edit_keys(around: Column, inside: Column, longer: Column) -> Column:
    """Keys as (key, role) that two stretches share if, and but for equal hashes only if, their lines are one edit apart.

    Lines that differ in one character share a key in role 0. A longer line has a key in role 1 for
    each string that is left without one of its characters, and one of these is the shorter line's in role 2.
    """
    def without(i: Column) -> Column:
        left = F.concat(F.substring(inside, F.lit(1), i - 1), F.substring(inside, i + 1, F.char_length(inside)))
        return F.struct(F.xxhash64(around, left, F.when(longer, 0).otherwise(i)).alias("key"), longer.cast("int").alias("role"))

    whole = F.struct(F.xxhash64(around, inside, F.lit(0)).alias("key"), F.lit(2).alias("role"))
    edits = F.transform(F.sequence(F.lit(1), F.char_length(inside)), without)
    return F.when(longer, edits).otherwise(F.concat(edits, F.array(whole)))


def pairs_in_groups(crowded: DataFrame) -> DataFrame:
    """``earlier`` and ``later`` for each line of ``crowded`` (``place``, ``part``, ``line``) that is one edit from an earlier one of them.

    All single edits are tried only in stretches outside which a line equals another.
    """
    cut = crowded.select("place", (F.col("part") > 1).alias("longer"), F.inline(stretches(F.col("line"), F.col("part"))))
    alike = Window.partitionBy("around")
    cut = (cut.withColumns({"n": F.count(F.lit(1)).over(alike), "owners": F.count_if(~F.col("longer")).over(alike)})
           .where("n > 1 and owners > 0"))
    edits = cut.select("place", F.inline(edit_keys(F.col("around"), F.col("inside"), F.col("longer"))))
    same = Window.partitionBy("key")
    first_in = lambda role: F.min(F.when(F.col("role") == role, F.col("place"))).over(same)
    partner = F.when(F.col("role") == 0, first_in(0)).when(F.col("role") == 1, first_in(2)).otherwise(first_in(1))
    return edits.select(partner.alias("earlier"), F.col("place").alias("later")).where("earlier < later")


def lines_at(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``places`` with the ``line`` at each ``place``."""
    found = places.withColumns({"doc_id": F.col("place.doc_id"), "number": F.col("place.number")}).join(docs.select("doc_id", "text"), "doc_id")
    return found.select(*places.columns, F.get(F.split("text", "\n"), F.col("number")).alias("line"))


def repeated_line_numbers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``numbers``, the lines of it that repeat an earlier one, here or in a document with a smaller id.

    A line repeats another if they are equal or, from SHORTEST characters on, at most one edit
    apart. Lines that share a half are compared with the first of them. Where there are more,
    the others find each other by the edits that the other half allows, so no group is compared in pairs.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    lines = lines.select(F.struct("doc_id", "number").alias("place"), F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"),
                         F.when(F.char_length("line") >= SHORTEST, half_keys(F.col("line"))).alias("keys"))
    first = lines.groupBy("hash", "hash2").agg(F.min("place").alias("first"))
    lines = lines.join(first, ["hash", "hash2"])
    equal = lines.where("place != first").select("place")

    # Number and part are one column, so that both uses of the members below read the same columns and Spark deals them once.
    filed = (lines.where("place = first").select("place", F.posexplode("keys").alias("part", "key"))
             .select("key", "place.doc_id", (F.col("place.number").cast("long") * 4 + F.col("part")).alias("spot")))
    place = F.struct("doc_id", F.shiftright("spot", 2).cast("int").alias("number"))
    own = F.col("spot") % 4 < 2
    groups = (filed.groupBy("key").agg(F.min(F.when(own, place)).alias("head"), F.count_if(own).alias("owners"), F.count(F.lit(1)).alias("n"))
              .where("owners > 0 and n > 1"))
    met = (filed.join(groups, "key").select(place.alias("place"), (F.col("spot") % 4).cast("int").alias("part"), "head", F.expr("owners > 1 and n > 2").alias("crowded"))
           .where("place != head"))
    with_head = met.select(F.least("place", "head").alias("earlier"), F.greatest("place", "head").alias("later"))
    with_others = pairs_in_groups(lines_at(met.where("crowded").select("place", "part"), docs))

    pairs = with_head.union(with_others).distinct().select(F.struct("earlier", "later").alias("pair"))
    sides = lines_at(pairs.select("pair", F.explode(F.array("pair.earlier", "pair.later")).alias("place")), docs)
    near = (sides.groupBy("pair").agg(F.min("line").alias("a"), F.max("line").alias("b"))
            .where(F.levenshtein("a", "b", 1) >= 0).select(F.col("pair.later").alias("place")))
    return equal.union(near).groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_set("place.number").alias("numbers"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``n_chars``, if there is one, set anew.

    Blank lines stay, null text stays null, and a document may end up empty. Rows with
    one ``doc_id`` count as one document, and so do those without.
    """
    columns, docs = docs.columns, by_document(docs)
    found = repeated_line_numbers(docs).withColumnsRenamed({"doc_id": "repeats of", "numbers": "repeated numbers"})
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeated numbers", i))
    text = F.when(F.col("repeated numbers").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    changed = docs.join(found, F.col("doc_id") == F.col("repeats of"), "left").withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[original_id() if c == "doc_id" else c for c in columns])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines taken out that repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_texts(spark, data_dir))
