"""Order-sensitive fingerprints of texts, built from Spark SQL functions alone.

A text's k-mers are its runs of K code points, each numbered by its occurrence.
A hash of both deals them over BINS bins and orders them within each. A bin keeps
its two smallest k-mers and hashes them in the order in which they stand in the text. Two texts agree in a bin only if they share both
k-mers and their order, so moved passages count as differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts

K = 12
BINS = 64
# Smallest k-mers looked at first, in the mean of all bins; if a bin then has fewer than two, all are looked at.
CANDIDATES = 12

# A k-mer as one number: 6 bits of bin, 33 of rank, 24 of position.
RANK_BITS, PLACE_BITS = 33, 24


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the fingerprint of column ``text`` as an array of numbers, one a bin that has k-mers.

    Null and empty texts have none; a text shorter than K is one k-mer.
    """
    length = F.char_length(text)
    runs = F.when(length >= K, F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{K}}}))"), F.lit(1))).when(length > 0, F.array(text))

    rank = lambda n: F.shiftright(n, PLACE_BITS).bitwiseAND(F.lit((1 << RANK_BITS) - 1))
    bin_of = lambda n: F.shiftright(n, PLACE_BITS + RANK_BITS)
    content = lambda n: F.shiftright(n, PLACE_BITS)
    place = lambda n: n.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    number = lambda value, at: value.bitwiseAND(F.lit((1 << 63) - (1 << PLACE_BITS))).bitwiseOR(place(at))
    every, repeated, starts, again, low, likely, numbers, least = (
        f"{name} {part}" for part in ("every", "repeated", "starts", "again", "low", "likely", "numbers", "least"))

    # Sorted by k-mer, then place, the occurrences of a k-mer stand together. The first one keeps the k-mer's hash.
    e, r, s = F.col(every), F.col(repeated), F.col(starts)
    found = df.withColumn(every, F.sort_array(F.transform(runs, lambda run, i: number(F.xxhash64(run), i.cast("long")))))
    same = lambda array, x, i: F.get(array, i).bitwiseXOR(x) < F.lit(1 << PLACE_BITS)
    is_first = lambda array, x, i: ~F.coalesce(same(array, x, i - 1), F.lit(False))
    found = found.withColumn(repeated, F.filter(e, lambda x, i: same(e, x, i - 1)))
    found = found.withColumn(starts, F.filter(F.transform(r, lambda x, i: F.when(is_first(r, x, i), i)), lambda i: i.isNotNull()))

    def later(start: Column, i: Column) -> Column:
        # By place, as a slice would copy the whole array for each k-mer.
        end = F.coalesce(F.get(s, i + 1), F.size(r))
        return F.transform(F.sequence(start, end - 1), lambda at: number(F.xxhash64(content(F.get(r, at)), at - start + 1), F.get(r, at)))

    found = found.withColumn(again, F.flatten(F.transform(s, later)))
    bound = (F.lit(float(CANDIDATES * BINS << RANK_BITS)) / F.greatest(length, F.lit(1))).cast("long")
    # The bound is handed in as a variable: as an expression it would be computed anew for each k-mer.
    below = lambda numbers: F.get(F.transform(F.array(bound), lambda b: F.filter(numbers, lambda n: rank(n) < b)), F.lit(0))
    firsts = lambda numbers: F.filter(numbers, lambda x, i: is_first(numbers, x, i))
    two_least = lambda n: F.filter(n, lambda x, i: (i < 2) | (bin_of(F.get(n, i - 2)) != bin_of(x)))
    found = found.withColumn(low, below(e))
    found = found.withColumn(likely, F.sort_array(F.concat(firsts(F.col(low)), below(F.col(again)))))
    found = found.withColumn(numbers, F.when(F.size(two_least(F.col(likely))) == 2 * BINS, F.col(likely)).otherwise(F.sort_array(F.concat(firsts(e), again))))
    found = found.withColumn(least, two_least(F.col(numbers)))
    pair = F.col(least)

    def both(x: Column, i: Column) -> Column:
        after, before = F.get(pair, i + 1), F.get(pair, i - 1)
        mixed = (F.when(bin_of(after) == bin_of(x), F.when(place(x) < place(after), F.xxhash64(content(x), content(after)))
                        .otherwise(F.xxhash64(content(after), content(x))))
                 .when((i > 0) & (bin_of(before) == bin_of(x)), F.lit(None))
                 .otherwise(F.xxhash64(content(x))))
        return F.shiftleft(bin_of(x), 32).bitwiseOR(mixed.bitwiseAND(F.lit((1 << 32) - 1)))

    return found.withColumn(name, F.coalesce(F.array_compact(F.transform(pair, both)), F.array().cast("array<long>"))).drop(every, repeated, starts, again, low, likely, numbers, least)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of k-mers that two texts have in common and in order, 0 to 1; two empty texts are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / most))


def fingerprint_text(numbers: Column) -> Column:
    return F.array_join(F.transform(numbers, lambda n: F.lower(F.hex(n))), "-")


def with_next(docs: DataFrame, columns: list[str], sections: int) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document whose ``doc_id`` follows; after the last comes the first.

    The ids are cut into ``sections`` of about as many documents. The first document of each
    section is also sent to the section before it, so each finds all it needs.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / sections for i in range(1, sections)], 100 * sections)).head()[0] or []
    section = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda cut: cut < F.col("doc_id")))
    firsts = sorted((r.section, r.first) for r in docs.groupBy(section.alias("section")).agg(F.min("doc_id").alias("first")).collect())
    guests = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(guests, "head long, host int")
    sent = (docs.join(F.broadcast(heads), F.col("doc_id") == F.col("head"), "left")
            .withColumn("host", F.explode(F.array_compact(F.array(F.struct(section.alias("section"), F.lit(False).alias("guest")),
                                                                  F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("section"), F.lit(True).alias("guest"))))))))
    in_order = Window.partitionBy("host.section").orderBy("host.guest", "doc_id", *[c for c in docs.columns if c != "doc_id"])
    return (sent.select("*", *[F.lead(c).over(in_order).alias(f"next_{c}") for c in columns])
            .where(~F.col("host.guest")).drop("head", "host"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter is the start of the next document."""
    docs = read_texts(spark, data_dir).withColumn("text", F.coalesce("text", F.lit("")))
    sections = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(with_fingerprint(docs, "text", "own"), ["text", "own"], sections)
    n = F.char_length("text")
    moved = F.floor(n / 4).cast("int")
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "own", "next_own",
                          F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved)).alias("edited"))
    return with_fingerprint(edited, "edited", "changed").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
