"""Quality rules: repetition within a text, and how a public vocabulary takes its words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.llm.tokens import WordIds, one_by_one, vocabulary_path
from tidewater.llm.words import gather_runs, in_batches, split_words, sum_by_text
from tidewater.session import keep

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

# A text is noise to the vocabulary if a measure lies further outside the quartiles of its language than
# REACH times their distance. That counts as no less than given here, or one rare character would be too much.
REACH = 2.5
LEAST_DISTANCE = {"per_token": 0.02, "byte_share": 0.02, "token_entropy": 0.1}
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Arabic", "Han", "other"]

RESULT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                    ("n_repeat_words", pa.int64()), ("n_tokens", pa.int64()), ("byte_share", pa.float64()),
                    ("token_entropy", pa.float64()), ("script", pa.string())])
RESULT_DDL = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
              "n_tokens: long, byte_share: double, token_entropy: double, script: string>")


@lru_cache(maxsize=2)
def pieces(path: str) -> tuple[WordIds, np.ndarray]:
    """Ids of words by a SentencePiece vocabulary, and which ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return WordIds(one_by_one(model.encode)), np.array([model.is_byte(i) for i in range(model.vocab_size())])


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal one of its earlier lines."""
    lists = pc.split_pattern(texts, "\n")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[worded]
    distinct = np.unique(text * (len(coded.dictionary) + 1) + codes[worded]) // (len(coded.dictionary) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_window_words(codes: np.ndarray, starts: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Words of each text inside a run of ``size`` words that occurs in it twice or more."""
    counts, n = np.diff(starts), len(codes) - size + 1
    if n <= 0:
        return np.zeros(len(counts), np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    odd = np.uint64(0x9E3779B97F4A7C15)
    run = text[:n].astype(np.uint64)
    for i in range(size):
        run = (run ^ (run >> np.uint64(29))) * odd + codes[i:i + n].astype(np.uint64)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    order = at[np.argsort(run[at], kind="stable")]
    same = run[order[1:]] == run[order[:-1]]
    again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    change = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + size, minlength=len(codes) + 1)
    return sum_by_text(np.cumsum(change)[:-1] > 0, starts)


def token_entropy(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's token ids; 0 for a text without any."""
    counts = np.diff(starts)
    keys = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | ids.astype(np.int64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    spread = np.bincount(keys[first] >> 32, times * np.log2(times), len(counts))
    some = np.maximum(counts, 1)
    return np.where(counts > 0, np.log2(some) - spread / some, 0.0)


def scripts(words: pa.Array, codes: np.ndarray, starts: np.ndarray) -> list[str]:
    """The script of most letters of each text."""
    if not pc.any(pc.match_substring_regex(words, r"[^\x00-\x{24F}]")).as_py():
        return ["Latin"] * (len(starts) - 1)
    letters = [sum_by_text(pc.count_substring_regex(words, rf"\p{{{s}}}").to_numpy()[codes], starts) for s in SCRIPTS[:-1]]
    every = sum_by_text(pc.count_substring_regex(words, r"\p{L}").to_numpy()[codes], starts)
    return [SCRIPTS[i] for i in np.argmax([*letters, every - sum(letters)], axis=0)]


def measure_slice(texts: pa.Array, path: str) -> pa.StructArray:
    vocabulary, codes, starts = split_words(texts)
    words = pa.array(vocabulary, pa.string())
    encoder, single_byte = pieces(path)
    ids, lengths = encoder.of(vocabulary)
    first = np.cumsum(lengths) - lengths
    n_tokens = sum_by_text(lengths[codes], starts)
    text_ids = gather_runs(ids, first[codes], lengths[codes])
    token_starts = np.concatenate([[0], np.cumsum(n_tokens)])
    size = np.maximum(sum_by_text(pc.binary_length(words).to_numpy()[codes], starts), 1)
    columns = [np.diff(starts), sum_by_text(pc.utf8_length(words).to_numpy()[codes], starts),
               sum_by_text(pc.count_substring_regex(words, "[#*$%&|<>]").to_numpy()[codes], starts),
               repeated_lines(texts), repeated_window_words(codes, starts), n_tokens,
               sum_by_text(single_byte[text_ids], token_starts) / size, token_entropy(text_ids, token_starts),
               scripts(words, codes, starts)]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))


def text_measures(text: Column, path: str) -> Column:
    """Measures of whole texts as a struct; ``path`` is a SentencePiece vocabulary with byte fallback. Null counts as empty."""

    @F.arrow_udf(RESULT_DDL)
    def measures(texts: pa.Array) -> pa.Array:
        return in_batches(lambda part: measure_slice(part, path), texts)

    return measures(text)


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def with_verdict(measured: DataFrame) -> DataFrame:
    """``measured`` (``lang`` and measures ``m``) with ``base_failed`` and ``kept``, whether the text passes all rules.

    Characters a token, byte share and token entropy must lie in the bands of the text's language, or of
    its script if that is null. The bands follow from all texts of the language that pass the base rules.
    """
    m = F.col("m")
    measures = {"per_token": m["word_chars"] / F.greatest(m["n_tokens"], F.lit(1)), "byte_share": m["byte_share"], "token_entropy": m["token_entropy"]}
    judged = measured.withColumns({"group": F.coalesce("lang", m["script"]), "base_failed": base_failed(m)})
    bands = judged.where("not base_failed").groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.75]).alias(name) for name, x in measures.items()])
    fits = F.lit(True)
    for name, x in measures.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = REACH * F.greatest(high - low, F.lit(LEAST_DISTANCE[name]))
        fits = fits & (x <= high + reach if name != "token_entropy" else F.lit(True)) & (x >= low - reach if name != "byte_share" else F.lit(True))
    return judged.join(F.broadcast(bands), "group", "left").withColumn("kept", ~F.col("base_failed") & fits).drop("group", *measures)


def keep_fluent(docs: DataFrame, path: str) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with the same columns. Null and empty texts go."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    mark = F.md5(F.concat_ws("\n", F.coalesce(lang, F.lit("")), F.coalesce("text", F.lit(""))))
    measured = keep(docs.select(mark.alias("mark"), lang.alias("lang"), text_measures(F.col("text"), path).alias("m")))
    kept = with_verdict(measured).where("kept").select("mark").distinct()
    return docs.join(kept, mark == kept["mark"], "left_semi")


def fertility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and the verdict on it."""
    path = vocabulary_path("piece_bpe_32k.model")
    measured = keep(read_texts(spark, data_dir, "lang").select("doc_id", "lang", text_measures(F.col("text"), path).alias("m")))
    return with_verdict(measured).select("doc_id", "m.*", "base_failed", "kept")
