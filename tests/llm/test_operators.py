"""Corpus operators against brute force, on small rows that hold nulls, empty and odd texts and copies."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, made_up
from tidewater.llm import fertility, line_dedup, mixing, near_duplicates, order_fingerprints, packing, personal_data, repeated_passages, token_files
from tidewater.llm.entropy_coding import Table, decode, encode, share_slots
from tidewater.llm.quality_model import FEATURES, AdditiveModel, slice_features
from tidewater.llm.tokens import WordIds, bpe_words, vocabulary_path
from tidewater.session import keep

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = {i: t or "" for i, t, _ in made_up()}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def bpe():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def test_word_ids_equal_whole_text_ids(bpe):
    words = bpe_words(vocabulary_path("word_bpe_49k.json"))
    ids, starts = words.of_texts(pa.array(TEXTS.values()))
    for text, first, last in zip(TEXTS.values(), starts[:-1], starts[1:]):
        assert ids[first:last].tolist() == bpe.encode(text, add_special_tokens=False).ids


def test_ids_of_words_met_together(bpe):
    # Made-up texts: Latin words of one and of several pieces beside words that only the whole vocabulary file can take.
    texts = ["plain Ünïted don't x2,y </w> a</w>b", "", None, " 漢字 plain ǅ <|endoftext|> a<|b İstanbul ", "ÿ\xa0ÿ ×÷ ſtill \x01 e\u0301", "   ", "\x85"]
    words = bpe_words.__wrapped__(vocabulary_path("word_bpe_49k.json"))
    for _ in range(2):
        found = [ids[a:b].tolist() for ids, starts in words.of_slices(pa.array(texts)) for a, b in zip(starts[:-1], starts[1:])]
        assert found == [bpe.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_words_of_several_slices_are_encoded_once_and_together():
    calls = []

    def encode(words):
        calls.append(words)
        return [len(word).to_bytes(4, "little") for word in words]

    texts = [("a bb ccc " * 150_000)[:-1], "ccc dddd", ("bb dddd " * 150_000)[:-1]]  # more than one slice
    slices = list(WordIds(encode).of_slices(pa.array(texts)))
    assert len(slices) > 1 and [len(words) for words in calls] == [4]
    assert np.concatenate([ids for ids, _ in slices]).tolist() == [len(word) for text in texts for word in text.split()]


def test_remembered_words_take_little_memory():
    words = bpe_words.__wrapped__(vocabulary_path("word_bpe_49k.json"))
    letters = np.array(list("abcdefghijklmnop"))
    tracemalloc.start()
    try:
        for first in range(0, 200_000, 50_000):  # made-up words, all different
            digits = np.arange(first, first + 50_000)[:, None] >> np.arange(0, 20, 4) & 15
            words.of(["".join(w) for w in letters[digits]])
        assert tracemalloc.get_traced_memory()[0] < 56_000_000
    finally:
        tracemalloc.stop()


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t)) for i, t in TEXTS.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.copies <= 3 for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(sizes.values()))
    for source, (size, target) in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * size + 1e-6 and sum(r["size"] for r in own) == size
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_targets_stop_at_the_most_repeats(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is held at 30; the other 270 words are shared 2 : 1 : 5.
    assert found == pytest.approx({"a": 30, "b": 67.5, "c": 33.75, None: 168.75})


def test_personal_data_equals_plain_patterns():
    # Made-up contact data.
    text = "a@b.c@d.e x@y 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12 5@e.f-g.h IBAN GB82 WEST 1234 5698 7654 32"
    found = [(k, text[s:e]) for k, s, e in personal_data.find_spans(text)]
    assert sorted(found) == sorted([("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
                                    ("phone", "+1 (555) 010-9999"), ("email", "5@e.f-g.h"), ("iban", "GB82 WEST 1234 5698 7654 32")])


def plain_spans(text):
    """E-mail and IP addresses, card and phone numbers, each by its pattern alone."""
    digits = lambda found: [int(c) for c in found if "0" <= c <= "9"]
    luhn = lambda d: sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(d))) % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    return {(kind, m.start(), m.end()) for kind, (pattern, valid) in patterns.items() for m in re.finditer(pattern, text) if valid(m.group())}


def test_personal_data_in_random_texts():
    rnd, kinds = random.Random(2), Counter()
    # Made-up pieces of addresses and numbers in any order.
    pieces = ["a", "é", "@", "@b.c", ".", "-", " ", "+", "+1", "(", ")", "7", "10", "255", "256", "1.2.3", "4111 1111", "1111-1111", "555 0100", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 25)))
        expected = plain_spans(text)
        assert {span for span in personal_data.find_spans(text) if span[0] in personal_data.BASE_KINDS} == expected, text
        kinds.update(kind for kind, _, _ in expected)
    assert all(kinds[kind] > 20 for kind in personal_data.BASE_KINDS)


@pytest.mark.parametrize("account, after", [
    # Published sample account numbers and made-up words after them; ZZ is no country.
    ("DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("GB82 WEST 1234 5698 7654 32", " USD 500"), ("DE89370400440532013000", " 12 A"),
    ("NO93 8601 1117 947", " NOK"), ("ZZ22 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("GB82 WEST 1234 5698 7654 32", ""), ("GB82WEST12345698765432", ".")])
def test_account_number_ends_before_other_capitals(account, after):
    text = f"IBAN: {account}{after}"
    assert [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "iban"] == [account]


def test_redaction_keeps_other_text(spark):
    rows = [(1, None, "s"), (2, "", "s"), (3, "mail me@example.org now", "s")]
    assert [r.text for r in personal_data.redact(documents(spark, rows)).orderBy("doc_id").collect()] == [None, "", "mail [email] now"]


def test_fertility_base_measures(docs):
    path = vocabulary_path("piece_bpe_32k.model")
    for row in docs.select("doc_id", fertility.text_measures(F.col("text"), path).alias("m")).collect():
        text, m = TEXTS[row.doc_id], row.m
        words, seen, repeats = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(inside))
    kept = fertility.keep_fluent(docs, path)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_random_letters_are_not_fluent(spark):
    rnd = random.Random(5)
    words = "the of and to in was that for house river water people small great morning under never build letter answer".split()
    # Made-up texts: every tenth is of random letters.
    rows = [(i, " ".join(rnd.choice(words) if i % 10 else "".join(rnd.choices("bcdfghjkqxz", k=6)) for _ in range(100)), "s") for i in range(100)]
    kept = fertility.keep_fluent(documents(spark, rows), vocabulary_path("piece_bpe_32k.model"))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(100) if i % 10}


def test_fluency_agrees_with_labels(spark, sf_dir):
    report = fertility.fertility_report(spark, sf_dir).where("not base_failed").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    share = {r.quality: r.share for r in report.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[0] < 0.5 and share[1] > 0.95


def test_packing_places_every_token_once(docs, bpe):
    rows = packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), 128).collect()
    left = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows}
    assert len(left) == len(rows)
    for i, text in TEXTS.items():
        ids = np.array([*bpe.encode(text, add_special_tokens=False).ids, 0], np.uint32)
        for start in range(0, len(ids), 128):
            assert left.pop((i, start)) == (len(ids[start:start + 128]), zlib.crc32(ids[start:start + 128]))
    assert not left
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128
    first_fit = []
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 128), len(first_fit))
        first_fit[at:at + 1] = [length + (first_fit[at] if at < len(first_fit) else 0)]
    assert len(filled) <= len(first_fit)


def test_two_shorter_items_replace_the_shortest():
    plan = packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert plan["first_bin"].max() == 1 and plan.loc[plan["first_bin"] == 0, ["length", "each"]].values.tolist() == [[6, 1], [2, 2]]


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 200_000])
def test_entropy_coding_round_trip(n):
    ids = (np.random.default_rng(n).pareto(1.0, n) * 3).astype(np.uint32) % 49_000
    table = Table.of(share_slots(np.bincount(ids, minlength=1)))
    if n:
        states, words = encode(ids, table)
        assert (decode(states, words, n, table) == ids).all()
    if n > 5000:
        assert len(words) < n * 2
        with pytest.raises(ValueError):
            decode(states, words[:-4], n, table)


def test_token_files_round_trip(spark, docs, bpe, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, vocabulary_path("word_bpe_49k.json"), files=3)
    start = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        assert row.start == start
        assert np.frombuffer(row.ids, np.uint32).tolist() == [*bpe.encode(TEXTS[row.doc_id], add_special_tokens=False).ids, 1]
        start += len(row.ids) // 4
    assert sorted(os.listdir(folder)) == ["blocks", "table"]


def test_fingerprints_follow_order(spark):
    a, b = ("".join(chr(97 + (i * i * k) % 26) for i in range(400)) + str(k) * 5 for k in (3, 7))
    rows = [(1, a + b, "s"), (2, b + a, "s"), (3, a + b, "s"), (4, a + b + "x", "s"), (5, None, "s"), (6, "", "s"), (7, "ab", "s")]
    found = {r.doc_id: r.own for r in order_fingerprints.with_fingerprint(documents(spark, rows), "text", "own").collect()}
    assert found[1] == found[3] and found[5] == found[6] == [] and len(found[7]) == 1
    shared = lambda x, y: len(set(found[x]) & set(found[y])) / max(len(found[x]), len(found[y]))
    assert shared(1, 4) > 0.8 and shared(1, 2) < shared(1, 4)


def test_fingerprints_of_repetitive_texts(spark):
    a, b = ("".join(random.Random(seed).choices("abcdefgh ", k=119)) for seed in (1, 2))
    rows = [(1, a * 280, "s"), (2, b * 280, "s"), (3, a * 280 + "!", "s"), (4, "x" * 30_000, "s"), (5, "y" * 30_000, "s")]
    found = {r.doc_id: r.own for r in order_fingerprints.with_fingerprint(documents(spark, rows), "text", "own").collect()}
    assert {len(f) for f in found.values()} == {order_fingerprints.BINS}
    assert not set(found[1]) & set(found[2]) and not set(found[4]) & set(found[5])
    assert len(set(found[1]) & set(found[3])) > 0.9 * order_fingerprints.BINS


def test_next_document_wraps_round(docs):
    ids = sorted(TEXTS)
    found = {r.doc_id: r.next_text for r in order_fingerprints.with_next(docs.select("doc_id", "text"), ["text"], 7).collect()}
    assert {i: t or "" for i, t in found.items()} == {i: TEXTS[j] for i, j in zip(ids, ids[1:] + ids[:1])}


def test_line_dedup(spark):
    line = "The quick brown fox jumps over the dog."
    rows = [(1, f"{line}\n\nshort", "s"), (2, f"{line.replace('q', 'k')}\nnew line\nshort", "s"), (3, f"shore\n{line}!\n{line} And more.", "s"), (4, None, "s"), (5, "", "s"),
            (6, line, "s")]
    found = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert found.columns == documents(spark, rows).columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{line}\n\nshort", 2: "new line", 3: f"shore\n{line} And more.", 4: None, 5: "", 6: ""}


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] and len(a) == len(b)


def test_crowded_line_dedup_equals_brute_force(spark):
    rnd = random.Random(9)
    lines = ["aaab bbba abab ", "Invoice number 000 is due on day 00 of the month 0", "é" * 30]
    for _ in range(500):
        line, i = rnd.choice(lines), rnd.randint(0, 45)
        lines.append(line[:i] + rnd.choice(["", "0", "1", "é"]) + line[i + rnd.randint(0, 2):])
    rnd.shuffle(lines)
    kept = [line for i, line in enumerate(lines)
            if not any(line == other or min(len(line), len(other)) >= line_dedup.SHORTEST and one_edit_apart(line, other) for other in lines[:i])]
    rows = [(i, "\n".join(lines[10 * i:10 * i + 10]), "s") for i in range(len(lines) // 10 + 1)]
    found = line_dedup.drop_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert 20 < len(kept) < 400
    assert [line for r in found for line in r.text.split("\n") if line] == kept


def test_lines_alike_in_half_need_few_keys(spark):
    """The number of keys tried follows neither the length of a line nor its square."""
    # Made-up lines of 400 characters that share their first half and differ widely in the other.
    rnd = random.Random(4)
    lines = ["".join(rnd.choices("abcdefgh ", k=200)) for _ in range(60)]
    lines = ["x" * 200 + line for line in [*lines, lines[7][:90] + "!" + lines[7][91:], lines[8][:50] + lines[8][51:]]]
    crowded = spark.createDataFrame([((i, 0), part, line) for i, line in enumerate(lines) for part in (1, 3)],
                                    "place struct<doc_id: long, number: int>, part int, line string")
    keys = crowded.select(F.size(line_dedup.stretches(F.col("line"), F.col("part"))).alias("n")).agg(F.max("n")).first()[0]
    assert keys <= 15
    found = line_dedup.pairs_in_groups(crowded).select("earlier.doc_id", F.col("later.doc_id").alias("later")).distinct().collect()
    assert sorted(map(tuple, found)) == [(7, 60), (8, 61)]


def test_kept_steps_take_long_texts_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("long text "), 40_000).alias("text"))
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert keep(texts.select(batch_rows("text").alias("n"))).agg(F.max("n"), F.count("n")).first()[:] == (10, 60)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def weights(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(docs):
    units, ids = {i: weights(t) for i, t in TEXTS.items()}, sorted(TEXTS)
    classes = {i: i for i in ids}
    for i in ids:
        for j in ids[:ids.index(i)]:
            every = (units[i] | units[j]).total()
            if not every or (units[i] & units[j]).total() >= 0.8 * every:
                low, high = sorted((classes[i], classes[j]))
                classes = {d: low if c == high else c for d, c in classes.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == classes
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(classes.values()))


def test_near_duplicates_in_a_family_of_like_texts(spark, monkeypatch):
    # Made-up letters of one template: any two are 77 % alike, and those of a pair 85 %.
    rows = []
    for i in range(80):
        own = [f"p{i // 2}w{k}" for k in range(9)] + [f"t{i}w{k}" for k in range(12)]
        rows.append((i, " ".join([f"w{k}" for k in range(90)] + own + [f"w{k}" for k in range(90, 179)]), "s"))
    alike = lambda a, b: (weights(rows[a][1]) & weights(rows[b][1])).total() / (weights(rows[a][1]) | weights(rows[b][1])).total()
    assert alike(0, 1) > 0.8 > alike(1, 2) > 0.75
    for block in (20_000_000, 20_000):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
        assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(80)}


def test_signatures_estimate_weighted_similarity():
    a, b = " ".join(map(str, range(2000))), " ".join(map(str, range(300, 2000)))
    x, y = near_duplicates.signatures(pa.array([a, b]), 1024)
    expected = (weights(a) & weights(b)).total() / (weights(a) | weights(b)).total()
    assert (x == y).mean() == pytest.approx(expected, abs=0.05)


def test_repeated_passages_equal_brute_force(docs):
    first, expected = {}, {}
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        runs = sum(p - 1 not in gone for p in gone)
        expected[i] = (hashlib.sha256(bytes(c for p, c in enumerate(data) if p not in gone)).hexdigest(), len(gone), runs)
    found = {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), r.n_removed, r.n_spans) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == expected


def test_additive_model_learns_a_pair():
    rnd = np.random.default_rng(1)
    x = rnd.random((6000, 3))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    model = AdditiveModel().fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert len(AdditiveModel().fit(np.zeros((0, 3)), np.zeros(0)).score(x)) == len(x)
    assert len(slice_features(pa.array(["", "a b"]))[0]) == len(FEATURES)


def test_empty_tables(docs):
    none = docs.limit(0)
    path = vocabulary_path("word_bpe_49k.json")
    for found in (mixing.mix_sources(none), packing.pack_documents(none, path), line_dedup.drop_repeated_lines(none), near_duplicates.near_duplicate_classes(none),
                  repeated_passages.remove_repeated_passages(none), order_fingerprints.with_next(none.select("doc_id", "text"), ["text"], 4)):
        assert found.count() == 0
