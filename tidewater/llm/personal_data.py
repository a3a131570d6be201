"""Personal data in texts: cues found in one pass, each expanded by the parser of its kind."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@<>\"']+")
IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_LENGTH = {country: length for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number from ``start`` on ends, at ``end`` or before; None if there is no valid one.

    Capitals and digits after the number may look like more of it. Its country tells
    its length; for an unknown country the longest run of whole words that passes counts.
    """
    length, account = IBAN_LENGTH.get(text[start:start + 2]), text[start:end].replace(" ", "")
    ends = [i + 1 for i in range(start, end) if text[i] != " "]
    for n in [length] if length else range(len(account), 14, -1):
        if n <= len(account) and not re.match("[A-Za-z0-9]", text[ends[n - 1]:ends[n - 1] + 1]) and passes_mod_97(account[:n]):
            return ends[n - 1]
    return None


@lru_cache(maxsize=1)
def cues():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", "IBAN", *"0123456789"):
        automaton.add_word(cue, cue)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in ``text``, in code points, end exclusive.

    Matches of one kind don't overlap; what fails its check (an address part
    over 255, a wrong check digit or length) is passed over whole.
    """
    email_end = dotted_end = spaced_end = 0
    for last, cue in cues().iter(text):
        if cue == "@":
            start = last
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if last >= email_end and start < last and (found := DOMAIN.match(text, last + 1)):
                email_end = found.end()
                yield "email", start, email_end
        elif cue == "+":
            if (found := PHONE.match(text, last)) and 10 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield "phone", last, found.end()
        elif cue == "://":
            start = last - 2
            if found := LOGIN.match(text, last + 1):
                while start and text[start - 1] in SCHEME:
                    start -= 1
                yield "login", start, found.end()
        elif cue == "IBAN":
            if (found := IBAN.match(text, last + 1)) and (end := account_end(text, *found.span(1))):
                yield "iban", found.start(1), end
        else:
            if last >= dotted_end:
                found = DOTTED.match(text, last)
                dotted_end = found.end()
                parts, start = found[0].split("."), last
                while len(parts) >= 4:
                    four, parts = parts[:4], parts[4:]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                        yield "ip", start, end
                    start = end + 1
            if last >= spaced_end and (found := SPACED.match(text, last)):
                spaced_end = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    yield "card", last, spaced_end


def personal_spans(text: Column) -> Column:
    """The personal data in ``text`` as an array of (kind, start, end), by start, then kind; empty for null."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        found = (sorted(find_spans(t.as_py() or ""), key=lambda s: (s[1], KINDS.index(s[0]))) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in one] for one in found], pa.list_(kind))

    return spans(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in square brackets.

    Of overlapping pieces the first is replaced and the others are cut to what follows it. Null text stays null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        def one(text: str | None) -> str | None:
            if text is None:
                return None
            parts, at = [], 0
            for kind, start, end in sorted(find_spans(text), key=lambda s: s[1:]):
                if end > at:
                    parts += [text[at:max(at, start)], f"[{kind}]"]
                    at = end
            return "".join([*parts, text[at:]])
        return pa.array([one(t.as_py()) for t in texts], pa.string())

    return docs.withColumn("text", redacted("text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = read_texts(spark, data_dir).select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
