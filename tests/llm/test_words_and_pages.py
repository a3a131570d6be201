"""Ranked search, spelling variants and page text against plain versions of each."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, made_up
from tidewater.llm import ranked_search
from tidewater.llm.main_text import extracted_pages, main_text
from tidewater.llm.ranked_search import search_documents
from tidewater.llm.spelling_variants import spelling_variants

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)))


def plain_search(rows, items, k):
    docs = [(i, terms(t)) for i, t, _ in rows]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            gain = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            scores.append((-sum(times * gain(t) for t, times in terms(text).items() if t in c), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k, depth, block", [(3, 1, 10**6), (20, 4, 1)])
def test_search_equals_scoring_all(spark, monkeypatch, k, depth, block):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", depth)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    rows = made_up(200)
    texts = [t for _, t, _ in rows if t]
    items = [(i, texts[j][:150]) for i, j in enumerate([5, 7, 30, 31, 60, 61])] + [(90, None), (91, ""), (92, "unheard-of"), (93, "word word WORD")]
    docs = documents(spark, rows).repartition(3)
    got = search_documents(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, items, k)


def test_search_of_nothing(spark):
    docs = documents(spark, [(1, "some words", None)])
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).isEmpty() and search_documents(docs, items.limit(0)).isEmpty()
    # A null id and repeated rows are found like any other, in the order of their ids.
    twice = documents(spark, [(None, "some words", None), (1, "some words", None), (1, "some words", None), (2, "other", None)])
    assert [(r["rank"], r.doc_id) for r in search_documents(twice, items).orderBy("rank").collect()] == [(1, None), (2, 1), (3, 1)]


def one_edit(a, b):
    """Whether ``b`` is ``a`` with one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(texts):
    words = Counter(w.translate(ASCII_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in form.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items())


def test_variants_equal_comparing_all_words(spark):
    # Made-up words over few letters, so that many are one edit apart, also where letters repeat.
    rnd = random.Random(2)
    heads = ["aabbaabb", "aaaaaaaa", "éabbaba", "abcabcabcabcabcabc", "a" * 70, "ÀB" * 40]
    words = heads + [h[:i] + x + h[i + y:] for h in heads for i in rnd.sample(range(len(h)), 7) for x in ("", "a", "bé") for y in (0, 1)]
    texts = [None, "", "123 - ,"] + [f"{w}, {w.upper()}; {w}" for w in words] + [" ".join(["aabbaabb"] * 400 + ["zzzzzzzz"] * 400 + ["zzzzzzz"] * 40 + ["zzzzzzx"] * 4)]
    got = spelling_variants(documents(spark, [(i, t, None) for i, t in enumerate(texts)]))
    expected = plain_variants(texts)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert spelling_variants(documents(spark, [(1, None, None)])).isEmpty()


PAGE = """<!doctype html><html><head><title>Title</title><script>var a = "</p>";</script></head><body>
<header><a href=/>Home</a> Our site</header><div class="menu"><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>
<div id=wrap><div class="story"><h1>A headline</h1><p>First &amp; <b>longest</b> paragraph of the\n\n story,<br>which goes on for quite a while.
<p>Short.</p><blockquote>A&nbsp;quoted line that is also rather long, so that it counts.</blockquote><p class="advert">Buy this</p>
<p>The last paragraph, long enough to be content by itself.</p></div><aside>See also</aside>
<div class="comments"><p>A reader's long comment about the story, which is no part of the story itself.</p></div></div>
<form><p>Subscribe <input></p></form><footer>&copy; us</footer>"""


def test_article_of_a_page(spark, tmp_path):
    expected = ("A headline\nFirst & longest paragraph of the story, which goes on for quite a while.\nShort.\n"
                "A quoted line that is also rather long, so that it counts.\nThe last paragraph, long enough to be content by itself.")
    assert main_text(PAGE) == expected
    odd = {None: "", "": "", "<p>": "", "just text": "just text", "<nav>Menu</nav>": "", "<article><p>x</article><footer>a much longer line of text</footer>": "x",
           "<!-- hidden -->": "", "a<br>b &lt;i&gt;": "a b <i>", "<p>long " * 3000: "\n".join(["long"] * 3000)}
    rows = [(i, "u", html, 5) for i, html in enumerate([PAGE, *odd])]
    spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.text, r.n_chars) for r in extracted_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (text, len(text)) for i, text in enumerate([expected, *odd.values()])}
