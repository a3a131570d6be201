"""Small documents made up for the tests: odd, repeated and edited texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def documents(spark, rows=None):
    """Rows with a column whose name an operator also uses."""
    rows = made_up() if rows is None else rows
    return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), "own") for i, t, s in rows], SCHEMA)


def made_up(n=80, seed=4):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("aeilnorst", k=rnd.randint(1, 9))) for _ in range(400)]
    lines = [" ".join(rnd.choices(words, k=rnd.randint(6, 30))).capitalize() + "." for _ in range(60)]
    texts = [None, "", " \n\t", "word", "é" * 70, "x" * 300, "日本語 テキスト " * 9, "it's <|endoftext|> DON'T İ ß 12", lines[0] * 200]
    while len(texts) < n:
        text = "\n".join(rnd.choices(lines, k=2) + [" ".join(rnd.choices(words, k=rnd.randint(20, 90))) for _ in range(3)])
        texts += [text] * rnd.choice([1, 1, 1, 2]) + ([text.replace("a", "o", 1)] if rnd.random() < 0.3 else [])
    return [(3 * i, t, rnd.choice(["s1", "s1", "s2", "s3", None])) for i, t in enumerate(texts)]
