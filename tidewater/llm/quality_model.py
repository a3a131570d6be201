"""Text quality by an additive model: lookup tables for single measures and pairs of them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_texts
from tidewater.llm.fertility import repeated_lines
from tidewater.llm.words import in_batches, split_words, sum_by_text
from tidewater.session import keep
from tidewater.sources.tables import read_source

TRAINING_ROWS = 50_000
GOOD = 0.7

# Characters of a word that each measure counts, as a share of all characters.
CLASSES = {
    "upper": r"\p{Lu}", "digits": r"[0-9]", "symbols": "[#*$%&|<>~^=_{}\\[\\]\\\\@/]", "exclaims": "[!?]", "stops": "[.,;:]",
    "foreign": r"[^\x00-\x7F]",
}
FEATURES = ("words", "word_length", "distinct", "common", "repeated_lines", "line_words", *CLASSES)


def slice_features(texts: pa.Array) -> pa.Array:
    """FEATURES of each text; all 0 for a text without words."""
    vocabulary, codes, starts = split_words(texts)
    words = pa.array(vocabulary, pa.string())
    n = np.diff(starts)
    some = np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    pairs, times = np.unique(text * (len(vocabulary) + 1) + codes, return_counts=True)
    owner = pairs // (len(vocabulary) + 1)
    most = np.zeros(len(n), np.int64)
    np.maximum.at(most, owner, times)
    chars = sum_by_text(pc.utf8_length(words).to_numpy()[codes], starts)
    lines = pc.count_substring(texts, "\n").to_numpy() + 1
    shares = [sum_by_text(pc.count_substring_regex(words, c).to_numpy()[codes], starts) / np.maximum(chars, 1) for c in CLASSES.values()]
    columns = [np.log1p(n), chars / some, np.bincount(owner, minlength=len(n)) / some, most / some, repeated_lines(texts) / lines,
               np.log1p(n / lines), *shares]
    rows = np.where(n[:, None] > 0, np.stack(columns, 1), 0).astype(np.float32)
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), pa.array(rows.ravel()))


def text_features(text: Column) -> Column:
    """FEATURES of whole texts as an array. Null counts as empty."""

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return in_batches(slice_features, texts)

    return features(text)


@dataclass
class AdditiveModel:
    """Log-odds as a constant, plus a looked-up value for each feature and for some pairs of features.

    Features are cut into bins at quantiles. Fitting goes round the features
    again and again; each turn fits a tree of at most four leaves over that
    feature's bins to what is still unexplained and adds a small part of it to
    the feature's table. Then the pairs that explain most of the rest get tables
    of their own in the same way, with trees that cut once in each direction.
    """

    bins: int = 32
    turns: int = 150
    pairs: int = 5
    rate: float = 0.15
    weight: float = 5.0
    constant: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    singles: list[np.ndarray] = field(default_factory=list)
    doubles: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)]) if len(self.cuts) else np.zeros((0, len(x)), int)

    def log_odds(self, b: np.ndarray) -> np.ndarray:
        total = np.full(b.shape[1], self.constant)
        for i, table in enumerate(self.singles):
            total += table[b[i]]
        for i, j, table in self.doubles:
            total += table[b[i], b[j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.log_odds(self.binned(np.asarray(x, np.float32)))))

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        x, y = np.asarray(x, np.float32), np.asarray(y, np.float64)
        share = (y.sum() + 1) / (len(y) + 2)
        self.constant = float(np.log(share / (1 - share)))
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) if len(x) else np.zeros(0, np.float32) for column in x.T]
        b = self.binned(x)
        self.singles = [np.zeros(self.bins) for _ in self.cuts]
        total = np.full(len(y), self.constant)
        for _ in range(self.turns if len(y) else 0):
            for i, table in enumerate(self.singles):
                step = self.rate * self.tree(*self.sums(b[i], total, y, self.bins), 2)
                table += step
                total += step[b[i]]
        self.fit_pairs(b, y, total)
        return self

    def fit_pairs(self, b: np.ndarray, y: np.ndarray, total: np.ndarray) -> None:
        cells = {(i, j): b[i] * self.bins + b[j] for i in range(len(b)) for j in range(i)} if len(y) else {}
        gains = {}
        for (i, j), cell in cells.items():
            up, down = self.sums(cell, total, y, self.bins ** 2)
            gains[i, j] = (self.quadrants(up, down).ravel() * up).sum()
        best = sorted(gains, key=gains.get, reverse=True)[:self.pairs]
        self.doubles = [(i, j, np.zeros((self.bins, self.bins))) for i, j in best]
        for _ in range(self.turns // 3):
            for i, j, table in self.doubles:
                step = self.rate * self.quadrants(*self.sums(cells[i, j], total, y, self.bins ** 2))
                table += step
                total += step.ravel()[cells[i, j]]

    @staticmethod
    def sums(cell: np.ndarray, total: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the log-likelihood in each bin."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, n), np.bincount(cell, p * (1 - p), n)

    def tree(self, up: np.ndarray, down: np.ndarray, depth: int) -> np.ndarray:
        """Value of each bin by a tree of ``depth`` cuts below one another."""
        whole = np.full(len(up), up.sum() / (down.sum() + self.weight))
        if depth == 0 or len(up) < 2:
            return whole
        left_up, left_down = np.cumsum(up)[:-1], np.cumsum(down)[:-1]
        gain = left_up ** 2 / (left_down + self.weight) + (up.sum() - left_up) ** 2 / (down.sum() - left_down + self.weight)
        cut = int(gain.argmax()) + 1
        return np.concatenate([self.tree(up[:cut], down[:cut], depth - 1), self.tree(up[cut:], down[cut:], depth - 1)])

    def quadrants(self, up: np.ndarray, down: np.ndarray) -> np.ndarray:
        """Value of each pair of bins by the best single cut in both directions."""
        corner = [np.pad(v.reshape(self.bins, self.bins), ((1, 0), (1, 0))).cumsum(0).cumsum(1) for v in (up, down)]
        parts = [(c[1:-1, 1:-1], c[1:-1, -1:] - c[1:-1, 1:-1], c[-1:, 1:-1] - c[1:-1, 1:-1], c[-1, -1] - c[1:-1, -1:] - c[-1:, 1:-1] + c[1:-1, 1:-1]) for c in corner]
        gain = sum(u ** 2 / (d + self.weight) for u, d in zip(*parts))
        r, c = np.unravel_index(gain.argmax(), gain.shape)
        value = [u[r, c] / (d[r, c] + self.weight) for u, d in zip(*parts)]
        table = np.empty((self.bins, self.bins))
        table[:r + 1, :c + 1], table[:r + 1, c + 1:], table[r + 1:, :c + 1], table[r + 1:, c + 1:] = value
        return table


def fit_quality(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels.quality`` from ``features`` (``doc_id``, ``features``).

    It is fitted on the driver from at most ``rows`` labelled rows, chosen by a
    hash of their ids. Rows without a label are left out.
    """
    labelled = features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("features", "quality").toPandas()
    x = np.stack(sample["features"].to_numpy()) if len(sample) else np.zeros((0, len(FEATURES)))
    return AdditiveModel().fit(x, sample["quality"].to_numpy())


def quality_score(features: Column, model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return score(features)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of the fit."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    features = keep(read_texts(spark, data_dir).select("doc_id", text_features(F.col("text")).alias("features")))
    model = fit_quality(features, read_source(spark, data_dir, "labels").where(remainder != 2))
    scored = features.select("doc_id", (remainder == 2).alias("held_out"), quality_score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
