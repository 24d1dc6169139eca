"""Text quality classifier: a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one for each feature of a text and one
for each of a few pairs of features.  The tables are learned by boosting in
cycles: shallow regression trees on one feature (or one pair) at a time each
correct a little of what the sum still gets wrong.  Scoring a text is adding
up the table entries of its bins, and every table can be read and plotted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import filled

# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 120
PAIR_CYCLES = 60
LEARNING_RATE = 0.15
# Weight of the prior on a leaf; keeps leaves with few texts near zero.
SMOOTHING = 2.0
KEEP_SCORE = 0.7

FEATURES = ("words", "word_length", "upper", "digits", "symbols", "exclamations", "stops", "line_words",
            "repeated_words", "distinct_words", "repeated_lines", "compression", "lone_marks")

_CLASS = np.zeros(256, np.uint8)
for _place, _members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*|<>{}[]\\^~_=+@/", "!", ".,;:?"), start=1):
    _CLASS[[ord(c) for c in _members]] = _place
_MARKS = frozenset(bytes([b]) for b in range(128) if not chr(b).isalnum())
# Long texts are compressed in blocks, so the ratio does not depend on their length.
_BLOCK = 4096


def features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text in UTF-8; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds, size = np.zeros(6, np.int64), len(text)
    for at in range(0, size, 1 << 20):
        kinds += np.bincount(_CLASS[np.frombuffer(text, np.uint8, min(1 << 20, size - at), at)], minlength=6)
    n = len(words)
    lines = [line for line in text.split(b"\n") if line]
    same = sum(map(bytes.__eq__, words, words[1:])) if n > 1 else 0
    # Distinct words in runs of 100, for the same reason.
    runs = [words[i:i + 100] for i in range(0, n, 100)]
    packed = sum(len(zlib.compress(text[at:at + _BLOCK], 1)) for at in range(0, size, _BLOCK))
    _, upper, digits, symbols, exclamations, stops = (kinds / size).tolist()
    return [float(n), size / n, upper, digits, symbols, exclamations, stops, n / max(1, len(lines)), same / n,
            sum(len(set(r)) for r in runs) / n, 1 - len(set(lines)) / max(1, len(lines)), packed / size,
            sum(map(_MARKS.__contains__, words)) / n]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, learned from labels; ``predict`` returns probabilities."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn from one row per text.  With labels of one kind only, or none, the score is their share for all texts."""
        n, width = values.shape
        edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0)
                 for f in range(width)]
        share = (labels.sum() + 0.5) / (n + 1)
        model = cls(edges, float(np.log(share / (1 - share))), np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS ** 2)))
        if n == 0 or labels.min() == labels.max():
            return model
        bins = model._bins(values)
        total = np.full(n, model.base)
        for _ in range(CYCLES):
            for f in range(width):
                step = cls._tree(bins[:, f], labels, total, BINS)
                model.tables[f] += step
                total += step[bins[:, f]]
        coarse = bins * PAIR_BINS // BINS
        cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(width), 2)}
        # The pairs that explain most of what single features leave open.
        gain = {p: cls._pair_gain(c, labels, total) for p, c in cells.items()}
        model.pairs = sorted(gain, key=lambda p: (-gain[p], p))[:PAIRS]
        model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS ** 2))
        for _ in range(PAIR_CYCLES):
            for k, pair in enumerate(model.pairs):
                step = cls._pair_tree(cells[pair], labels, total)
                model.pair_tables[k] += step
                total += step[cells[pair]]
        return model

    @staticmethod
    def _sums(bins: np.ndarray, labels: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First and second derivatives of the log-likelihood, by bin."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, labels - p, size), np.bincount(bins, p * (1 - p), size)

    @classmethod
    def _tree(cls, bins: np.ndarray, labels: np.ndarray, total: np.ndarray, size: int) -> np.ndarray:
        """A tree of depth two on one feature, as a value for each bin."""
        slope, curve = cls._sums(bins, labels, total, size)

        def split(low: int, high: int) -> int:
            """Where cutting the bins from low to high gains most."""
            if high - low < 2:
                return high
            g, h = np.cumsum(slope[low:high]), np.cumsum(curve[low:high])
            gain = g[:-1] ** 2 / (h[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SMOOTHING)
            return low + 1 + int(np.argmax(gain))

        middle = split(0, size)
        cuts = sorted({0, split(0, middle), middle, split(middle, size), size})
        step = np.zeros(size)
        for low, high in zip(cuts, cuts[1:]):
            step[low:high] = LEARNING_RATE * slope[low:high].sum() / (curve[low:high].sum() + SMOOTHING)
        return step

    @classmethod
    def _quadrants(cls, cells: np.ndarray, labels: np.ndarray, total: np.ndarray):
        """Best tree with one cut in each of two features: gain, cuts and sums."""
        slope, curve = (s.reshape(PAIR_BINS, PAIR_BINS) for s in cls._sums(cells, labels, total, PAIR_BINS ** 2))
        best = (-1.0, 1, 1)
        for a in range(1, PAIR_BINS):
            for b in range(1, PAIR_BINS):
                gain = sum(slope[x, y].sum() ** 2 / (curve[x, y].sum() + SMOOTHING)
                           for x in (slice(a), slice(a, None)) for y in (slice(b), slice(b, None)))
                best = max(best, (float(gain), a, b))
        return best, slope, curve

    @classmethod
    def _pair_gain(cls, cells: np.ndarray, labels: np.ndarray, total: np.ndarray) -> float:
        return cls._quadrants(cells, labels, total)[0][0]

    @classmethod
    def _pair_tree(cls, cells: np.ndarray, labels: np.ndarray, total: np.ndarray) -> np.ndarray:
        (_, a, b), slope, curve = cls._quadrants(cells, labels, total)
        step = np.zeros((PAIR_BINS, PAIR_BINS))
        for x in (slice(a), slice(a, None)):
            for y in (slice(b), slice(b, None)):
                step[x, y] = LEARNING_RATE * slope[x, y].sum() / (curve[x, y].sum() + SMOOTHING)
        return step.ravel()

    def _bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        if not len(values):
            return np.zeros(0)
        bins = self._bins(values)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a] * PAIR_BINS + coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([features(t) for t in batch], dtype=object)

    return computed(filled(text).cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on ``labels`` (id, 0 or 1) of documents in ``docs``.

    At most ``sample_rows`` labels are used, chosen by a hash of their id;
    their features (a dozen numbers each) are all that reaches the driver.  Null labels and labels
    of unknown documents are ignored.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    sample = known.orderBy(F.xxhash64("__id"), "__id", "__label").limit(sample_rows)
    rows = (docs.join(F.broadcast(sample), docs[id_col] == F.col("__id"))  # sample_rows rows of two numbers
            .select("__id", "__label", _features(F.col(text_col)).alias("values")).toPandas())
    rows = rows.sort_values(["__id", "__label"], kind="stable")
    values = np.array(rows["values"].tolist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(values, rows["__label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score of a text column from 0 to 1, higher for better text; null counts as empty."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.predict(np.array([features(t) for t in batch], float).reshape(-1, len(FEATURES))))

    return scored(filled(text).cast("binary"))


def keep_good_text(docs: DataFrame, model: AdditiveModel, text_col: str = "text", threshold: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, columns unchanged."""
    return docs.where(quality_score(F.col(text_col), model) >= threshold)
