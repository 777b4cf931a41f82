"""A quality score from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature of a text and one for each of a
few pairs of features. Features are cut into bins, and boosting goes through the tables in
turn; each time, a shallow tree over the bins corrects a little of what all tables together
still get wrong. A score is then one table lookup for each term, so every part of it can be
read off.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.frames import add_text_columns
from ordertally.llm.quality import compression, text_counts
from ordertally.llm.words import buffers

FEATURES = ("log_words", "word_length", "symbols", "upper_case", "digits", "marks", "lines",
            "repeated_lines", "repeated_words", "compression", "compression_for_length", "bad_chunks")
SAMPLE_ROWS = 20_000  # labelled rows the model learns from, at most
BINS = 32
ROUNDS = 150
RATE = 0.1
PAIRS = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    counts = text_counts(texts)
    data, offsets = buffers(texts)
    share = lambda mask, of: np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(of, 1)
    n, size = counts["n_words"], np.diff(offsets)
    ratio, bad = compression(texts)
    upper = (data >= 0x41) & (data <= 0x5A)
    digit = (data >= 0x30) & (data <= 0x39)
    mark = np.isin(data, np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8))
    return np.column_stack([
        np.log1p(n), counts["word_chars"] / np.maximum(n, 1), counts["n_symbols"] / np.maximum(n, 1),
        share(upper, size), share(digit, size), share(mark, n), share(data == 0x0A, n),
        counts["n_dup_lines"] / np.maximum(n, 1), counts["n_repeat_words"] / np.maximum(n, 1),
        ratio, ratio / np.log2(size + 64), bad])


@dataclass
class AdditiveModel:
    """``base`` plus one table for each feature and for each pair, on the log-odds scale."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, f, "right") for e, f in zip(self.edges, features.T)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(wrong: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return wrong ** 2 / (weight + 1.0)


def _tree(wrong: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a tree that splits the bins in order, for each bin."""
    left, heavy = np.cumsum(wrong)[:-1], np.cumsum(weight)[:-1]
    if depth and len(left):
        gains = _gain(left, heavy) + _gain(wrong.sum() - left, weight.sum() - heavy)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(wrong.sum(), weight.sum()) + 1e-9:
            return np.concatenate((_tree(wrong[:cut], weight[:cut], depth - 1),
                                   _tree(wrong[cut:], weight[cut:], depth - 1)))
    return np.full(len(wrong), wrong.sum() / (weight.sum() + 1.0))


def _cross(wrong: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table into four cells: its gain and the cells' values."""
    sums, weights = (np.cumsum(np.cumsum(t, axis=0), axis=1) for t in (wrong, weight))
    quarters = []
    for t in (sums, weights):
        a, row, column, all_ = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1], t[-1, -1]
        quarters.append((a, row - a, column - a, all_ - row - column + a))
    gains = sum(_gain(w, h) for w, h in zip(*quarters))
    at = np.unravel_index(int(np.argmax(gains)), gains.shape)
    value = [w[at] / (h[at] + 1.0) for w, h in zip(*quarters)]
    cells = np.empty_like(wrong)
    i, j = at[0] + 1, at[1] + 1
    cells[:i, :j], cells[:i, j:], cells[i:, :j], cells[i:, j:] = value
    return float(gains[at]), cells


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = BINS, rounds: int = ROUNDS,
                       rate: float = RATE, pairs: int = PAIRS) -> AdditiveModel:
    """Learn the tables by cyclic boosting: features first, then the pairs that explain most
    of what is left. Without labels of both kinds the model gives their share to every text."""
    labels = labels.astype(float)
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(f, steps)) if len(f) else np.empty(0) for f in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < labels.sum() < len(labels):
        return model
    binned = model.bins(features)
    total = np.full(len(labels), model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        expected = 1 / (1 + np.exp(-total))
        return (np.bincount(where, labels - expected, size),
                np.bincount(where, expected * (1 - expected), size))

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*sums(binned[:, i], len(table)))
            table += step
            total += step[binned[:, i]]

    flat = {(i, j): binned[:, i] * (len(edges[j]) + 1) + binned[:, j]
            for i, j in combinations(range(len(edges)), 2) if len(edges[i]) and len(edges[j])}
    shape = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in flat}
    two_way = lambda pair: [t.reshape(shape[pair]) for t in sums(flat[pair], int(np.prod(shape[pair])))]
    gains = {pair: _cross(*two_way(pair))[0] for pair in flat}
    model.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
    model.pair_tables = [np.zeros(shape[pair]) for pair in model.pairs]
    for _ in range(rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * _cross(*two_way(pair))[1]
            table += step
            total += step.ravel()[flat[pair]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id",
                  text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on documents with a 0 or 1 label for which ``training`` (a condition on
    the labels' columns) holds.

    Of more than ``sample_rows`` labelled rows, those with the smallest hash of their key are
    taken. Only their features come to the driver, never texts.
    """
    rows = (labels.where(training & F.col(label).isin(0, 1) & F.col(key).isNotNull())
            .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
            .orderBy(F.xxhash64("_key"), "_key", "_label").limit(sample_rows))
    texts = (docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"))
             .join(F.broadcast(rows), F.col("_doc") == F.col("_key")).select("_doc", "_label", "text"))
    compute = lambda column: [pa.array(list(text_features(column)), type=pa.list_(pa.float64()))]
    found = add_text_columns(texts, "features array<double>", compute).drop("text").toPandas()
    found = found.sort_values(["_doc", "_label"])
    features = np.array(found["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_additive_model(features, found["_label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text has label 1.

    Null and empty texts get the score of a text without words. A column of ``docs`` with
    this name is replaced.
    """
    return add_text_columns(docs, "score double",
                            lambda texts: [pa.array(model.scores(text_features(texts)))], text)
