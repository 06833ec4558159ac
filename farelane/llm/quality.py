"""Quality scores: an additive model of lookup tables learned by cyclic boosting."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.labelled import fitting_texts, held_out
from farelane.sources.tables import read_table

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_words", "capitals", "digits", "signs",
    "bars", "exclamations", "stops", "words_per_line", "repeated_lines", "longest_word", "closing_letters",
)

BINS, PAIR_BINS = 48, 12
ROUNDS, PAIR_ROUNDS, PAIRS = 250, 80, 6
RATE = 0.15

_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = bytes(range(0x30, 0x3A))
_SIGNS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,'\"-!|")


def text_features(text: bytes | None) -> tuple[float, ...]:
    """Shares and lengths that tell prose from junk, of a whole text; all 0 without words."""
    text = text or b""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    size = len(text)
    share = lambda signs: (size - len(text.translate(None, signs))) / size
    counts = Counter(words)
    lines = text.split(b"\n")
    return (
        math.log(n),
        (size - n + 1) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        share(_CAPITALS),
        share(_DIGITS),
        share(_SIGNS),
        text.count(b"|") / n,
        text.count(b"!") / n,
        text.count(b".") / n,
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        math.log(max(map(len, counts))),
        sum(c for w, c in counts.items() if w[-1] >= 0x61) / n,
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_features(t) for t in batch.column(0).cast(pa.binary()).to_pylist()]).reshape(-1, len(FEATURES))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["features", "label"])


@dataclass
class AdditiveModel:
    """log-odds = base + a table entry per feature + a table entry per chosen pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        if self.pairs:
            coarse = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.pair_edges)]
            for (i, j), table in self.pairs.items():
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else column


def _stump(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` splits over ordered bins, as one Newton step per bin."""
    total_g, total_w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g * g / (w + 1) + (total_g - g) ** 2 / (total_w - w + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_g**2 / (total_w + 1) + 1e-9:
            return np.concatenate([_stump(part[0], part[1], depth - 1) for part in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))])
    return np.full(len(gradient), total_g / (total_w + 1))


def _corner(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: its gain and its table."""
    g, w = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (gradient, weight))
    parts = [
        tuple(part(a) for a in (g, w))
        for part in (
            lambda a: a[1:-1, 1:-1],
            lambda a: a[1:-1, -1:] - a[1:-1, 1:-1],
            lambda a: a[-1:, 1:-1] - a[1:-1, 1:-1],
            lambda a: a[-1, -1] - a[1:-1, -1:] - a[-1:, 1:-1] + a[1:-1, 1:-1],
        )
    ]
    gain = sum(a * a / (b + 1) for a, b in parts)
    table = np.zeros(gradient.shape)
    if not gain.size:
        return 0.0, table
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    step = [a[i, j] / (b[i, j] + 1) for a, b in parts]
    i, j = i + 1, j + 1
    table[:i, :j], table[:i, j:], table[i:, :j], table[i:, j:] = step
    return float(gain[i - 1, j - 1]), table


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, round after round, then the pairs that explain most of the rest."""
    y = (labels > 0).astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = math.log(share / (1 - share))
    edges = [_edges(c, BINS) for c in features.T]
    pair_edges = [_edges(c, PAIR_BINS) for c in features.T]
    tables = [np.zeros(len(e) + 1) for e in edges]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T)]
    total = np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS if len(y) else 0):
        for table, at in zip(tables, bins):
            gradient, weight = slopes()
            step = RATE * _stump(np.bincount(at, gradient, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, features.T)]
    shape = lambda i, j: (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)

    def best(i: int, j: int) -> tuple[float, np.ndarray]:
        gradient, weight = slopes()
        at, size = coarse[i] * shape(i, j)[1] + coarse[j], math.prod(shape(i, j))
        return _corner(np.bincount(at, gradient, size).reshape(shape(i, j)), np.bincount(at, weight, size).reshape(shape(i, j)))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -best(*p)[0]) if len(y) else []
    pairs = {pair: np.zeros(shape(*pair)) for pair in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in pairs.items():
            step = RATE * best(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs)


def learn_quality(texts: DataFrame) -> AdditiveModel:
    """Fit a model on a bounded set of (text, label) rows; fifteen numbers a row reach the driver."""
    rows = texts.mapInArrow(_features, "features array<double>, label int").collect()
    features = np.array([r.features for r in rows], np.float64).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([r.label for r in rows]))


def score_quality(documents: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``quality_score``, the probability of good quality of each whole text.

    A NULL or empty text has features of 0 and is scored by them. All columns
    are kept but an earlier ``quality_score``.
    """
    kept = documents.drop("quality_score")
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            found = model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, kept.withColumn("quality_score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model learned from the labelled ones that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_quality(fitting_texts(documents, read_table(spark, tables_dir, "labels"), "quality"))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
