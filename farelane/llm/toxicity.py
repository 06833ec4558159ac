"""Toxicity scores: a weighted lexicon found by Aho-Corasick in folded text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.labelled import fitting_texts, held_out
from farelane.sources.tables import read_table

# Letters that look like a Latin one, and digits and signs that stand in for one.
LOOKALIKES = dict(zip("аеорсухіјѕԁһαοερτνικ0134578@$€", "aeopcyxijsdhaoeptvikoieastbase"))
# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser", "class clown", "pond scum", "stupid mistake of mine")
# Lengths of the word beginnings that may become terms.
STEMS = range(4, 10)
MAX_TERMS = 400
# Least share of the toxic documents that hold a term; a few copied texts don't make one.
MIN_SHARE = 0.02


class _Fold(dict):
    """Lower case, look-alikes as Latin letters, and anything that is no letter as a space."""

    def __missing__(self, code: int) -> str:
        found = "".join(LOOKALIKES.get(c, c if c.isalpha() else " ") for c in chr(code).lower())
        self[code] = found
        return found


_fold = _Fold()


def fold(text: str | None) -> str:
    """Folded words, each after one space."""
    return " " + " ".join((text or "").translate(_fold).split())


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the curve from weight to probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        if len(found):
            found.make_automaton()
        return found

    def measure(self, matcher: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
        """Summed weight of the terms of a text, as such and per hundred words."""
        folded = fold(text)
        best: dict[int, float] = {}
        harmless = []
        for end, (length, weight) in matcher.iter(folded) if len(matcher) else ():
            start = end - length
            if weight is None:
                harmless.append((start, end))
            else:
                best[start] = max(weight, best.get(start, 0.0))
        total = sum(w for at, w in best.items() if not any(a <= at <= b for a, b in harmless))
        return total, 100 * total / max(1, folded.count(" "))

    def score(self, total: float, rate: float) -> float:
        base, by_total, by_rate = self.curve
        return 1 / (1 + math.exp(-(base + by_total * math.log1p(total) + by_rate * math.log1p(rate))))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label per word beginning, summed within the task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            counts[label > 0].update({word[:n] for word in words for n in STEMS if n <= len(word)})
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        columns = [pa.array(part, pa.string()), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Fit a lexicon on a bounded set of (text, label) rows, label 1 being toxic.

    A word beginning becomes a term when toxic documents hold it so much more
    often than chance that, among all candidates, none should do so by luck,
    and when ``MIN_SHARE`` of the toxic documents hold it.
    Its weight is the logarithm of how much likelier toxic documents hold it.
    Without toxic rows the lexicon is empty and every score is low.
    """
    texts = texts.checkpoint()
    sizes = {r["label"] > 0: r["count"] for r in texts.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    clean, toxic = sizes.get(False, 0), sizes.get(True, 0)
    if not toxic:
        return Lexicon({})
    share = (toxic + 0.5) / (clean + toxic + 1)
    counts = texts.mapInArrow(_stem_counts, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).checkpoint()
    n = F.col("clean") + F.col("toxic")
    surprise = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))
    ).otherwise(0)
    chosen = (
        counts.where((F.col("toxic") >= MIN_SHARE * toxic) & (F.col("toxic") / n > share) & (surprise > math.log(max(1, counts.count())) + 3))
        .orderBy(surprise.desc(), F.length("term"), "term")
        .limit(MAX_TERMS * len(STEMS))
        .collect()
    )
    weights: dict[str, float] = {}
    for row in chosen:
        weight = math.log((row.toxic + 0.5) / (toxic + 1) / ((row.clean + 0.5) / (clean + 1)))
        shorter = (row.term[:n] for n in STEMS if n < len(row.term))
        # Of beginnings that hold the same evidence, the first one stands for the others.
        if weight > 1 and len(weights) < MAX_TERMS and not any(weights.get(s, 0) >= weight - 1 for s in shorter):
            weights[row.term] = weight
    lexicon = Lexicon(weights)
    return Lexicon(weights, curve=_fit_curve(texts, lexicon))


def _fit_curve(texts: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression on the measures of the fitting rows, three numbers each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = [lexicon.measure(matcher, text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)), batch.column(1)], ["total", "rate", "label"]
            )

    rows = np.array(texts.mapInArrow(run, "total double, rate double, label int").collect(), np.float64).reshape(-1, 3)
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, :2])])
    y = (rows[:, 2] > 0).astype(float)
    ridge = np.diag([1e-3, 0.1, 0.1])
    fit = np.array([-3.0, 1.0, 1.0])
    for _ in range(50):  # Newton steps; the ridge keeps separable rows finite
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit -= np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (p - y) + ridge @ fit), -2, 2)
    return tuple(fit.tolist())


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1, of each whole text.

    A NULL or empty text holds no term and gets the score of such texts. All
    columns are kept but an earlier ``toxicity``.
    """
    kept = documents.drop("toxicity")
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            scores = [lexicon.score(*lexicon.measure(matcher, text)) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(run, kept.withColumn("toxicity", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labelled ones that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(fitting_texts(documents, read_table(spark, tables_dir, "labels"), "toxic"))
    return score_toxicity(documents.select("doc_id", "text"), lexicon).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
