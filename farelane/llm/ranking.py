"""Ranked lexical search: scores of documents gathered from one group of terms after another."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.words import plain_words
from farelane.session import checkpoint_root, new_workspace, remove_workspace
from farelane.sources.tables import read_table

# Items and words of items that are searched for together.
BLOCK_ITEMS, BLOCK_WORDS = 1024, 1 << 20
# Documents and words of a chunk, whose scores one task holds; a longer document is a chunk of its own.
CHUNK_DOCUMENTS, CHUNK_WORDS = 2048, 1 << 21
# Shares of all postings that the terms of the first stages hold, rare terms first.
STAGE_SHARES = (0.05, 0.25)
# A document without an id.
NO_ID = np.iinfo(np.int64).min

POSTINGS = "chunk long, ids binary, lengths binary, terms binary, docs binary, counts binary"
BUNDLES = "chunk long, ids binary, items binary, docs binary, scores binary"


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: how many have terms, and their terms with repeats."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """How much a term that ``holding`` documents hold tells documents apart."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def gain(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Score of a term by its occurrences in a document of ``length`` terms, before its weight."""
        norm = 25 + 75 * length * self.documents // self.terms
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _array(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(data, kind)


def _row(names: str, *values) -> pa.RecordBatch:
    """One row of binary columns after its number."""
    arrays = [pa.array([values[0]], pa.int64()), *(pa.array([v.tobytes()], pa.binary()) for v in values[1:])]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in names.split(", ")])


def _postings(vocabulary: dict[bytes, int]):
    """Count the terms of ``vocabulary`` in each document; a row holds the lists of one chunk, by term."""

    def chunk(number: int, ids: list, lengths: list, terms: list) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        keys, counts = np.unique(np.concatenate(terms).astype(np.int64) * len(ids) + owner, return_counts=True)
        found, docs = np.divmod(keys, len(ids))
        return _row(
            POSTINGS, number, np.array(ids, "<i8"), np.array(lengths, "<i8"), found.astype("<i4"), docs.astype("<i4"), counts.astype("<i8")
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, terms, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = plain_words(text.as_py())
                if ids and (len(ids) == CHUNK_DOCUMENTS or size + len(words) > CHUNK_WORDS):
                    yield chunk(number, ids, lengths, terms)
                    ids, lengths, terms, size, number = [], [], [], 0, number + 1
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                size += len(words)
                ids.append(doc_id)
                lengths.append(len(words))
                terms.append(known[known >= 0])
        if ids:
            yield chunk(number, ids, lengths, terms)

    return run


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term its documents, most occurrences and shortest document; term -1 stands for the corpus."""
    for batch in batches:
        for _, _, lengths, terms, docs, counts in zip(*(c.to_pylist() for c in batch.columns)):
            lengths, terms, docs, counts = _array(lengths, "<i8"), _array(terms), _array(docs), _array(counts, "<i8")
            found, starts = np.unique(terms, return_index=True)
            columns = [np.append(-1, found), np.append(np.count_nonzero(lengths), np.diff(np.append(starts, len(terms))))]
            if len(found):
                columns += [
                    np.append(lengths.sum(), np.maximum.reduceat(counts, starts)),
                    np.append(0, np.minimum.reduceat(lengths[docs], starts)),
                ]
            else:
                columns += [np.array([lengths.sum()]), np.array([0])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "documents", "most", "shortest"])


def _owned(low: int, high: int, order: np.ndarray):
    """Postings of the terms that one stage owns: those of rank ``low`` to ``high`` in ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, lengths, terms, docs, counts in zip(*(c.to_pylist() for c in batch.columns)):
                rank = order[_array(terms)]
                own = (rank >= low) & (rank < high)
                yield _row(
                    POSTINGS, number, _array(ids, "<i8")[:0], _array(lengths, "<i8"), _array(terms)[own], _array(docs)[own], _array(counts, "<i8")[own]
                )

    return run


class Items:
    """The texts searched for: for each term, which items hold it and how often."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        words: dict[int, Counter] = {}
        for item_id, text in rows:
            words.setdefault(item_id, Counter()).update(plain_words(text))
        self.ids = np.array(sorted(words), np.int64)
        self.vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words.values())))}
        held = [(self.vocabulary[w], i, n) for i, item in enumerate(self.ids.tolist()) for w, n in words[item].items()]
        self.terms, self.items, self.repeats = np.array(sorted(held), np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(self.terms, np.arange(len(self.vocabulary) + 1))

    def most(self, per_term: np.ndarray) -> np.ndarray:
        """Sum of a figure over the terms of each item, repeats included."""
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.items, self.repeats * per_term[self.terms])
        return total


def _add(items: Items, corpus: Corpus, weights: np.ndarray, rest: np.ndarray, needed: np.ndarray):
    """Add what a stage's terms contribute to the scores that a bundle brings along.

    ``rest`` is the most that later stages can add to an item's scores. Scores
    that can't reach ``needed`` any more, which ten other documents have
    already, are left behind.
    """

    def run(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        ids = _array(bundle["ids"][0], "<i8")
        scores = np.zeros((len(items.ids), len(ids)), np.int64)
        scores[_array(bundle["items"][0]), _array(bundle["docs"][0])] = _array(bundle["scores"][0], "<i8")
        lengths, terms, docs, counts = (_array(postings[c][0], k) for c, k in zip(("lengths", "terms", "docs", "counts"), ("<i8", "<i4", "<i4", "<i8")))
        gains = weights[terms] * corpus.gain(counts, lengths[docs])
        found, starts = np.unique(terms, return_index=True)
        for term, low, high in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)]):
            own = slice(items.starts[term], items.starts[term + 1])
            scores[items.items[own, None], docs[low:high]] += items.repeats[own, None] * gains[low:high]
        item, doc = np.nonzero((scores > 0) & (scores + rest[:, None] >= needed[:, None]))
        kept = [bundle["ids"][0], item.astype("<i4").tobytes(), doc.astype("<i4").tobytes(), scores[item, doc].astype("<i8").tobytes()]
        return pd.DataFrame([[bundle["chunk"][0], *kept]], columns=["chunk", "ids", "items", "docs", "scores"])

    return run


def _best(items: Items, k: int):
    """The ``k`` highest scores of each item within a task; equal scores by document id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, doc_id, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for _, ids, own, docs, scores in zip(*(c.to_pylist() for c in batch.columns)):
                item = np.append(item, _array(own))
                doc_id = np.append(doc_id, _array(ids, "<i8")[_array(docs)])
                score = np.append(score, _array(scores, "<i8"))
                order = np.lexsort((doc_id, -score, item))
                item, doc_id, score = item[order], doc_id[order], score[order]
                kept = np.arange(len(item)) - np.searchsorted(item, item) < k
                item, doc_id, score = item[kept], doc_id[kept], score[kept]
        yield pa.RecordBatch.from_arrays([pa.array(items.ids[item]), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"])

    return run


def _ranked(bundles: DataFrame, items: Items, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    best = bundles.mapInArrow(_best(items, k), "item_id long, doc_id long, score long")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(texts: DataFrame, items: Items, k: int) -> DataFrame:
    """Rank all documents for the items of one block, stage by stage."""
    spark = texts.sparkSession
    folder = new_workspace(spark, "ranking")

    def saved(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    postings = saved(texts.mapInArrow(_postings(items.vocabulary), POSTINGS), "postings")
    per_term = postings.mapInArrow(_statistics, "term long, documents long, most long, shortest long").groupBy("term").agg(
        F.sum("documents"), F.when(F.col("term") < 0, F.sum("most")).otherwise(F.max("most")), F.min("shortest")
    )
    figures = {term: rest for term, *rest in per_term.collect()}  # one row for each term of the block
    holding, most, shortest = np.array([figures.get(t, (0, 1, 1)) for t in range(len(items.vocabulary))], np.int64).reshape(-1, 3).T
    corpus = Corpus(*map(int, figures.get(-1, (0, 0))[:2]))
    if not corpus.terms:
        corpus = Corpus(0, 1)
    weights = np.array([corpus.weight(n) for n in holding.tolist()], np.int64)
    at_most = weights * corpus.gain(most, shortest)
    by_rarity = np.argsort(holding, kind="stable")
    order = np.empty_like(by_rarity)
    order[by_rarity] = np.arange(len(order))
    running = np.cumsum(holding[by_rarity])
    ends = [*(int(np.searchsorted(running, share * running[-1])) if len(running) else 0 for share in STAGE_SHARES), len(order)]

    nothing = F.lit(b"")
    bundles = postings.select("chunk", "ids", nothing.alias("items"), nothing.alias("docs"), nothing.alias("scores"))
    needed, low = np.zeros(len(items.ids), np.int64), 0
    for stage, high in enumerate(ends):
        rest = items.most(np.where(order >= high, at_most, 0))
        own = postings.mapInArrow(_owned(low, high, order), POSTINGS)
        add = _add(items, corpus, weights, rest, needed)
        bundles = saved(bundles.groupBy("chunk").cogroup(own.groupBy("chunk")).applyInPandas(add, BUNDLES), f"stage-{stage}")
        if stage < len(ends) - 1:
            reached = _ranked(bundles, items, k).where(F.col("rank") == k).select("item_id", "score").collect()
            for item_id, score in reached:
                needed[np.searchsorted(items.ids, item_id)] = score
        low = high
    found = _ranked(bundles, items, k).checkpoint()
    remove_workspace(spark, folder)
    return found


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` documents that match each item's text best.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A document's score adds up the terms it shares with the item:
    rare terms count more, and repeats count less in long documents. Terms are
    dealt to stages from rare to frequent. Chunks of documents carry their
    scores from stage to stage, and those that can't reach the best ``k`` any
    more are left behind. Items are searched for in blocks of bounded size.

    Only scores above 0 are returned; equal ones rank by document id, one
    without an id first. NULL and blank texts have no terms and match nothing.
    A repeated document is ranked again. Texts with the same item id are one
    item, equal ones counted once; items without an id are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    sought = items.select(
        F.col(item_column).cast("long").alias("item_id"), F.coalesce(F.col(item_text_column).cast("string"), F.lit("")).cast("binary").alias("text")
    ).where("item_id IS NOT NULL").distinct()
    n, size = sought.agg(F.count_distinct("item_id"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(n // BLOCK_ITEMS, size // 2 // BLOCK_WORDS) + 1
    found = None
    for block in range(blocks):
        rows = sought.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        one = _search(texts, Items([tuple(r) for r in rows]), k)
        found = one if found is None else found.unionByName(one)
    doc_id = F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id"))
    return found.select("item_id", "rank", doc_id.alias("doc_id"), "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
