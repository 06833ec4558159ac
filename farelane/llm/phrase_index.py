"""Benchmark decontamination on a distributed positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.words import hash_words, plain_words
from farelane.session import checkpoint_root
from farelane.sources.tables import read_table

# Words of one index segment; a longer document is a segment of its own.
SEGMENT_WORDS = 1 << 21
# Words of the query texts that one pass over the index looks up.
BLOCK_WORDS = 1 << 20
# Positions tried at once while postings are intersected.
STEP = 1 << 18

INDEX_SCHEMA = (
    "segment string, ids array<long>, ends array<int>, terms binary, term_ends binary, positions binary"
)
HITS = "array<struct<item_id:long,start:int,length:int>>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        group, words = [], []
        for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            found = plain_words(text or b"")
            if group and len(words) + len(found) > SEGMENT_WORDS:
                yield _segment(group, words)
                group, words = [], []
            words.extend(found)
            group.append((ids[i], len(words)))
        if group:
            yield _segment(group, words)


def _segment(group: list[tuple], words: list[bytes]) -> pa.RecordBatch:
    """Postings of some documents: each term's positions, ascending, terms by hash."""
    hashes = hash_words(words)
    positions = np.argsort(hashes, kind="stable").astype(np.int32)
    terms, starts = np.unique(hashes[positions], return_index=True)
    term_ends = np.append(starts[1:], len(hashes)).astype(np.int64) if len(terms) else starts
    ids, ends = zip(*group)
    name = f"{ids[0]}-{len(ids)}-{hash_words([positions.tobytes()])[0]:x}"
    row = [[name], [list(ids)], [list(ends)], [terms.tobytes()], [term_ends.tobytes()], [positions.tobytes()]]
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
    names = ["segment", "ids", "ends", "terms", "term_ends", "positions"]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Positional postings of every word of ``documents``, in segments of whole documents.

    A row is one segment; a search reads segments independently, so postings
    are never shuffled. The result can be saved and searched again.
    """
    source = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(_segments, INDEX_SCHEMA)


def phrases_of(item_id: int, text: str | None, window: int) -> list[tuple[int, np.ndarray]]:
    """Every run of ``window`` words of a text; a shorter text is one phrase, a blank one none."""
    hashes = hash_words(plain_words((text or "").encode()))
    length = min(window, len(hashes))
    return [(item_id, hashes[i : i + length]) for i in range(len(hashes) - length + 1) if length]


class Postings:
    """One segment's postings; keys are ascending pairs of term and position."""

    def __init__(self, terms: bytes, term_ends: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.frombuffer(term_ends, np.int64)
        positions = np.frombuffer(positions, np.int32)
        self.size = len(positions) + 1
        self.counts = np.diff(self.ends, prepend=0)
        self.keys = np.repeat(np.arange(len(self.terms)) * self.size, self.counts) + positions
        self.positions = positions

    def find(self, phrases: np.ndarray, reach: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of each occurrence of the rows of ``phrases``.

        The rarest term of a phrase gives the candidates, and the lists of its
        other terms, shifted by their offset, are intersected from rare to
        frequent. With ``reach``, the other terms may stand anywhere up to so
        many words from the rarest one, whose position is returned.
        """
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.terms) or not len(phrases):
            return nothing
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        here = np.flatnonzero((self.terms[at] == phrases).all(axis=1))
        at = at[here]
        order = np.argsort(self.counts[at], axis=1, kind="stable")
        at = np.take_along_axis(at, order, axis=1)
        found = []
        totals = np.cumsum(self.counts[at[:, 0]]) if len(at) else np.empty(0, np.int64)
        cuts = np.searchsorted(totals, np.arange(STEP, (totals[-1] if len(totals) else 0) + STEP, STEP), "right")
        for low, high in zip([0, *cuts], [*cuts, len(at)]):
            if low >= high:
                continue
            count = self.counts[at[low:high, 0]]
            which = np.repeat(np.arange(low, high), count)
            first = np.repeat(self.ends[at[low:high, 0]] - count - np.cumsum(count) + count, count)
            place = self.positions[first + np.arange(len(first))].astype(np.int64)
            if reach is None:
                place -= order[which, 0]
            for column in range(1, at.shape[1]):
                term = at[which, column] * self.size
                if reach is None:
                    wanted = term + place + order[which, column]
                    fits = (place >= 0) & (place + order[which, column] < self.size - 1)
                    last = wanted
                else:
                    wanted = term + np.maximum(place - reach, 0)
                    last = term + np.minimum(place + reach, self.size - 1)
                    fits = True
                near = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)]
                keep = fits & (near >= wanted) & (near <= last)
                which, place = which[keep], place[keep]
            found.append((here[which], place))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else nothing


def _search(blocks: list[tuple[np.ndarray, np.ndarray]], reach: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, ids, ends, *lists = (batch.column(c)[row].as_py() for c in range(6))
                postings = Postings(*lists)
                bounds = np.array(ends)
                hits = []
                for items, phrases in blocks:
                    which, start = postings.find(phrases, reach)
                    length = phrases.shape[1] if reach is None else 1
                    doc = np.searchsorted(bounds, start, "right")
                    inside = start + length <= bounds[np.minimum(doc, len(bounds) - 1)]
                    doc, start, which = doc[inside], start[inside], which[inside]
                    begin = np.append(0, bounds)[doc]
                    hits.append(np.stack([doc, items[which], start - begin, np.full(len(doc), length)]))
                doc, item, start, length = np.concatenate(hits, axis=1)
                order = np.argsort(doc, kind="stable")
                offsets = np.append(0, np.cumsum(np.bincount(doc, minlength=len(ids))))
                found = pa.StructArray.from_arrays(
                    [pa.array(item[order]), pa.array(start[order].astype(np.int32)), pa.array(length[order].astype(np.int32))],
                    ["item_id", "start", "length"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment] * len(ids)),
                        pa.array(np.arange(len(ids), dtype=np.int32)),
                        pa.array(ids, pa.int64()),
                        pa.array(np.diff(bounds, prepend=0).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found),
                    ],
                    ["segment", "row", "doc_id", "n_words", "hits"],
                )

    return run


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    reach: int | None = None,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_words, hits) per indexed document: where windows of the texts of ``items`` occur.

    A hit is (item_id, start, length) in words of the document. With ``reach``,
    a hit is a place where all words of a window stand within so many words of
    its rarest one, in any order. ``items`` is the query set: it is read in
    blocks of at most ``BLOCK_WORDS`` words, each looked up in one pass.
    Texts without words and items without an id match nothing.
    """
    schema = f"segment string, row int, doc_id long, n_words long, hits {HITS}"
    passes, block, words = [], {}, 0
    query = items.select(F.col(id_column).cast("long"), F.col(text_column)).where(F.col(id_column).isNotNull())
    for item_id, text in query.toLocalIterator():
        for item, phrase in phrases_of(item_id, text, window):
            block.setdefault(len(phrase), []).append((item, phrase))
            words += len(phrase)
        if words >= BLOCK_WORDS * window:
            passes.append(block)
            block, words = {}, 0
    if block or not passes:
        passes.append(block or {1: []})
    found = None
    for block in passes:
        arrays = [
            (np.array([i for i, _ in group], np.int64), np.array([p for _, p in group], np.uint64).reshape(-1, length))
            for length, group in block.items()
        ]
        one = index.mapInArrow(_search(arrays, reach), schema)
        found = one if found is None else found.unionByName(one)
    if len(passes) > 1:
        found = found.groupBy("segment", "row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits")
        )
    return found.select("doc_id", "n_words", "hits")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside a benchmark window, and the items that occur.

    Texts are compared as runs of letters and digits with A-Z in lower case. A
    NULL or blank document has no words and is clean; repeated documents and
    items give the same answer again. Extra columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    index = build_index(documents).checkpoint()
    covered = F.array_distinct(
        F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    )
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    return search(index, benchmark, window).select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of each is hit."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
