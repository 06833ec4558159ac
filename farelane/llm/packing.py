"""Packing of tokenized documents into training sequences: first-fit decreasing on a tournament tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from farelane.llm.tokens import encoder, share_tokenizer, tokenizer_path
from farelane.sources.tables import read_table

# Pieces packed together, which one task holds, and the fewest bytes of text in a full piece.
GROUP_PIECES = 16_384
PIECE_BYTES = 1024


class BinTree:
    """Free space of bins under a tournament tree: each node knows the most space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` in the first bin with room; returns the bin and its free space before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        free = most[node]
        most[node] = free - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found, free


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length; bins are numbered from 0 and filled from offset 0."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int(np.count_nonzero(lengths >= capacity))
    bins[order[:full]] = np.arange(full)
    tree = BinTree(len(lengths) - full, capacity)
    for at, size in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        found, free = tree.place(size)
        bins[at] = full + found
        offsets[at] = capacity - free
    return bins, offsets


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole documents and cut them into pieces of at most ``capacity`` ids.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned
    32-bit integers). ``end_id`` closes every document, so a NULL or empty text
    is one piece of one id. Every piece but a document's last one is full.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = []
                for i, ids in enumerate(words.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows.extend((i, s, min(capacity, n - s), n, ids[4 * s : 4 * (s + capacity)]) for s in range(0, n, capacity))
                owner, start, length, total, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in (start, length, total)), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )
        words.forget()

    source = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, groups: int, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt to ``groups`` at random and each group is packed on its
    own, longest piece first, each into the first sequence with room. Other
    columns are carried along, except earlier ones of the two names, which are
    replaced. Repeated pieces each get a place. No pieces give no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group_column = "_packing_group"
    while group_column in pieces.columns:
        group_column += "_"

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        group = rows.pop(group_column).to_numpy(np.int64)
        return rows.assign(sequence_id=(group << 32) + bins, offset=offsets)

    schema = StructType(list(pieces.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())
    dealt = pieces.withColumn(group_column, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy(group_column).applyInPandas(packed, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack whole documents; each row is a piece with its ids and its place."""
    return pack(token_pieces(documents, tokenizer, capacity=capacity), groups_for(documents), capacity)


def groups_for(documents: DataFrame, text_column: str = "text") -> int:
    """So many groups that one task can hold the pieces of each, however long the documents are."""
    size = F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0))
    return (documents.agg(F.sum(F.floor(size / PIECE_BYTES) + 1)).first()[0] or 0) // GROUP_PIECES + 1


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024 and give a checksum of each piece."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(documents, tokenizer_path("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), groups_for(documents)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
