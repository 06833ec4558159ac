"""Token archive: one compressed file per shard that holds a wavelet matrix of its token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.tokens import encoder, share_tokenizer, tokenizer_path
from farelane.session import new_workspace, partitions_for, remove_workspace
from farelane.sources.tables import read_table

# Ids of a shard; a longer document is a shard of its own.
SHARD_TOKENS = 1 << 22
# Bytes of text in a range of documents, which become one or a few shards.
RANGE_BYTES = 1 << 24

ARCHIVE_SCHEMA = "part int, piece int, doc_ids array<long>, doc_ends array<long>, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Ids as bit-planes from the highest bit down, each stably sorted by the planes above.

    ``ranks`` count the ones before every 64-bit word, so that access, counts
    and occurrences take one step per plane without decoding the sequence.
    """

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._words = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = int(ids.max()).bit_length() if len(ids) else 0
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes = [], []
        for level in range(levels - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the sorts from the lowest plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (zero, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zero]
            above[ones] = ids[zero:] | ids.dtype.type(1 << level)
            ids = above
        return ids

    def _open(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if self._words is None:
            self._words = []
            for plane in self.planes:
                words = np.frombuffer(plane + bytes(-len(plane) % 8 + 8), np.uint64)
                self._words.append((words, np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))))
        return self._words

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        words, ranks = self._open()[level]
        below = int(words[at >> 6]) & ((1 << (at & 63)) - 1)
        return int(ranks[at >> 6]) + below.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for level, zero in enumerate(self.zeros):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            found = found * 2 + bit
            at = zero + ones if bit else at - ones
        return found

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level, zero in enumerate(self.zeros):
            a, b = self._rank(level, low), self._rank(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (zero + a, zero + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, before: int | None = None) -> int:
        """How often an id occurs, before a position if one is given."""
        low, high = self._range(token, 0, self.size if before is None else before)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The position of an id's occurrence number ``nth``, from 0."""
        low, high = self._range(token, 0, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        at = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select_bit(level, one, at - self.zeros[level] if one else at)
        return at

    def _select_bit(self, level: int, one: int, nth: int) -> int:
        words, ranks = self._open()[level]
        before = ranks if one else np.arange(len(ranks)) * 64 - ranks
        word = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits == one)[nth - int(before[word])])


def write_archive(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize whole documents and write them in ascending id order as wavelet matrix shards.

    ``end_id`` closes every document, so a NULL or empty text has one id. A
    NULL document id sorts first; repeated ids stay side by side. An empty
    table gives an archive without shards.
    """
    spark = documents.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        part, piece = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                for doc_id, tokens in zip(rows.column(0).to_pylist(), words.encode(rows.column(1).to_pylist())):
                    if ids and size + len(tokens) // 4 >= SHARD_TOKENS:
                        yield _shard(part, piece, ids, texts)
                        ids, texts, size, piece = [], [], 0, piece + 1
                    ids.append(doc_id)
                    texts.append(tokens + end)
                    size += len(tokens) // 4 + 1
        words.forget()
        if ids:
            yield _shard(part, piece, ids, texts)

    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ranges = partitions_for(source, partition_bytes=RANGE_BYTES)
    ordered = source.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, ARCHIVE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _shard(part: int, piece: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(t) // 4 for t in texts])
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    row = [part, piece, ids, ends.tolist(), matrix.zeros, matrix.planes]
    names = ["part", "piece", "doc_ids", "doc_ends", "zeros", "planes"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def open_shard(row) -> WaveletMatrix:
    """The matrix of one archive row, for access, count and select."""
    return WaveletMatrix(row["doc_ends"][-1], list(row["zeros"]), [bytes(p) for p in row["planes"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(part, piece, doc_id, place, ids) per document of an archive, ``place`` being its start in the shard."""
    shards = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, ends = open_shard(shard).decode().astype("<u4"), shard["doc_ends"]
                starts = [0, *ends[:-1]]
                for at in range(0, len(ends), 1024):
                    cut = slice(at, at + 1024)
                    n = len(ends[cut])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([shard["part"]] * n, pa.int32()),
                            pa.array([shard["piece"]] * n, pa.int32()),
                            pa.array(shard["doc_ids"][cut], pa.int64()),
                            pa.array(starts[cut], pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts[cut], ends[cut])], pa.binary()),
                        ],
                        ["part", "piece", "doc_id", "place", "ids"],
                    )

    return shards.mapInArrow(run, "part int, piece int, doc_id long, place long, ids binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Replace the place within a shard by ``start``, the ids of all documents before.

    Only one small row per shard is summed up. Drop ids that aren't needed
    before this, so that they don't pass through the join.
    """
    shards = documents.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(path)
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "piece", F.element_at("doc_ends", -1).alias("n")).select(
        "part", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return (
        documents.join(offsets, ["part", "piece"])
        .withColumn("start", F.col("offset") + F.col("place"))
        .drop("part", "piece", "place", "offset")
    )


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to an archive and return what the files say of each document."""
    path = new_workspace(spark, "token-archive")
    write_archive(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    read = read_documents(spark, path).select(
        "part", "piece", "doc_id", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found = with_starts(read, path).select("doc_id", "start", "n_tokens", "ids_crc32").checkpoint()
    remove_workspace(spark, path)
    return found
