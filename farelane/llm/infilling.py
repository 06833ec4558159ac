"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in a new order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table

# Signs before the parts of a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Texts rearranged at once.
STEP = 512

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Converts between code points and bytes of UTF-8 data.

    Only characters of more than one byte are recorded: their position in code
    points and the bytes that they and those before them have in excess of
    one. Between them, bytes and code points advance together.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        more = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.append(0, np.cumsum(more))
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Code points before byte positions at which a character starts or the data ends."""
        return places - self.excess[np.searchsorted(self.bytes, places)]


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit integers that the seed and the document's id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long").alias(f"draw_{at}") for at in (1, 9, 17, 25)]


def fill_in_middle(
    documents: DataFrame,
    share: int = 90,
    suffix_first: int = 20,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut each whole text at two random code points and put the middle last.

    ``share`` percent of the texts are rearranged: to suffix, prefix, middle
    (form ``spm``) in ``suffix_first`` percent of these and to prefix, suffix,
    middle (``psm``) in the others. The rest keep their order (``plain``), as do
    texts that are empty or NULL or hold one of the signs themselves; their cuts
    are NULL. The document's id fixes all choices, so repeated rows come out
    alike; a NULL id counts as an empty one. Other columns are left out, and an
    empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                yield _rearrange(batch.slice(at, STEP), share, suffix_first)

    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text")
    doc_id = F.col(id_column).cast("long")
    return documents.select(doc_id.alias("doc_id"), text, *_draws(doc_id, seed)).mapInArrow(run, SCHEMA)


def _rearrange(rows: pa.RecordBatch, share: int, suffix_first: int) -> pa.RecordBatch:
    texts = rows.column(1).to_pylist()
    data = b"".join(texts)
    first, second, whether, order = (rows.column(c).to_numpy() for c in range(2, 6))
    index = CharacterIndex(np.frombuffer(data, np.uint8))
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    characters = index.to_characters(bounds)
    n = np.diff(characters)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    plain = (n == 0) | (whether % 100 >= share)
    plain |= np.array([PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], bool)
    low, high = index.to_bytes(characters[:-1] + cuts)
    forms, outputs = np.where(plain, "plain", np.where(order % 100 < suffix_first, "spm", "psm")).tolist(), []
    for form, text, start, a, b, end in zip(forms, texts, bounds.tolist(), low.tolist(), high.tolist(), bounds[1:].tolist()):
        prefix, middle, suffix = PREFIX + data[start:a], MIDDLE + data[a:b], SUFFIX + data[b:end]
        outputs.append(text if form == "plain" else prefix + suffix + middle if form == "psm" else suffix + prefix + middle)
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0),
            pa.array(n, pa.int64()),
            pa.array(forms),
            pa.array(cuts[0], pa.int64(), mask=plain),
            pa.array(cuts[1] - cuts[0], pa.int64(), mask=plain),
            pa.array(outputs, pa.binary()).cast(pa.string()),
        ],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with checksums of the result and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
