"""Bounded samples of labelled documents to fit classifiers on, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on at most.
FIT_DOCUMENTS = 20_000


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, on which classifiers are judged."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitting_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """(text, label) of up to ``limit`` labelled documents, chosen by hash and never held out.

    The chosen ids and labels, at most ``limit`` small rows, are broadcast to
    the scan of the documents. Rows with a NULL id or label are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
