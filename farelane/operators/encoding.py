"""Category vocabularies and one-hot encoding into 0/1 integer columns.

The vocabulary is computed once with one distributed scan (all columns
unpivoted together), kept as a small table so scoring encodes new rows with the
same columns, and applied as one projection of built-in ``CASE`` expressions.
For columns with many values, ``encode_vectors`` gives one sparse vector per
column instead of one column per value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every distinct value of the listed columns, NULL included."""
    typed = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = typed.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def fit_vector_encoder(df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """An encoder of each column into one sparse 0/1 vector, ``<column>_vector``.

    The saved model holds the vocabulary, in order of value, and encodes new
    rows the same way; NULL and unseen values give a vector of zeros.
    """
    indexed = [f"{c}_index" for c in columns]
    # Unseen values get the last index, which the encoder leaves out.
    indexer = StringIndexer(inputCols=list(columns), outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vector" for c in columns], dropLast=True)
    return Pipeline(stages=[indexer, encoder]).fit(df)


def encode_vectors(df: DataFrame, encoder: PipelineModel) -> DataFrame:
    """``df`` with the encoder's vectors in place of the indexes it works with."""
    return encoder.transform(df).drop(*encoder.stages[0].getOutputCols())


def vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted non-NULL values per column."""
    cats = distinct_categories(df, columns).where(F.col("value").isNotNull())
    rows = cats.select("column_name", "value").collect()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for c, v in rows:
        vocab[c].append(v)
    for c in vocab:
        vocab[c].sort(key=_natural)
    return vocab


def _natural(v: str):
    return (0, float(v), v) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else (1, 0.0, v)


def column_name(source: str, value: str, taken: set[str]) -> str:
    """``<source>_<value>`` with characters outside [A-Za-z0-9_] replaced, made unique."""
    base = f"{source}_{re.sub(r'[^A-Za-z0-9_]', '_', value)}"
    name, i = base, 2
    while name in taken:
        name, i = f"{base}_{i}", i + 1
    taken.add(name)
    return name


def one_hot_encode(
    df: DataFrame, vocab: dict[str, list[str]], drop_source: bool = True
) -> DataFrame:
    """One 0/1 column per vocabulary value; NULL or unseen values give all zeros."""
    taken = set(df.columns)
    new = {}
    for c, values in vocab.items():
        src = F.col(c).cast("string")
        for v in values:
            new[column_name(c, v, taken)] = F.when(src == F.lit(v), 1).otherwise(0)
    out = df.withColumns(new)
    return out.drop(*vocab.keys()) if drop_source else out


def vocabulary_frame(spark, vocab: dict[str, list[str]]) -> DataFrame:
    """The vocabulary as a table (column_name, value, position) to store beside a model."""
    rows = [(c, v, i) for c, values in vocab.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "column_name string, value string, position int")


def vocabulary_from_frame(frame: DataFrame) -> dict[str, list[str]]:
    vocab: dict[str, list[tuple[int, str]]] = {}
    for c, v, i in frame.collect():
        vocab.setdefault(c, []).append((i, v))
    return {c: [v for _, v in sorted(items)] for c, items in vocab.items()}
