"""Deterministic train / validation / test assignment by hashing a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_fraction(key: str | Column, seed: int = 1) -> Column:
    """A uniform number in [0, 1) fixed by the key and the seed.

    It depends on nothing but the key, so the assignment does not move when
    the data is repartitioned or rows are added.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_label(
    key: str | Column, seed: int = 1, train: float = 0.6, validation: float = 0.2
) -> Column:
    u = split_fraction(key, seed)
    return (
        F.when(u < train, F.lit("train"))
        .when(u < train + validation, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def split_train_val_test(
    df: DataFrame, key: str, seed: int = 1, train: float = 0.6, validation: float = 0.2
) -> DataFrame:
    """Add a ``split`` column: 'train', 'validation' or 'test' (60/20/20 by default)."""
    return df.withColumn("split", split_label(key, seed, train, validation))
