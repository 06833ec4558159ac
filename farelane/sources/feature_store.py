"""Keyed, timestamped feature tables stored as parquet with their key metadata.

A feature table is a parquet folder plus a one-row JSON record (in the hidden
``_feature_table`` sub-folder, which parquet readers skip) holding its primary
keys, timestamp key and description, so any later session can reopen it with
its keys. Tables are also registered in the session catalog under
``<namespace>.<name>`` with the description as the table comment.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
META_DIR = "_feature_table"


@dataclass(frozen=True)
class FeatureTable:
    namespace: str
    name: str
    path: str
    primary_keys: tuple[str, ...]
    timestamp_keys: tuple[str, ...]
    description: str

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"


def _check_ident(s: str) -> str:
    if not _IDENT.match(s):
        raise ValueError(f"not a plain identifier: {s!r}")
    return s


def table_location(root: str, namespace: str, name: str) -> str:
    return f"{root.rstrip('/')}/{_check_ident(namespace)}.db/{_check_ident(name)}"


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key column is NULL or a key combination repeats.

    One aggregation over the key columns only; partial aggregation keeps the
    shuffle to one row per distinct key per map task.
    """
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(
            (F.col("_n") > 1)
            | F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0)).cast("boolean")
        )
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"null or repeated key {tuple(bad[0])[:-1]!r} for {list(keys)}")


def create_feature_table(
    spark: SparkSession,
    root: str,
    namespace: str,
    name: str,
    df: DataFrame,
    primary_keys: Sequence[str],
    timestamp_keys: Sequence[str],
    description: str,
    properties: dict[str, str] | None = None,
    keys_checked: bool = False,
    register: bool = True,
) -> FeatureTable:
    """Validate keys, write (replacing any earlier version whole) and register.

    Without ``register`` the session catalog keeps what it has under the name.

    ``keys_checked`` skips the key check when the caller has already checked
    exactly these key rows (for tables projected from one checked frame).
    """
    keys = [*primary_keys, *timestamp_keys]
    if not keys_checked:
        check_keys(df, keys)
    path = table_location(root, namespace, name)
    df.write.mode("overwrite").parquet(path)
    meta = {
        "namespace": namespace,
        "name": name,
        "primary_keys": list(primary_keys),
        "timestamp_keys": list(timestamp_keys),
        "description": description,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/{META_DIR}")
    table = FeatureTable(
        namespace, name, path, tuple(primary_keys), tuple(timestamp_keys), description
    )
    if register:
        register_table(spark, table, properties)
    return table


def register_table(
    spark: SparkSession, table: FeatureTable, properties: dict[str, str] | None = None
) -> None:
    props = {
        "primary_keys": ",".join(table.primary_keys),
        "timestamp_keys": ",".join(table.timestamp_keys),
        **(properties or {}),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.namespace}`")
    spark.sql(f"DROP TABLE IF EXISTS `{table.namespace}`.`{table.name}`")
    prop_sql = ", ".join(f"'{k}' = '{_sql_str(v)}'" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE `{table.namespace}`.`{table.name}` USING parquet "
        f"LOCATION '{_sql_str(table.path)}' COMMENT '{_sql_str(table.description)}' "
        f"TBLPROPERTIES ({prop_sql})"
    )


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def open_feature_table(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureTable]:
    """Reopen a feature table, with its keys, from its folder alone."""
    meta = json.loads(spark.read.text(f"{path.rstrip('/')}/{META_DIR}").first()[0])
    table = FeatureTable(
        meta["namespace"],
        meta["name"],
        path.rstrip("/"),
        tuple(meta["primary_keys"]),
        tuple(meta["timestamp_keys"]),
        meta["description"],
    )
    return spark.read.parquet(table.path), table


def describe_feature_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per table: name, keys, description, rows and column count.

    Row counts come from parquet footers, so no data pages are read.
    """
    rows = []
    for p in paths:
        df, t = open_feature_table(spark, p)
        rows.append(
            (
                t.name,
                list(t.primary_keys),
                t.timestamp_keys[0] if t.timestamp_keys else None,
                t.description,
                df.count(),
                len(df.columns),
            )
        )
    return spark.createDataFrame(
        rows,
        "table_name string, primary_keys array<string>, timestamp_key string, "
        "description string, rows bigint, columns int",
    )
