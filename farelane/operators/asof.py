"""Point-in-time (as-of) lookups: the feature-store training-set join.

Each label row takes the named features from the newest feature row with the
same key whose timestamp is at or before the label's timestamp. Spark has no
public as-of join, so it is composed from built-ins:

* label and feature rows are unioned and sorted by time inside each key, with
  feature rows first at equal times (the bound is inclusive);
* ``last(struct, ignorenulls)`` over a running window carries the newest
  feature row forward, as a struct, so a newer row whose values are NULL still
  wins over an older one.

Lookups that share a key and timestamp are answered in the same union and
window, so the whole training set costs one exchange.

A hot key (one zip can hold a third of all trips) is cut into pieces by time.
A bounded sketch of the keys finds those that hold more than one task's share
of the rows, and time quantiles cut them into pieces of about that size. Label
rows whose piece holds no earlier feature row take the last row of the nearest
earlier piece through a small table of pieces. ``bucket_seconds`` cuts all keys
into time buckets of a fixed width instead, without looking at the rows first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelane.session import partitions_for


@dataclass(frozen=True)
class FeatureLookup:
    """Which features to take from which table, matched on which keys."""

    table: DataFrame
    feature_names: Sequence[str]
    lookup_key: Sequence[str]
    timestamp_key: str | None = None
    rename: dict[str, str] = field(default_factory=dict)

    def output_name(self, feature: str) -> str:
        return self.rename.get(feature, feature)


def _struct_name(i: int) -> str:
    return f"_lookup{i}"


def point_in_time_lookup(
    labels: DataFrame,
    lookups: Sequence[FeatureLookup],
    label_keys: Sequence[str] | None = None,
    label_timestamp: str | None = None,
    bucket_seconds: int | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Left as-of join of ``labels`` with every lookup; one output row per label row.

    ``label_keys``/``label_timestamp`` name the label columns matched against
    each lookup's ``lookup_key``/``timestamp_key`` (default: the same names).
    Lookups without a timestamp are plain left equi-joins on the key.
    Keys known to be unique on both sides can't be hot; ``unique_keys`` saves the search for hot ones.
    NULL label keys or times never match. Feature names must not collide with
    label columns or with each other.
    """
    taken = set(labels.columns)
    for lk in lookups:
        for f in lk.feature_names:
            name = lk.output_name(f)
            if name in taken:
                raise ValueError(f"feature column {name!r} already exists")
            taken.add(name)

    out = labels
    timed = [lk for lk in lookups if lk.timestamp_key is not None]
    for lk in lookups:
        if lk.timestamp_key is None:
            out = _equi_lookup(out, lk, label_keys)
    groups: dict[tuple, list[FeatureLookup]] = {}
    for lk in timed:
        lkeys = tuple(label_keys or lk.lookup_key)
        groups.setdefault((lkeys, label_timestamp or lk.timestamp_key), []).append(lk)
    for (lkeys, lts), group in groups.items():
        out = _asof_group(out, group, list(lkeys), lts, bucket_seconds, unique_keys)
    return out


def _equi_lookup(labels: DataFrame, lk: FeatureLookup, label_keys) -> DataFrame:
    keys = list(label_keys or lk.lookup_key)
    right = lk.table.select(
        *[F.col(fk).alias(f"_k{i}") for i, fk in enumerate(lk.lookup_key)],
        *[F.col(f).alias(lk.output_name(f)) for f in lk.feature_names],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) & F.col(k).isNotNull() for i, k in enumerate(keys)]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = labels.join(right, cond_all, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(keys))])


def _fixed_buckets(bucket_seconds: int) -> Callable[[Sequence[str]], Column]:
    return lambda keys: F.floor(F.unix_micros("_ts") / F.lit(bucket_seconds * 1_000_000)).cast("long")


def hot_key_cuts(rows: DataFrame, keys: Sequence[str], pieces: int) -> dict[int, list[int]]:
    """Times (in microseconds) that cut each hot key of ``rows``, by the hash of the key.

    A key is hot if it holds more than one of ``pieces`` equal shares of the rows, so
    there are fewer hot keys than pieces, and about as many cuts. Only they reach the driver.
    """
    hashed = rows.select(F.xxhash64(*keys).alias("_hash"), F.unix_micros("_ts").alias("_at"))
    tracked = max(10_000, 10 * pieces)
    total, top = hashed.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(_hash, {pieces}, {tracked})")).first()
    hot = {item: n for item, n in top or [] if n * pieces > total}
    if not hot:
        return {}
    shares = [i / pieces for i in range(1, pieces)]
    quantiles = hashed.where(F.col("_hash").isin(list(hot))).groupBy("_hash").agg(F.percentile_approx("_at", shares))
    cuts = {}
    for key, times in quantiles.toLocalIterator():
        step = -(-total // hot[key])
        cuts[key] = sorted(set((times or [])[step - 1 :: step]))
    return {key: times for key, times in cuts.items() if times}


def _pieces_of_hot_keys(cuts: dict[int, list[int]], types: Sequence[DataType]) -> Callable[[Sequence[str]], Column]:
    """The number of a row's piece within its hot key; NULL for all other keys.

    ``types`` are those of the keys whose hashes the cuts name: equal numbers of other types hash differently.
    """
    entries = ", ".join(f"{key}L, array({', '.join(f'{t}L' for t in times)})" for key, times in cuts.items())

    def piece(keys: Sequence[str]) -> Column:
        found = F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*(F.col(k).cast(t) for k, t in zip(keys, types))))
        return F.when(found.isNotNull(), F.size(F.filter(found, lambda t: t <= F.unix_micros("_ts"))).cast("long"))

    return piece


def _asof_group(
    labels: DataFrame,
    group: list[FeatureLookup],
    keys: list[str],
    label_ts: str,
    bucket_seconds: int | None,
    unique_keys: bool,
) -> DataFrame:
    label_cols = labels.columns
    n = len(group)
    key_alias = [f"_key{i}" for i in range(len(keys))]

    struct_types = []
    feature_parts = []
    for i, lk in enumerate(group):
        feats = lk.table.select(
            *[F.col(fk).alias(key_alias[j]) for j, fk in enumerate(lk.lookup_key)],
            F.col(lk.timestamp_key).alias("_ts"),
            F.struct(*[F.col(f).alias(lk.output_name(f)) for f in lk.feature_names]).alias(
                _struct_name(i)
            ),
        )
        # Feature rows without a key or time can never be found; drop them so
        # they do not gather in one NULL window partition.
        feats = feats.where(
            F.col("_ts").isNotNull() & _all_not_null([F.col(k) for k in key_alias])
        )
        struct_types.append(feats.schema[_struct_name(i)].dataType)
        feature_parts.append(feats)

    # Label rows without a key or time find nothing. They skip the window, where
    # all of them would meet in one task.
    findable = F.col(label_ts).isNotNull() & _all_not_null([F.col(k) for k in keys])
    unfindable = labels.where(~findable)
    label_side = labels.where(findable).select(
        *[F.col(c) for c in label_cols],
        *[F.col(k).alias(key_alias[j]) for j, k in enumerate(keys)],
        F.col(label_ts).alias("_ts"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(struct_types[i]).alias(_struct_name(i)) for i in range(n)],
    )
    label_schema = {f.name: f.dataType for f in labels.schema.fields}
    unioned = label_side
    for i, feats in enumerate(feature_parts):
        part = feats.select(
            *[F.lit(None).cast(label_schema[c]).alias(c) for c in label_cols],
            *key_alias,
            "_ts",
            F.lit(0).alias("_side"),
            *[
                (F.col(_struct_name(j)) if j == i else F.lit(None).cast(struct_types[j])).alias(
                    _struct_name(j)
                )
                for j in range(n)
            ],
        )
        unioned = unioned.unionByName(part)

    bucket = None
    if bucket_seconds:
        bucket = _fixed_buckets(bucket_seconds)
    elif not unique_keys:
        cuts = hot_key_cuts(unioned, key_alias, partitions_for(unioned))
        bucket = _pieces_of_hot_keys(cuts, [unioned.schema[k].dataType for k in key_alias]) if cuts else None

    partition = list(key_alias)
    if bucket:
        unioned = unioned.withColumn("_bucket", bucket(key_alias))
        partition.append("_bucket")
    w = (
        Window.partitionBy(*partition)
        .orderBy(F.col("_ts").asc_nulls_first(), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = unioned.select(
        *label_cols,
        *key_alias,
        "_ts",
        *(["_bucket"] if bucket else []),
        "_side",
        *[F.last(_struct_name(i), ignorenulls=True).over(w).alias(_struct_name(i)) for i in range(n)],
    ).where(F.col("_side") == 1)
    # A NULL label key or time matches nothing.
    valid = F.col("_ts").isNotNull() & _all_not_null([F.col(k) for k in key_alias])
    carried = carried.select(
        *label_cols,
        *key_alias,
        "_ts",
        *(["_bucket"] if bucket else []),
        *[F.when(valid, F.col(_struct_name(i))).alias(_struct_name(i)) for i in range(n)],
    )

    if bucket:
        carried = _fill_from_earlier_buckets(carried, feature_parts, key_alias, n, valid, bucket)

    outputs = []
    for i, lk in enumerate(group):
        for f in lk.feature_names:
            name = lk.output_name(f)
            outputs.append(F.col(f"{_struct_name(i)}.{name}").alias(name))
    found = carried.select(*label_cols, *outputs)
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns[len(label_cols) :]]
    return found.unionAll(unfindable.select(*label_cols, *nothing))


def _all_not_null(cols: list[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def _fill_from_earlier_buckets(carried, feature_parts, key_alias, n, valid, bucket):
    """Give label rows without an in-bucket match the newest row of an earlier bucket."""
    bucket_last = None
    for i, feats in enumerate(feature_parts):
        # Keys in one piece have no bucket number and nothing to take from elsewhere.
        b = feats.withColumn("_bucket", bucket(key_alias)).where(F.col("_bucket").isNotNull())
        last_i = b.groupBy(*key_alias, "_bucket").agg(
            F.max_by(F.struct("_ts", _struct_name(i)), F.col("_ts")).alias(f"_last{i}")
        )
        bucket_last = last_i if bucket_last is None else bucket_last.join(
            last_i, [*key_alias, "_bucket"], "full"
        )
    label_buckets = carried.where(valid & F.col("_bucket").isNotNull()).select(*key_alias, "_bucket").distinct()
    last_types = [bucket_last.schema[f"_last{i}"].dataType for i in range(n)]
    timeline = label_buckets.select(
        *key_alias, "_bucket", F.lit(0).alias("_side"),
        *[F.lit(None).cast(last_types[i]).alias(f"_last{i}") for i in range(n)],
    ).unionByName(bucket_last.withColumn("_side", F.lit(1)))
    # Per key this window sees one row per bucket, bounded by the time span,
    # not by the number of trips; labels sort before features of the same bucket.
    w = (
        Window.partitionBy(*key_alias)
        .orderBy("_bucket", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = timeline.select(
        *key_alias, "_bucket", "_side",
        *[F.last(f"_last{i}", ignorenulls=True).over(w).alias(f"_prev{i}") for i in range(n)],
    ).where(F.col("_side") == 0).drop("_side")
    joined = carried.join(earlier, [*key_alias, "_bucket"], "left")
    return joined.select(
        *[c for c in carried.columns if not c.startswith("_lookup")],
        *[
            F.when(
                F.col(_struct_name(i)).isNull() & valid,
                F.col(f"_prev{i}.{_struct_name(i)}"),
            ).otherwise(F.col(_struct_name(i))).alias(_struct_name(i))
            for i in range(n)
        ],
    )

