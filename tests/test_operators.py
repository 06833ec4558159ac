"""Operators on small hand-built rows, including odd ones (NULLs, ties, repeats)."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farelane.functions.time import minutes_between, parse_timestamp
from farelane.operators.asof import FeatureLookup, hot_key_cuts, point_in_time_lookup
from farelane.operators.encoding import distinct_categories, encode_vectors, fit_vector_encoder, one_hot_encode, vocabulary
from farelane.operators.ids import assign_ordered_ids
from farelane.operators.quality import QualityCheckFailed, assert_passed, check_min
from farelane.operators.split import split_train_val_test
from farelane.sources.feature_store import check_keys


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


MINUTES = [
    ("2016-01-01 10:00:59", "2016-01-01 10:01:00", 1),
    ("2016-01-01 10:00:00", "2016-01-01 10:00:59", 0),
    ("2015-12-31 23:50:00", "2016-01-01 00:10:00", 20),
    ("2016-02-28 23:59:00", "2016-03-01 00:01:00", 1442),
    ("2016-01-01 10:05:00", "2016-01-01 10:00:30", -5),
    ("2016-03-13 02:30:00", "2016-03-13 03:10:00", 40),
    (None, "2016-01-01 10:00:00", None),
]


def test_minutes_between_counts_clock_minutes(spark):
    df = spark.createDataFrame(
        [(ts(a), ts(b), m) for a, b, m in MINUTES], "a timestamp, b timestamp, want int"
    )
    got = df.select(minutes_between("a", "b").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_minutes_between_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2016-03-13 02:30:00"), ts("2016-03-13 03:10:00"))], "a timestamp, b timestamp")
        assert df.select(minutes_between("a", "b")).first()[0] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2016-02-29 23:00:00", True),
        ("2023-02-29 10:00:00", False),
        ("x", False),
        ("2024-01-01 10:00:00.5", False),
        ("2024-01-01T10:00:00", False),
        (" 2024-01-01 10:00:00", False),
        ("2024-01-01 10:00:00 ", False),
        ("01/02/2024 10:00:00", False),
        ("", False),
        (None, False),
        ("2024-01-01 24:00:00", False),
    ],
)
def test_parse_timestamp_is_strict(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_timestamp("t")).first()[0]
    assert (got is not None) == ok


def _features(spark):
    return spark.createDataFrame(
        [(1, ts("2024-01-01 10:00:00"), 5), (1, ts("2024-01-01 11:00:00"), None),
         (1, ts("2024-01-01 12:00:00"), 7), (None, ts("2024-01-01 09:00:00"), 9)],
        "k int, t timestamp, x int",
    )


ASOF_LABELS = [
    ("a", 1, "2024-01-01 09:59:00", None),
    ("b", 1, "2024-01-01 10:00:00", 5),
    ("c", 1, "2024-01-01 10:30:00", 5),
    ("d", 1, "2024-01-01 10:30:00", 5),
    ("e", 1, "2024-01-01 11:30:00", None),
    ("f", 1, "2024-01-01 13:00:00", 7),
    ("g", 2, "2024-01-01 13:00:00", None),
    ("h", None, "2024-01-01 13:00:00", None),
    ("i", 1, None, None),
]


@pytest.mark.parametrize("bucket", [None, 1800, 86400])
def test_point_in_time_lookup_edge_cases(spark, bucket):
    labels = spark.createDataFrame(
        [(n, k, ts(t)) for n, k, t, _ in ASOF_LABELS], "name string, k int, lt timestamp"
    )
    out = point_in_time_lookup(
        labels, [FeatureLookup(_features(spark), ["x"], ["k"], "t")],
        label_keys=["k"], label_timestamp="lt", bucket_seconds=bucket,
    )
    got = sorted((r.name, r.x) for r in out.collect())
    assert got == sorted((n, x) for n, _, _, x in ASOF_LABELS)
    assert out.columns == ["name", "k", "lt", "x"]


def test_hot_keys_are_cut_by_time_and_find_the_same_rows(spark):
    draw = random.Random(5)

    def moment():
        return ts("2024-01-01 00:00:00") + dt.timedelta(minutes=draw.randrange(5000))

    def key(i):
        return 7 if i % 3 == 0 else draw.randrange(100, 300)

    # Each time of a key has one feature row, so that the newest one is certain.
    features = {(key(i), moment()): None if i % 10 == 0 else i for i in range(900)}
    # A hot key whose features all lie in its first piece, and one without features.
    features |= {(8, ts("2024-01-01 00:00:00")): -1}
    labels = [(i, key(i), moment()) for i in range(1200)]
    labels += [(i, 8 + i % 2, moment()) for i in range(1200, 2200)]
    table = spark.createDataFrame([(k, t, x) for (k, t), x in features.items()], "k bigint, t timestamp, x int")
    rows = spark.createDataFrame(labels, "id int, k int, t timestamp")
    found = {r.id: r.x for r in point_in_time_lookup(rows, [FeatureLookup(table, ["x"], ["k"], "t")]).collect()}
    for i, k, t in labels:
        earlier = [(at, x) for (of, at), x in features.items() if of == k and at <= t]
        assert found[i] == (max(earlier, key=lambda e: e[0])[1] if earlier else None), (i, k, t)
    nothing = [FeatureLookup(table.limit(0), ["x"], ["k"], "t")]
    assert point_in_time_lookup(rows.limit(0), nothing).isEmpty()
    assert point_in_time_lookup(rows, nothing).where("x IS NULL").count() == len(labels)
    cuts = hot_key_cuts(rows.withColumnRenamed("t", "_ts"), ["k"], 20)
    assert len(cuts) == 3 and all(len(times) >= 3 for times in cuts.values())


def test_point_in_time_lookup_rejects_name_collisions(spark):
    labels = spark.createDataFrame([(1, ts("2024-01-01 10:00:00"), 3)], "k int, t timestamp, x int")
    with pytest.raises(ValueError):
        point_in_time_lookup(labels, [FeatureLookup(_features(spark), ["x"], ["k"], "t")])


def test_lookup_without_timestamp_is_left_equi_join(spark):
    labels = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    feats = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    out = point_in_time_lookup(labels, [FeatureLookup(feats, ["v"], ["k"])])
    assert sorted(out.collect(), key=str) == sorted(
        [(1, "a"), (3, None), (None, None)], key=str
    )


def test_ordered_ids_are_dense_and_ordered_with_hot_duplicates(spark):
    # One value repeated for a third of the rows, plus NULLs, spread over partitions.
    rows = [(7, "hot")] * 300 + [(i, f"v{i}") for i in range(600)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    out = assign_ordered_ids(df, ["a", "b"], "id", partitions=6).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(len(rows)))
    by_id = [(r.a, r.b) for r in sorted(out, key=lambda r: r.id)]
    keyed = [((a is not None, a if a is not None else 0), (b is not None, b or "")) for a, b in by_id]
    assert keyed == sorted(keyed)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "trip_id")
    a = {r.trip_id: r.split for r in split_train_val_test(df, "trip_id").collect()}
    b = {r.trip_id: r.split for r in split_train_val_test(df.repartition(13), "trip_id").collect()}
    assert a == b
    shares = {s: sum(1 for v in a.values() if v == s) / len(a) for s in ("train", "validation", "test")}
    assert abs(shares["train"] - 0.6) < 0.01 and abs(shares["validation"] - 0.2) < 0.01


def test_one_hot_names_values_and_nulls(spark):
    # Payment labels made up for the test, with spaces, quotes and dashes.
    df = spark.createDataFrame(
        [(1, "cash"), (2, "gift card"), (3, "gift-card"), (4, "o'clock"), (5, None)], "id int, pay string"
    )
    vocab = vocabulary(df, ["pay"])
    out = one_hot_encode(df, vocab)
    assert "pay" not in out.columns
    names = [c for c in out.columns if c != "id"]
    assert len(names) == 4 and len(set(names)) == 4
    rows = {r.id: r for r in out.collect()}
    assert sum(rows[5][c] for c in names) == 0
    assert all(sum(rows[i][c] for c in names) == 1 for i in range(1, 5))


def test_encoding_of_thousands_of_values(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("c"))
    assert len(vocabulary(df, ["c"])["c"]) == 5000
    encoder = fit_vector_encoder(df, ["c"])
    new = spark.createDataFrame([("17",), ("unseen",), (None,)], "c string")
    found = [r.c_vector for r in encode_vectors(new, encoder).collect()]
    assert [(v.size, v.numNonzeros()) for v in found] == [(5000, 1), (5000, 0), (5000, 0)]


def test_labels_without_a_key_skip_the_window(spark):
    labels = spark.createDataFrame([(1, None, 5), (2, "a", 5), (3, "a", None)], "id int, k string, t int").withColumn(
        "t", F.timestamp_seconds("t")
    )
    table = spark.createDataFrame([("a", 4, 9)], "k string, t int, x int").withColumn("t", F.timestamp_seconds("t"))
    out = point_in_time_lookup(labels, [FeatureLookup(table, ["x"], ["k"], "t")])
    assert sorted((r.id, r.x) for r in out.collect()) == [(1, None), (2, 9), (3, None)]


def test_distinct_categories_counts_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, 2)], "a int, b int")
    got = sorted(distinct_categories(df, ["a", "b"]).collect(), key=str)
    assert sorted(got, key=str) == sorted(
        [("a", "1", 2), ("a", None, 1), ("b", None, 1), ("b", "2", 2)], key=str
    )


@pytest.mark.parametrize(
    "values, passed",
    [([0.0, 1.0], True), ([None, float("nan"), 2.0], True), ([-0.01, 1.0], False),
     ([float("nan")], False), ([None], False), ([], False)],
)
def test_check_min_gate(spark, values, passed):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = check_min(df, ["x"]).first()
    assert row.passed is passed
    if passed:
        assert_passed(check_min(df, ["x"]))
    else:
        with pytest.raises(QualityCheckFailed):
            assert_passed(check_min(df, ["x"]))


def test_check_keys_rejects_null_and_repeated(spark):
    check_keys(spark.createDataFrame([(1, 1), (2, 1)], "a int, b int"), ["a", "b"])
    with pytest.raises(ValueError):
        check_keys(spark.createDataFrame([(1, 1), (1, 1)], "a int, b int"), ["a", "b"])
    with pytest.raises(ValueError):
        check_keys(spark.createDataFrame([(1, None)], "a int, b int"), ["a", "b"])


def test_upsert_by_key_replaces_inserts_and_is_idempotent(spark, scratch):
    import os

    from farelane.operators.merge import upsert_by_key

    path = os.path.join(scratch, "upsert-table")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "k int, v string, day int")
    upsert_by_key(spark, path, base, ["k"], "day")
    update = spark.createDataFrame([(2, "B", 1), (4, "d", 3)], "k int, v string, day int")
    upsert_by_key(spark, path, update, ["k"], "day")
    upsert_by_key(spark, path, update, ["k"], "day")
    got = sorted((r.k, r.v, r.day) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", 1), (2, "B", 1), (3, "c", 2), (4, "d", 3)]


def test_unique_ids_are_fixed_once(spark):
    from farelane.operators.ids import add_unique_id

    df = add_unique_id(spark.range(1000).repartition(7), "rid")
    first = {r.id: r.rid for r in df.collect()}
    assert len(set(first.values())) == 1000
    assert {r.id: r.rid for r in df.collect()} == first


def test_vocabulary_round_trip_encodes_new_rows_the_same(spark):
    from farelane.operators.encoding import vocabulary_frame, vocabulary_from_frame

    train = spark.createDataFrame([("b",), ("a",), ("c",)], "s string")
    vocab = vocabulary(train, ["s"])
    again = vocabulary_from_frame(vocabulary_frame(spark, vocab))
    assert again == vocab == {"s": ["a", "b", "c"]}
    new = spark.createDataFrame([("c",), ("z",)], "s string")
    rows = one_hot_encode(new, again).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 1), (0, 0, 0)]
