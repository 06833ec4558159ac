"""Boosted trees grown from histograms, against trees grown by trying every split of every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.ml import boosting
from farelane.ml.boosting import Block, Tree, boost, split_points
from farelane.ml.training import RAW_PREDICTION, BoostParams, patience_stop, prepare


def tried_out(x, missing, depth):
    """Predictions of the best tree, by the squared error that each split leaves."""
    value = np.full(len(x), missing.mean())
    if not depth:
        return value
    least, found = np.sum((missing - value) ** 2) - 1e-9, None
    for feature in range(x.shape[1]):
        for edge in split_points(x[:, feature]) if len(x) else []:
            left = x[:, feature] <= edge
            error = left.sum() * missing[left].var() + (~left).sum() * missing[~left].var()
            if error < least - 1e-9:
                least, found = error, left
    if found is not None:
        for side in (found, ~found):
            value[side] = tried_out(x[side], missing[side], depth - 1)
    return value


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up trips with three features of few values, so that every split can be tried."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, [9, 5, 2], (900, 3)).astype(float)
    fare = x[:, 0] * 3 + (x[:, 1] > 2) * x[:, 0] + rng.normal(0, 1, 900)
    df = spark.createDataFrame([(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, fare))], "i int, a double, b double, c double, fare double")
    return df.repartition(5), x, fare


def test_trees_equal_those_of_trying_every_split(made_up):
    df, x, fare = made_up
    data = prepare(df, df.limit(0), ["a", "b", "c"], "fare")
    model = data.fit_rounds(BoostParams(3, 0.5, 3), 3)
    data.release()
    expected = np.zeros(len(fare))
    for weight in (1.0, 0.5, 0.5):
        expected += weight * tried_out(x, fare - expected, 3)
    found = {r.i: r[1] for r in model.transform(df).select("i", RAW_PREDICTION).collect()}
    assert [found[i] for i in range(len(fare))] == pytest.approx(expected.tolist())


def test_training_ends_in_the_round_in_which_patience_runs_out(made_up):
    df, *_ = made_up
    data = prepare(df.where("i % 3 > 0"), df.where("i % 3 = 0"), ["a", "b", "c"], "fare")
    stopped = lambda curve: patience_stop(curve, 4)[2]
    trees, curve = boost(data.blocks, data.points, 1000, 0.8, 3, stopped)
    result = data.fit(BoostParams(1000, 0.8, 3), patience=4)
    best, stop, ran_out = patience_stop(curve, 4)
    assert ran_out and len(trees) == stop + 1 == best + 5
    assert (result.curve, result.best_iteration, result.model.stages[-1].getNumTrees) == (curve, best + 1, best + 1)
    error = F.avg(F.pow(F.col("fare") - F.col(RAW_PREDICTION), 2))
    assert result.model.transform(df.where("i % 3 = 0")).agg(error).first()[0] == pytest.approx(result.validation_mse)
    data.release()


def test_equal_and_missing_values_make_no_split(spark):
    df = spark.createDataFrame([(1.0, None, 12.1), (1.0, 2.0, 12.1), (None, math.nan, 12.1)], "a double, b double, fare double")
    data = prepare(df, df, ["a", "b"], "fare")
    model = data.fit(BoostParams(5, 0.5, 2), patience=2).model
    assert model.transform(df).select(RAW_PREDICTION).distinct().first()[0] == pytest.approx(12.1)
    data.release()


def test_a_level_reads_only_the_smaller_side_of_each_split():
    codes = np.repeat(np.array([[2, 9]], np.uint16) * 32, [90, 10], axis=1)
    block, tree = Block(True, codes.tobytes(), np.ones(100).tobytes()), Tree.empty(2)
    tree.feature[0], tree.bin[0], tree.rows[1:3], tree.value[1:3] = 0, 5, (90, 10), (1.0, 3.0)
    rows, sums = block.histogram(tree, 1)
    assert rows[0, 0].sum() == sums[0, 0].sum() == rows[0, 0, 9] == 10
    assert block.after(tree, 0.5).missing.tolist() == [0.5] * 90 + [-0.5] * 10


def test_of_equally_good_splits_the_first_is_taken(made_up):
    df = made_up[0].withColumn("again", F.col("a"))
    data = prepare(df, df.limit(0), ["a", "again"], "fare")
    trees, _ = boost(data.blocks, data.points, 8, 0.3, 4)
    data.release()
    assert {int(f) for tree in trees for f in tree.feature} == {-1, 0}


def test_few_histograms_are_added_up_directly(made_up, monkeypatch):
    df, _, _ = made_up
    data = prepare(df, df.where("i < 100"), ["a", "b", "c"], "fare")
    blocks, stepwise = data.blocks, []
    add_in_steps = type(blocks).treeReduce
    monkeypatch.setattr("pyspark.RDD.treeReduce", lambda *given: stepwise.append(1) or add_in_steps(*given))
    directly, errors = boosting.counted(blocks, None, 0)
    assert not stepwise
    monkeypatch.setattr(boosting, "DIRECT_PARTS", 0)
    in_steps, same_errors = boosting.counted(blocks, None, 0)
    data.release()
    assert stepwise
    np.testing.assert_allclose(directly, in_steps)
    np.testing.assert_allclose(errors, same_errors)
