"""Boosted-tree fare regressors trained on distributed rows with early stopping.

The rows stay spread over the tasks that grow the trees (``boosting``), so they
never have to fit on one machine. A patience rule on the validation error ends
the training, and the trees up to the best round are kept as an MLlib model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.ml.boosting import BLOCK_ROWS, LEAST_BLOCK_ROWS, Tree, as_model, binned, boost, split_points, spread
from farelane.operators.split import split_label
from farelane.session import checkpoint_root

FEATURE_VECTOR = "_features"
RAW_PREDICTION = "_prediction"
PATIENCE = 50
ROWS_PER_PARTITION = 500_000
# A pass over the blocks of so many rows takes a task well under a second, but longer than starting the task.
BLOCK_ROWS_PER_TASK = 2_000_000
THRESHOLD_ROWS = 100_000


@dataclass(frozen=True)
class BoostParams:
    """Search parameters: round budget, learning rate (eta) and tree depth."""

    n_estimators: int = 1000
    learning_rate: float = 0.3
    max_depth: int = 6

    def as_text(self) -> dict[str, str]:
        return {
            "n_estimators": str(self.n_estimators),
            "learning_rate": repr(float(self.learning_rate)),
            "max_depth": str(self.max_depth),
        }


@dataclass
class FitResult:
    """A fitted model and the validation curve up to the round at which patience stopped."""

    model: PipelineModel
    params: BoostParams
    best_iteration: int
    validation_mse: float
    curve: list[float] = field(default_factory=list)


def patience_stop(curve: list[float], patience: int) -> tuple[int | None, int, bool]:
    """(best index, stop index, whether patience ran out) for a validation curve.

    A value improves when it is strictly lower than every earlier value (NaN
    never improves); training stops at the first index ``patience`` or more
    past the last improvement, else at the end of the curve.
    """
    best, best_value = None, math.inf
    for i, v in enumerate(curve):
        if not math.isnan(v) and v < best_value:
            best, best_value = i, v
        if best is not None and i - best >= patience:
            return best, i, True
    return best, len(curve) - 1, False


def labeled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & ~F.isnan(F.col(label)))


def features_with_values(df: DataFrame, features: list[str]) -> list[str]:
    """Features that have any value; a model can't learn from the others."""
    found = df.agg(*[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in features]).first()
    return [c for c in features if found[c]]


def with_split(df: DataFrame, key: str, seed: int = 1) -> DataFrame:
    return df.withColumn("split", split_label(key, seed))


def _partitions(df: DataFrame, rows: int, concurrent_fits: int) -> int:
    """Enough partitions to keep every core busy while ``concurrent_fits`` fits share
    the cluster, fewer when there is little to do for each, and more when the data is
    large, so that a task's rows stay bounded."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_cores = min(max(1, cores // max(1, concurrent_fits)), rows // LEAST_BLOCK_ROWS + 1)
    return max(by_cores, rows // BLOCK_ROWS_PER_TASK + 1)


class PreparedData:
    """Imputed training and validation rows, cached as bin numbers.

    The imputer is fitted on the training part only. Several fits (a whole
    search) share one cached copy. Thresholds lie between values of some
    ``THRESHOLD_ROWS`` training rows, all if there are fewer; every row is learned from.
    """

    def __init__(self, train: DataFrame, validation: DataFrame, features: list[str], label: str,
                 concurrent_fits: int = 1):
        self.features, self.label = list(features), label
        self.internal = [f"_in_{c}" for c in self.features]
        self.imputer = Imputer(inputCols=self.features, outputCols=self.internal, strategy="median").fit(train)
        self.assembler = VectorAssembler(inputCols=self.internal, outputCol=FEATURE_VECTOR)
        self.train, self.validation = self._vectors(train), self._vectors(validation)
        self.train_rows = train.count()
        if not self.train_rows:
            raise ValueError("no rows to learn from")
        checkpoint_root(train.sparkSession)
        values = self._values(train)
        drawn = F.pmod(F.xxhash64(*values.columns), F.lit(max(1, self.train_rows // THRESHOLD_ROWS))) == 0
        some = values.where(drawn).toPandas()
        self.points = [split_points(some[c].to_numpy()) for c in self.internal]
        parts = _partitions(train, self.train_rows, concurrent_fits)
        size = max(LEAST_BLOCK_ROWS, min(BLOCK_ROWS, self.train_rows // (4 * parts)))
        blocks = binned(values, self.points, True, size).unionAll(binned(self._values(validation), self.points, False, size))
        self.blocks = spread(blocks, parts)

    def _vectors(self, df: DataFrame) -> DataFrame:
        return self.assembler.transform(self.imputer.transform(df)).select(FEATURE_VECTOR, self.label)

    def _values(self, df: DataFrame) -> DataFrame:
        return self.imputer.transform(df).select(*[F.col(c).cast("double").alias(c) for c in [*self.internal, self.label]])

    def release(self) -> None:
        self.blocks.unpersist()

    def _model(self, trees: list[Tree], rate: float) -> PipelineModel:
        model = as_model(trees, rate, self.points).setFeaturesCol(FEATURE_VECTOR).setPredictionCol(RAW_PREDICTION)
        return PipelineModel(stages=[self.imputer, self.assembler, model])

    def fit(self, params: BoostParams, patience: int = PATIENCE) -> FitResult:
        """Fit until patience with the validation error runs out; keep the trees up to the best round."""
        ran_out = lambda curve: math.isnan(curve[-1]) or patience_stop(curve, patience)[2]
        trees, curve = boost(self.blocks, self.points, params.n_estimators, params.learning_rate, params.max_depth, ran_out)
        best = patience_stop(curve, patience)[0] or 0
        return FitResult(self._model(trees[: best + 1], params.learning_rate), params, best + 1, curve[best], curve)

    def fit_rounds(self, params: BoostParams, rounds: int) -> PipelineModel:
        """Fit so many rounds, without looking at the validation part."""
        trees, _ = boost(self.blocks, self.points, rounds, params.learning_rate, params.max_depth)
        return self._model(trees, params.learning_rate)


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds."""
    if rounds >= model.getNumTrees:
        return model
    java, gateway = model._java_obj, SparkContext._active_spark_context._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = java.trees()[i], java.treeWeights()[i]
    kept = GBTRegressionModel(regression.GBTRegressionModel(java.uid(), trees, weights, java.numFeatures()))
    return kept.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def mean_squared_error(scored: DataFrame, label: str, prediction: str = RAW_PREDICTION) -> float:
    """Mean of (label - prediction)^2 over rows with a label."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.where(F.col(label).isNotNull()).agg(F.avg(err)).first()[0]


def prepare(train: DataFrame, validation: DataFrame, features: list[str], label: str,
            concurrent_fits: int = 1) -> PreparedData:
    return PreparedData(train, validation, features, label, concurrent_fits)


def predict(model: PipelineModel, df: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Append the model's prediction to every row, keeping the input columns unchanged."""
    scored = model.transform(df)
    return scored.select(*[F.col(c) for c in df.columns], F.col(RAW_PREDICTION).alias(output_col))


def feature_columns(model: PipelineModel) -> list[str]:
    """The input columns a fitted fare model reads (its signature)."""
    return list(model.stages[0].getInputCols())
