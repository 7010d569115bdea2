"""Models that predict clicks and bookings, and what is saved with them.

Estimators come with the settings of the sweep and comparison jobs. Trees are
those of ``operators.trees``, which may grow deep on many rows. The least-squares
and logistic regressions are small estimators of their own: the jobs want exact
solutions without intercept or penalty, which Spark's solvers do not reach in few
passes when columns are collinear. Each pass sums a features x features matrix and a gradient per
partition with NumPy; only their totals are collected.

Preparation stages turn raw log rows into the feature vector, so that a saved
``PipelineModel`` scores raw rows of the log or of the pending searches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasMaxIter, HasOutputCol, HasPredictionCol, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.trees import TreeClassifier
from searchlens.schema import BASELINE_FEATURE_COLUMNS

DEFAULT_SEED = 42


# --- least squares and logistic regression -------------------------------------------


@dataclass
class LossSums:
    """Curvature, downhill direction and value of a loss at some weights, summed over all rows."""

    curvature: np.ndarray
    downhill: np.ndarray
    loss: float
    rows: int


def loss_sums(
    df: DataFrame, features_col: str, label_col: str, weights: np.ndarray | None = None, logistic: bool = False,
    times: str | None = None,
) -> LossSums:
    """Half the squared error, or the log loss, of ``w . x`` at ``weights`` (0 when not given).

    The sums are taken per partition and then across partitions. For the
    squared error at 0 they are ``X'X`` and ``X'y``. A row counts as often as
    the column ``times`` says, once without it.
    """

    def per_partition(batches):
        curvature, downhill, loss, rows = 0.0, 0.0, 0.0, 0.0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            n = batch.column(2).to_numpy(zero_copy_only=False)
            margin = np.zeros(len(y)) if weights is None else x @ weights
            if logistic:
                chance = 0.5 * (1.0 + np.tanh(0.5 * margin))
                downhill = downhill + x.T @ (n * (y - chance))
                curvature = curvature + x.T @ (x * (n * chance * (1.0 - chance))[:, None])
                loss += float(n @ (np.logaddexp(0.0, margin) - y * margin))
            else:
                downhill = downhill + x.T @ (n * (y - margin))
                curvature = curvature + x.T @ (x * n[:, None])
                loss += 0.5 * float(n @ (y - margin) ** 2)
            rows += float(n.sum())
        if rows:
            dims = len(downhill)
            i, j = np.indices((dims, dims), dtype="int32")
            yield pa.RecordBatch.from_pydict(
                {
                    "i": np.concatenate([i.ravel(), np.arange(dims), [-1, -1]]).astype("int32"),
                    "j": np.concatenate([j.ravel(), np.full(dims, -1), [-1, -2]]).astype("int32"),
                    "v": np.concatenate([curvature.ravel(), downhill, [rows, loss]]),
                }
            )

    arr = df.select(
        vector_to_array(F.col(features_col)).alias("x"),
        F.col(label_col).cast("double").alias("y"),
        (F.lit(1.0) if times is None else F.col(times)).alias("n"),
    )
    sums = arr.mapInArrow(per_partition, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    found = {(r["i"], r["j"]): r["v"] for r in sums.collect()}
    dims = max((i for i, _ in found), default=-1) + 1
    return LossSums(
        np.array([[found[i, j] for j in range(dims)] for i in range(dims)]).reshape(dims, dims),
        np.array([found[i, -1] for i in range(dims)]),
        found.get((-1, -2), 0.0),
        round(found.get((-1, -1), 0.0)),
    )


def min_norm_solution(gram: np.ndarray, xty: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm ``w`` minimizing ``|Xw - y|^2`` from ``X'X`` and ``X'y``.

    Columns are scaled to unit norm before the eigen-decomposition for
    numerical range, and the component of the solution in the null space of
    ``X`` is removed in the original coordinates, which makes it the solution
    of least norm.
    """
    dims = len(xty)
    if dims == 0:
        return np.zeros(0)
    diag = np.diag(gram).copy()
    scale = np.where(diag > 0, 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0)), 0.0)
    scaled = gram * scale[:, None] * scale[None, :]
    vals, vecs = np.linalg.eigh(scaled)
    keep = vals > rcond * max(vals.max(), 0.0)
    proj = vecs[:, keep].T @ (xty * scale)
    w = scale * (vecs[:, keep] @ (proj / vals[keep]))
    null = [scale * vecs[:, k] for k in np.where(~keep)[0]]
    null += [np.eye(dims)[k] for k in np.where(diag <= 0)[0]]
    null = [v for v in null if np.linalg.norm(v) > 0]
    if null:
        q, _ = np.linalg.qr(np.column_stack(null))
        w = w - q @ (q.T @ w)
    return w


class LeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Linear predictor ``w . x`` without intercept."""

    coefficients = Param(Params._dummy(), "coefficients", "weights, one per feature", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, coefficients=None, featuresCol="features", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def getCoefficients(self) -> list[float]:
        return self.getOrDefault(self.coefficients)

    def _transform(self, df: DataFrame) -> DataFrame:
        w = F.array(*[F.lit(float(v)) for v in self.getCoefficients()])
        x = vector_to_array(F.col(self.getFeaturesCol()))
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return df.withColumn(self.getPredictionCol(), dot)


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Least-squares regression without intercept or penalty; minimum-norm when not unique."""

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def _fit(self, df: DataFrame) -> LeastSquaresModel:
        sums = loss_sums(df, self.getFeaturesCol(), self.getLabelCol())
        w = min_norm_solution(sums.curvature, sums.downhill)
        return LeastSquaresModel(
            coefficients=[float(v) for v in w],
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
        )


class LogisticModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Chance of class 1 as ``probability``, and the class: 1 from a chance of 0.5."""

    weights = Param(Params._dummy(), "weights", "weights, one per feature", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, weights=None, featuresCol="features", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights))

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = LeastSquaresModel(
            coefficients=self.getOrDefault(self.weights), featuresCol=self.getFeaturesCol(), predictionCol="probability"
        )
        chance = 1.0 / (1.0 + F.exp(-F.col("probability")))
        scored = margin.transform(df).withColumn("probability", chance)
        return scored.withColumn(self.getPredictionCol(), (F.col("probability") >= 0.5).cast("double"))


class UnpenalizedLogistic(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol, DefaultParamsReadable, DefaultParamsWritable
):
    """Logistic regression without intercept or penalty, by Newton's method.

    Each step is one pass over all rows. A step that would raise the loss is
    shortened. Of many rows, a sample is fitted first: its weights are close to
    the best ones, so that few passes over all rows are left. The sample holds
    every row with an extreme feature, since single ones of them move the
    weights. The fit ends when another step could lower the mean loss by less
    than ``tol``.
    """

    #: About so many rows give the weights to start from.
    START_ROWS = 200_000
    #: A feature is extreme beyond so many times its root mean square.
    EXTREME = 20.0

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=20, tol=1e-12):
        super().__init__()
        self._set(**self._input_kwargs)

    def _sums(self, df: DataFrame, weights: np.ndarray | None) -> LossSums:
        times = "_times" if "_times" in df.columns else None
        return loss_sums(df, self.getFeaturesCol(), self.getLabelCol(), weights, logistic=True, times=times)

    def _sample(self, df: DataFrame, at_zero: LossSums) -> DataFrame:
        """About ``START_ROWS`` rows that stand for all, and every row with an extreme feature."""
        x, share = self.getFeaturesCol(), self.START_ROWS / at_zero.rows
        # At zero weights the curvature is a quarter of the sum of squares.
        limits = self.EXTREME * np.sqrt(4.0 * np.diag(at_zero.curvature) / at_zero.rows)
        limit = F.array(*[F.lit(float(v)) for v in limits])
        extreme = F.exists(F.zip_with(vector_to_array(x), limit, lambda v, most: F.abs(v) > most), lambda far: far)
        drawn = df.select(x, self.getLabelCol(), extreme.alias("_extreme"), F.rand(DEFAULT_SEED).alias("_draw"))
        kept = drawn.where(F.col("_extreme") | (F.col("_draw") < share))
        return kept.select(x, self.getLabelCol(), F.when(F.col("_extreme"), 1.0).otherwise(1.0 / share).alias("_times"))

    def _descend(self, df: DataFrame, weights: np.ndarray, here: LossSums) -> np.ndarray:
        step, taken = min_norm_solution(here.curvature, here.downhill), 0
        while taken < self.getMaxIter() and here.downhill @ step > self.getTol() * here.rows:
            there = self._sums(df, weights + step)
            if there.loss <= here.loss:
                weights, here, taken = weights + step, there, taken + 1
                step = min_norm_solution(here.curvature, here.downhill)
            else:
                step = step / 4
        return weights if taken == self.getMaxIter() else weights + step

    def _fit(self, df: DataFrame) -> LogisticModel:
        here = self._sums(df, None)
        weights = np.zeros(len(here.downhill))
        if here.rows > 4 * self.START_ROWS:
            sample = self._sample(df, here).persist()
            start = self._descend(sample, weights, self._sums(sample, None))
            sample.unpersist()
            there = self._sums(df, start)
            if there.loss < here.loss:
                weights, here = start, there
        return LogisticModel(
            weights=[float(w) for w in self._descend(df, weights, here)],
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
        )


# --- estimators with the jobs' settings --------------------------------------------


def logistic_regression(features_col: str = "features", max_iter: int = 20, tol: float = 1e-12) -> Pipeline:
    """Unpenalized logistic regression without intercept.

    The gradient vanishes within 20 steps whatever the scale of the features.
    When a few examples can be told apart perfectly no finite weights are best,
    and further steps would only let them grow without bound. ``probability``
    is the chance of class 1 and ``prediction`` the class, 1 from a probability
    of 0.5.
    """
    return Pipeline(stages=[UnpenalizedLogistic(featuresCol=features_col, maxIter=max_iter, tol=tol)])


def decision_tree(max_depth: int = 15, max_bins: int = 32, seed: int = DEFAULT_SEED) -> TreeClassifier:
    """Two-class Gini tree, all features continuous."""
    return TreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(
    num_trees: int = 25, max_depth: int = 15, max_bins: int = 30, seed: int = DEFAULT_SEED
) -> TreeClassifier:
    """Gini forest with automatic feature subsets; the class of highest mean tree probability wins."""
    return TreeClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed)


def gradient_boosted_trees(
    rounds: int = 25, step: float = 0.5, max_depth: int = 15, max_bins: int = 30, seed: int = DEFAULT_SEED
) -> TreeClassifier:
    """Boosted trees with log loss."""
    return TreeClassifier(numTrees=rounds, stepSize=step, maxDepth=max_depth, maxBins=max_bins, seed=seed)


class NonNegative(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raises negative features to 0: scaled values of new rows may lie below the range seen in training."""

    @keyword_only
    def __init__(self, inputCol="features", outputCol="non_negative"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        raised = F.transform(vector_to_array(self.getInputCol()), lambda v: F.greatest(v, F.lit(0.0)))
        return df.withColumn(self.getOutputCol(), array_to_vector(raised))


def naive_bayes_stages(features_col: str = "features") -> list:
    """Min-max scaling to [0, 1] (0.5 for constant features), then multinomial Bayes, smoothing 1."""
    return [
        MinMaxScaler(inputCol=features_col, outputCol="_scaled"),
        NonNegative(inputCol="_scaled", outputCol="_non_negative"),
        NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="_non_negative"),
    ]


# --- preparation of raw rows --------------------------------------------------------


def raw_preparation(columns: list[str], fill: float = 0.0) -> list:
    """Stages turning raw rows into a feature vector of ``columns`` (nulls as ``fill``)."""
    exprs = ", ".join(f"coalesce(CAST({c} AS DOUBLE), CAST({fill!r} AS DOUBLE)) AS _f_{c}" for c in columns)
    return [
        SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_f_{c}" for c in columns], outputCol="features"),
    ]


def baseline_preparation(fill: float = 0.0) -> list:
    """Stages turning raw log rows into the 46 baseline features (nulls as ``fill``)."""
    return raw_preparation(BASELINE_FEATURE_COLUMNS, fill)


def model_score(scored: DataFrame) -> Column:
    """Real-valued output of scored rows: the probability of class 1, or a regression's raw value."""
    if "probability" not in scored.columns:
        return F.col("prediction").cast("double")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        return vector_to_array("probability")[1]
    return F.col("probability")


# --- tree structure ------------------------------------------------------------------


def tree_nodes(spark: SparkSession, model_path: str, model_id: str, feature_names: list[str] | None = None) -> DataFrame:
    """Splits and leaves of a saved tree or tree ensemble as a node table.

    Leaves have no feature and children ``-1``. Node ids are unique in an
    ensemble; the root of each tree has the tree's number.
    """
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    is_leaf = F.col("left") < 0
    index = F.col("feature")
    feature = index.cast("string")
    if feature_names:
        names = F.array(*[F.lit(n) for n in feature_names])
        feature = F.coalesce(F.try_element_at(names, index + 1), feature)
    return nodes.select(
        F.lit(model_id).alias("model_id"),
        F.col("tree").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.col("left").alias("left_id"),
        F.when(is_leaf, F.lit(-1)).otherwise(F.col("left") + 1).alias("right_id"),
        F.when(~is_leaf, feature).alias("feature"),
        F.when(~is_leaf, F.col("threshold")).alias("threshold"),
        "prediction",
        "impurity",
        F.when(~is_leaf, F.col("gain")).alias("gain"),
    )
