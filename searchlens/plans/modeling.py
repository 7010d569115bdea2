"""Training, scoring and experiment jobs.

Examples come from ``operators.features``; splits are hash columns
(``operators.sampling``), so the balanced training rows and the test rows are
one filter each. Tables that several fits read (the prepared training and
test rows, the fold table) are written once to the run folder under the
cluster's shared checkpoint location and read back: each fit then starts
from a short lineage, and losing an executor costs a re-read instead of a
recomputation of the features.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.operators import evaluation, features, models, sampling, transforms
from searchlens.operators.cleaning import dedupe_rows
from searchlens.operators.encoder import MedianEncoder, MedianEncoderModel
from searchlens.plans.examples import baseline_examples, engineered_examples, split_examples
from searchlens.plans.log_tables import distinct_log
from searchlens.schema import ROW_KEY
from searchlens.session import shared_folder
from searchlens.sources.sinks import append_prediction_lines, append_table
from searchlens.sources.tables import read_pending_searches

# How run logs name the algorithms.
ALGORITHM_NAMES = {
    "random_forest": "RF",
    "gradient_boosted_trees": "GBT",
    "decision_tree": "DT",
    "logistic_regression": "Logs",
    "naive_bayes": "NB",
}
# Most training rows of a task where several fits share the cluster.
ROWS_PER_TASK = 500_000
SWEEP_BINS = (30, 35, 40, 45, 50, 55, 60)
NODE_COLUMNS = [
    "model_id", "tree_id", "node_id", "left_id", "right_id", "feature", "threshold", "prediction", "impurity", "gain",
]


def _attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row (a broadcast join on a constant key)."""
    keyed = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one").drop("_one")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _save_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """As ``_save``, with a folder per value of ``column``: reading one value skips the others."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.parquet(path)


# --- prepared sets -------------------------------------------------------------------


def prepared_sets(
    spark: SparkSession,
    folder: str,
    run_folder: str,
    target: str = "booking",
    seed: int = sampling.DEFAULT_SEED,
    corrected: bool = False,
    medians: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Balanced training rows and test rows of the engineered features, written once."""
    tagged = _save_by(split_examples(spark, folder, target, seed, corrected, medians), "split", f"{run_folder}/examples")
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return train, test


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def written_examples(spark: SparkSession, folder: str, name: str, baseline: bool = False) -> DataFrame:
    """Engineered (or baseline) examples written once, for jobs that read them more than once."""
    built = baseline_examples(spark, folder) if baseline else engineered_examples(spark, folder)
    return _save(built, shared_folder(spark, name))


# --- single models -------------------------------------------------------------------


def logistic_regression_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the unpenalized logistic regression without intercept, over all examples."""
    examples = _vectors(written_examples(spark, folder, "logistic_examples"))
    model = models.logistic_regression().fit(examples)
    weights = [float(w) for w in model.stages[0].coefficients]
    return spark.createDataFrame(list(enumerate(weights)), "feature int, weight double")


def linear_regression_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-norm least-squares weights on the 46 baseline features."""
    examples = _vectors(features.baseline_features(distinct_log(spark, folder)))
    model = models.LeastSquares().fit(examples)
    return spark.createDataFrame(list(enumerate(model.getCoefficients())), "feature int, weight double")


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors and feature probabilities (logarithms) of the multinomial model."""
    examples = _vectors(written_examples(spark, folder, "bayes_examples"))
    fitted = Pipeline(stages=models.naive_bayes_stages()).fit(examples)
    nb = fitted.stages[-1]
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [
        (int(c), int(j), float(pi[c]), float(theta[c, j]))
        for c in range(theta.shape[0])
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "class int, feature int, log_prior double, log_theta double")


def _fit_and_predict(spark: SparkSession, folder: str, estimator, with_probability: bool = False) -> DataFrame:
    run = shared_folder(spark, "fit")
    train, test = prepared_sets(spark, folder, run)
    model = estimator.fit(_vectors(train))
    scored = model.transform(_vectors(test))
    cols = [*ROW_KEY, "label", F.col("prediction").cast("double").alias("prediction")]
    if with_probability:
        cols.append(models.model_score(scored).alias("probability"))
    return scored.select(*cols)


def decision_tree_predictions(spark: SparkSession, folder: str, max_bins: int = 32) -> DataFrame:
    """Test-row predictions of a depth-15 Gini tree trained on the balanced set."""
    return _fit_and_predict(spark, folder, models.decision_tree(15, max_bins))


def random_forest_predictions(spark: SparkSession, folder: str, max_bins: int = 30) -> DataFrame:
    """Test-row predictions and probabilities of a 25-tree forest."""
    return _fit_and_predict(spark, folder, models.random_forest(25, 15, max_bins), with_probability=True)


def gradient_boosted_predictions(spark: SparkSession, folder: str, max_bins: int = 30) -> DataFrame:
    """Test-row predictions of 25 rounds of boosting, learning rate 0.5."""
    return _fit_and_predict(spark, folder, models.gradient_boosted_trees(25, 0.5, 15, max_bins))


def batch_predict(spark: SparkSession, folder: str, model: str = "decision_tree") -> DataFrame:
    """Score the held-out rows with a fitted model: a class for classifiers, ``w . x`` for regressions."""
    if model == "linear_regression":
        rows = distinct_log(spark, folder)
        examples = _vectors(features.baseline_features(rows))
        fitted = models.LeastSquares().fit(examples)
        test = examples.where(sampling.holdout_column() == "test")
        scored = fitted.transform(test)
    else:
        estimators = {
            "decision_tree": models.decision_tree(15, 32),
            "random_forest": models.random_forest(25, 15, 30),
            "gradient_boosted_trees": models.gradient_boosted_trees(25, 0.5, 15, 30),
            "logistic_regression": models.logistic_regression(),
        }
        if model not in estimators:
            raise ValueError(f"unknown model {model!r}")
        run = shared_folder(spark, "batch_predict")
        train, test = prepared_sets(spark, folder, run)
        fitted = estimators[model].fit(_vectors(train))
        scored = fitted.transform(_vectors(test))
    return scored.select(
        F.lit(model).alias("model_id"), *ROW_KEY, "label", F.col("prediction").cast("double").alias("prediction")
    )


# --- transforms ----------------------------------------------------------------------


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.normalize_rows(engineered_examples(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.standard_scale(written_examples(spark, folder, "scale_examples"))


def pca_project(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return transforms.pca_project(written_examples(spark, folder, "pca_examples"), k)


def transform_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Standard scaling fitted on the balanced training rows, applied to training and test rows."""
    tagged = _save_by(split_examples(spark, folder), "split", shared_folder(spark, "transform_train_test"))
    train = tagged.where(F.col("split") == "train")
    return transforms.standard_scale(tagged, fit_on=train).select(*ROW_KEY, "label", "features", "split")


# --- sweep ---------------------------------------------------------------------------


@dataclass
class Setting:
    algo: str
    max_bins: int | None = None
    num_trees: int | None = None
    max_depth: int | None = None
    learning_rate: float | None = None

    @property
    def model_id(self) -> str:
        short = {"random_forest": "rf", "gradient_boosted_trees": "gbt", "decision_tree": "dt"}
        if self.algo in short:
            return f"sweep_{short[self.algo]}_d{self.max_depth}_b{self.max_bins}"
        return {"logistic_regression": "sweep_logistic", "naive_bayes": "sweep_bayes"}[self.algo]

    @property
    def short_name(self) -> str:
        """The algorithm's name in run logs."""
        return ALGORITHM_NAMES[self.algo]

    @property
    def is_tree(self) -> bool:
        return self.max_depth is not None

    def estimator(self, features_col: str):
        if self.algo == "random_forest":
            est = models.random_forest(self.num_trees, self.max_depth, self.max_bins)
        elif self.algo == "gradient_boosted_trees":
            est = models.gradient_boosted_trees(self.num_trees, self.learning_rate, self.max_depth, self.max_bins)
        elif self.algo == "decision_tree":
            est = models.decision_tree(self.max_depth, self.max_bins)
        elif self.algo == "logistic_regression":
            return models.logistic_regression(features_col)
        elif self.algo == "naive_bayes":
            return Pipeline(stages=models.naive_bayes_stages(features_col))
        else:
            raise ValueError(f"unknown algorithm: {self.algo}")
        return est.setFeaturesCol(features_col)


SWEEP_ALGORITHMS = ("random_forest", "gradient_boosted_trees", "decision_tree", "logistic_regression")


def sweep_grid(
    num_trees: int = 25,
    max_depth: int = 15,
    learning_rate: float = 0.5,
    bins=SWEEP_BINS,
    algorithms: Sequence[str] = SWEEP_ALGORITHMS,
) -> list[Setting]:
    """Tree models at every bin count and the others once: 22 fits by default.

    ``algorithms`` may also name ``naive_bayes``; unknown names are rejected.
    """
    settings = {
        "random_forest": [Setting("random_forest", b, num_trees, max_depth) for b in bins],
        "gradient_boosted_trees": [
            Setting("gradient_boosted_trees", b, num_trees, max_depth, learning_rate) for b in bins
        ],
        "decision_tree": [Setting("decision_tree", b, None, max_depth) for b in bins],
        "logistic_regression": [Setting("logistic_regression")],
        "naive_bayes": [Setting("naive_bayes")],
    }
    unknown = set(algorithms) - set(settings)
    if unknown:
        raise ValueError(f"unknown algorithms {sorted(unknown)}; expected some of {sorted(settings)}")
    return [setting for name in algorithms for setting in settings[name]]


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("algo", T.StringType()),
        T.StructField("transform", T.StringType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
    ]
)


def run_sweep(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    run_folder: str,
    target: str,
    transform: str = "none",
    grid: list[Setting] | None = None,
    started: float | None = None,
    parallelism: int = 1,
    save_models: bool = True,
    feature_names: list[str] | None = None,
    preparation: list | None = None,
) -> DataFrame:
    """Fit every setting on ``train``, score ``test`` and return one run-log row per fit.

    ``fit_seconds`` times one fit and ``elapsed_seconds`` runs from the start
    of the job. Fits run one after another, so that each is timed alone. Where
    the times don't matter, ``parallelism`` fits at once, from separate
    threads, keep the cluster busy: each is a sequence of small distributed
    jobs. With ``preparation`` (fitted stages turning raw log rows into
    ``features``), each fit is also saved as a whole pipeline under
    ``pipelines/`` that scores raw rows.
    """
    started = started if started is not None else time.time()
    grid = grid if grid is not None else sweep_grid()
    run_id = uuid.uuid4().hex[:12]
    stage = transforms.transform_stage(transform, "features", "features_t")
    train_v, test_v = _vectors(train), _vectors(test)
    features_col = "features"
    if stage is not None:
        fitted_stage = stage.fit(train_v) if hasattr(stage, "fit") else stage
        train_v = fitted_stage.transform(train_v)
        test_v = fitted_stage.transform(test_v)
        features_col = "features_t"
        if save_models and hasattr(fitted_stage, "write"):
            fitted_stage.write().save(f"{run_folder}/models/transform")
    prep_stages = list(preparation or []) + ([fitted_stage] if stage is not None else [])
    train_v = _save(train_v, f"{run_folder}/train_prepared")
    test_v = _save(test_v, f"{run_folder}/test_prepared")
    train_count = train_v.count()
    if parallelism > 1:
        # A fit is many small jobs with a task per partition, so fits that share the
        # cluster take few partitions each instead of all cores in turn.
        cores = max(1, spark.sparkContext.defaultParallelism // parallelism)
        train_v = train_v.coalesce(max(cores, math.ceil(train_count / ROWS_PER_TASK)))
    if transform == "PCA":
        feature_names = [f"pc_{i}" for i in range(30)]

    def fit_one(setting: Setting):
        # Each fit saves its model, test predictions and tree nodes and keeps
        # only its timings, so the application never holds more than
        # ``parallelism`` fitted ensembles at once.
        t0 = time.time()
        model = setting.estimator(features_col).fit(train_v)
        fit_seconds = time.time() - t0
        elapsed = time.time() - started

        def save_predictions():
            model.transform(test_v).select(
                *ROW_KEY, "label", F.col("prediction").cast("double").alias("prediction")
            ).write.parquet(f"{run_folder}/predictions/model_id={setting.model_id}")

        def save_model():
            path = f"{run_folder}/models/{setting.model_id}"
            model.write().save(path)
            if setting.is_tree:
                nodes = models.tree_nodes(spark, path, setting.model_id, feature_names)
                nodes.drop("model_id").write.parquet(f"{run_folder}/tree_nodes/model_id={setting.model_id}")

        def save_pipeline():
            pipeline = PipelineModel(stages=[*prep_stages, model])
            pipeline.write().save(f"{run_folder}/pipelines/{setting.model_id}")

        # Small jobs that don't wait for each other, all done before the next fit starts its clock.
        saves = [save_predictions, *([save_model] if save_models else []), *([save_pipeline] if save_models and preparation else [])]
        with ThreadPoolExecutor(max_workers=len(saves)) as savers:
            list(savers.map(lambda save: save(), saves))
        return (
            run_id,
            target,
            setting.short_name,
            transform,
            setting.num_trees,
            setting.max_depth,
            setting.max_bins,
            setting.learning_rate,
            setting.model_id,
            float(fit_seconds),
            float(elapsed),
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        meta = list(pool.map(fit_one, grid))

    scored = spark.read.parquet(f"{run_folder}/predictions")
    errors = evaluation.error_summary(scored)
    areas = evaluation.curve_areas(scored, rank="prediction")
    counts = spark.createDataFrame(
        [(train_count, test_v.count())], "train_count bigint, test_count bigint"
    )
    info = spark.createDataFrame(meta, RUN_LOG_SCHEMA)
    log = (
        info.join(errors, "model_id")
        .join(areas, "model_id")
    )
    log = (
        _attach_row(log, counts)
        .select(
            "run_id",
            "label",
            "algo",
            "transform",
            "num_trees",
            "max_depth",
            "max_bins",
            "learning_rate",
            "train_count",
            "test_count",
            "error_count",
            (100.0 * F.col("error_count") / F.col("test_count")).alias("error_pct"),
            "auc_roc",
            "auc_pr",
            "fit_seconds",
            "elapsed_seconds",
        )
    )
    return _save(log, f"{run_folder}/run_log_{run_id}")


def grid_sweep(
    spark: SparkSession, folder: str, run_folder: str | None = None, grid: list[Setting] | None = None
) -> DataFrame:
    """Every setting of the sweep grid on one split, untransformed features, one row per fit."""
    run = run_folder or shared_folder(spark, "grid_sweep")
    train, test = prepared_sets(spark, folder, run)
    names = features.engineered_feature_names()
    log = run_sweep(spark, train, test, run, "booking", grid=grid, feature_names=names, parallelism=8)
    return log.drop("fit_seconds", "elapsed_seconds")


def model_sweep(
    spark: SparkSession,
    folder: str,
    target: str = "booking",
    transform: str = "PCA",
    corrected: bool = False,
    grid: list[Setting] | None = None,
    run_folder: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """End to end: features, split and balance, a transform fitted on training rows, one fit per setting.

    Models, tree nodes and the run log go under the run folder; the run-log
    rows are also appended to ``run_log`` (a table shared by runs).
    """
    started = time.time()
    run = run_folder or shared_folder(spark, f"{target}_sweep")
    encoder = MedianEncoder(corrected=corrected).fit(distinct_log(spark, folder))
    encoder.write().save(f"{run}/models/median_encoder")
    encoder = MedianEncoderModel.load(f"{run}/models/median_encoder")
    train, test = prepared_sets(spark, folder, run, target, corrected=corrected, medians=encoder.medians)
    log = run_sweep(
        spark, train, test, run, target, transform=transform, grid=grid, started=started,
        feature_names=features.engineered_feature_names(include_position=not corrected), preparation=[encoder],
    )
    append_table(log, run_log or f"{run}/run_log")
    return log


def booking_model_sweep(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The sweep predicting bookings, on 30 principal components; ``options`` are those of ``model_sweep``."""
    return model_sweep(spark, folder, target="booking", **options)


def click_model_sweep(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The sweep predicting clicks, on 30 principal components; ``options`` are those of ``model_sweep``."""
    return model_sweep(spark, folder, target="click", **options)


def booking_model_sweep_corrected(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The booking sweep on the 58 corrected features.

    They need no position, so the pipelines saved under ``pipelines/`` of the
    run folder also score pending searches.
    """
    return model_sweep(spark, folder, target="booking", corrected=True, **options)


def export_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Splits and leaves of every tree model fitted by the booking sweep."""
    run = shared_folder(spark, "tree_sweep")
    train, test = prepared_sets(spark, folder, run)
    names = features.engineered_feature_names()
    run_sweep(spark, train, test, run, "booking", feature_names=names, parallelism=8)
    return spark.read.parquet(f"{run}/tree_nodes").select(*NODE_COLUMNS)


# --- four-model comparison ------------------------------------------------------------

COMPARISON_MODELS = (
    ("cmp_logistic_f1", 1),
    ("cmp_tree_f2", 2),
    ("cmp_linear_f3", 3),
    ("cmp_linear_f4", 4),
)


def _comparison_estimator(model_id: str):
    if model_id.startswith("cmp_logistic"):
        return models.logistic_regression()
    if model_id.startswith("cmp_tree"):
        return models.decision_tree(max_depth=30, max_bins=32)
    return models.LeastSquares()


def fold_table(spark: SparkSession, folder: str, run_folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Distinct log rows with their fold and booking label, written once to the run folder."""
    rows = distinct_log(spark, folder).withColumn("fold", sampling.fold_column(seed))
    rows = rows.withColumn("label", F.col("booking_bool").cast("double"))
    return _save_by(rows, "fold", f"{run_folder}/folds")


def fit_comparison_models(
    spark: SparkSession, folder: str, run_folder: str
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit the four comparison pipelines (preparation + model) and save them under the run folder."""
    folds = fold_table(spark, folder, run_folder)
    fitted = {}
    for model_id, fold in COMPARISON_MODELS:
        pipeline = Pipeline(stages=[*models.baseline_preparation(0.0), _comparison_estimator(model_id)])
        model = pipeline.fit(folds.where(F.col("fold") == fold))
        model.write().save(f"{run_folder}/models/{model_id}")
        fitted[model_id] = model
    return folds, fitted


def _score(model: PipelineModel, rows: DataFrame, model_id: str) -> DataFrame:
    return model.transform(rows).select(
        F.lit(model_id).alias("model_id"), *ROW_KEY, "label", F.col("prediction").cast("double").alias("prediction")
    )


def fold_model_comparison(
    spark: SparkSession, folder: str, run_folder: str | None = None, run_log: str | None = None
) -> DataFrame:
    """Logistic regression, a deep tree and two least-squares fits, each on one fold, compared on fold 5."""
    run = run_folder or shared_folder(spark, "fold_comparison")
    folds, fitted = fit_comparison_models(spark, folder, run)
    validation = folds.where(F.col("fold") == 5)
    scored = None
    for model_id, _ in COMPARISON_MODELS:
        part = _score(fitted[model_id], validation, model_id)
        scored = part if scored is None else scored.unionByName(part)
    scored = _save(scored, f"{run}/predictions_table")
    append_prediction_lines(scored, f"{run}/predictions")
    train_counts = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("train_count"))
    ids = spark.createDataFrame([(m, f) for m, f in COMPARISON_MODELS], "model_id string, fold int")
    summary = (
        evaluation.error_summary(scored)
        .withColumnRenamed("rows", "validation_count")
        .join(evaluation.curve_areas(scored, rank="prediction"), "model_id")
        .join(ids.join(train_counts, "fold"), "model_id")
    )
    best = summary.agg(F.min("error_count").alias("min_error_count"))
    out = _attach_row(summary, best).select(
        "model_id",
        "train_count",
        "validation_count",
        "error_count",
        "error_pct",
        "auc_roc",
        "auc_pr",
        "min_error_count",
        (100.0 * F.col("min_error_count") / F.col("validation_count")).alias("min_error_pct"),
    )
    out = _save(out, f"{run}/comparison")
    append_table(out, run_log or f"{run}/run_log")
    return out


def model_save_load_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions on the validation fold before saving and after loading each comparison model."""
    run = shared_folder(spark, "roundtrip")
    folds, fitted = fit_comparison_models(spark, folder, run)
    validation = folds.where(F.col("fold") == 5)
    out = None
    for model_id, _ in COMPARISON_MODELS:
        loaded = PipelineModel.load(f"{run}/models/{model_id}")
        before = _score(fitted[model_id], validation, model_id).withColumnRenamed("prediction", "prediction_before")
        after = _score(loaded, validation, model_id).select(*ROW_KEY, F.col("prediction").alias("prediction_after"))
        part = before.join(after, ROW_KEY).select("model_id", *ROW_KEY, "prediction_before", "prediction_after")
        out = part if out is None else out.unionByName(part)
    return out


def score_pending_searches(
    spark: SparkSession, folder: str, model_id: str = "cmp_logistic_f1", model_path: str | None = None
) -> DataFrame:
    """Score every distinct pending row with a saved booking model, loaded back.

    ``model_path`` names a saved pipeline that prepares raw rows itself: a
    comparison model, or one of the corrected sweep's. Without it the
    comparison models are fitted and saved first, and ``model_id`` is loaded.
    """
    if model_path is None:
        run = shared_folder(spark, "comparison_models")
        fit_comparison_models(spark, folder, run)
        model_path = f"{run}/models/{model_id}"
    model = PipelineModel.load(model_path)
    pending = dedupe_rows(read_pending_searches(spark, folder))
    scored = model.transform(pending).select(
        F.lit(model_id).alias("model_id"), *ROW_KEY, F.col("prediction").cast("double").alias("prediction")
    )
    return _save(scored, shared_folder(spark, "scored_pending"))
