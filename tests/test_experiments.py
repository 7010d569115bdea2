"""Fits, sweeps and comparisons report what their saved predictions say."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from searchlens.operators import evaluation
from searchlens.plans import examples, modeling
from searchlens.schema import ROW_KEY


def _balanced_accuracy(rows: pd.DataFrame) -> float:
    right = rows.prediction == rows.label
    return (right[rows.label == 1].mean() + right[rows.label == 0].mean()) / 2


def _roc_area(score: pd.Series, label: pd.Series) -> float:
    """Share of pairs of a positive and a negative row that the score orders rightly; ties count half."""
    ranks, positive = score.rank(), label == 1
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (~positive).sum())


def _test_keys(spark, folder) -> set:
    return {tuple(r) for r in examples.holdout_split(spark, folder).where("split = 'test'").select(*ROW_KEY).collect()}


@pytest.mark.parametrize(
    "fit", [modeling.decision_tree_predictions, modeling.random_forest_predictions, modeling.gradient_boosted_predictions]
)
def test_tree_models_beat_chance(spark, medium, fit):
    got = fit(spark, medium).toPandas()
    assert set(zip(got.srch_id, got.prop_id)) == _test_keys(spark, medium)
    if "probability" in got:
        assert _roc_area(got.probability, got.label) >= 0.65
        assert ((got.probability > 0.5) == (got.prediction == 1)).mean() > 0.99
    else:
        assert _balanced_accuracy(got) >= 0.6


def test_batch_predictions_are_those_of_the_models_own_job(spark, small):
    own = modeling.decision_tree_predictions(spark, small).toPandas()
    batch = modeling.batch_predict(spark, small).toPandas()
    assert set(batch.model_id) == {"decision_tree"}
    assert_same_rows(batch.drop(columns="model_id"), own)
    with pytest.raises(ValueError, match="perceptron"):
        modeling.batch_predict(spark, small, "perceptron")


def test_batch_regression_is_the_weighted_sum(spark, small):
    weights = modeling.linear_regression_weights(spark, small).orderBy("feature").toPandas().weight.to_numpy()
    rows = examples.baseline_examples(spark, small).toPandas().set_index(ROW_KEY)
    got = modeling.batch_predict(spark, small, "linear_regression").toPandas().set_index(ROW_KEY)
    expected = np.stack(rows.loc[got.index].features.to_numpy()) @ weights
    assert np.allclose(got.prediction, expected, rtol=1e-6, atol=1e-8)


def test_run_log_of_a_small_grid(spark, small, scratch):
    grid = [
        modeling.Setting("random_forest", 30, 3, 4),
        modeling.Setting("gradient_boosted_trees", 30, 2, 3, 0.5),
        modeling.Setting("decision_tree", 35, None, 4),
        modeling.Setting("logistic_regression"),
    ]
    log = modeling.grid_sweep(spark, small, run_folder=f"{scratch}/run", grid=grid).toPandas().set_index("algo")
    assert log.run_id.nunique() == 1 and set(log.label) == {"booking"} and set(log["transform"]) == {"none"}
    settings = log[["num_trees", "max_depth", "max_bins", "learning_rate"]].astype(float).fillna(-1)
    assert {k: tuple(v) for k, v in settings.T.items()} == {
        "RF": (3, 4, 30, -1),
        "GBT": (2, 3, 30, 0.5),
        "DT": (-1, 4, 35, -1),
        "Logs": (-1, -1, -1, -1),
    }
    counts = examples.split_counts(spark, small).toPandas().groupby("split")["rows"].sum()
    assert set(log.train_count) == {counts["train"]} and set(log.test_count) == {counts["test"]}
    saved = spark.read.parquet(f"{scratch}/run/predictions").toPandas()
    names = {s.model_id: s.short_name for s in grid}
    for model_id, rows in saved.groupby("model_id"):
        run = log.loc[names[model_id]]
        assert run.error_count == (rows.prediction != rows.label).sum()
        assert run.error_pct == pytest.approx(100 * run.error_count / len(rows))
        assert run.auc_roc == pytest.approx(_roc_area(rows.prediction, rows.label))
        assert 0 <= run.auc_pr <= 1


def test_fold_comparison_from_its_predictions(spark, small, scratch):
    got = modeling.fold_model_comparison(spark, small, run_folder=f"{scratch}/run").toPandas().set_index("model_id")
    saved = spark.read.parquet(f"{scratch}/run/predictions_table").toPandas()
    folds = examples.fold_split(spark, small).groupBy("fold").count().toPandas().set_index("fold")["count"]
    assert dict(got.train_count) == {model_id: folds[fold] for model_id, fold in modeling.COMPARISON_MODELS}
    assert set(got.validation_count) == {folds[5]}
    for model_id, rows in saved.groupby("model_id"):
        run = got.loc[model_id]
        assert run.error_count == ((rows.prediction >= 0.5) != (rows.label == 1)).sum()
        assert run.error_pct == pytest.approx(100 * run.error_count / folds[5])
        assert run.auc_roc == pytest.approx(_roc_area(rows.prediction, rows.label))
    assert set(got.min_error_count) == {got.error_count.min()} and set(got.min_error_pct) == {got.error_pct.min()}


def test_scaling_of_training_and_held_out_rows(spark, small):
    scaled = modeling.transform_train_test(spark, small).toPandas().set_index(ROW_KEY)
    raw = examples.engineered_examples(spark, small).toPandas().set_index(ROW_KEY)
    train = scaled[scaled.split == "train"]
    balanced = examples.balanced_training_set(spark, small).select(*ROW_KEY)
    assert set(train.index) == {tuple(r) for r in balanced.collect()}
    assert set(scaled[scaled.split == "test"].index) == _test_keys(spark, small)
    spread = np.stack(raw.loc[train.index].features.to_numpy()).std(axis=0, ddof=1)
    restored = np.stack(scaled.features.to_numpy()) * spread
    expected = np.where(spread > 0, np.stack(raw.loc[scaled.index].features.to_numpy()), 0)
    assert np.allclose(restored, expected, rtol=1e-6, atol=1e-6)


def test_crowded_scores_are_spread_over_cells(spark):
    label = (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).cast("int")
    scores = spark.range(4000).select(
        F.lit("tiny").alias("model_id"), (F.col("id") * 1e-9).alias("score"), label.alias("label")
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        points = scores.select("model_id", F.col("score").alias("_v"))
        sizes = evaluation.in_cells(points, "model_id").groupBy("_cell").count().toPandas()["count"]
        got = evaluation.curve_areas(scores).first()
    finally:
        spark.conf.set(setting, before)
    assert len(sizes) == 8 and sizes.max() < 2 * 4000 / 8
    rows = scores.toPandas()
    assert got.auc_roc == pytest.approx(_roc_area(rows.score, rows.label))
