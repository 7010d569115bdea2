"""Trees over many rows: parts grown side by side give the same tree, in few jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from searchlens.operators import models, trees


@pytest.fixture(scope="module")
def noisy(spark):
    """Rows with rare positives that only a deep tree tells apart."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 4)).round(2)
    y = (draw.random(3000) < 0.1 + 0.3 * (x[:, 0] > 1)).astype(float)
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "id int, features array<double>, label double")
    return frame.withColumn("features", array_to_vector("features")).persist()


def _chances(model, rows):
    return [r.probability for r in model.transform(rows).orderBy("id").select("probability").collect()]


@pytest.mark.parametrize("estimator", [models.decision_tree(30, 32), models.gradient_boosted_trees(3, 0.5, 6, 16)])
def test_parts_grown_side_by_side_make_the_same_trees(noisy, monkeypatch, estimator):
    whole = estimator.fit(noisy)
    monkeypatch.setattr(trees, "GROUP_ROWS", 400)
    monkeypatch.setattr(trees, "PASS_NODES", 2)
    parts = estimator.fit(noisy)
    assert len(parts.nodes["tree"]) == len(whole.nodes["tree"]) > 30
    assert np.allclose(_chances(parts, noisy), _chances(whole, noisy))


def test_a_deep_tree_takes_few_jobs(spark, noisy):
    noisy.count()
    spark.sparkContext.setJobGroup("deep-tree", "fit of a deep tree")
    try:
        model = models.decision_tree(30, 256).fit(noisy)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("deep-tree")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.nodes["tree"]) > 300
    assert 0 < len(jobs) <= 8


def test_forests_split_large_nodes_too(noisy, monkeypatch):
    monkeypatch.setattr(trees, "GROUP_ROWS", 1000)
    model = models.random_forest(5, 8, 16).fit(noisy)
    labels = np.array([r.label for r in noisy.orderBy("id").select("label").collect()])
    chances = np.array(_chances(model, noisy))
    assert set(model.nodes["tree"]) == set(range(5))
    assert chances[labels == 1].mean() > chances[labels == 0].mean() + 0.1


def test_a_round_of_boosting_takes_few_jobs(spark, noisy):
    noisy.count()
    spark.sparkContext.setJobGroup("boosting", "fit of boosted trees")
    try:
        model = models.gradient_boosted_trees(4, 0.5, 15, 30).fit(noisy)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(model.nodes["tree"]) == set(range(4))
    assert 0 < len(jobs) <= 4 * 4
