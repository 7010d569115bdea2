"""What scores mean: booking chances, and differences between models that are more than chance."""

from __future__ import annotations

import numpy as np
import pytest

from searchlens.operators.area_tests import area_differences
from searchlens.operators.calibration import score_conversion
from searchlens.plans import scores as jobs

SCORES = "model_id string, srch_id long, prop_id long, score double, label int"


def best_rising(values, labels):
    """Closest rising function of the values, by the max-min formula over all ranges."""
    levels = np.unique(values)
    n = np.array([(values == v).sum() for v in levels])
    p = np.array([labels[values == v].sum() for v in levels])
    def mean(i, j):
        return p[i : j + 1].sum() / n[i : j + 1].sum()

    k = len(levels)
    return {levels[i]: max(min(mean(a, b) for b in range(i, k)) for a in range(i + 1)) for i in range(k)}


def test_chances_of_worked_example(spark):
    rows = [("m", i, 1, s, y) for i, (s, y) in enumerate(zip([0.1, 0.2, 0.2, 0.3, 0.4], [0, 1, 0, 0, 1]))]
    found = {r.score: r.chance for r in score_conversion(spark.createDataFrame(rows, SCORES)).collect()}
    assert found == pytest.approx({0.1: 0.0, 0.2: 1 / 3, 0.3: 1 / 3, 0.4: 1.0})


def test_chances_equal_brute_force_over_many_cells(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for model, scale in (("a", 1e-7), ("b", 1e17), ("c", -3.0)):
        values = rng.integers(0, 60, 400) * scale
        labels = (rng.random(400) < values / scale / 90).astype(int)
        rows += [(model, i, 1, float(v), int(y)) for i, (v, y) in enumerate(zip(values, labels))]
        expected |= {(model, v): c for v, c in best_rising(values, labels).items()}
    with_small_cells = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in with_small_cells.items():
        spark.conf.set(key, value)
    try:
        found = {(r.model_id, r.score): r.chance for r in score_conversion(spark.createDataFrame(rows, SCORES)).collect()}
    finally:
        for key in with_small_cells:
            spark.conf.unset(key)
    assert found == pytest.approx(expected)


def test_chances_sum_to_the_bookings(spark, repeated, scratch):
    chances = jobs.calibrated_scores(spark, repeated, f"{scratch}/conversion").toPandas()
    labels = jobs.distinct_model_scores(spark, repeated).toPandas()
    assert len(chances) == len(labels) and chances.chance.between(0, 1).all()
    assert chances.groupby("model_id").chance.sum().to_dict() == pytest.approx(
        labels.groupby("model_id").label.sum().to_dict()
    )
    assert spark.read.parquet(f"{scratch}/conversion").columns == ["model_id", "score", "chance"]


def test_area_differences_without_enough_rows(spark):
    rows = [
        # x and y share one positive and two negatives, and disagree on the label of row 4.
        ("x", 1, 1, 0.9, 1), ("x", 2, 1, 0.1, 0), ("x", 3, 1, 0.9, 0), ("x", 4, 1, 0.5, 1),
        ("y", 1, 1, 0.2, 1), ("y", 2, 1, 0.3, 0), ("y", 3, 1, 0.1, 0), ("y", 4, 1, 0.5, 0),
        # z shares only a negative row with x; w shares no row with any model.
        ("z", 2, 1, 0.1, 0), ("w", 9, 1, 0.1, 0),
    ]
    found = {(r.model_a, r.model_b): r for r in area_differences(spark.createDataFrame(rows, SCORES)).collect()}
    assert set(found) == {("x", "y"), ("x", "z"), ("y", "z")}
    both = found["x", "y"]
    assert (both.positives, both.negatives, both.auc_a, both.auc_b, both.std_error) == (1, 2, 0.75, 0.5, None)
    assert tuple(found["x", "z"])[2:] == (0, 1, None, None, None, None)
