"""Sweeps, saved models, node tables, model choice and ranking."""

from __future__ import annotations

import datetime as dt

import pytest

from searchlens.operators import features
from searchlens.operators.correlation import volume_correlation
from searchlens.operators.drift import column_drift
from searchlens.operators.ordering import pair_wins
from searchlens.plans import modeling
from searchlens.schema import ROW_KEY


def _distinct_pending(spark, folder):
    return spark.read.parquet(f"{folder}/pending_searches.parquet").select(*ROW_KEY).distinct()


def test_sweep_grid_has_22_distinct_settings():
    grid = modeling.sweep_grid()
    assert len(grid) == len({s.model_id for s in grid}) == 22
    assert len(modeling.sweep_grid(algorithms=["naive_bayes"])) == 1
    with pytest.raises(ValueError, match="perceptron"):
        modeling.sweep_grid(algorithms=["decision_tree", "perceptron"])


def test_corrected_sweep_models_score_pending_searches(spark, small, scratch):
    log = f"{scratch}/log"
    grid = [modeling.Setting("decision_tree", 30, None, 4), modeling.Setting("naive_bayes")]
    first = modeling.booking_model_sweep_corrected(spark, small, grid=grid, run_folder=f"{scratch}/a", run_log=log)
    modeling.click_model_sweep(spark, small, grid=grid[:1], transform="none", run_log=log)
    assert first.count() == 2 and first.where("fit_seconds > 0 AND elapsed_seconds > 0").count() == 2
    runs = spark.read.parquet(log)
    assert runs.count() == 3 and runs.select("run_id").distinct().count() == 2
    for setting in grid:
        path = f"{scratch}/a/pipelines/{setting.model_id}"
        scored = modeling.score_pending_searches(spark, small, setting.model_id, path)
        assert scored.select(*ROW_KEY).exceptAll(_distinct_pending(spark, small)).count() == 0
        assert scored.where("prediction IS NOT NULL").count() == _distinct_pending(spark, small).count()


def test_node_table_reproduces_predictions(spark, small, scratch):
    train, test = modeling.prepared_sets(spark, small, scratch + "/run")
    names = features.engineered_feature_names()
    setting = modeling.Setting("decision_tree", 30, None, 5)
    modeling.run_sweep(spark, train, test, scratch + "/run", "booking", grid=[setting], feature_names=names)
    nodes = {r.node_id: r for r in spark.read.parquet(f"{scratch}/run/tree_nodes").collect()}
    predicted = spark.read.parquet(f"{scratch}/run/predictions").select(*ROW_KEY, "prediction")
    rows = test.join(predicted, ROW_KEY).collect()
    assert len(nodes) > 1 and rows
    for row in rows:
        node = nodes[0]
        while node.feature is not None:
            goes_left = row.features[names.index(node.feature)] <= node.threshold
            node = nodes[node.left_id if goes_left else node.right_id]
        assert node.prediction == row.prediction


def test_pairs_won_with_ties(spark):
    rows = spark.createDataFrame(
        [(1, 0.7, 1), (1, 0.7, 0), (1, 0.2, 0), (2, 0.5, 1)], "search int, score double, label int"
    )
    assert [tuple(r) for r in pair_wins(rows, ["search"], "score").collect()] == [(1, 2, 1.5)]


def test_pairs_are_counted_in_one_pass(spark):
    rows = spark.range(100).selectExpr("id % 7 AS search", "id % 5 AS score", "CAST(id % 3 = 0 AS INT) AS label")
    plan = pair_wins(rows.repartition("search"), ["search"], "score")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_drift_of_numbers_ids_and_nulls(spark):
    schema = "price double, hotel int, empty double"
    old = spark.createDataFrame([(float(v), v, None) for v in (1, 2, 3, 4)], schema)
    new = spark.createDataFrame([(3.0, 3, None), (4.0, 9, 1.0), (None, 9, 1.0)], schema)
    got = {r.column_name: r for r in column_drift(old, new, old.columns, ["hotel"]).collect()}
    assert got["price"].distance == pytest.approx(0.5) and got["price"].new_null_share == pytest.approx(1 / 3)
    assert got["hotel"].unseen_share == pytest.approx(2 / 3) and got["hotel"].distance is None
    assert got["empty"].old_null_share == 1 and got["empty"].distance is None


def test_correlation_counts_missing_weeks_as_zero(spark):
    weeks = [dt.date(2013, 1, 6) + dt.timedelta(days=7 * i) for i in range(3)]
    series = spark.createDataFrame(
        [("up", w, float(i + 1)) for i, w in enumerate(weeks)] + [("up", None, 9.0), ("one", weeks[0], 1.0)],
        "series string, week date, value double",
    )
    volumes = spark.createDataFrame(
        [(7, weeks[0], 4), (7, weeks[2], 2), (8, None, 5)], "place int, week date, volume long"
    )
    got = {(r.series, r.place): (r.weeks, r.correlation) for r in volume_correlation(series, volumes, "place").collect()}
    assert got == {("up", 7): (3, -0.5), ("up", 8): (3, None), ("one", 7): (1, None), ("one", 8): (1, None)}


def test_lookup_joins_leave_the_log_in_place(spark, small):
    from searchlens.plans.log_tables import attach_price_medians

    plan = attach_price_medians(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
