"""How often rows are read and how wide they are when shuffled: results stay the same, the work stays small."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rows import log_rows
from searchlens.operators import models, sampling
from searchlens.operators.cleaning import fill_missing
from searchlens.operators.drift import column_drift
from searchlens.operators.medians import attach_medians
from searchlens.plans import examples, log_tables, modeling


def _vectors(spark, x, y):
    rows = [([float(v) for v in a], float(b)) for a, b in zip(x, y)]
    frame = spark.createDataFrame(rows, "features array<double>, label double")
    return frame.withColumn("features", array_to_vector("features"))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_logistic_regression_of_many_rows_needs_few_full_passes(spark, monkeypatch):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(5000, 3))
    x[:5, 2] = 400.0
    y = draw.random(5000) < 1 / (1 + np.exp(-x[:, 0] + 1.5 * x[:, 1]))
    data = _vectors(spark, x, y).persist()
    passes, sums = [], models.loss_sums

    def counted(df, *args, **options):
        found = sums(df, *args, **options)
        passes.append(options.get("times") is None)
        return found

    monkeypatch.setattr(models, "loss_sums", counted)
    monkeypatch.setattr(models.UnpenalizedLogistic, "START_ROWS", 1000)
    weights = models.logistic_regression().fit(data).stages[0].coefficients.toArray()
    assert np.abs(x.T @ (y - 1 / (1 + np.exp(-x @ weights)))).max() / len(x) < 1e-8
    assert sum(passes) <= 5 < len(passes)


def test_least_squares_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = spark.createDataFrame([([1.0, float(i)], 3.0 * i) for i in range(40)], "x array<double>, label double")
    data = raw.mapInArrow(counted, raw.schema).select(array_to_vector("x").alias("features"), "label")
    assert np.allclose(models.LeastSquares().fit(data).getCoefficients(), [0.0, 3.0])
    assert read.value == 40


def test_missing_competitor_fields_are_counted_before_copies_are_found(spark, small):
    assert _plan(log_tables.competitor_missing_count(spark, small)).startswith("Aggregate")


def test_wide_rows_are_shuffled_once_before_copies_are_looked_for(spark, small):
    plan = log_tables.distinct_log(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_drift_counts_the_values_of_each_table_once(spark):
    old, new = (spark.createDataFrame([(v,) for v in values], "a double") for values in ([1.0, 2.0], [2.0, 2.0, None]))
    drift = column_drift(old, new, ["a"], [])
    assert "Generate" not in _plan(drift) and "inline" not in _plan(drift)
    assert [(r.old_null_share, round(r.new_null_share, 3), r.distance) for r in drift.collect()] == [(0.0, 0.333, 0.5)]


def test_hotel_medians_join_where_copies_were_found(spark, scratch, monkeypatch):
    log_rows(spark, [{"prop_id": 1 + i % 3} for i in range(9)]).write.parquet(f"{scratch}/search_log.parquet")
    medians = spark.createDataFrame([("hotel", i, 10.0 * i) for i in (1, 2)], "dimension string, key_value long, median double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = fill_missing(log_tables.distinct_log_by_hotel(spark, scratch, fill=-2.0), -2.0)
        joined = attach_medians(log, medians, dimensions=["hotel"]).select("prop_id", "median_hotel")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(rows, key=str) == sorted([(1, 10.0), (2, 20.0), (3, None)] * 3, key=str)


def test_rows_outside_both_sets_are_left_out_before_the_shuffle(spark, small):
    split = examples.split_examples(spark, small)
    plan = _plan(split)
    assert plan.rindex("md5") > plan.index("Aggregate")
    whole = sampling.train_and_test(examples.engineered_examples(spark, small))
    columns = ["srch_id", "prop_id", "label", "features", "split"]
    assert sorted(split.select(columns).collect()) == sorted(whole.select(columns).collect())


def test_fits_that_share_the_cluster_take_few_partitions(spark, scratch, monkeypatch):
    rows = spark.range(400).select(
        F.col("id").alias("srch_id"),
        F.col("id").alias("prop_id"),
        (F.col("id") % 2).cast("double").alias("label"),
        F.array((F.col("id") % 2).cast("double"), F.col("id").cast("double")).alias("features"),
    )
    seen, tree = [], models.decision_tree

    class Watched:
        def __init__(self, *args):
            self.tree = tree(*args)

        def setFeaturesCol(self, name):
            self.tree.setFeaturesCol(name)
            return self

        def fit(self, df):
            seen.append(df.rdd.getNumPartitions())
            return self.tree.fit(df)

    monkeypatch.setattr(models, "decision_tree", Watched)
    grid = modeling.sweep_grid(max_depth=2, bins=(4, 8), algorithms=["decision_tree"])
    train = rows.repartition(16)
    log = modeling.run_sweep(spark, train, rows, f"{scratch}/run", "booking", grid=grid, parallelism=4)
    assert [r.error_count for r in log.collect()] == [0, 0]
    assert max(seen) <= max(1, spark.sparkContext.defaultParallelism // 4)
