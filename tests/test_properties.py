"""Laws the jobs must keep on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from searchlens.operators import features, models, sampling
from searchlens.operators.upsert import merge_by_key
from searchlens.plans import examples, ingest, log_tables, modeling
from searchlens.schema import LOG_COLUMNS
from searchlens.sources import feed
from searchlens.sources.tables import read_feed_lines


def test_splits_ignore_partitioning_and_keep_shares(spark, medium):
    keys = log_tables.distinct_log(spark, medium).select("srch_id", "prop_id")
    a = sampling.holdout_split(keys.repartition(3)).withColumn("fold", sampling.fold_column())
    b = sampling.holdout_split(keys.repartition(11, "prop_id")).withColumn("fold", sampling.fold_column())
    assert_same_rows(a.toPandas(), b.toPandas())
    n = keys.count()
    test_share = a.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 3 / math.sqrt(n)
    for fold in range(1, 6):
        assert abs(a.where(F.col("fold") == fold).count() / n - 0.2) <= 3 / math.sqrt(n)


def test_search_split_keeps_searches_whole(spark, medium):
    split = examples.holdout_split_by_search(spark, medium)
    assert split.groupBy("srch_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0


def test_balanced_set_laws(spark, medium):
    log = log_tables.distinct_log(spark, medium)
    ex = features.engineered_features(log)
    balanced = sampling.balanced_training_set(ex)
    tagged = sampling.holdout_split(ex)
    train_pos = tagged.where((F.col("split") == "train") & (F.col("label") == 1)).select("srch_id", "prop_id")
    assert train_pos.exceptAll(balanced.where("label = 1").select("srch_id", "prop_id")).count() == 0
    assert balanced.join(tagged.where("split = 'test'"), ["srch_id", "prop_id"]).count() == 0
    assert balanced.count() == balanced.select("srch_id", "prop_id").distinct().count()
    negatives = tagged.where("split = 'train' AND label = 0")
    n = negatives.count()
    kept = balanced.where("label = 0").count() / n
    assert abs(kept - 0.03) <= 3 * math.sqrt(0.03 * 0.97 / n)


def test_feed_lines_are_each_accounted_once(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    lines = read_feed_lines(spark, folder)
    classified = feed.classify_lines(lines)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    assert sum(counts.values()) == lines.count()
    rows, rejected = ingest.parse_feed(spark, lines, f"{scratch}/feed")
    assert rows.count() == counts.get("valid", 0) and rejected.count() == counts.get("rejected", 0)


def test_feed_parser_on_made_up_lines(spark):
    good = ",".join(LOG_COLUMNS).count(",") + 1
    assert good == 54
    fields = ["1", "2013-01-02 03:04:05"] + ["NULL"] * 52
    # made-up landing lines: a valid row, a padded copy with CR, a bad timestamp, a short line, a header
    data = [
        ("f", 1, ",".join(fields)),
        ("f", 2, " " + ", ".join(fields) + "\r"),
        ("f", 3, ",".join(["1", "2013-01-02 03:04:60"] + ["NULL"] * 52)),
        ("f", 4, "1,2,3"),
        ("f", 5, ",".join(LOG_COLUMNS) + "\r"),
        ("f", 6, "   "),
        ("f", 7, ",".join(["1", "2013-01-02 03:04:05", "n/a"] + ["NULL"] * 51)),
        ("f", 8, ",".join(["1", "2013-01-02 03:04:05"] + ["NULL"] * 13 + ["1e999"] + ["NULL"] * 38)),
    ]
    lines = spark.createDataFrame(data, "file_name string, line_no long, line string").withColumn(
        "received_at", F.to_timestamp_ntz(F.lit("2013-01-03 00:00:00"))
    )
    got = {r.line_no: (r.status, r.reason, r.bad_column) for r in feed.classify_lines(lines).collect()}
    assert got[1] == got[2] == ("valid", None, None)
    assert got[3] == ("rejected", "bad_value", "date_time")
    assert got[4] == ("rejected", "field_count", None)
    assert got[5][0] == "header" and got[6][0] == "empty"
    assert got[7] == ("rejected", "bad_value", "site_id")
    assert got[8] == ("rejected", "bad_value", "price_usd")


def test_merge_is_idempotent(spark, medium, scratch):
    rows, _ = ingest.parse_feed(spark, read_feed_lines(spark, medium), f"{scratch}/feed")
    log = log_tables.distinct_log(spark, medium)
    once = merge_by_key(log, rows)
    twice = merge_by_key(once, rows)
    a, b = once.toPandas(), twice.toPandas()
    assert_same_rows(a, b)
    assert len(a) == len(a.drop_duplicates(["srch_id", "prop_id"]))


def test_least_squares_is_min_norm(spark, small):
    ex = features.baseline_features(log_tables.distinct_log(spark, small)).toPandas()
    x = np.vstack(ex.features.to_numpy())
    y = ex.label.to_numpy()
    x = np.column_stack([x, x[:, 0]])  # a duplicated column makes the solution non-unique
    frame = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    got = models.LeastSquares().fit(features.to_vector(frame)).getCoefficients()
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = np.asarray(got)
    # as small a residual and as small a norm as the SVD solution, and the same weights
    assert np.linalg.norm(x @ got - y) <= np.linalg.norm(x @ expected - y) * (1 + 1e-9)
    assert np.linalg.norm(got) <= np.linalg.norm(expected) * (1 + 1e-6)
    assert np.allclose(got, expected, atol=1e-5 * max(1.0, np.abs(expected).max()))
    assert got[0] == pytest.approx(got[-1], rel=1e-6)


def test_naive_bayes_closed_form(spark, small):
    params = modeling.naive_bayes_parameters(spark, small).toPandas()
    ex = features.engineered_features(log_tables.distinct_log(spark, small)).toPandas()
    x = np.vstack(ex.features.to_numpy())
    y = ex.label.to_numpy()
    lo, hi = x.min(axis=0), x.max(axis=0)
    scaled = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    for c in (0, 1):
        sums = scaled[y == c].sum(axis=0)
        theta = np.log((sums + 1) / (sums.sum() + x.shape[1]))
        prior = math.log(((y == c).sum() + 1) / (len(y) + 2))
        got = params[params["class"] == c].sort_values("feature")
        assert np.allclose(got.log_theta.to_numpy(), theta, atol=1e-9)
        assert np.allclose(got.log_prior.to_numpy(), prior)


def test_saved_models_score_identically(spark, small):
    out = modeling.model_save_load_roundtrip(spark, small).toPandas()
    assert set(out.model_id) == {"cmp_logistic_f1", "cmp_tree_f2", "cmp_linear_f3", "cmp_linear_f4"}
    assert (out.prediction_before == out.prediction_after).all()


def test_pending_rows_are_all_scored(spark, small):
    pending = features.pending_features(
        spark.read.parquet(f"{small}/pending_searches.parquet").dropDuplicates(["srch_id", "prop_id"]),
        log_tables.distinct_log(spark, small),
    )
    distinct = spark.read.parquet(f"{small}/pending_searches.parquet").select("srch_id", "prop_id").distinct().count()
    assert pending.count() == distinct
    assert pending.where(F.exists("features", lambda v: v.isNull())).count() == 0
    scored = modeling.score_pending_searches(spark, small)
    assert scored.count() == distinct


def test_approximate_medians_stay_within_rank_error(spark, medium):
    approx = log_tables.approx_price_medians_table(spark, medium).toPandas()
    values = duck(medium).sql(
        """
        WITH d AS (SELECT DISTINCT * FROM search_log)
        SELECT 'visitor_country' AS dimension, CAST(coalesce(visitor_location_country_id, -2) AS BIGINT) AS key_value,
               CAST(coalesce(visitor_hist_adr_usd, -2) AS DOUBLE) AS value FROM d
        UNION ALL SELECT 'hotel_country', coalesce(prop_country_id, -2), coalesce(price_usd, -2) FROM d
        UNION ALL SELECT 'destination', coalesce(srch_destination_id, -2), coalesce(price_usd, -2) FROM d
        UNION ALL SELECT 'hotel', coalesce(prop_id, -2), coalesce(price_usd, -2) FROM d
        """
    ).df()
    groups = {k: np.sort(g.value.to_numpy()) for k, g in values.groupby(["dimension", "key_value"])}
    assert len(groups) == len(approx)
    for row in approx.itertuples():
        vals = groups[(row.dimension, row.key_value)]
        n = len(vals)
        assert row.n == n
        target = n // 2 + 1
        lo = np.searchsorted(vals, row.median, "left") + 1
        hi = np.searchsorted(vals, row.median, "right")
        assert lo <= hi, "the median must occur in the group"
        nearest = min(abs(r - target) for r in (lo, hi)) if not lo <= target <= hi else 0
        assert nearest <= 0.01 * n


def test_approximate_roc_area_within_one_percent(spark, medium):
    from searchlens.plans import scores

    exact = {r.model_id: r.auc_roc for r in scores.curve_areas_by_score(spark, medium).collect()}
    approx = {r.model_id: r.auc_roc for r in scores.approx_roc_area(spark, medium).collect()}
    assert exact.keys() == approx.keys()
    for model_id, area in exact.items():
        assert abs(approx[model_id] - area) <= 0.01 * area, model_id
