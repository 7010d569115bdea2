"""Small inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rows import log_rows
from searchlens.functions import calendar, prices
from searchlens.operators import evaluation, features
from searchlens.operators.medians import upper_median
from searchlens.schema import COMPETITOR_COLUMNS


def test_upper_median_takes_index_half_n(spark):
    groups = {1: [7], 2: [1, 9], 3: [1, 2, 9], 4: [1, 2, 3, 4], 5: [9, 10, 100], 6: [-2, -2, -2, 80, 120]}
    df = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs], "k long, v double")
    got = {r.k: (r.median, r.n) for r in upper_median(df, ["k"], "v").collect()}
    assert got == {1: (7, 1), 2: (9, 2), 3: (2, 3), 4: (3, 4), 5: (10, 3), 6: (-2, 5)}


def test_upper_median_is_exact_for_a_large_skewed_group(spark):
    rng = np.random.default_rng(7)
    # made-up heavy-tailed prices: one hot group and many small ones
    hot = np.round(rng.lognormal(4.5, 1.2, 20001), 2)
    small = [(k, float(v)) for k in range(2, 300) for v in np.round(rng.lognormal(4, 1, 5), 2)]
    df = spark.createDataFrame([(1, float(v)) for v in hot] + small, "k long, v double")
    got = {r.k: r.median for r in upper_median(df.repartition(13), ["k"], "v").collect()}
    assert got[1] == np.sort(hot)[len(hot) // 2]
    for k in range(2, 300):
        vals = np.sort([v for kk, v in small if kk == k])
        assert got[k] == vals[len(vals) // 2]


def test_upper_median_with_two_bucket_levels(spark):
    rng = np.random.default_rng(11)
    # made-up values with ties, negatives and a wide range
    values = np.concatenate([np.round(rng.normal(50, 40, 3001), 1), [-2.0] * 500, rng.lognormal(8, 3, 200)])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(values)], "k long, v double")
    got = {r.k: (r.median, r.n) for r in upper_median(df, ["k"], "v", scales=(64, 1 << 20)).collect()}
    for k in range(3):
        vals = np.sort(values[np.arange(len(values)) % 3 == k])
        assert got[k] == (vals[len(vals) // 2], len(vals))
    single = {r.k: r.median for r in upper_median(df, ["k"], "v", scales=()).collect()}
    assert single == {k: m for k, (m, _) in got.items()}


def test_medians_need_no_join(spark):
    df = spark.range(100).selectExpr("id % 7 AS k", "CAST(id AS DOUBLE) AS v")
    assert "Join" not in upper_median(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()


def test_rows_below_matches_a_sorted_count(spark):
    import pandas as pd

    from searchlens.operators.ranks import rows_below

    rng = np.random.default_rng(5)
    # made-up groups: one hot group, ties, negatives, zero, values that share a
    # bucket of a coarse grid, and a one-row group
    hot = np.round(rng.lognormal(4.5, 1.0, 4000), 2)
    values = [(0, float(v)) for v in hot] + [(0, -2.0)] * 300 + [(0, 0.0)] * 7
    values += [(1, v) for v in (5.0, 5.0, 5.001, 5.002, -1.0, 1e6)] + [(2, 42.0)]
    pdf = pd.DataFrame(values, columns=["k", "v"])
    counts = spark.createDataFrame(pdf).groupBy("k", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("weight"))
    for scale in (1 << 14, 8):
        got = {(r.k, r.value): r.below for r in rows_below(counts, ["k"], scale=scale).collect()}
        want = {
            (k, v): int((pdf.loc[pdf.k == k, "v"] < v).sum()) for k, v in pdf.drop_duplicates().itertuples(index=False)
        }
        assert got == want


def test_calendar_features(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2013, 4, 4, 8, 32, 15),), (dt.datetime(2012, 11, 1, 0, 0, 59),),
         (dt.datetime(2013, 1, 31, 23, 59, 0),), (dt.datetime(2013, 2, 1, 0, 0, 0),)],
        "ts timestamp_ntz",
    )
    got = df.select(
        calendar.fractional_year(F.col("ts")).alias("y"), calendar.minute_of_day(F.col("ts")).alias("m")
    ).collect()
    assert got[0].y == pytest.approx(124 / 365) and got[0].m == 512
    assert got[1].y == pytest.approx(-1 + 331 / 365) and got[1].m == 0
    assert got[2].y == pytest.approx(61 / 365) == got[3].y and got[2].m == 1439




@pytest.mark.parametrize(
    "day, week",
    [
        ("2012-11-03", None), ("2012-11-04", None), ("2012-11-05", "2012-11-04"), ("2012-11-10", "2012-11-04"),
        ("2012-11-11", "2012-11-11"), ("2013-01-01", "2012-12-30"),
    ],
)
def test_anchored_week_boundaries(spark, day, week):
    got = spark.range(1).select(calendar.anchored_week(F.to_date(F.lit(day))).alias("w")).first().w
    assert (None if got is None else got.isoformat()) == week


def test_text_dates_need_no_padding(spark):
    got = spark.range(1).select(calendar.date_from_text(F.lit("2013-2-7 10:00:00")).alias("d")).first().d
    assert got == dt.date(2013, 2, 7)


def test_price_features(spark):
    df = spark.createDataFrame(
        [(150.0, 100.0), (150.0, 0.0), (150.0, None)], "p double, e double"
    )
    got = df.select(
        prices.expected_price_gap(F.col("p"), F.col("e")).alias("g"),
        prices.expected_price_gap(F.col("p"), F.col("e"), corrected=True).alias("c"),
    ).collect()
    assert [(r.g, r.c) for r in got] == [(0.5, 0.5), (1.5, 1.5), (-76.0, None)]
    gaps = spark.createDataFrame([(200.0, 100.0), (0.0, 100.0)], "p double, m double").select(
        prices.median_gap(F.col("p"), F.col("m")).alias("w"), prices.median_gap(F.col("p"), F.col("m"), True).alias("c")
    ).collect()
    assert [(r.w, r.c) for r in gaps] == [(199.5, 0.5), (-1.0, -1.0)]


def test_median_ratio_gaps(spark):
    df = spark.createDataFrame([(100.0, 150.0, 120.0), (-2.0, 150.0, 0.0), (0.0, 150.0, 0.0), (1.0, 100.0, 120.0)],
                               "mv double, mc double, md double")
    got = df.select(
        prices.country_gap(F.col("mv"), F.col("mc")).alias("cg"),
        prices.destination_gap(F.col("md"), F.col("mc")).alias("dg"),
        prices.destination_gap(F.col("md"), F.col("mc"), corrected=True).alias("dc"),
    ).collect()
    assert got[0].cg == pytest.approx(-0.5) and got[1].cg == 76.0 and got[2].cg is None
    assert got[3].dg == 119.0 and got[3].dc == pytest.approx(0.2)
    zero = spark.createDataFrame([(5.0, 0.0)], "md double, mc double").select(
        prices.destination_gap(F.col("md"), F.col("mc")).alias("dg")).first()
    assert zero.dg is None


def test_children_share(spark):
    df = spark.createDataFrame([(2, 2), (2, 0), (0, 0)], "a int, c int")
    got = [r.s for r in df.select(prices.children_share(F.col("a"), F.col("c")).alias("s")).collect()]
    assert got == [0.5, 0.0, -2.0]


def test_competitor_missing_count(spark):
    none = {c: None for c in COMPETITOR_COLUMNS}
    full = {c: 1 if not c.endswith("diff") else 1.0 for c in COMPETITOR_COLUMNS}
    mixed = dict(full, comp1_rate=None, comp2_rate=None, comp3_inv=None, comp4_rate=-2)
    df = log_rows(spark, [none, full, mixed])
    got = df.select(
        prices.competitor_missing_count().alias("w"), prices.competitor_missing_count(corrected=True).alias("c")
    ).collect()
    assert [(r.w, r.c) for r in got] == [(24, 24), (0, 0), (4, 3)]


def test_feature_vector_widths(spark):
    df = log_rows(spark, [{}, {"visitor_hist_adr_usd": 80.0}])
    assert len(features.engineered_features(df).first().features) == 59
    assert len(features.engineered_features(df, corrected=True).first().features) == 58
    assert len(features.baseline_features(df).first().features) == 46
    with pytest.raises(ValueError):
        features.engineered_features(df, target="nothing")


def _scores(spark, pairs):
    return spark.createDataFrame(
        [("m", i, i, float(p), float(p), int(y)) for i, (p, y) in enumerate(pairs)],
        "model_id string, srch_id long, prop_id long, score double, prediction double, label int",
    )


def test_error_and_curve_areas(spark):
    pairs = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 1)] * 1 + [(0, 0)] * 4
    df = _scores(spark, pairs)
    summary = evaluation.error_summary(df).first()
    assert summary.error_count == 3 and summary.error_pct == pytest.approx(30.0)
    a = evaluation.curve_areas(df, "prediction").first()
    assert a.auc_roc == pytest.approx(17 / 24) and a.auc_pr == pytest.approx(0.575)
    assert evaluation.approx_roc_areas(df, "prediction").first().auc_roc == pytest.approx(17 / 24, rel=0.01)
    flat = evaluation.curve_areas(_scores(spark, [(0, 1)] * 4 + [(0, 0)] * 6), "prediction").first()
    assert flat.auc_roc == pytest.approx(0.5) and flat.auc_pr == pytest.approx(0.4)
    no_pos = evaluation.curve_areas(_scores(spark, [(0.3, 0), (0.7, 0)]), "score").first()
    no_neg = evaluation.curve_areas(_scores(spark, [(0.3, 1), (0.7, 1)]), "score").first()
    assert (no_pos.auc_roc, no_pos.auc_pr, no_neg.auc_roc, no_neg.auc_pr) == (0.0, 0.0, 1.0, 1.0)


def test_curve_area_matches_pair_counting(spark):
    rng = np.random.default_rng(3)
    # made-up scores with ties and a diverged regression's magnitudes
    s = np.concatenate([np.round(rng.random(3000), 3), rng.normal(0, 1e16, 300)])
    y = (rng.random(len(s)) < 0.3).astype(int)
    df = _scores(spark, list(zip(s, y)))
    got = evaluation.curve_areas(df, "score").first().auc_roc
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-9)
    approx = evaluation.approx_roc_areas(df, "score").first().auc_roc
    assert abs(approx - got) <= 0.01 * got


def test_approximate_area_of_tiny_and_crowded_scores(spark):
    for low, step in ((0.0, 1e-7), (0.5, 1e-9)):
        perfect = _scores(spark, [(low + i * step, i >= 700) for i in range(1000)])
        assert evaluation.approx_roc_areas(perfect, "score").first().auc_roc == pytest.approx(1.0, rel=0.01)


def test_minimum_error_keeps_ties(spark):
    summary = spark.createDataFrame([("a", 10, 3, 30.0), ("b", 10, 3, 30.0), ("c", 10, 5, 50.0)],
                                    "model_id string, rows long, error_count long, error_pct double")
    assert sorted(r.model_id for r in evaluation.minimum_error(summary).collect()) == ["a", "b"]
