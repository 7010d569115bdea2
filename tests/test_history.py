"""Histories use strictly earlier rows only, whatever the size of a hotel."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from searchlens.operators.history import totals_before, upper_median_before
from searchlens.plans.history import hotel_history_features
from searchlens.sources.tables import table_path

START = dt.datetime(2013, 1, 1)


def _events(n: int, prices: int) -> list[tuple]:
    """One hotel with ``n`` rows over ten weeks, many in the same hour, and a few small hotels."""
    draw = random.Random(5)
    hours = [draw.randrange(24 * 70) for _ in range(n)]
    rows = [(1, START + dt.timedelta(hours=h), float(draw.randrange(prices))) for h in hours]
    return rows + [(k, START + dt.timedelta(hours=i % 3), 10.0 * i) for k in (2, 3) for i in range(k * 2)]


def test_running_median_equals_sorting_the_earlier_values(spark):
    rows = _events(1500, 700)  # 700 prices have three digits of base 16
    events = spark.createDataFrame(rows, "hotel long, at timestamp, price double").repartition(4)
    counts = totals_before(events.withColumn("n", F.lit(1)), ["hotel"], "at", ["n"])
    asked = counts.where("n > 0").withColumn("rank", F.floor(F.col("n") / 2))
    found = {(r.hotel, r.at): r.median for r in upper_median_before(events, asked, ["hotel"], "at", "price").collect()}
    expected = {}
    for hotel, at in {(h, t) for h, t, _ in rows}:
        before = sorted(p for h, t, p in rows if h == hotel and t < at)
        if before:
            expected[hotel, at] = before[len(before) // 2]
    assert found == expected


def test_no_task_sorts_a_whole_key(spark):
    events = spark.createDataFrame(_events(50, 9), "hotel long, at timestamp, price double")
    plan = totals_before(events.withColumn("n", F.lit(1)), ["hotel"], "at", ["n"])._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [" in line]
    # Rows are ordered within a week of a key; only the weeks' totals are ordered within the key.
    assert len(windows) == 2
    assert all("_week" in w for w in windows)


def test_later_searches_change_no_history(spark, small, scratch):
    log = spark.read.parquet(table_path(small, "search_log"))
    half = log.selectExpr("percentile(unix_seconds(cast(date_time as timestamp)), 0.5)").first()[0]
    early = log.where(F.unix_seconds(F.col("date_time").cast("timestamp")) < half)
    early.write.parquet(table_path(scratch, "search_log"))
    spark.read.parquet(table_path(small, "pending_searches")).write.parquet(table_path(scratch, "pending_searches"))
    before = hotel_history_features(spark, scratch).where("source = 'log'")
    after = hotel_history_features(spark, small).where("source = 'log'")
    kept = {tuple(r) for r in before.collect()}
    assert len(kept) == early.select("srch_id", "prop_id").distinct().count()
    assert kept <= {tuple(r) for r in after.collect()}


def test_rows_without_history_or_time(spark, small, scratch):
    columns = "srch_id long, prop_id long, date_time timestamp_ntz, price_usd double, click_bool int, booking_bool int"
    at = [START + dt.timedelta(seconds=s) for s in range(5)]
    rows = [(i, 7, at[i], p, 1, 0) for i, p in enumerate((80.0, 120.0, 90.0, 100.0))] + [(9, 7, None, 1.0, 1, 1)]
    log = spark.createDataFrame(rows, columns)
    full = spark.read.parquet(table_path(small, "search_log")).schema
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in full if f.name not in log.columns]
    log.select("*", *missing).union(log.select("*", *missing)).write.parquet(table_path(scratch, "search_log"))
    pending = spark.read.parquet(table_path(small, "pending_searches")).limit(2)
    made = pending.withColumns({"prop_id": F.lit(7).cast("long"), "date_time": F.lit(at[4]).cast("timestamp_ntz")})
    made.write.parquet(table_path(scratch, "pending_searches"))
    got = {(r.source, r.srch_id): tuple(r)[3:] for r in hotel_history_features(spark, scratch).collect()}
    assert got["log", 0] == got["log", 9] == (0, 0, 0, None)
    assert got["log", 2] == (2, 2, 0, 120.0)
    assert {v for (source, _), v in got.items() if source == "pending"} == {(4, 4, 0, 100.0)}
