"""Search-log statistics: position bias, price ranks, destination demand and price drift.

All jobs read the whole log with exact repeats counted once. Aggregations by
position, week or destination use map-side partial aggregation, so the hot
destination (a tenth of all rows) is pre-aggregated in every task before the
shuffle. Medians and price ranks are found from counts over a bounded bucket
grid, so no search or hotel is sorted in one task, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import medians, ranks, weekly
from searchlens.operators.choice import choice_weights
from searchlens.operators.cleaning import dedupe_rows
from searchlens.operators.correlation import volume_correlation
from searchlens.operators.drift import column_drift
from searchlens.plans.log_tables import distinct_log, written_medians
from searchlens.schema import ROW_KEY, UNLABELED_COLUMNS
from searchlens.sources.tables import read_pending_searches

ID_COLUMNS = ["site_id", "visitor_location_country_id", "prop_country_id", "prop_id", "srch_destination_id"]


def click_rate_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, clicks, bookings and their rates per result-page position (random and ranked pages apart)."""
    log = distinct_log(spark, folder)
    return log.groupBy("random_bool", "position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("click_bool").cast("long")).alias("clicks"),
        F.sum(F.col("booking_bool").cast("long")).alias("bookings"),
        F.avg(F.col("click_bool").cast("double")).alias("click_rate"),
        F.avg(F.col("booking_bool").cast("double")).alias("booking_rate"),
    )


def price_rank_in_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's price rank within its search (1 = cheapest, ties share a rank) and its ratio to the search's mean price.

    Rows without a price rank after every priced row of their search. The
    rank is one plus the number of cheaper rows, counted with the bucketed
    running counts of ``operators.ranks``, so even a search holding a large
    share of the log is never sorted in one task; the per-search totals and
    ranks are joined back by key, where adaptive execution splits a hot key.
    """
    log = distinct_log(spark, folder)
    counts = (
        log.where(F.col("price_usd").isNotNull())
        .groupBy("srch_id", F.col("price_usd").alias("value"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    below = ranks.rows_below(counts, ["srch_id"]).alias("r")
    per_search = log.groupBy("srch_id").agg(
        F.count(F.lit(1)).alias("hotels_shown"),
        F.count("price_usd").alias("_priced"),
        F.avg("price_usd").alias("_mean"),
    ).alias("s")
    rows = log.select(*ROW_KEY, "price_usd").alias("l")
    joined = rows.join(per_search, F.col("l.srch_id").eqNullSafe(F.col("s.srch_id"))).join(
        below,
        F.col("l.srch_id").eqNullSafe(F.col("r.srch_id")) & (F.col("l.price_usd") == F.col("r.value")),
        "left",
    )
    mean = F.col("s._mean")
    rank = F.when(F.col("l.price_usd").isNull(), F.col("s._priced") + 1).otherwise(F.col("r.below") + 1)
    return joined.select(
        *[F.col(f"l.{k}").alias(k) for k in ROW_KEY],
        rank.cast("int").alias("price_rank"),
        F.col("s.hotels_shown").alias("hotels_shown"),
        F.when(mean > 0, F.col("l.price_usd") / mean).alias("price_to_search_mean"),
    )


def weekly_click_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of shown hotels that were clicked, the no-week group included."""
    return (
        weekly.with_week(distinct_log(spark, folder))
        .groupBy("week")
        .agg(F.avg(F.col("click_bool").cast("double")).alias("value"))
    )


def destination_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, shown hotels, clicks, bookings and booked value per searched destination."""
    log = distinct_log(spark, folder)
    return log.groupBy("srch_destination_id").agg(
        F.count_distinct("srch_id").alias("searches"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("click_bool").cast("long")).alias("clicks"),
        F.sum(F.col("booking_bool").cast("long")).alias("bookings"),
        F.sum("gross_bookings_usd").alias("booked_value_usd"),
    )


def price_median_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel and week, the upper median of the shown price against the hotel's median over all weeks.

    ``drift`` is ``week_median / hotel_median - 1`` (null unless the hotel's
    median is positive), so hotels whose prices moved stand out. Rows without
    a price are skipped; the no-week group is kept. Both medians come from one
    count of ``(hotel, week, price)``: the hotel-wide counts are its sums over
    weeks, and adaptive execution reuses that shuffle where the median steps
    read the counts again. The exact-median operator never gathers a hot
    hotel's rows in one task.
    """
    priced = weekly.with_week(distinct_log(spark, folder)).where(F.col("price_usd").isNotNull())
    by_week = priced.groupBy("prop_id", "week", F.col("price_usd").alias("value")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    by_hotel = by_week.groupBy("prop_id", "value").agg(F.sum("weight").alias("weight"))
    week_medians = medians.upper_median_from_counts(by_week, ["prop_id", "week"]).alias("w")
    hotel_medians = medians.upper_median_from_counts(by_hotel, ["prop_id"]).alias("h")
    hotel_median = F.col("h.median")
    return week_medians.join(hotel_medians, F.col("w.prop_id").eqNullSafe(F.col("h.prop_id"))).select(
        F.col("w.prop_id").alias("prop_id"),
        F.col("w.week").alias("week"),
        F.col("w.n").alias("rows"),
        F.col("w.median").alias("week_median"),
        hotel_median.alias("hotel_median"),
        F.when(hotel_median > 0, F.col("w.median") / hotel_median - 1).alias("drift"),
    )


def destination_series_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How each weekly series moves with every destination's number of searches a week."""
    log = distinct_log(spark, folder)
    volumes = (
        weekly.with_week(log)
        .select("srch_destination_id", "week", "srch_id")
        .distinct()
        .groupBy("srch_destination_id", "week")
        .agg(F.count(F.lit(1)).alias("volume"))
    )
    series = weekly.series_table(log, written_medians(spark, log))
    return volume_correlation(series, volumes, "srch_destination_id")


def pending_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each raw column of the pending searches has moved from the labeled log.

    Shows whether saved models and medians still fit the searches they score.
    """
    columns = [c for c in UNLABELED_COLUMNS if c not in ("srch_id", "date_time")]
    pending = dedupe_rows(read_pending_searches(spark, folder))
    return (
        column_drift(distinct_log(spark, folder), pending, columns, ID_COLUMNS)
        .withColumnRenamed("old_null_share", "log_null_share")
        .withColumnRenamed("new_null_share", "pending_null_share")
    )


def hotel_choice_model(spark: SparkSession, folder: str) -> DataFrame:
    """How price, quality, location, promotion and position sway which hotel of a search is booked."""
    return choice_weights(distinct_log(spark, folder))
