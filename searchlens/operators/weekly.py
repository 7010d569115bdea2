"""Weekly time series of the search log.

Each row gets the Sunday-anchored week of its search date
(``functions.calendar.anchored_week``). Searches on or before the anchor have
no week; some series keep that group as a row with a null week, others drop
it. Every series is a single aggregation with map-side partial aggregation,
so the few week groups never gather raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.calendar import anchored_week, search_date
from searchlens.operators.cleaning import fill_missing
from searchlens.operators.medians import MEDIAN_COLUMNS, attach_medians, price_medians

SERIES_NAMES = ["mean_position", "bookings", "country_price_gap", "hotel_price_gap", "booking_rate"]


def with_week(log: DataFrame) -> DataFrame:
    return log.withColumn("week", anchored_week(search_date(F.col("date_time"))))


def mean_position(log: DataFrame) -> DataFrame:
    """Mean ``position`` per week, the no-week group included."""
    return with_week(log).groupBy("week").agg(F.avg(F.col("position").cast("double")).alias("value"))


def bookings(log: DataFrame) -> DataFrame:
    """Number of bookings per week; rows without a week are dropped."""
    return (
        with_week(log)
        .where(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.sum(F.col("booking_bool").cast("long")).alias("value"))
    )


def booking_rate(log: DataFrame) -> DataFrame:
    """Share of shown hotels booked per week, the no-week group included."""
    return with_week(log).groupBy("week").agg(F.avg(F.col("booking_bool").cast("double")).alias("value"))


def price_gap(log: DataFrame, dimension: str, medians: DataFrame | None = None) -> DataFrame:
    """Weekly mean of ``p - m / p`` for the ``hotel`` or ``hotel_country`` median.

    As in the job, the division binds first, the medians are taken over all
    distinct rows with nulls as -2, and only then are rows without a week or
    with a zero price dropped.
    """
    if dimension not in ("hotel", "hotel_country"):
        raise ValueError(f"unknown price-gap dimension {dimension!r}")
    filled = fill_missing(log, -2.0)
    table = medians if medians is not None else price_medians(filled, fill=None)
    median = F.col(MEDIAN_COLUMNS[dimension])
    p = F.col("price_usd")
    rows = with_week(attach_medians(filled, table, dimensions=[dimension]))
    return (
        rows.where(F.col("week").isNotNull() & (p != 0))
        .groupBy("week")
        .agg(F.avg(p - median / p).alias("value"))
    )


def series_table(log: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """All five weekly series as ``series, week, value`` rows, from one aggregation by week."""
    table = medians if medians is not None else price_medians(log)
    filled = fill_missing(log, -2.0, ["price_usd", "prop_id", "prop_country_id"])
    rows = with_week(attach_medians(filled, table, dimensions=["hotel", "hotel_country"]))
    p = F.col("price_usd")

    def gap(dimension: str) -> Column:
        return F.avg(F.when(p != 0, p - F.col(MEDIAN_COLUMNS[dimension]) / p))

    by_week = rows.groupBy("week").agg(
        F.avg(F.col("position").cast("double")).alias("mean_position"),
        F.sum(F.col("booking_bool").cast("long")).cast("double").alias("bookings"),
        gap("hotel_country").alias("country_price_gap"),
        gap("hotel").alias("hotel_price_gap"),
        F.avg(F.col("booking_bool").cast("double")).alias("booking_rate"),
        F.count_if(p != 0).alias("_priced"),
    )
    entries = [F.struct(F.lit(name).alias("series"), "week", F.col(name).alias("value")) for name in SERIES_NAMES]
    has_week = F.col("week").isNotNull()
    priced = ~F.col("series").endswith("price_gap") | (has_week & (F.col("_priced") > 0))
    return (
        by_week.select("_priced", F.inline(F.array(*entries)))
        .where(priced & ((F.col("series") != "bookings") | has_week))
        .drop("_priced")
    )
