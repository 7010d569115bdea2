"""Weekly series jobs and their text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.calendar import week_label
from searchlens.operators import weekly
from searchlens.plans.log_tables import distinct_log, written_medians
from searchlens.session import shared_folder
from searchlens.sources.sinks import append_series_lines


def weekly_mean_position(spark: SparkSession, folder: str) -> DataFrame:
    """Mean result-page position per week, keeping the no-week group."""
    return weekly.mean_position(distinct_log(spark, folder))


def weekly_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per week, without the no-week group."""
    return weekly.bookings(distinct_log(spark, folder))


def weekly_booking_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shown hotels booked per week, keeping the no-week group."""
    return weekly.booking_rate(distinct_log(spark, folder))


def weekly_country_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean of ``p - mC / p`` over rows with a week and a price."""
    log = distinct_log(spark, folder)
    return weekly.price_gap(log, "hotel_country", written_medians(spark, log))


def weekly_hotel_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean of ``p - mH / p`` over rows with a week and a price."""
    log = distinct_log(spark, folder)
    return weekly.price_gap(log, "hotel", written_medians(spark, log))


def weekly_series_table(spark: SparkSession, folder: str) -> DataFrame:
    """The five weekly series side by side in one long table."""
    log = distinct_log(spark, folder)
    return weekly.series_table(log, written_medians(spark, log))


def weekly_position_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean position per week with the week as text (``-1`` for no week), appended as ``week,value`` lines."""
    series = weekly.mean_position(distinct_log(spark, folder)).select(
        week_label(F.col("week")).alias("week"), F.col("value").cast("double").alias("value")
    )
    append_series_lines(series, out or shared_folder(spark, "weekly_position_export"))
    return series
