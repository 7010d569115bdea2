"""Streaming jobs run to completion over the tables as they stand.

Each job starts its stream with an ``availableNow`` trigger, which processes
everything present and stops, and then reads the maintained result. Running
the job again with the same ``state`` folder resumes from the recorded
progress; new files are picked up, processed ones are not read again.

By default a job streams the table's own file from ``folder``; ``source``
names a landing folder whose every Parquet file is streamed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.plans.log_tables import distinct_log
from searchlens.session import shared_folder
from searchlens.streaming import aggregates, feed


def _source(folder: str, table: str, source: str | None) -> str:
    """The landing folder, or the table's own path as a glob, which takes a single file and a folder of part files alike."""
    return source or f"{folder.rstrip('/')}/{table}.parque[t]"


def stream_feed_ingest(spark: SparkSession, folder: str, state: str | None = None, source: str | None = None) -> DataFrame:
    """Ingest the feed lines as a stream and return the merged log, written as a table."""
    state = state or shared_folder(spark, "feed_stream")
    feed.start_feed_ingest(spark, state=state, source=_source(folder, "feed_lines", source)).awaitTermination()
    return feed.current_log(spark, distinct_log(spark, folder), state)


def stream_weekly_bookings(spark: SparkSession, folder: str, state: str | None = None, source: str | None = None) -> DataFrame:
    """Weekly bookings of the log kept current while feed lines stream in."""
    state = state or shared_folder(spark, "feed_stream")
    feed.start_feed_ingest(spark, state=state, source=_source(folder, "feed_lines", source)).awaitTermination()
    return feed.current_weekly_bookings(spark, distinct_log(spark, folder), state)


def stream_weekly_mean_position(spark: SparkSession, folder: str, state: str | None = None, source: str | None = None) -> DataFrame:
    """Weekly mean position over the search log read as a stream."""
    state = state or shared_folder(spark, "position_stream")
    aggregates.start_weekly_mean_position(spark, state=state, source=_source(folder, "search_log", source)).awaitTermination()
    return aggregates.weekly_mean_position(spark, state)


def stream_hotel_price_medians(spark: SparkSession, folder: str, state: str | None = None, source: str | None = None) -> DataFrame:
    """Each hotel's exact upper-median price over the search log read as a stream."""
    state = state or shared_folder(spark, "hotel_median_stream")
    aggregates.start_hotel_price_histogram(spark, state=state, source=_source(folder, "search_log", source)).awaitTermination()
    return aggregates.hotel_price_medians(spark, state)


def stream_error_counts(spark: SparkSession, folder: str, state: str | None = None, source: str | None = None) -> DataFrame:
    """Per-model error counts while held-out scores are appended as a stream."""
    state = state or shared_folder(spark, "error_stream")
    aggregates.start_error_counts(spark, state=state, source=_source(folder, "model_scores", source)).awaitTermination()
    return aggregates.error_counts(spark, state)
