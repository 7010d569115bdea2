"""Continuous ingest of landing-file lines into the search log.

The stream reads feed lines as they land, classifies each micro-batch with the
batch parser (``sources.feed``) and writes the classified lines of batch
``N`` under ``<state>/lines`` through ``sources.batches``. Structured
Streaming records progress in the checkpoint and replays an unfinished batch
with the same lines; the replay adds a new attempt of batch ``N`` and readers
use exactly one committed attempt per batch, so no line is lost and none is
applied twice, and nothing already written is replaced.

The merged log is a snapshot with the version of each row, so a version that
arrives late never overrides a newer one. The next snapshot is made from the
last one and the lines since then; the table that the stream started from is
read once. The weekly booking series is saved with each snapshot and corrected
by the rows that newer lines change, so the whole log is not aggregated again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.operators.upsert import changed_rows, merge_versions, with_versions
from searchlens.operators.weekly import with_week
from searchlens.schema import LOG_COLUMNS
from searchlens.sources import feed
from searchlens.sources.batches import last_batch, latest_committed, next_snapshot, read_committed, write_attempt


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    state: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the Parquet feed-line files at ``source``, a folder or a glob."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).select(*[f.name for f in schema.fields])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # written unfiltered, partitioned by status (see plans.ingest.parse_feed)
        write_attempt(feed.classify_lines(batch), f"{state}/lines", batch_id, ["status"])

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, state: str, after: int = -1) -> DataFrame | None:
    """Valid feed rows of every batch later than ``after``."""
    lines = read_committed(spark, f"{state}/lines", after)
    return None if lines is None else feed.valid_rows(lines)


def ingested_quarantine(spark: SparkSession, state: str) -> DataFrame | None:
    """Rejected lines of every batch written so far."""
    lines = read_committed(spark, f"{state}/lines")
    return None if lines is None else feed.quarantine(lines)


def current_log(spark: SparkSession, start: DataFrame, state: str) -> DataFrame:
    """The log after all lines so far: ``start`` (one row per key) with the latest fed version of each key."""

    def apply(log: DataFrame, lines: DataFrame) -> DataFrame:
        return merge_versions(log, feed.valid_rows(lines))

    log = next_snapshot(spark, f"{state}/lines", f"{state}/log", with_versions(start), apply)
    covered = last_batch(spark, f"{state}/log")
    if last_batch(spark, f"{state}/log_weeks") < covered:
        write_attempt(_weekly_totals(log), f"{state}/log_weeks", covered)
    return log.select(*LOG_COLUMNS)


def _weekly_totals(log: DataFrame, sign: int = 1) -> DataFrame:
    """Bookings and rows per week, negative for rows that go."""
    return with_week(log).groupBy("week").agg(
        (sign * F.sum(F.col("booking_bool").cast("long"))).alias("bookings"), (sign * F.count(F.lit(1))).alias("rows")
    )


def current_weekly_bookings(spark: SparkSession, start: DataFrame, state: str) -> DataFrame:
    """Weekly bookings of the log after all lines so far: those of the last snapshot, corrected by newer lines."""
    covered = last_batch(spark, f"{state}/log_weeks")
    if covered < 0:
        log = with_versions(start)
        totals = _weekly_totals(log)
    else:
        log = read_committed(spark, f"{state}/log", after=covered - 1).where(F.col("batch_id") == covered)
        totals = latest_committed(spark, f"{state}/log_weeks")
    rows = ingested_rows(spark, state, after=covered)
    if rows is not None:
        old, latest = changed_rows(log, rows)
        totals = totals.unionByName(_weekly_totals(latest)).unionByName(_weekly_totals(old, -1))
    summed = totals.groupBy("week").agg(F.sum("bookings").alias("value"), F.sum("rows").alias("rows"))
    return summed.where(F.col("week").isNotNull() & (F.col("rows") > 0)).select(
        "week", F.col("value").cast("long").alias("value")
    )
