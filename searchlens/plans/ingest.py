"""Batch ingest of landing files: parse, quarantine, merge into the log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators.effects import file_effects
from searchlens.operators.upsert import merge_by_key
from searchlens.plans.log_tables import distinct_log
from searchlens.schema import LOG_COLUMNS
from searchlens.session import shared_folder
from searchlens.sources import feed
from searchlens.sources.batches import latest_committed, write_attempt
from searchlens.sources.tables import read_feed_lines, read_search_log


def classified_table(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Classify the lines once and write them as one table partitioned by status.

    The table is read back from ``out``, which cuts the lineage of the parse;
    reading one status prunes the other partitions. The lines are written
    unfiltered: a filter on the status would be pushed below the parse and
    repeat it inside the predicate.
    """
    feed.classify_lines(lines).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out)


def parse_feed(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows and the quarantine of the lines, both from one table written to ``out``."""
    table = classified_table(spark, lines, out)
    return feed.valid_rows(table), feed.quarantine(table)


def load_search_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed search-log rows of every valid landing-file line, with file, line and arrival time."""
    rows, _ = parse_feed(spark, read_feed_lines(spark, folder), out or shared_folder(spark, "search_feed"))
    return rows


def quarantine_feed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landing-file lines that are neither headers, empty nor valid, with the reason."""
    _, rejected = parse_feed(spark, read_feed_lines(spark, folder), out or shared_folder(spark, "search_feed"))
    return rejected


def upsert_feed_into_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The search log with the latest valid feed version of each row applied, written as a table.

    Every run parses and merges in folders of its own and then records a
    commit, so a run that was stopped leaves nothing that the next one reads.
    """
    base = out or shared_folder(spark, "merged_log")
    rows, _ = parse_feed(spark, read_feed_lines(spark, folder), f"{base}/feed/run={uuid.uuid4().hex}")
    write_attempt(merge_by_key(distinct_log(spark, folder), rows, log_is_distinct=True), f"{base}/log", 0)
    return latest_committed(spark, f"{base}/log").select(*LOG_COLUMNS)


def feed_file_effects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What each landing file did to the log: lines by kind, rows added, changed or repeated, clicks and bookings gained."""
    lines = classified_table(spark, read_feed_lines(spark, folder), out or shared_folder(spark, "search_feed"))
    return file_effects(read_search_log(spark, folder), lines)
