"""Merging new versions of search-log rows into the log by key.

A feed row replaces the log row with the same ``(srch_id, prop_id)``, or is
inserted when the key is new. Among feed rows of one key the latest version
wins: latest ``received_at``, then greatest ``file_name``, then greatest
``line_no``. The result does not depend on arrival order, and merging the same
rows again changes nothing.

Only the feed rows are reduced per key; the (much larger) log is only
anti-joined with the winning keys, on the partitioning its deduplication
already produced, so the log is shuffled once and never sorted by version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.cleaning import dedupe_rows
from searchlens.schema import LOG_COLUMNS, ROW_KEY

VERSION_COLUMNS = ["received_at", "file_name", "line_no"]


def latest_versions(updates: DataFrame) -> DataFrame:
    """The winning version per key among feed rows (log columns plus version columns)."""
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS + VERSION_COLUMNS])
    return (
        updates.groupBy(*ROW_KEY)
        .agg(F.max_by(row, version).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in LOG_COLUMNS + VERSION_COLUMNS])
    )


def merge_by_key(log: DataFrame, updates: DataFrame, log_is_distinct: bool = False) -> DataFrame:
    """The log with the latest feed version of each key applied (54 log columns)."""
    winners = latest_versions(updates)
    base = log if log_is_distinct else dedupe_rows(log)
    kept = base.join(winners.select(*ROW_KEY), ROW_KEY, "left_anti").select(*LOG_COLUMNS)
    return kept.unionByName(winners.select(*LOG_COLUMNS))


def with_versions(log: DataFrame) -> DataFrame:
    """The log with empty version columns: every feed row is newer."""
    stamps = {"received_at": "timestamp_ntz", "file_name": "string", "line_no": "long"}
    return log.select(*LOG_COLUMNS, *[F.lit(None).cast(stamps[c]).alias(c) for c in VERSION_COLUMNS])


def changed_rows(log: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a log with versions that the updates are about, and the latest version of each of their keys.

    An update older than the logged version leaves the row as it is.
    """
    columns = LOG_COLUMNS + VERSION_COLUMNS
    old = log.join(updates.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi").select(*columns)
    return old, latest_versions(old.unionByName(updates.select(*columns)))


def merge_versions(log: DataFrame, updates: DataFrame) -> DataFrame:
    """A log with versions (one row per key) after the updates, whatever order they arrive in."""
    _, latest = changed_rows(log, updates)
    kept = log.join(updates.select(*ROW_KEY).distinct(), ROW_KEY, "left_anti")
    return kept.select(*latest.columns).unionByName(latest)
