"""What each landing file did to the search log.

Every valid line is a version of its ``(srch_id, prop_id)`` row. It is compared
with the version just before it: the log's own row first, then the feed rows by
arrival, file and line. A row that is resent again and again may have very many
versions, so they are not gathered by key: all versions are dealt out in order
into cells of about equal size, each is compared within its cell, and the first
one of a cell is compared with the last one of the cell before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.cleaning import dedupe_rows
from searchlens.operators.upsert import VERSION_COLUMNS, with_versions
from searchlens.schema import LOG_COLUMNS, ROW_KEY
from searchlens.sources.feed import valid_rows
from searchlens.sources.tables import write_table

_ORDER = [*ROW_KEY, *VERSION_COLUMNS]


def with_previous(versions: DataFrame) -> DataFrame:
    """Versions of log rows with ``previous``, the log columns of the version just before (null for the first)."""
    row = F.struct(*LOG_COLUMNS)
    dealt = versions.repartitionByRange(*_ORDER).select(
        *_ORDER, row.alias("row"), F.spark_partition_id().alias("_cell")
    )
    dealt = write_table(versions.sparkSession, dealt, "row_versions")
    # One row per cell: the last version of the nearest earlier cell that holds any.
    last = dealt.groupBy("_cell").agg(F.max_by("row", F.struct(*_ORDER)).alias("_last"))
    borders = last.select("_cell", F.lag("_last").over(Window.orderBy("_cell")).alias("_border"))
    within = Window.partitionBy(*ROW_KEY, "_cell").orderBy(*VERSION_COLUMNS)
    same_row = F.lit(True)
    for c in ROW_KEY:
        same_row = same_row & F.col(f"_border.{c}").eqNullSafe(F.col(c))
    return (
        dealt.withColumn("_before", F.lag("row").over(within))
        .join(borders, "_cell")
        .select(*_ORDER, "row", F.coalesce("_before", F.when(same_row, F.col("_border"))).alias("previous"))
    )


def file_effects(log: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per landing file: its lines by kind and what its valid rows changed.

    ``classified`` are the lines as ``sources.feed.classify_lines`` returns them.
    Of the log, only rows that the feed mentions are deduplicated and compared.
    """
    rows = valid_rows(classified)
    known = dedupe_rows(log.join(rows.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"))
    versions = with_previous(with_versions(known).unionByName(rows)).where(F.col("file_name").isNotNull())

    def gained(flag: str):
        now, before = F.col(f"row.{flag}"), F.col(f"previous.{flag}")
        return F.sum((F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long"))

    first, equal = F.col("previous").isNull(), F.col("row") == F.col("previous")
    changes = versions.groupBy("file_name").agg(
        F.count_if(first).alias("added"),
        F.count_if(~first & ~equal).alias("changed"),
        F.count_if(~first & equal).alias("repeated"),
        gained("click_bool").alias("clicks_gained"),
        gained("booking_bool").alias("bookings_gained"),
    )
    kinds = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "header").alias("header_lines"),
        F.count_if(F.col("status") == "empty").alias("empty_lines"),
        F.count_if(F.col("status") == "rejected").alias("invalid_lines"),
    )
    return kinds.join(changes, "file_name", "left").fillna(0)
