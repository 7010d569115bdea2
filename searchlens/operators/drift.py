"""Distribution drift of columns between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.ranks import rows_below
from searchlens.sources.tables import write_table


def _stacked(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """``column_name, value, old, new`` counts of one table; the other table's count is 0."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    counted = df.select(F.inline(F.array(*entries))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "column_name", "value", *[(F.col("rows") if s == side else F.lit(0)).alias(s) for s in ("old", "new")]
    )


def column_drift(old: DataFrame, new: DataFrame, columns: Sequence[str], id_columns: Sequence[str]) -> DataFrame:
    """Null shares, unseen ids and distribution distance of every column.

    The distance is the greatest difference between the cumulative shares of
    the two tables (Kolmogorov-Smirnov); ids have no order, so for them the
    share of new rows whose value the old table lacks is given instead. All
    columns are counted by value in one pass over each table, and the counts
    are written once for the steps that follow.
    """
    counts = (
        _stacked(old, columns, "old")
        .unionByName(_stacked(new, columns, "new"))
        .groupBy("column_name", "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    counts = write_table(counts.sparkSession, counts, "value_counts")
    is_null, is_id = F.col("value").isNull(), F.col("column_name").isin(list(id_columns))
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("old"))), F.lit(0)).alias("old_nulls"),
        F.coalesce(F.sum(F.when(is_null, F.col("new"))), F.lit(0)).alias("new_nulls"),
        F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new"))), F.lit(0)).alias("unseen"),
    )
    numbers = counts.where(~is_null & ~is_id)
    old_below = rows_below(numbers, ["column_name"], weight="old").withColumnRenamed("below", "old_below")
    new_below = rows_below(numbers, ["column_name"], weight="new").withColumnRenamed("below", "new_below")
    key = ["column_name", "value"]
    reached = (
        numbers.join(old_below, key)
        .join(new_below, key)
        .join(totals, "column_name")
        .select(
            "column_name",
            F.try_divide(F.col("old_below") + F.col("old"), F.col("old_rows") - F.col("old_nulls")).alias("old_share"),
            F.try_divide(F.col("new_below") + F.col("new"), F.col("new_rows") - F.col("new_nulls")).alias("new_share"),
        )
    )
    distance = reached.groupBy("column_name").agg(F.max(F.abs(F.col("old_share") - F.col("new_share"))).alias("distance"))
    return totals.join(distance, "column_name", "left").select(
        "column_name",
        F.try_divide("old_nulls", "old_rows").alias("old_null_share"),
        F.try_divide("new_nulls", "new_rows").alias("new_null_share"),
        F.when(is_id, F.try_divide("unseen", "new_rows")).alias("unseen_share"),
        "distance",
    )
