"""How well a value orders the positive rows of a group above the negative ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_wins(rows: DataFrame, keys: Sequence[str], value: str, label: str = "label") -> DataFrame:
    """Pairs of a positive and a negative row per group, and how many the positive row wins.

    The row with the greater ``value`` wins and a tie counts half. Pairs are
    counted from the number of negatives below each value, never listed.
    Groups are result pages or other sets that a task can sort; rows that are
    already partitioned by some of ``keys`` are not shuffled again. Rows without
    a value are left out. Returns ``keys, pairs, wins`` for groups that have pairs.
    """
    keys = list(keys)
    counts = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("value"))
        .agg(F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    )
    smaller = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("negatives").over(smaller), F.lit(0))
    return (
        counts.withColumn("won", F.col("positives") * (below + F.col("negatives") / 2))
        .groupBy(*keys)
        .agg((F.sum("positives") * F.sum("negatives")).alias("pairs"), F.sum("won").alias("wins"))
        .where(F.col("pairs") > 0)
    )
