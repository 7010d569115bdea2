"""What was known before a moment: running totals and medians of earlier rows only.

A feature that looks at a hotel's past must not see the future. For every
moment asked about, these operators use the rows of the same key with a
strictly earlier time; rows of the same moment don't count.

Running totals at scale
-----------------------
A window over a whole key would sort a hot hotel in one task. Rows are first
summed per ``(key, moment)``, the moments are cut into weeks, and each week
starts from the totals of the earlier weeks. A task sorts the moments of one
week of one key, at most 604,800 for times in whole seconds, however many
rows the key has.

Running medians
---------------
The median of a growing set can't be kept as a running total, but the way to
it can. A key's distinct values are numbered in ascending order, and the
numbers are read as digits of base 16, highest first (a wavelet tree with 16
branches). At each level a moment knows the branch its median lies in and the
median's rank there. Running counts per next digit, over the earlier rows of
that branch, say in which smaller branch that rank falls. The last level
leaves one value. A level is one pass over the rows; there are as many levels
as the number of distinct values of one key has digits, so two for 256 and
five for a million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.ranks import rows_below
from searchlens.sources.tables import write_table

DIGIT_BITS = 4


def totals_before(
    rows: DataFrame, keys: Sequence[str], at: str, sums: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """One row per ``(keys, at)`` of ``rows``, with the totals of ``sums`` over the key's earlier rows.

    Keys and times must not be null. ``carried`` columns belong to the moment
    itself: each keeps its largest value.
    """
    keys = list(keys)
    moments = rows.groupBy(*keys, at).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums], *[F.max(c).alias(c) for c in carried]
    )
    moments = moments.withColumn("_week", F.date_trunc("week", at))
    earlier_weeks = Window.partitionBy(*keys).orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        moments.groupBy(*keys, "_week")
        .agg(*[F.sum(c).alias(c) for c in sums])
        .select(*keys, "_week", *[F.sum(c).over(earlier_weeks).alias(f"_start_{c}") for c in sums])
    )
    earlier = Window.partitionBy(*keys, "_week").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    return moments.join(starts, [*keys, "_week"]).select(
        *keys,
        at,
        *carried,
        *[
            (F.coalesce(f"_start_{c}", zero) + F.coalesce(F.sum(c).over(earlier), zero)).alias(c)
            for c in sums
        ],
    )


def _numbered_values(events: DataFrame, keys: list[str], at: str, value: str) -> tuple[DataFrame, DataFrame]:
    """The distinct values of each key with their numbers, and how often each number occurs at each moment."""
    spark = events.sparkSession
    values = events.select(*keys, F.col(value).alias("value")).distinct().withColumn("weight", F.lit(1))
    numbers = write_table(
        spark, rows_below(values, keys).withColumnRenamed("below", "number"), "value_numbers"
    )
    counts = events.groupBy(*keys, at, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("weight"))
    return numbers, write_table(
        spark, counts.join(numbers, [*keys, "value"]).drop("value"), "numbered_events"
    )


def upper_median_before(
    events: DataFrame, asked: DataFrame, keys: Sequence[str], at: str, value: str, rank: str = "rank"
) -> DataFrame:
    """The earlier event value of the wanted rank, for every ``(keys, at)`` asked about.

    ``asked`` holds one row per moment with ``rank``, the zero-based index
    wanted among the key's earlier values in ascending order; for the upper
    median of n values that is ``floor(n / 2)``. It must be below n. Keys,
    times and values must not be null. Returns ``keys``, ``at`` and ``median``.
    """
    keys = list(keys)
    spark = events.sparkSession
    numbers, counts = _numbered_values(events, keys, at, value)
    largest = numbers.agg(F.max("number")).first()[0] or 0
    levels = max(1, -(-largest.bit_length() // DIGIT_BITS))
    # _up_to_3 counts the earlier rows whose next digit is at most 3; the last digit needs no count.
    up_to = [f"_up_to_{d}" for d in range((1 << DIGIT_BITS) - 1)]
    found = asked.select(*keys, at, F.lit(0).cast("long").alias("_branch"), F.col(rank).cast("long").alias("_rank"))
    for level in reversed(range(levels)):
        shift = level * DIGIT_BITS
        digit = F.shiftright("number", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        counted = counts.select(
            *keys,
            at,
            F.shiftright("number", shift + DIGIT_BITS).alias("_branch"),
            F.lit(None).cast("long").alias("_rank"),
            *[F.when(digit <= d, F.col("weight")).otherwise(0).alias(c) for d, c in enumerate(up_to)],
        )
        wanted = found.select("*", *[F.lit(0).cast("long").alias(c) for c in up_to])
        before = totals_before(counted.unionByName(wanted), [*keys, "_branch"], at, up_to, ["_rank"])
        passed = [F.col(c) <= F.col("_rank") for c in up_to]
        next_digit = sum((p.cast("long") for p in passed), F.lit(0).cast("long"))
        skipped = F.greatest(F.lit(0).cast("long"), *[F.when(p, F.col(c)) for p, c in zip(passed, up_to)])
        found = write_table(
            spark,
            before.where(F.col("_rank").isNotNull()).select(
                *keys,
                at,
                (F.shiftleft("_branch", DIGIT_BITS) + next_digit).alias("_branch"),
                (F.col("_rank") - skipped).alias("_rank"),
            ),
            "median_branches",
        )
    return found.withColumnRenamed("_branch", "number").join(numbers, [*keys, "number"]).select(
        *keys, at, F.col("value").alias("median")
    )
