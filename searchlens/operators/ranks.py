"""Ranks of values within groups that may be very large.

``F.rank().over(Window.partitionBy(group).orderBy(value))`` sorts a group's
rows in one task, so a group holding a third of all rows stalls the job. The
rank of a value is one plus the number of smaller values in its group, and
that count is found from counts instead:

1. Count rows by ``(group, value)``; ties collapse into one row and map-side
   partial aggregation shrinks the data before the shuffle.
2. Bucket values on the logarithmic grid of the median operator and take
   running counts over each group's buckets. A group has a bounded number of
   buckets whatever its row count.
3. Within one ``(group, bucket)`` only a few distinct values remain; a window
   there adds the smaller values of the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.medians import DEFAULT_SCALES, value_bucket


def rows_below(
    counts: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    weight: str = "weight",
    scale: int = DEFAULT_SCALES[0],
) -> DataFrame:
    """For each ``(keys, value)`` of a count table, the total weight of the group's smaller values.

    ``counts`` holds one row per distinct non-null ``value`` of a group with
    ``weight`` rows carrying it. Returns ``keys``, ``value`` and ``below``.
    """
    keys = list(keys)
    bucketed = counts.select(*keys, value, weight).withColumn("_bucket", value_bucket(F.col(value), scale))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(weight).cast("long").alias("_bn"))
        .withColumn("_before", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).cast("long"))
        .drop("_bn")
    )
    b = bucketed.alias("b")
    p = per_bucket.alias("p")
    cond = F.col("b._bucket") == F.col("p._bucket")
    for k in keys:
        cond = cond & F.col(f"b.{k}").eqNullSafe(F.col(f"p.{k}"))
    # Both sides grow with the groups, and compressed files make them look small enough to broadcast: merge them.
    joined = b.join(p.hint("merge"), cond).select(
        *[F.col(f"b.{k}").alias(k) for k in keys], f"b.{value}", f"b.{weight}", "b._bucket", "p._before"
    )
    smaller = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *keys,
        value,
        (F.col("_before") + F.coalesce(F.sum(weight).over(smaller), F.lit(0))).cast("long").alias("below"),
    )
