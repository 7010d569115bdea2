"""Group medians of prices and their lookup joins.

The feature job encodes ids by the median price of their group and compares
each price with those medians. Its median is the *upper* median: the value at
zero-based index ``floor(n/2)`` of the group's ascending values, so [1,2,3,4]
gives 3.

Exact medians at scale
----------------------
A few groups are very large (one hotel country holds a third of all rows), so
collecting a group's values into one task does not scale. The exact median is
found instead from counts:

1. Count rows by ``(group, value)``. Map-side partial aggregation shrinks the
   data before the shuffle and ties collapse into one row.
2. Bucket values on a fine logarithmic grid (``value_bucket``), gather each
   bucket's few distinct values with their counts and take running counts over
   the buckets of each group. A group has a bounded number of buckets whatever
   its row count.
3. Keep the one bucket per group that holds the target rank and order only its
   values. With the default grid a bucket spans a relative width of 6e-5, so
   for prices it holds a handful of distinct values.

Every step is an aggregation or a window over a bounded set: rows of a hot
group are counted in many tasks, and nothing is joined or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.cleaning import fill_missing

# The four lookup tables of the feature job: (dimension, key column, value column).
PRICE_DIMENSIONS: list[tuple[str, str, str]] = [
    ("visitor_country", "visitor_location_country_id", "visitor_hist_adr_usd"),
    ("hotel_country", "prop_country_id", "price_usd"),
    ("destination", "srch_destination_id", "price_usd"),
    ("hotel", "prop_id", "price_usd"),
]

# Column names under which the medians are attached to a row.
MEDIAN_COLUMNS: dict[str, str] = {
    "visitor_country": "median_visitor_country",
    "hotel_country": "median_hotel_country",
    "destination": "median_destination",
    "hotel": "median_hotel",
}

DEFAULT_SCALES: tuple[int, ...] = (1 << 14,)


def value_bucket(value: Column, scale: int) -> Column:
    """Monotone bucket of a value on a logarithmic grid with ``scale`` steps per e-fold."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * F.lit(float(scale)))).cast("long")


def upper_median_from_counts(
    hist: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    weight: str = "weight",
    scales: Sequence[int] = DEFAULT_SCALES,
) -> DataFrame:
    """Exact upper median per group from a table of ``(keys, value, weight)``.

    ``weight`` is how many rows carry ``value``; values must be non-null.
    Returns ``keys``, ``median`` and ``n`` (the group's total weight).

    Each level gathers the candidates per bucket, takes running counts and the
    group total with windows over that (bounded) bucket table, and keeps the
    values of the one bucket holding the target rank, with the rank and the
    count below the bucket.
    """
    keys = list(keys)
    # All that follows works on whole groups: the counts are shuffled once.
    cand = hist.select(*keys, value, weight).repartition(*keys)
    have_rank = False
    for scale in scales:
        bucketed = cand.withColumn("_bucket", value_bucket(F.col(value), scale))
        carried = ["n", "_rank", "_below"] if have_rank else []
        per_bucket = bucketed.groupBy(*keys, "_bucket", *carried).agg(
            F.sum(weight).cast("long").alias("_bn"), F.collect_list(F.struct(value, weight)).alias("_values")
        )
        running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        per_bucket = per_bucket.withColumn("_cum", F.sum("_bn").over(running))
        if not have_rank:
            total = F.sum("_bn").over(Window.partitionBy(*keys))
            per_bucket = (
                per_bucket.withColumn("n", total.cast("long"))
                .withColumn("_rank", (F.floor(F.col("n") / 2) + 1).cast("long"))
                .withColumn("_below", F.lit(0).cast("long"))
            )
        start = F.col("_below") + F.col("_cum") - F.col("_bn")
        cand = per_bucket.where((start < F.col("_rank")) & (F.col("_rank") <= start + F.col("_bn"))).select(
            *keys, F.inline("_values"), "n", "_rank", start.alias("_below")
        )
        have_rank = True

    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    if not have_rank:
        cand = (
            cand.withColumn("n", F.sum(weight).over(Window.partitionBy(*keys)).cast("long"))
            .withColumn("_rank", (F.floor(F.col("n") / 2) + 1).cast("long"))
            .withColumn("_below", F.lit(0).cast("long"))
        )
    ranked = cand.withColumn("_cum", F.sum(weight).over(running))
    start = F.col("_below") + F.col("_cum") - F.col(weight)
    return ranked.where((start < F.col("_rank")) & (F.col("_rank") <= start + F.col(weight))).select(
        *keys, F.col(value).cast("double").alias("median"), "n"
    )


def upper_median(
    df: DataFrame, keys: Sequence[str], value: str, scales: Sequence[int] = DEFAULT_SCALES
) -> DataFrame:
    """Exact upper median of ``value`` per group of ``keys``, skipping nulls."""
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("value"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return upper_median_from_counts(hist, keys, "value", "weight", scales)


def stack_price_values(log: DataFrame) -> DataFrame:
    """One ``(dimension, key_value, value)`` row per log row and lookup dimension.

    Stacking lets the four lookup tables share one scan and one aggregation.
    """
    entries = [
        F.struct(
            F.lit(dim).alias("dimension"),
            F.col(key).cast("long").alias("key_value"),
            F.col(val).cast("double").alias("value"),
        )
        for dim, key, val in PRICE_DIMENSIONS
    ]
    return log.select(F.inline(F.array(*entries)))


def price_medians(
    log: DataFrame, fill: float | None = -2.0, scales: Sequence[int] = DEFAULT_SCALES
) -> DataFrame:
    """Exact upper-median lookup tables of the feature job.

    ``log`` must already hold one row per distinct search-log row. With
    ``fill`` set (the job's behaviour), nulls become that value before the
    medians are taken, so they count as data; with ``fill=None`` nulls are
    skipped and ``n`` counts non-null values. Returns ``dimension, key_value,
    median, n``.
    """
    if fill is not None:
        log = fill_missing(log, fill, [key for _, key, _ in PRICE_DIMENSIONS] + [v for _, _, v in PRICE_DIMENSIONS])
    return upper_median(stack_price_values(log), ["dimension", "key_value"], "value", scales)


def approx_price_medians(log: DataFrame, fill: float = -2.0, accuracy: int = 10000) -> DataFrame:
    """Approximate upper medians with exact counts, for very large logs.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot group costs no more than a small one. Taking the lower quantile of the
    negated values selects the upper middle. The rank error is at most
    ``n / accuracy``; groups with fewer than ``accuracy / 100`` rows get the
    exact upper median.
    """
    log = fill_missing(log, fill, [key for _, key, _ in PRICE_DIMENSIONS] + [v for _, _, v in PRICE_DIMENSIONS])
    stacked = stack_price_values(log)
    return stacked.groupBy("dimension", "key_value").agg(
        (-F.percentile_approx(-F.col("value"), 0.5, accuracy)).cast("double").alias("median"),
        F.count(F.lit(1)).alias("n"),
    )


def overall_price_medians(
    log: DataFrame, fill: float | None = -2.0, scales: Sequence[int] = DEFAULT_SCALES
) -> DataFrame:
    """Upper median of each dimension's value over all rows: the fallback for unseen keys."""
    if fill is not None:
        log = fill_missing(log, fill, [v for _, _, v in PRICE_DIMENSIONS])
    stacked = stack_price_values(log).drop("key_value")
    return upper_median(stacked, ["dimension"], "value", scales)


def with_valueless_keys(medians: DataFrame, log: DataFrame) -> DataFrame:
    """Lookup tables that also list, with a null median, the keys of ``log`` that have no value.

    Tables of non-null values lack those keys; listing them tells them apart
    from keys that the log never saw.
    """
    keys = ["dimension", "key_value"]
    return stack_price_values(log).select(*keys).distinct().join(medians, keys, "left")


def attach_medians(
    rows: DataFrame,
    medians: DataFrame,
    fallback: DataFrame | None = None,
    names: dict[str, str] | None = None,
    dimensions: list[str] | None = None,
) -> DataFrame:
    """Left-join each lookup table onto the rows by its key column.

    No row is lost or added: each table has one row per key. Keys absent from
    a table get the dimension's ``fallback`` median when one is given, else
    null. ``dimensions`` restricts the joins to some of the tables. The join
    strategy is left to adaptive execution, which broadcasts a
    table only once its measured size is under the broadcast threshold and
    otherwise uses a sort-merge join with skew splitting.
    """
    names = names or MEDIAN_COLUMNS
    wanted = [d for d in PRICE_DIMENSIONS if dimensions is None or d[0] in dimensions]
    out = rows
    for dim, key, _ in wanted:
        col_name = names[dim]
        table = medians.where(F.col("dimension") == dim).select(
            F.col("key_value").alias(f"_k_{dim}"), F.col("median").alias(col_name)
        )
        out = out.join(table, F.col(key).cast("long") == F.col(f"_k_{dim}"), "left")
    if fallback is not None:
        # One row holding the four fallback medians (fallback has one row per
        # dimension), joined on a constant key: a bounded broadcast.
        dims = [dim for dim, _, _ in wanted]
        fb = (
            fallback.groupBy()
            .pivot("dimension", dims)
            .agg(F.first("median"))
            .select(F.lit(1).alias("_fb_key"), *[F.col(d).alias(f"_fb_{d}") for d in dims])
        )
        out = out.withColumn("_fb_key", F.lit(1)).join(F.broadcast(fb), "_fb_key", "left").drop("_fb_key")
        for dim in dims:
            unseen = F.col(f"_k_{dim}").isNull()
            out = out.withColumn(names[dim], F.when(unseen, F.col(f"_fb_{dim}")).otherwise(F.col(names[dim])))
        out = out.drop(*[f"_fb_{dim}" for dim in dims])
    return out.drop(*[f"_k_{dim}" for dim, _, _ in wanted])


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """True mean (and row count) of ``value`` per key, independent of row order."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(value).cast("double")).alias("mean"))
