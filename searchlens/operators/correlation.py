"""Correlation of weekly series with the weekly search volume of each destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def volume_correlation(series: DataFrame, volumes: DataFrame, key: str) -> DataFrame:
    """Pearson correlation of every series with every key's volume, over the weeks of the series.

    ``series`` holds ``series, week, value`` and ``volumes`` holds ``key, week,
    volume``, with no row for a week without volume; such weeks count as 0 and
    need no rows here, since they add nothing to the sums. A key whose volume
    lies outside the series' weeks, or is constant over them, gets null.
    """
    series = series.where(F.col("week").isNotNull())
    stats = series.groupBy("series").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("value").alias("_mean"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
        (F.var_pop("value") * F.count("value")).alias("_spread"),
    )
    centred = series.join(stats.select("series", "_mean"), "series").select(
        "week", "series", (F.col("value") - F.col("_mean")).alias("_offset")
    )
    # One row per week and one per data set, so that each volume row meets all series in one join.
    by_week = centred.groupBy("week").agg(F.map_from_entries(F.collect_list(F.struct("series", "_offset"))).alias("_offsets"))
    names = stats.agg(F.collect_list(F.struct(*stats.columns)).alias("_series")).withColumn("_one", F.lit(1))
    volume = F.col("volume").cast("double")
    sums = (
        volumes.join(by_week, "week", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(names), "_one")
        .select(key, "volume", "_offsets", F.inline("_series"))
        .withColumn("_offset", F.try_element_at("_offsets", F.col("series")))
        .withColumn("volume", F.when(F.col("_offset").isNotNull(), volume).otherwise(0.0))
        .groupBy("series", key, "weeks", "_low", "_high", "_spread")
        .agg(
            F.sum("volume").alias("_sum"),
            F.sum(F.col("volume") * F.col("volume")).alias("_squares"),
            F.sum(F.col("volume") * F.coalesce("_offset", F.lit(0.0))).alias("_product"),
        )
    )
    # Volumes are whole numbers: this difference is 0 exactly when they are constant.
    volume_spread = F.col("weeks") * F.col("_squares") - F.col("_sum") * F.col("_sum")
    correlation = F.col("_product") / F.sqrt(F.col("_spread") * volume_spread / F.col("weeks"))
    varies = (F.col("_low") < F.col("_high")) & (volume_spread > 0)
    return sums.select(
        "series",
        key,
        "weeks",
        F.when(varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)), 6)).alias("correlation"),
    )
