"""Prices per night, whatever a site shows.

Most sites show the price of one night, a few that of the whole stay. On the
latter, the same hotel costs about twice as much for two nights as for one.
Per site, a regression of the log price on the log length of stay within each
hotel tells the two apart: its slope is near 0 for prices per night and near 1
for prices per stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_stay_sites(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``site_id, slope, per_stay`` for sites with priced rows.

    The slope is null, and the site not per stay, if no hotel was shown for stays
    of different lengths. Hotels are reduced to central sums before the sites are,
    so a large site is summed in parallel.
    """
    x, y = F.log("srch_length_of_stay"), F.log("price_usd")
    hotels = (
        log.where((F.col("price_usd") > 0) & (F.col("srch_length_of_stay") > 0))
        .groupBy("site_id", "prop_id")
        .agg(
            (F.covar_pop(x, y) * F.count(F.lit(1))).alias("_xy"),
            (F.var_pop(x) * F.count(F.lit(1))).alias("_xx"),
            (F.min("srch_length_of_stay") < F.max("srch_length_of_stay")).alias("_varies"),
        )
        .where("_varies")
    )
    slope = F.try_divide(F.sum("_xy"), F.sum("_xx"))
    return hotels.groupBy("site_id").agg(slope.alias("slope")).withColumn("per_stay", F.col("slope") > threshold)


def with_nightly_price(log: DataFrame, sites: DataFrame) -> DataFrame:
    """The log with ``per_stay`` and ``nightly_price``; rows of sites not listed keep their price."""
    stay = F.col("srch_length_of_stay")
    return (
        log.join(sites.select("site_id", "per_stay"), "site_id", "left")
        .withColumn("per_stay", F.coalesce("per_stay", F.lit(False)))
        .withColumn(
            "nightly_price",
            F.when(F.col("per_stay") & (stay > 0), F.col("price_usd") / stay).otherwise(F.col("price_usd")),
        )
    )
