"""Jobs over the search log: clean-up, per-row features, lookup tables.

Every job takes the session and the folder that holds the tables, reads the
whole log and counts exact repeats once (rows sharing ``srch_id, prop_id``
are copies of each other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions import calendar, prices
from searchlens.operators.cleaning import dedupe_rows, fill_missing
from searchlens.operators.medians import (
    MEDIAN_COLUMNS,
    approx_price_medians,
    attach_medians,
    mean_by_key,
    price_medians,
)
from searchlens.operators.stay_prices import per_stay_sites, with_nightly_price
from searchlens.session import shared_folder
from searchlens.sources.tables import read_search_log, write_table
from searchlens.schema import ROW_KEY


def distinct_log(spark: SparkSession, folder: str) -> DataFrame:
    """The search log with one row per ``(srch_id, prop_id)``."""
    return dedupe_rows(read_search_log(spark, folder))


def distinct_log_by_hotel(spark: SparkSession, folder: str, fill: float | None = None) -> DataFrame:
    """As ``distinct_log``, with each hotel's rows together: its median is then joined without another shuffle.

    With ``fill``, rows without a hotel get that value as their hotel.
    """
    log = read_search_log(spark, folder)
    if fill is not None:
        log = fill_missing(log, fill, ["prop_id"])
    return dedupe_rows(log, together=["prop_id"])


def dedupe_search_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the log without exact repeats as a table: one row per search and hotel."""
    return write_table(spark, distinct_log(spark, folder), "dedupe_search_log", out)


def fill_missing_values(spark: SparkSession, folder: str, value: float = -2) -> DataFrame:
    """Distinct log rows with every null replaced by ``value`` (typed per column)."""
    return fill_missing(distinct_log(spark, folder), value)


def search_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Search date, fractional year, minute of day and anchored week per row."""
    ts = F.col("date_time")
    day = calendar.search_date(ts)
    return distinct_log(spark, folder).select(
        *ROW_KEY,
        day.alias("search_date"),
        calendar.fractional_year(ts).alias("fractional_year"),
        calendar.minute_of_day(ts).alias("minute_of_day"),
        calendar.anchored_week(day).alias("week_start"),
    )


def competitor_missing_count(spark: SparkSession, folder: str) -> DataFrame:
    """Missing competitor fields per row: as the job counts them, and only true nulls."""
    counted = read_search_log(spark, folder).select(
        *ROW_KEY,
        prices.competitor_missing_count(corrected=False).alias("missing_count"),
        prices.competitor_missing_count(corrected=True).alias("missing_count_corrected"),
    )
    # Two counts a row are shuffled to find the copies, not 24 fields.
    return dedupe_rows(counted)


def expected_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between the shown price and the visitor's historical price, both forms."""
    p, e = F.col("price_usd"), F.col("visitor_hist_adr_usd")
    return distinct_log(spark, folder).select(
        *ROW_KEY,
        prices.expected_price_gap(p, e).alias("gap"),
        prices.expected_price_gap(p, e, corrected=True).alias("gap_corrected"),
    )


def children_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of children in the travelling party, -2 for an empty party."""
    return distinct_log(spark, folder).select(
        *ROW_KEY,
        prices.children_share(F.col("srch_adults_count"), F.col("srch_children_count")).alias("children_share"),
    )


def price_medians_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact upper-median lookup tables, nulls counted as -2 as in the job."""
    return price_medians(distinct_log(spark, folder), fill=-2.0)


def approx_price_medians_table(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based upper-median lookup tables with exact counts."""
    return approx_price_medians(distinct_log(spark, folder), fill=-2.0, accuracy=accuracy)


def mean_price_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's row count and true mean shown price."""
    return mean_by_key(distinct_log(spark, folder), "prop_id", "price_usd").withColumnRenamed("mean", "mean_price")


def written_medians(spark: SparkSession, log: DataFrame, fill: float | None = -2.0) -> DataFrame:
    """The four lookup tables of ``log``, written once with a folder each and read back.

    The joins that follow then know each table's size: small tables are
    broadcast and the log stays where it is, large ones are shuffled.
    """
    path = shared_folder(spark, "price_medians")
    price_medians(log, fill=fill).write.partitionBy("dimension").parquet(path)
    return spark.read.parquet(path)


def _with_job_medians(spark: SparkSession, folder: str) -> DataFrame:
    log = distinct_log(spark, folder)
    return attach_medians(fill_missing(log, -2.0), written_medians(spark, log))


def attach_price_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct row with its four group medians (nulls counted as -2)."""
    return _with_job_medians(spark, folder).select(*ROW_KEY, *MEDIAN_COLUMNS.values())


def median_encoded_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ids replaced by their group median prices; ``site_id`` stays the raw number."""
    m = MEDIAN_COLUMNS
    return _with_job_medians(spark, folder).select(
        *ROW_KEY,
        "site_id",
        F.col(m["visitor_country"]).alias("visitor_country_median"),
        F.col(m["hotel_country"]).alias("hotel_country_median"),
        F.col(m["hotel"]).alias("hotel_median"),
        F.col(m["destination"]).alias("destination_median"),
    )


def _gaps(rows: DataFrame, corrected: bool) -> DataFrame:
    m = MEDIAN_COLUMNS
    p = F.col("price_usd")
    return rows.select(
        *ROW_KEY,
        prices.median_gap(p, F.col(m["hotel"]), corrected).alias("hotel_gap"),
        prices.median_gap(p, F.col(m["visitor_country"]), corrected).alias("visitor_country_gap"),
        prices.median_gap(p, F.col(m["hotel_country"]), corrected).alias("hotel_country_gap"),
        prices.median_gap(p, F.col(m["destination"]), corrected).alias("destination_gap"),
    )


def median_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The job's four price-to-median gaps, division first."""
    return _gaps(_with_job_medians(spark, folder), corrected=False)


def median_price_gaps_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Relative price-to-median gaps with medians over non-null values."""
    log = distinct_log(spark, folder)
    return _gaps(attach_medians(log, written_medians(spark, log, fill=None)), corrected=True)


def country_median_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between visitor-country, hotel-country and destination medians."""
    m = MEDIAN_COLUMNS
    mv, mc, md = F.col(m["visitor_country"]), F.col(m["hotel_country"]), F.col(m["destination"])
    return _with_job_medians(spark, folder).select(
        *ROW_KEY,
        prices.country_gap(mv, mc).alias("country_gap"),
        prices.destination_gap(md, mc).alias("destination_gap"),
        prices.destination_gap(md, mc, corrected=True).alias("destination_gap_corrected"),
    )


def nightly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's price per night; sites that show the price of the whole stay are found from the log."""
    rows = distinct_log(spark, folder).select(*ROW_KEY, "site_id", "price_usd", "srch_length_of_stay")
    return with_nightly_price(rows, per_stay_sites(rows)).select(
        *ROW_KEY, "site_id", "per_stay", "nightly_price"
    )
