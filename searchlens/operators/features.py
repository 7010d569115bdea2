"""Feature vectors of the search log.

Three layouts exist:

* **engineered** (59 values, the sweep job): calendar features, the raw columns
  at positions 2-50 with four ids replaced by their group's median price, a
  competitor-missing count and five price gaps. Missing values become -2
  before anything is computed, exactly as the job does.
* **engineered, corrected** (58 values): the same layout without ``position``
  (unknown when a search is scored), with medians and features computed over
  true nulls, relative gaps, and nulls filled only at the end.
* **baseline** (46 values, the comparison job): raw columns at positions 2-12
  and 15-49 with missing values as 0.

Features are returned as ``array<double>`` so that the tables can be stored
and compared anywhere; ``to_vector`` converts them for ``pyspark.ml``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from searchlens.functions import calendar, prices
from searchlens.operators.cleaning import fill_missing
from searchlens.operators.medians import (
    MEDIAN_COLUMNS,
    attach_medians,
    overall_price_medians,
    price_medians,
)
from searchlens.schema import (
    BASELINE_FEATURE_COLUMNS,
    ENGINEERED_RAW_COLUMNS,
    ROW_KEY,
    target_column,
)

MISSING = prices.MISSING

# Raw id columns that the engineered layout replaces by a group median price.
ENCODED_IDS: dict[str, str] = {
    "visitor_location_country_id": MEDIAN_COLUMNS["visitor_country"],
    "prop_country_id": MEDIAN_COLUMNS["hotel_country"],
    "prop_id": MEDIAN_COLUMNS["hotel"],
    "srch_destination_id": MEDIAN_COLUMNS["destination"],
}


def engineered_feature_names(include_position: bool = True) -> list[str]:
    """Names of the engineered features, in vector order."""
    raw = [
        ENCODED_IDS.get(c, c) for c in ENGINEERED_RAW_COLUMNS if include_position or c != "position"
    ]
    return [
        "fractional_year",
        "minute_of_day",
        *raw,
        "competitor_missing_count",
        "expected_price_gap",
        "hotel_gap",
        "visitor_country_gap",
        "hotel_country_gap",
        "destination_gap",
        "country_gap",
        "destination_median_gap",
    ]


def engineered_feature_columns(corrected: bool = False, include_position: bool = True) -> list[Column]:
    """Feature expressions over a row that carries its four median columns."""
    mv = F.col(MEDIAN_COLUMNS["visitor_country"])
    mc = F.col(MEDIAN_COLUMNS["hotel_country"])
    md = F.col(MEDIAN_COLUMNS["destination"])
    mh = F.col(MEDIAN_COLUMNS["hotel"])
    p = F.col("price_usd")
    ts = F.col("date_time")
    raw = [
        F.col(ENCODED_IDS[c]) if c in ENCODED_IDS else F.col(c)
        for c in ENGINEERED_RAW_COLUMNS
        if include_position or c != "position"
    ]
    return [
        calendar.fractional_year(ts),
        calendar.minute_of_day(ts),
        *raw,
        prices.competitor_missing_count(corrected=corrected),
        prices.expected_price_gap(p, F.col("visitor_hist_adr_usd"), corrected=corrected),
        prices.median_gap(p, mh, corrected),
        prices.median_gap(p, mv, corrected),
        prices.median_gap(p, mc, corrected),
        prices.median_gap(p, md, corrected),
        prices.country_gap(mv, mc),
        prices.destination_gap(md, mc, corrected=corrected),
    ]


def _as_array(columns: list[Column]) -> Column:
    # Any remaining null (a zero median in a ratio, for instance) becomes -2.
    return F.array(*[F.coalesce(c.cast("double"), F.lit(MISSING)) for c in columns])


def _label(target: str | None) -> list[Column]:
    if target is None:
        return []
    return [F.col(target_column(target)).cast("double").alias("label")]


def engineered_features(
    log: DataFrame,
    target: str = "booking",
    corrected: bool = False,
    medians: DataFrame | None = None,
    include_position: bool | None = None,
) -> DataFrame:
    """Engineered examples ``srch_id, prop_id, label, features``.

    ``log`` holds one row per distinct search-log row. As written (default)
    every null becomes -2 first and the medians are taken over the filled
    rows; ``corrected=True`` takes medians over non-null values, computes the
    features from true nulls, fills with -2 last and leaves ``position`` out.
    ``medians`` may be given to encode with tables fitted elsewhere.
    """
    label = _label(target)
    if include_position is None:
        include_position = not corrected
    if corrected:
        base = log
        table = medians if medians is not None else price_medians(log, fill=None)
    else:
        base = fill_missing(log, MISSING)
        table = medians if medians is not None else price_medians(base, fill=None)
    rows = attach_medians(base, table)
    feats = engineered_feature_columns(corrected=corrected, include_position=include_position)
    return rows.select(*ROW_KEY, *label, _as_array(feats).alias("features"))


def pending_features(pending: DataFrame, log: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Engineered features (58, no position) of rows still to be scored.

    Nulls of the pending rows become -2 first, as in the job. Medians are the
    job's lookup tables over the labeled ``log`` (distinct rows); a key the
    log never saw takes its dimension's median over all of the log.
    """
    filled_log = fill_missing(log, MISSING)
    table = medians if medians is not None else price_medians(filled_log, fill=None)
    fallback = overall_price_medians(filled_log, fill=None)
    rows = attach_medians(fill_missing(pending, MISSING), table, fallback=fallback)
    feats = engineered_feature_columns(corrected=False, include_position=False)
    return rows.select(*ROW_KEY, _as_array(feats).alias("features"))


def baseline_features(log: DataFrame, target: str | None = "booking", fill: float = 0.0) -> DataFrame:
    """The comparison job's examples: 46 raw columns, nulls as ``fill``."""
    filled = fill_missing(log, fill, BASELINE_FEATURE_COLUMNS)
    feats = [F.col(c).cast("double") for c in BASELINE_FEATURE_COLUMNS]
    return filled.select(*ROW_KEY, *_label(target), F.array(*feats).alias("features"))


def to_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace an ``array<double>`` feature column by an ML vector."""
    return df.withColumn(column, array_to_vector(F.col(column)))
