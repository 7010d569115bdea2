"""Column layout of the hotel-search log.

The landing files carry no usable header: every consumer addresses the 54 fields
by position. The names below are those of the public hotel-search dataset, in
file order, and every job in this package refers to columns by these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Competitor block: for each of the eight competitors, rate, availability and
# percent difference (file positions 27 to 50).
COMPETITOR_COLUMNS: list[str] = [
    f"comp{i}_{part}" for i in range(1, 9) for part in ("rate", "inv", "rate_percent_diff")
]

# The 54 search-log columns in file order, with their types.
_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("srch_id", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("site_id", T.IntegerType()),
    ("visitor_location_country_id", T.IntegerType()),
    ("visitor_hist_starrating", T.DoubleType()),
    ("visitor_hist_adr_usd", T.DoubleType()),
    ("prop_country_id", T.IntegerType()),
    ("prop_id", T.LongType()),
    ("prop_starrating", T.IntegerType()),
    ("prop_review_score", T.DoubleType()),
    ("prop_brand_bool", T.IntegerType()),
    ("prop_location_score1", T.DoubleType()),
    ("prop_location_score2", T.DoubleType()),
    ("prop_log_historical_price", T.DoubleType()),
    ("position", T.IntegerType()),
    ("price_usd", T.DoubleType()),
    ("promotion_flag", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_length_of_stay", T.IntegerType()),
    ("srch_booking_window", T.IntegerType()),
    ("srch_adults_count", T.IntegerType()),
    ("srch_children_count", T.IntegerType()),
    ("srch_room_count", T.IntegerType()),
    ("srch_saturday_night_bool", T.IntegerType()),
    ("srch_query_affinity_score", T.DoubleType()),
    ("orig_destination_distance", T.DoubleType()),
    ("random_bool", T.IntegerType()),
    *[
        (name, T.DoubleType() if name.endswith("percent_diff") else T.IntegerType())
        for name in COMPETITOR_COLUMNS
    ],
    ("click_bool", T.IntegerType()),
    ("gross_bookings_usd", T.DoubleType()),
    ("booking_bool", T.IntegerType()),
]

LOG_COLUMNS: list[str] = [name for name, _ in _LOG_FIELDS]
LOG_TYPES: dict[str, T.DataType] = dict(_LOG_FIELDS)
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _LOG_FIELDS])

# Columns that only exist once the outcome of a search is known.
OUTCOME_COLUMNS: list[str] = ["position", "click_bool", "gross_bookings_usd", "booking_bool"]
UNLABELED_COLUMNS: list[str] = [c for c in LOG_COLUMNS if c not in OUTCOME_COLUMNS]
UNLABELED_SCHEMA = T.StructType([T.StructField(n, LOG_TYPES[n], True) for n in UNLABELED_COLUMNS])

# A search-log row is identified by the search and the hotel shown in it.
ROW_KEY: list[str] = ["srch_id", "prop_id"]

# Label columns selectable by name.
TARGETS: dict[str, str] = {"booking": "booking_bool", "click": "click_bool"}

# Raw columns used as features by the model-comparison job: positions 2-12
# and 15-49 (46 columns).
BASELINE_FEATURE_COLUMNS: list[str] = LOG_COLUMNS[2:13] + LOG_COLUMNS[15:50]

# Raw columns carried into the engineered feature vector: positions 2-50.
ENGINEERED_RAW_COLUMNS: list[str] = LOG_COLUMNS[2:51]


def target_column(target: str) -> str:
    """Name of the label column for a target name; unknown names are rejected."""
    try:
        return TARGETS[target]
    except KeyError:
        raise ValueError(f"unknown target {target!r}; expected one of {sorted(TARGETS)}") from None
