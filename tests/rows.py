"""Builders of small search-log frames for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from searchlens.schema import LOG_COLUMNS, LOG_SCHEMA

DEFAULTS = {
    "date_time": dt.datetime(2013, 1, 1, 10, 0, 0),
    "site_id": 1,
    "visitor_location_country_id": 1,
    "prop_country_id": 1,
    "prop_starrating": 3,
    "prop_brand_bool": 0,
    "prop_location_score1": 1.0,
    "prop_log_historical_price": 4.0,
    "position": 1,
    "price_usd": 100.0,
    "promotion_flag": 0,
    "srch_destination_id": 1,
    "srch_length_of_stay": 1,
    "srch_booking_window": 1,
    "srch_adults_count": 2,
    "srch_children_count": 0,
    "srch_room_count": 1,
    "srch_saturday_night_bool": 0,
    "random_bool": 0,
    "click_bool": 0,
    "booking_bool": 0,
}


def log_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A 54-column log frame; unspecified columns take plain defaults or null."""
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "srch_id": i + 1, "prop_id": 1000 + i, **r}
        data.append(tuple(full.get(c) for c in LOG_COLUMNS))
    return spark.createDataFrame(data, LOG_SCHEMA)
