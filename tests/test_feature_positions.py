"""Every position of every feature layout, against one row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import log_rows
from searchlens.operators import features
from searchlens.schema import UNLABELED_COLUMNS

ROW = {
    "srch_id": 1,
    "date_time": dt.datetime(2013, 2, 7, 10, 30, 59),
    "site_id": 5,
    "visitor_location_country_id": 31,
    "visitor_hist_starrating": 3.5,
    "visitor_hist_adr_usd": 70.0,
    "prop_country_id": 32,
    "prop_id": 33,
    "prop_starrating": 4,
    "prop_review_score": 4.5,
    "prop_brand_bool": 1,
    "prop_location_score1": 2.5,
    "prop_location_score2": None,
    "prop_log_historical_price": 4.75,
    "position": 7,
    "price_usd": 150.0,
    "promotion_flag": 1,
    "srch_destination_id": 34,
    "srch_length_of_stay": 2,
    "srch_booking_window": 21,
    "srch_adults_count": 3,
    "srch_children_count": 1,
    "srch_room_count": 1,
    "srch_saturday_night_bool": 1,
    "orig_destination_distance": 1234.5,
    "random_bool": 0,
    "comp1_rate": 1,
    "comp1_inv": 0,
    "comp1_rate_percent_diff": 12.0,
    "comp2_rate": -1,
    "comp2_inv": 1,
    "comp2_rate_percent_diff": 7.5,
    "click_bool": 1,
}
# Rows that set the medians: 155 for the hotel, 160 for its country, 200 for the destination. The visitor country's
# is 60 with the missing price as -2, and 70 without it.
OTHERS = [
    {"visitor_location_country_id": 31, "visitor_hist_adr_usd": 60.0, "prop_country_id": 32, "prop_id": 33,
     "srch_destination_id": 35, "price_usd": 155.0},
    {"visitor_location_country_id": 30, "prop_country_id": 32, "prop_id": 40, "srch_destination_id": 34, "price_usd": 200.0},
    {"visitor_location_country_id": 31, "prop_country_id": 32, "prop_id": 41, "srch_destination_id": 36, "price_usd": 160.0},
]
COMPETITORS = [1, 0, 12, -1, 1, 7.5]


def _row(visitor_median, hotel_median=155, position=(7,)):
    """Calendar features and the columns at positions 2 to 50."""
    return [
        67 / 365, 630, 5, visitor_median, 3.5, 70, 160, hotel_median, 4, 4.5, 1, 2.5, -2, 4.75, *position, 150, 1, 200,
        2, 21, 3, 1, 1, 1, -2, 1234.5, 0, *COMPETITORS, *[-2] * 18,
    ]


@pytest.fixture(scope="module")
def log(spark):
    return log_rows(spark, [ROW, *OTHERS])


def _first(examples):
    return examples.where("srch_id = 1").first()


def test_engineered_features_as_written(log):
    gaps = [18, 8 / 7, 150 - 155 / 150, 150 - 60 / 150, 150 - 160 / 150, 150 - 200 / 150, -100 / 60, 199]
    got = _first(features.engineered_features(log))
    assert got.features == pytest.approx(_row(60) + gaps)
    assert got.label == 0 and _first(features.engineered_features(log, target="click")).label == 1


def test_corrected_features(log):
    gaps = [18, 8 / 7, -5 / 150, 80 / 150, -10 / 150, -50 / 150, -90 / 70, 0.25]
    got = _first(features.engineered_features(log, corrected=True))
    assert got.features == pytest.approx(_row(70, position=()) + gaps)


def test_pending_features_of_an_unseen_hotel(spark, log):
    pending = log_rows(spark, [{**ROW, "prop_id": 99}]).select(*UNLABELED_COLUMNS)
    gaps = [18, 8 / 7, 150 - 160 / 150, 150 - 60 / 150, 150 - 160 / 150, 150 - 200 / 150, -100 / 60, 199]
    # 160 is the median price over the whole log.
    got = _first(features.pending_features(pending, log))
    assert got.features == pytest.approx(_row(60, hotel_median=160, position=()) + gaps)


def test_baseline_features(log):
    got = _first(features.baseline_features(log))
    expected = [5, 31, 3.5, 70, 32, 33, 4, 4.5, 1, 2.5, 0, 150, 1, 34, 2, 21, 3, 1, 1, 1, 0, 1234.5, 0]
    assert got.features == expected + COMPETITORS + [0] * 17
    assert got.label == 0
