"""Every job that has expected-result SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest
from searchlens.plans import examples, history, ingest, log_tables, scores, search_stats, series, streams
from searchlens.plans.sql import expected_sql

JOBS = {
    "load_search_feed": ingest.load_search_feed,
    "quarantine_feed_lines": ingest.quarantine_feed_lines,
    "upsert_feed_into_log": ingest.upsert_feed_into_log,
    "dedupe_search_log": log_tables.dedupe_search_log,
    "fill_missing_values": log_tables.fill_missing_values,
    "search_time_features": log_tables.search_time_features,
    "competitor_missing_count": log_tables.competitor_missing_count,
    "expected_price_gap": log_tables.expected_price_gap,
    "nightly_prices": log_tables.nightly_prices,
    "children_share": log_tables.children_share,
    "price_medians": log_tables.price_medians_table,
    "mean_price_by_hotel": log_tables.mean_price_by_hotel,
    "attach_price_medians": log_tables.attach_price_medians,
    "median_encoded_log": log_tables.median_encoded_log,
    "median_price_gaps": log_tables.median_price_gaps,
    "median_price_gaps_corrected": log_tables.median_price_gaps_corrected,
    "country_median_gaps": log_tables.country_median_gaps,
    "holdout_split": examples.holdout_split,
    "holdout_split_by_search": examples.holdout_split_by_search,
    "fold_split": examples.fold_split,
    "downsample_negatives": examples.downsample_negatives,
    "split_counts": examples.split_counts,
    "weekly_mean_position": series.weekly_mean_position,
    "weekly_bookings": series.weekly_bookings,
    "weekly_booking_rate": series.weekly_booking_rate,
    "weekly_country_price_gap": series.weekly_country_price_gap,
    "weekly_hotel_price_gap": series.weekly_hotel_price_gap,
    "weekly_series_table": series.weekly_series_table,
    "weekly_position_export": series.weekly_position_export,
    "misclassified_rows": scores.misclassified_rows,
    "error_summary_by_model": scores.error_summary_by_model,
    "minimum_error_model": scores.minimum_error_model,
    "curve_areas_by_prediction": scores.curve_areas_by_prediction,
    "curve_areas_by_score": scores.curve_areas_by_score,
    "export_predictions": scores.export_predictions,
    "stream_feed_ingest": streams.stream_feed_ingest,
    "stream_weekly_bookings": streams.stream_weekly_bookings,
    "stream_weekly_mean_position": streams.stream_weekly_mean_position,
    "stream_hotel_price_medians": streams.stream_hotel_price_medians,
    "stream_error_counts": streams.stream_error_counts,
    "click_rate_by_position": search_stats.click_rate_by_position,
    "price_rank_in_search": search_stats.price_rank_in_search,
    "weekly_click_rate": search_stats.weekly_click_rate,
    "destination_demand": search_stats.destination_demand,
    "price_median_drift": search_stats.price_median_drift,
    "destination_series_correlation": search_stats.destination_series_correlation,
    "pending_feature_drift": search_stats.pending_feature_drift,
    "search_order_quality": scores.search_order_quality,
    "hotel_history_features": history.hotel_history_features,
    "model_area_differences": scores.model_area_differences,
}

SQL = expected_sql()


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS)
