"""What landing files change in the log, and what sways the choice of a hotel."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rows import log_rows
from searchlens.operators.choice import FEATURES, choice_weights
from searchlens.operators.effects import with_previous
from searchlens.operators.stay_prices import per_stay_sites, with_nightly_price
from searchlens.plans import ingest, log_tables, search_stats
from searchlens.schema import LOG_COLUMNS, ROW_KEY


def replayed_effects(spark, folder) -> pd.DataFrame:
    """Effects of each file, from applying the valid rows one by one."""
    log = {(r.srch_id, r.prop_id): tuple(r) for r in log_tables.distinct_log(spark, folder).select(*LOG_COLUMNS).collect()}
    click, booking = LOG_COLUMNS.index("click_bool"), LOG_COLUMNS.index("booking_bool")
    effects = []
    rows = ingest.load_search_feed(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        row = tuple(r)[: len(LOG_COLUMNS)]
        before = log.get((r.srch_id, r.prop_id))
        old = before or (0,) * len(row)
        log[r.srch_id, r.prop_id] = row
        effects.append((
            r.file_name, before is None, before is not None and row != before, row == before,
            (row[click] or 0) - (old[click] or 0), (row[booking] or 0) - (old[booking] or 0),
        ))
    names = ["file_name", "added", "changed", "repeated", "clicks_gained", "bookings_gained"]
    return pd.DataFrame(effects, columns=names).groupby("file_name").sum()


def test_file_effects_equal_a_replay(spark, medium):
    found = ingest.feed_file_effects(spark, medium).toPandas().set_index("file_name")
    kinds = ["header_lines", "empty_lines", "invalid_lines", "added", "changed", "repeated"]
    assert (found[kinds].sum(axis=1) == found["lines"]).all()
    expected = replayed_effects(spark, medium)
    assert found["changed"].sum() > 0 and found["repeated"].sum() > 0
    pd.testing.assert_frame_equal(
        found[expected.columns].sort_index().astype("int64"),
        expected.reindex(found.index, fill_value=0).sort_index().astype("int64"),
    )
    bookings = log_tables.distinct_log(spark, medium).agg(F.sum("booking_bool")).first()[0]
    merged = ingest.upsert_feed_into_log(spark, medium).agg(F.sum("booking_bool")).first()[0]
    assert bookings + found["bookings_gained"].sum() == merged


def test_versions_of_one_row_are_compared_across_cells(spark):
    versions = log_rows(spark, [{"srch_id": 1, "prop_id": 1, "position": i} for i in range(500)]).select(
        "*",
        F.lit("2013-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"),
        F.lit("f").alias("file_name"),
        F.col("position").cast("long").alias("line_no"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_previous(versions).select("line_no", "previous.position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.line_no: r.position for r in found} == {i: i - 1 if i else None for i in range(500)}


def test_choice_weights_leave_no_gradient(spark, small):
    found = search_stats.hotel_choice_model(spark, small).toPandas()
    assert list(found.feature) == list(FEATURES)
    log = log_tables.distinct_log(spark, small)
    rows = log.select(
        "srch_id", "booking_bool", *[F.coalesce(F.expr(e).cast("double"), F.lit(0.0)).alias(n) for n, e in FEATURES.items()]
    ).toPandas()
    gradient, information = np.zeros(len(FEATURES)), np.zeros((len(FEATURES),) * 2)
    for _, search in rows.groupby("srch_id"):
        x, chosen = search[list(FEATURES)].to_numpy(), search.booking_bool.to_numpy()
        u = x @ found.weight.to_numpy()
        chance = np.exp(u - u.max())
        chance /= chance.sum()
        gap = x - chance @ x
        gradient += chosen @ gap
        information += chosen.sum() * (gap.T * chance) @ gap
    assert np.abs(gradient / np.sqrt(np.diag(information))).max() < 1e-6
    assert found.std_error.to_numpy() == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information))))


def test_choice_weights_without_bookings_or_variation(spark):
    none = choice_weights(log_rows(spark, [{"srch_id": 1}, {"srch_id": 1}])).collect()
    assert [(r.weight, r.std_error) for r in none] == [(0.0, None)] * len(FEATURES)


def test_nightly_price_of_a_site_that_shows_the_price_of_the_stay(spark):
    log = log_rows(spark, [
        {"site_id": 1, "prop_id": 5, "price_usd": 100.0, "srch_length_of_stay": 1},
        {"site_id": 1, "prop_id": 5, "price_usd": 200.0, "srch_length_of_stay": 2},
        {"site_id": 2, "prop_id": 5, "price_usd": 300.0, "srch_length_of_stay": 3},
        {"site_id": 3, "prop_id": 5, "price_usd": 0.0, "srch_length_of_stay": 0},
    ])
    found = with_nightly_price(log, per_stay_sites(log)).orderBy(*ROW_KEY).select("per_stay", "nightly_price").collect()
    assert [tuple(r) for r in found] == [(True, 100.0), (True, 100.0), (False, 300.0), (False, 0.0)]
