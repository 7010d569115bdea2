"""Features of a hotel's past, free of later outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.cleaning import dedupe_rows
from searchlens.operators.history import totals_before, upper_median_before
from searchlens.plans.log_tables import distinct_log
from searchlens.schema import ROW_KEY
from searchlens.sources.tables import read_pending_searches, write_table

MOMENT = ["prop_id", "date_time"]
TOTALS = ["shown_before", "clicked_before", "booked_before"]


def hotel_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier showings, clicks, bookings and median price of each row's hotel, for logged and pending rows.

    Only log rows of the same hotel with a strictly earlier time count, so a
    model trained on these features learns nothing that was unknown when the
    search was made, and later searches change no row. A hotel without earlier
    rows has counts of 0 and no median. Every distinct row of both tables is
    returned once; ``source`` is ``log`` or ``pending``.
    """
    log = distinct_log(spark, folder).select(*ROW_KEY, "date_time", "price_usd", "click_bool", "booking_bool")
    pending = dedupe_rows(read_pending_searches(spark, folder)).select(*ROW_KEY, "date_time")
    rows = write_table(
        spark,
        log.withColumn("source", F.lit("log")).unionByName(
            pending.withColumn("source", F.lit("pending")), allowMissingColumns=True
        ),
        "history_rows",
    )
    shown = F.col("source") == "log"
    dated = rows.dropna(subset=MOMENT).select(
        *MOMENT,
        shown.cast("long").alias("shown_before"),
        F.when(shown, F.col("click_bool")).alias("clicked_before"),
        F.when(shown, F.col("booking_bool")).alias("booked_before"),
        (shown & F.col("price_usd").isNotNull()).cast("long").alias("_priced"),
    )
    totals = write_table(spark, totals_before(dated, ["prop_id"], "date_time", [*TOTALS, "_priced"]), "history_totals")
    medians = upper_median_before(
        rows.where(shown).dropna(subset=[*MOMENT, "price_usd"]),
        totals.where("_priced > 0").withColumn("rank", F.floor(F.col("_priced") / 2)),
        ["prop_id"],
        "date_time",
        "price_usd",
    )
    known = totals.drop("_priced").join(medians, MOMENT, "left")
    return (
        rows.select("source", *ROW_KEY, "date_time")
        .join(known, MOMENT, "left")
        .select(
            "source",
            *ROW_KEY,
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in TOTALS],
            F.col("median").alias("median_price_before"),
        )
    )
