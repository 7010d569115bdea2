"""Jobs over the held-out scores that trained models appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import evaluation
from searchlens.operators.area_tests import area_differences
from searchlens.operators.calibration import score_conversion
from searchlens.operators.ordering import pair_wins
from searchlens.plans.log_tables import distinct_log
from searchlens.schema import ROW_KEY
from searchlens.session import shared_folder
from searchlens.sources.sinks import append_prediction_lines
from searchlens.sources.tables import read_model_scores


def distinct_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.distinct_scores(read_model_scores(spark, folder))


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows each model got wrong."""
    return evaluation.misclassified(distinct_model_scores(spark, folder))


def error_summary_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, errors and error percentage per model."""
    return evaluation.error_summary(distinct_model_scores(spark, folder))


def minimum_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model or models with the fewest errors."""
    return evaluation.minimum_error(evaluation.error_summary(distinct_model_scores(spark, folder)))


def curve_areas_by_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """ROC and PR areas ranking rows by their 0/1 (or raw) prediction."""
    return evaluation.curve_areas(distinct_model_scores(spark, folder), rank="prediction")


def curve_areas_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """ROC and PR areas ranking rows by their score."""
    return evaluation.curve_areas(distinct_model_scores(spark, folder), rank="score")


def approx_roc_area(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area by score from quantile sketches."""
    return evaluation.approx_roc_areas(distinct_model_scores(spark, folder), rank="score")


def export_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each model's held-out predictions, also appended as ``prediction,label`` lines per model folder."""
    rows = distinct_model_scores(spark, folder).select(
        "model_id",
        "srch_id",
        "prop_id",
        F.col("prediction").cast("double").alias("prediction"),
        F.col("label").cast("double").alias("label"),
    )
    append_prediction_lines(rows, out or shared_folder(spark, "export_predictions"))
    return rows


def search_order_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model puts a booked hotel above an unbooked one of the same search.

    ``shown_share`` is the same for the order in which the site showed them.
    Models without such pairs have counts of 0 and null shares.
    """
    shown = distinct_log(spark, folder).select(*ROW_KEY, (-F.col("position").cast("double")).alias("shown"))
    search = ["model_id", "srch_id"]
    # The log grows with the scores, so it is merged with them and not sent to every task.
    rows = distinct_model_scores(spark, folder).join(shown.hint("merge"), ROW_KEY).repartition(*search)
    orders = F.array(
        F.struct(F.lit("model").alias("order"), F.col("score").cast("double").alias("value")),
        F.struct(F.lit("shown").alias("order"), F.col("shown").alias("value")),
    )
    by_order = pair_wins(rows.select(*search, "label", F.inline(orders)), [*search, "order"], "value")
    by_model = F.col("order") == "model"
    by_search = (
        by_order.groupBy(*search)
        .agg(
            F.sum(F.when(by_model, F.col("pairs"))).alias("pairs"),
            F.sum(F.when(by_model, F.col("wins"))).alias("wins"),
            F.sum(F.when(~by_model, F.col("wins"))).alias("shown_wins"),
        )
        .dropna(subset=["wins", "shown_wins"])
    )
    shares = by_search.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum("pairs").alias("pairs"),
        (F.sum("wins") / F.sum("pairs")).alias("model_share"),
        (F.sum("shown_wins") / F.sum("pairs")).alias("shown_share"),
    )
    every_model = read_model_scores(spark, folder).select("model_id").distinct()
    return every_model.join(shares, "model_id", "left").fillna(0, ["searches", "pairs"])


def calibrated_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each model's scores as booking chances; the conversion is written to ``out`` as a table for new scores."""
    scores = distinct_model_scores(spark, folder).withColumn("score", F.col("score").cast("double"))
    chances = score_conversion(scores, out)
    return scores.join(chances, ["model_id", "score"]).select("model_id", *ROW_KEY, "score", "chance")


def model_area_differences(spark: SparkSession, folder: str) -> DataFrame:
    """For every two models, their ROC areas on common rows and the standard error of the difference."""
    return area_differences(distinct_model_scores(spark, folder))
