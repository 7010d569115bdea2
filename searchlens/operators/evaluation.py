"""Held-out evaluation of scored rows: errors, curve areas, the best model.

Inputs are rows of ``model_id``, a ranking column (``score`` or
``prediction``) and a 0/1 ``label``. All metrics are aggregations per model.

Curve areas
-----------
Each distinct value ``t`` of the ranking column, in descending order, gives the
curve point for the rows ranked ``>= t``, so ties form one point. ROC starts at
(0, 0); precision-recall starts at recall 0 with the first point's precision;
areas are trapezoids. A model with no positive label gets 0 for both areas,
one with no negative label 1.

The running counts behind the points are computed without putting a model's
rows in one task: rows are counted per ``(model, value)``, and the distinct
values are dealt out in order into cells of about equal size. Spark draws the
cell borders from the values themselves, so scores that all lie close together
are spread as well as others. Running counts are taken over the cells of a
model, as many as there are partitions, and within a cell over its values.
Since each point's predecessor is the point minus its own counts, no ``lag``
across cells is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.sources.tables import write_table


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per scored ``(model_id, srch_id, prop_id)``; copies are identical."""
    return scores.dropDuplicates(["model_id", "srch_id", "prop_id"])


def predicted_class(prediction: Column, threshold: float = 0.5) -> Column:
    """1 when ``prediction >= threshold``, else 0: a 0/1 class for regressions too."""
    return F.when(prediction >= threshold, 1).otherwise(0).cast("int")


def misclassified(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scored rows whose predicted class differs from the label."""
    return (
        scores.withColumn("predicted_class", predicted_class(F.col("prediction"), threshold))
        .where(F.col("predicted_class") != F.col("label"))
        .select(
            "model_id",
            "srch_id",
            "prop_id",
            F.col("prediction").cast("double").alias("prediction"),
            "predicted_class",
            F.col("label").cast("int").alias("label"),
        )
    )


def error_summary(scores: DataFrame, threshold: float = 0.5, group: str = "model_id") -> DataFrame:
    """Rows, errors and error percentage per model."""
    wrong = predicted_class(F.col("prediction"), threshold) != F.col("label").cast("int")
    return scores.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(wrong).alias("error_count"),
        (100.0 * F.count_if(wrong) / F.count(F.lit(1))).alias("error_pct"),
    )


def minimum_error(summary: DataFrame, group: str = "model_id") -> DataFrame:
    """The models with the fewest errors (all of them on a tie).

    ``summary`` has one row per model, so the minimum is a one-row aggregate
    joined back by value.
    """
    best = summary.agg(F.min("error_count").alias("_best"))
    return (
        summary.join(F.broadcast(best), F.col("error_count") == F.col("_best"))
        .select(group, "error_count", "error_pct")
    )


def _point_areas(tp: Column, fp: Column, pos: Column, neg: Column, total_p: Column, total_n: Column) -> tuple[Column, Column]:
    """ROC and PR trapezoids between a point and its predecessor (the point minus its own counts)."""
    tp_prev = tp - pos
    fp_prev = fp - neg
    # Totals can be 0 (a model without positives); those areas are set later.
    roc = F.try_divide((fp - fp_prev) * (tp + tp_prev), 2.0 * total_n * total_p)
    precision = F.try_divide(tp, (tp + fp).cast("double"))
    precision_prev = F.when(tp_prev + fp_prev > 0, tp_prev / (tp_prev + fp_prev)).otherwise(precision)
    pr = F.try_divide((tp - tp_prev) * (precision + precision_prev), 2.0 * total_p)
    return roc, pr


def _finish(per_point: DataFrame, group: str) -> DataFrame:
    agg = per_point.groupBy(group).agg(
        F.sum("_roc").alias("_roc"),
        F.sum("_pr").alias("_pr"),
        F.first("_P").alias("_P"),
        F.first("_N").alias("_N"),
    )
    return agg.select(
        group,
        F.when(F.col("_P") == 0, 0.0).when(F.col("_N") == 0, 1.0).otherwise(F.col("_roc")).alias("auc_roc"),
        F.when(F.col("_P") == 0, 0.0).when(F.col("_N") == 0, 1.0).otherwise(F.col("_pr")).alias("auc_pr"),
    )


def value_counts(scores: DataFrame, rank: str, label: str, group: str) -> DataFrame:
    """Positives and negatives per ``(group, ranking value)``."""
    y = F.col(label).cast("int")
    return scores.groupBy(group, F.col(rank).cast("double").alias("_v")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg")
    )


def in_cells(points: DataFrame, group: str, value: str = "_v") -> DataFrame:
    """The points with ``_cell``, written once: within a group, a higher cell holds smaller values only.

    ``points`` has one row per group and value. There are up to
    ``spark.sql.shuffle.partitions`` cells, fewer where these would be small.
    """
    dealt = points.repartitionByRange(group, F.desc(value)).withColumn("_cell", F.spark_partition_id())
    return write_table(points.sparkSession, dealt, "curve_points")


def running_counts(points: DataFrame, group: str) -> DataFrame:
    """For each point, the positives and negatives of its group at its value or above, and in all.

    ``points`` has one row per group and value ``_v`` with its ``_pos`` and
    ``_neg``. Adds ``_tp`` and ``_fp`` (at the value or above), ``_P`` and ``_N``.
    """
    pts = in_cells(points, group)
    cells = pts.groupBy(group, "_cell").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    over_cells = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cells = cells.select(
        group,
        "_cell",
        (F.sum("_bp").over(over_cells) - F.col("_bp")).alias("_tp0"),
        (F.sum("_bn").over(over_cells) - F.col("_bn")).alias("_fp0"),
        F.sum("_bp").over(whole).alias("_P"),
        F.sum("_bn").over(whole).alias("_N"),
    )
    within = Window.partitionBy(group, "_cell").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, 0)
    return pts.join(cells, [group, "_cell"]).select(
        group,
        "_v",
        "_pos",
        "_neg",
        "_P",
        "_N",
        (F.col("_tp0") + F.sum("_pos").over(within)).alias("_tp"),
        (F.col("_fp0") + F.sum("_neg").over(within)).alias("_fp"),
    )


def curve_areas(scores: DataFrame, rank: str = "score", label: str = "label", group: str = "model_id") -> DataFrame:
    """Exact ROC and precision-recall areas per model, ranking by ``rank``."""
    points = running_counts(value_counts(scores, rank, label, group), group)
    roc, pr = _point_areas(F.col("_tp"), F.col("_fp"), F.col("_pos"), F.col("_neg"), F.col("_P"), F.col("_N"))
    return _finish(points.select(group, "_P", "_N", roc.alias("_roc"), pr.alias("_pr")), group)


def approx_roc_areas(
    scores: DataFrame, rank: str = "score", label: str = "label", group: str = "model_id", points: int = 1000
) -> DataFrame:
    """ROC area per model from quantile sketches of its positives and negatives.

    Both classes are replaced by ``points`` evenly spaced quantiles, which are
    real scores, so ties stay ties. The error is about ``1/points`` whatever the
    range of the scores.
    """
    score, positive = F.col(rank).cast("double"), F.col(label).cast("int") == 1
    sketch = {1: F.when(positive, score), 0: F.when(~positive, score)}
    sketches = scores.groupBy(group).agg(
        *[F.count(v).alias(f"_n{y}") for y, v in sketch.items()],
        *[F.kll_sketch_agg_double(v, F.lit(4 * points)).alias(f"_s{y}") for y, v in sketch.items()],
    )
    ranks = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    drawn = [
        sketches.where(F.col(f"_n{y}") > 0).select(
            group, F.lit(y).alias(label), F.explode(F.kll_sketch_get_quantile_double(f"_s{y}", ranks)).alias(rank)
        )
        for y in sketch
    ]
    return curve_areas(drawn[0].unionByName(drawn[1]), rank, label, group).select(group, "auc_roc")
