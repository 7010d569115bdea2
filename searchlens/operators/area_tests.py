"""Whether two models' ROC areas differ by more than chance.

Both models are compared on the rows that both scored. A row's standing in a
model is the share of rows of the other class that it is ordered rightly
against; a model's area is the mean standing of its positive rows. As the two
areas rest on the same rows, their difference varies with the differences of the
rows' standings, which gives its standard error.

Standings come from running counts over the scores, so pairs of rows are never
listed. Rows that both models score alike are counted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.evaluation import running_counts
from searchlens.schema import ROW_KEY
from searchlens.sources.tables import write_table


def _standings(pairs: DataFrame, side: str) -> DataFrame:
    """Per pair of models and score of one side: the standing of a positive and of a negative row."""
    points = pairs.groupBy("pair", F.col(f"score_{side}").alias("_v")).agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")
    )
    return running_counts(points, "pair").select(
        "pair",
        F.col("_v").alias(f"score_{side}"),
        F.try_divide(F.col("_N") - F.col("_fp") + F.col("_neg") / 2, F.col("_N")).alias(f"pos_{side}"),
        F.try_divide(F.col("_tp") - F.col("_pos") / 2, F.col("_P")).alias(f"neg_{side}"),
    )


def area_differences(scores: DataFrame) -> DataFrame:
    """One row per two models with a common row: their areas, the difference and its standard error.

    ``scores`` has one row per model and logged row. Rows to which the models
    attach different labels do not count.
    """
    own = [F.col("score").cast("double").alias("score"), F.col("label").cast("int").alias("label")]
    rows = scores.select("model_id", *ROW_KEY, *own)
    a, b = (rows.select(*ROW_KEY, *[F.col(c).alias(f"{c}_{side}") for c in ("model_id", "score", "label")]) for side in "ab")
    same = F.col("label_a") == F.col("label_b")
    pairs = (
        a.join(b, ROW_KEY)
        .where(F.col("model_id_a") < F.col("model_id_b"))
        .groupBy(F.struct("model_id_a", "model_id_b").alias("pair"), "score_a", "score_b")
        .agg(F.count_if(same & (F.col("label_a") == 1)).alias("pos"), F.count_if(same & (F.col("label_a") == 0)).alias("neg"))
    )
    pairs = write_table(scores.sparkSession, pairs, "model_pairs")
    placed = reduce(lambda df, side: df.join(_standings(pairs, side), ["pair", f"score_{side}"]), "ab", pairs)
    placed = write_table(scores.sparkSession, placed, "model_standings")

    def mean(value, weight: str):
        return F.try_divide(F.sum(value * F.col(weight)), F.sum(weight))

    pos_gap, neg_gap = F.col("pos_a") - F.col("pos_b"), F.col("neg_a") - F.col("neg_b")
    means = placed.groupBy("pair").agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        mean(F.col("pos_a"), "pos").alias("auc_a"),
        mean(F.col("pos_b"), "pos").alias("auc_b"),
        mean(pos_gap, "pos").alias("_pos_mean"),
        mean(neg_gap, "neg").alias("_neg_mean"),
    )

    def variance(gap, centre: str, weight: str):
        return F.try_divide(F.sum(F.pow(gap - F.col(centre), 2) * F.col(weight)), F.sum(weight) - 1)

    spread = (
        placed.join(means.select("pair", "_pos_mean", "_neg_mean"), "pair")
        .groupBy("pair")
        .agg(variance(pos_gap, "_pos_mean", "pos").alias("_v1"), variance(neg_gap, "_neg_mean", "neg").alias("_v0"))
    )
    error = F.sqrt(F.try_divide("_v1", "positives") + F.try_divide("_v0", "negatives"))
    return means.join(spread, "pair").select(
        F.col("pair.model_id_a").alias("model_a"),
        F.col("pair.model_id_b").alias("model_b"),
        "positives",
        "negatives",
        "auc_a",
        "auc_b",
        (F.col("auc_a") - F.col("auc_b")).alias("difference"),
        error.alias("std_error"),
    )
