"""Jobs that build training examples, splits and balanced sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import features, sampling
from searchlens.plans.log_tables import distinct_log, distinct_log_by_hotel, written_medians
from searchlens.sources.tables import read_pending_searches, read_search_log
from searchlens.operators.cleaning import dedupe_rows
from searchlens.schema import ROW_KEY, target_column


def baseline_examples(spark: SparkSession, folder: str) -> DataFrame:
    """46 raw features with nulls as 0 and the booking label."""
    return features.baseline_features(distinct_log(spark, folder), target="booking")


def engineered_examples(spark: SparkSession, folder: str, target: str = "booking") -> DataFrame:
    """The sweep's 59 engineered features, as written, with the chosen label."""
    medians = written_medians(spark, distinct_log(spark, folder))
    log = distinct_log_by_hotel(spark, folder, fill=features.MISSING)
    return features.engineered_features(log, target=target, medians=medians)


def engineered_examples_corrected(spark: SparkSession, folder: str, target: str = "booking") -> DataFrame:
    """The 58 engineered features with the evident intent of each formula."""
    medians = written_medians(spark, distinct_log(spark, folder), fill=None)
    log = distinct_log_by_hotel(spark, folder)
    return features.engineered_features(log, target=target, corrected=True, medians=medians)


def split_examples(
    spark: SparkSession,
    folder: str,
    target: str = "booking",
    seed: int = sampling.DEFAULT_SEED,
    corrected: bool = False,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Engineered examples of the balanced training rows and the test rows, tagged with ``split``.

    Medians are those of the whole log. Key and label decide which rows are
    kept, so the others are left out before any row is shuffled.
    """
    if medians is None:
        medians = written_medians(spark, distinct_log(spark, folder), fill=None if corrected else features.MISSING)
    kept = sampling.train_and_test(read_search_log(spark, folder), seed, label=target_column(target)).drop("split")
    examples = features.engineered_features(dedupe_rows(kept), target=target, corrected=corrected, medians=medians)
    return sampling.holdout_split(examples, seed)


def pending_search_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the pending searches, encoded with the labeled log's medians."""
    pending = dedupe_rows(read_pending_searches(spark, folder))
    log = distinct_log(spark, folder)
    return features.pending_features(pending, log, written_medians(spark, log))


def holdout_split(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Each distinct row as ``train`` or ``test``, 80 to 20."""
    return sampling.holdout_split(distinct_log(spark, folder).select(*ROW_KEY), seed)


def holdout_split_by_search(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The 80/20 split with whole searches on one side."""
    return sampling.holdout_split(distinct_log(spark, folder).select(*ROW_KEY), seed, by_search=True)


def fold_split(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Each distinct row in one of five folds; fold 5 validates."""
    return sampling.fold_split(distinct_log(spark, folder).select(*ROW_KEY), seed)


def downsample_negatives(
    spark: SparkSession, folder: str, target: str = "booking", seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """The kept 3% of the unbooked training rows."""
    label = target_column(target)
    rows = distinct_log(spark, folder).select(*ROW_KEY, label)
    train = rows.where(sampling.holdout_column(seed) == "train")
    return sampling.downsample_negatives(train, label=label, seed=seed).select(*ROW_KEY)


def balanced_training_set(
    spark: SparkSession, folder: str, target: str = "booking", seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Every positive training example plus the sampled negatives."""
    return sampling.balanced_training_set(engineered_examples(spark, folder, target), seed)


def split_counts(
    spark: SparkSession, folder: str, target: str = "booking", seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Rows of the balanced training set and of the test set, by class."""
    label = target_column(target)
    rows = distinct_log(spark, folder).select(*ROW_KEY, F.col(label).cast("double").alias("label"))
    return sampling.split_counts(sampling.train_and_test(rows, seed))
