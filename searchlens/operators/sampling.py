"""Reproducible random splits and samples.

``randomSplit`` and ``sampleBy`` depend on partitioning and row order, so a
rerun after a lost executor or with another partition count could move rows
between sides. Here every decision is a pure function of a row's key and a
seed: the first 8 hex digits of ``md5('<salt>:<seed>:<key...>')`` read as an
unsigned 32-bit integer. Each decision is a column, so splitting needs no join
and no shuffle, and the same rows land on the same side on any cluster.
Different decisions use different salts, so they are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.schema import ROW_KEY

DEFAULT_SEED = 42
HOLDOUT_SALT = "holdout"
SEARCH_HOLDOUT_SALT = "search-holdout"
FOLD_SALT = "fold"
NEGATIVE_SALT = "negatives"

# Number of values that the 32-bit row hash can take.
_HASHES = 2.0**32


def hash_bucket(salt: str, seed: int, keys: Sequence[str] = ROW_KEY) -> Column:
    """Unsigned 32-bit hash of the key columns, salted and seeded."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def share_below(salt: str, seed: int, share: float, keys: Sequence[str] = ROW_KEY) -> Column:
    """True for about ``share`` of the keys."""
    return hash_bucket(salt, seed, keys) < F.lit(share * _HASHES)


def holdout_column(seed: int = DEFAULT_SEED, test_share: float = 0.2, by_search: bool = False) -> Column:
    """``train`` or ``test`` per row; with ``by_search`` whole searches go together."""
    if by_search:
        is_test = share_below(SEARCH_HOLDOUT_SALT, seed, test_share, ["srch_id"])
    else:
        is_test = share_below(HOLDOUT_SALT, seed, test_share)
    return F.when(is_test, F.lit("test")).otherwise(F.lit("train"))


def fold_column(seed: int = DEFAULT_SEED, folds: int = 5) -> Column:
    """Fold number 1..folds per row, equal weights."""
    return ((hash_bucket(FOLD_SALT, seed) % folds) + 1).cast("int")


def negative_kept(seed: int = DEFAULT_SEED, rate: float = 0.03) -> Column:
    """True for about ``rate`` of the rows, independently of the holdout split."""
    return share_below(NEGATIVE_SALT, seed, rate)


def holdout_split(rows: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2, by_search: bool = False) -> DataFrame:
    """Rows tagged with ``split``: ``train`` or ``test``."""
    return rows.withColumn("split", holdout_column(seed, test_share, by_search))


def fold_split(rows: DataFrame, seed: int = DEFAULT_SEED, folds: int = 5) -> DataFrame:
    """Rows tagged with ``fold`` 1..folds; the last fold is for validation."""
    return rows.withColumn("fold", fold_column(seed, folds))


def downsample_negatives(
    rows: DataFrame, label: str = "label", seed: int = DEFAULT_SEED, rate: float = 0.03
) -> DataFrame:
    """Negative rows (label 0) kept at ``rate``."""
    return rows.where((F.col(label) == 0) & negative_kept(seed, rate))


def balanced_training_set(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    rate: float = 0.03,
    test_share: float = 0.2,
    label: str = "label",
) -> DataFrame:
    """Every positive training row plus the sampled negative training rows.

    One filter over the examples: no union, no second scan.
    """
    is_train = holdout_column(seed, test_share) == "train"
    return examples.where(is_train & ((F.col(label) == 1) | ((F.col(label) == 0) & negative_kept(seed, rate))))


def test_rows(examples: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2) -> DataFrame:
    """The held-out rows of the holdout split."""
    return examples.where(holdout_column(seed, test_share) == "test")


def train_and_test(
    examples: DataFrame,
    seed: int = DEFAULT_SEED,
    rate: float = 0.03,
    test_share: float = 0.2,
    label: str = "label",
) -> DataFrame:
    """Balanced training rows and test rows in one frame, tagged with ``split``."""
    split = holdout_column(seed, test_share)
    keep = (split == "test") | (F.col(label) == 1) | ((F.col(label) == 0) & negative_kept(seed, rate))
    return examples.withColumn("split", split).where(keep)


def split_counts(tagged: DataFrame, label: str = "label") -> DataFrame:
    """Rows per ``split`` and label."""
    return tagged.groupBy("split", F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
