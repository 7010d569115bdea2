"""What sways the choice among the hotels of a search.

Every booking is a choice among the hotels shown in its search. A hotel's chance
of being chosen is ``exp(w·x)`` over the sum of ``exp(w·x)`` of all hotels shown,
and the weights ``w`` make the observed choices most likely. Newton's method finds
them; each step is one aggregation of the log, first per search and then in all,
so that only features x features sums reach the caller.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.tables import write_table

#: Feature names and their SQL expressions over the search log; nulls count as 0.
FEATURES = {
    "log_price": "ln(greatest(price_usd, 1))",
    "prop_starrating": "prop_starrating",
    "prop_review_score": "prop_review_score",
    "prop_brand_bool": "prop_brand_bool",
    "prop_location_score1": "prop_location_score1",
    "prop_location_score2": "prop_location_score2",
    "promotion_flag": "promotion_flag",
    "position": "position",
}


def choice_rows(log: DataFrame, features: dict[str, str], group: str = "srch_id", chosen: str = "booking_bool") -> DataFrame:
    """The rows of all searches with a booking: ``_g``, ``_chosen`` and features ``_x0``, ``_x1``, ...

    Features are taken from their mean over the search, which changes no chance
    and keeps the exponents small. The table is written grouped by search, so that
    each later sum over a search is mostly done before its shuffle.
    """
    rows = log.select(
        F.col(group).alias("_g"),
        F.coalesce(F.col(chosen), F.lit(0)).cast("double").alias("_chosen"),
        *[F.coalesce(F.expr(e).cast("double"), F.lit(0.0)).alias(f"_x{i}") for i, e in enumerate(features.values())],
    )
    xs = [f"_x{i}" for i in range(len(features))]
    means = (
        rows.groupBy("_g")
        .agg(F.sum("_chosen").alias("_bookings"), *[F.avg(x).alias(f"_mean{x}") for x in xs])
        .where(F.col("_bookings") > 0)
    )
    centred = rows.join(means, "_g").select("_g", "_chosen", *[(F.col(x) - F.col(f"_mean{x}")).alias(x) for x in xs])
    return write_table(log.sparkSession, centred, "choice_rows")


def _likelihood(rows: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood at ``w``, its gradient and its negated Hessian."""
    k = len(w)
    xs = [F.col(f"_x{i}") for i in range(k)]
    upper = [(i, j) for i in range(k) for j in range(i, k)]
    scored = rows.withColumn("_u", sum((x * float(c) for x, c in zip(xs, w)), F.lit(0.0))).withColumn("_e", F.exp("_u"))
    searches = scored.groupBy("_g").agg(
        F.sum("_chosen").alias("_b"),
        F.sum(F.col("_chosen") * F.col("_u")).alias("_bu"),
        F.sum("_e").alias("_z"),
        *[F.sum(x * F.col("_chosen")).alias(f"_c{i}") for i, x in enumerate(xs)],
        *[F.sum(x * F.col("_e")).alias(f"_m{i}") for i, x in enumerate(xs)],
        *[F.sum(xs[i] * xs[j] * F.col("_e")).alias(f"_s{i}_{j}") for i, j in upper],
    )
    b, z = F.col("_b"), F.col("_z")
    total = searches.agg(
        F.sum(F.col("_bu") - b * F.log(z)),
        *[F.sum(F.col(f"_c{i}") - b * F.col(f"_m{i}") / z) for i in range(k)],
        *[F.sum(b * (F.col(f"_s{i}_{j}") / z - F.col(f"_m{i}") * F.col(f"_m{j}") / (z * z))) for i, j in upper],
    ).first()
    if total[0] is None:
        return 0.0, np.zeros(k), np.zeros((k, k))
    information = np.zeros((k, k))
    for (i, j), value in zip(upper, total[1 + k :]):
        information[i, j] = information[j, i] = value
    return total[0], np.array(total[1 : 1 + k]), information


def choice_weights(
    log: DataFrame, features: dict[str, str] | None = None, max_steps: int = 50, tolerance: float = 1e-10
) -> DataFrame:
    """``feature, weight, std_error`` of the most likely weights.

    Steps that make the choices less likely are halved. The search ends when a
    step promises to raise the log likelihood by less than ``tolerance`` times its
    size. Features that never vary within a search get weight 0 and no error.
    """
    features = features or FEATURES
    rows = choice_rows(log, features)
    w = np.zeros(len(features))
    value, gradient, information = _likelihood(rows, w)
    for _ in range(max_steps):
        step = np.linalg.pinv(information, hermitian=True) @ gradient
        if gradient @ step <= tolerance**2 * (1 + abs(value)):
            break
        following = _likelihood(rows, w + step)
        while not following[0] >= value - tolerance * abs(value) and np.abs(step).max() > 1e-12:
            step = step / 2
            following = _likelihood(rows, w + step)
        w = w + step
        value, gradient, information = following
    varies = np.diag(information) > 0
    variance = np.diag(np.linalg.pinv(information, hermitian=True))
    errors = [float(np.sqrt(v)) if ok and v >= 0 else None for v, ok in zip(variance, varies)]
    return log.sparkSession.createDataFrame(
        list(zip(features, map(float, w), errors)), "feature string, weight double, std_error double"
    )
