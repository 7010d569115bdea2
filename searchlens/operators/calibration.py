"""Booking chances from model scores: the best conversion that never falls.

Models trained on balanced samples score bookings far too high, but their order
is right. The conversion keeps that order: among all functions of the score that
never fall, it is the one closest to the labels by squared error. Such a function
is found by pooling: wherever a higher score has a lower share of positives than
its neighbour, the two are merged.

Pooling may start anywhere, so the scores of a model are dealt out in order into
cells, each cell is pooled by itself, and only the levels that remain are pooled
per model. Their shares rise from level to level, and n rows hold no more than
about n^(2/3) rising shares, mostly far fewer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.evaluation import in_cells, value_counts
from searchlens.sources.tables import write_table


def pool(values: list[float], positives: list[int], rows: list[int]) -> list[tuple[int, int, int]]:
    """Levels of rising shares over sorted values, as ``(first index, positives, rows)``."""
    levels: list[tuple[int, int, int]] = []
    for i in range(len(values)):
        first, p, n = i, int(positives[i]), int(rows[i])
        while levels and levels[-1][1] * n >= p * levels[-1][2]:
            first, p0, n0 = levels.pop()
            p, n = p + p0, n + n0
        levels.append((first, p, n))
    return levels


def _with_level(frame: pd.DataFrame, value: str) -> pd.DataFrame:
    """The frame sorted by value, with the first value and the share of each row's level."""
    frame = frame.sort_values(value, ignore_index=True)
    levels = pool(frame[value].tolist(), frame["_pos"].tolist(), frame["_n"].tolist())
    firsts = [first for first, _, _ in levels]
    sizes = [end - start for start, end in zip(firsts, [*firsts[1:], len(frame)])]
    spread = pd.Series(range(len(levels))).repeat(sizes).to_numpy()
    frame["_level"] = frame[value].to_numpy()[firsts][spread]
    frame["chance"] = pd.Series([p / n for _, p, n in levels]).to_numpy()[spread]
    return frame


def score_conversion(scores: DataFrame, out: str | None = None) -> DataFrame:
    """Table ``model_id, score, chance`` with every score that occurs, written to ``out``.

    A new score takes the chance of the greatest listed score that is not above it.
    """
    points = in_cells(value_counts(scores, "score", "label", "model_id"), "model_id").select(
        "model_id", "_cell", F.col("_v").alias("score"), "_pos", (F.col("_pos") + F.col("_neg")).alias("_n")
    )
    shape = "model_id string, score double, _pos long, _n long, _level double"
    pooled = points.groupBy("model_id", "_cell").applyInPandas(
        lambda cell: _with_level(cell, "score")[["model_id", "score", "_pos", "_n", "_level"]], shape
    )
    pooled = write_table(scores.sparkSession, pooled, "pooled_scores")
    levels = (
        pooled.groupBy("model_id", "_level")
        .agg(F.sum("_pos").alias("_pos"), F.sum("_n").alias("_n"))
        .withColumnRenamed("_level", "_first")
        .groupBy("model_id")
        .applyInPandas(
            lambda model: _with_level(model, "_first")[["model_id", "_first", "chance"]],
            "model_id string, _first double, chance double",
        )
        .withColumnRenamed("_first", "_level")
    )
    conversion = pooled.join(levels, ["model_id", "_level"]).select("model_id", "score", "chance")
    return write_table(scores.sparkSession, conversion, "score_conversion", out)
