"""Mixing sources to target weights by capped water-filling.

Sources get targets in proportion to their weights; a source is repeated at
most ``max_epochs`` times, and what it cannot take flows to the others by
weight. A target is then met with whole repetitions of every document plus one
more of documents drawn in a seeded order while they fit. The last documents of
that order are held back and fill what is left by their sizes, since a draw alone
may end far from the target.

Defined cases: a null source is a source of its own, last in order; null and
blank texts have size 0 and are taken with their neighbours in the draw;
repeated rows are drawn alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.tables import written

#: The draw order of a source is cut into 2**12 cells, so that no task sorts a whole source.
CELL_BITS = 12
#: So many documents at the end of each source's draw order are chosen by their sizes.
HELD_BACK = 1000


def draw_order(seed: int, *keys: Column) -> Column:
    """A seeded place in [0, 2**63) that depends only on the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source_size, weight), one row per source.

    With sources ordered by cap per weight, the water level is the largest
    level at which the source that sets it stays under its own cap.
    """
    cap, fill = F.col("_cap"), F.col("_cap") / F.col("weight")
    ordered = Window.orderBy("_fill", "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_fill", fill)
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "_level", (F.col("_total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        )
        .withColumn("_water", F.max(F.when(F.col("_level") <= F.col("_fill"), F.col("_level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(cap, F.col("_water") * F.col("weight")), cap))
        .drop("_cap", "_fill", "_total", "_level", "_water")
    )


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """One row per source: size, weight, target, whole repetitions, and which draws take one more.

    ``sized`` has the columns source, size and draw. ``weights`` repeat over
    the sources in code-point order.
    """
    cell = F.shiftright("draw", 63 - CELL_BITS)
    cells = written(
        sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size"), F.count("*").alias("docs")),
        "mix-cells",
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    totals = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    targets = (
        water_fill(totals.withColumn("weight", weight), share, max_epochs)
        .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    targets = written(targets, "mix-targets")

    # The documents held back are in the last cells; repeated rows share a draw and are taken together.
    from_last = Window.partitionBy("source").orderBy(F.desc("cell"))
    last_cells = (
        cells.withColumn("later", F.sum("docs").over(from_last) - F.col("docs"))
        .where(F.col("later") < HELD_BACK)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min("cell").alias("_cell"))
    )
    place_from_last = F.row_number().over(Window.partitionBy("_source").orderBy(F.desc("draw")))
    held_back = written(
        sized.join(last_cells, F.col("source").eqNullSafe(F.col("_source")) & (cell >= F.col("_cell")))
        .groupBy("_source", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("place", place_from_last)
        .where(F.col("place") <= HELD_BACK)
        .select(F.col("_source").alias("_held_source"), "draw", "size"),
        "mix-held-back",
    )

    # The cell in which the running size of the source passes the rest.
    up_to = Window.partitionBy("source").orderBy("cell")
    edges = (
        cells.withColumn("upto", F.sum("cell_size").over(up_to))
        .join(targets.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("rest") >= 0.5) & (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("cell_size") < F.col("rest")))
        .select("_source", F.col("cell").alias("_cell"), (F.col("rest") - F.col("upto") + F.col("cell_size")).alias("left"))
    )
    # Inside that cell, documents count while they fit.
    in_order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    upto, fits = F.col("upto"), F.col("upto") <= F.col("left")
    limits = (
        sized.withColumn("cell", cell)
        .join(edges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")))
        .withColumn("upto", F.sum("size").over(in_order))
        .groupBy("_source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("draw"))), F.shiftleft(F.first("cell"), 63 - CELL_BITS) - 1).alias("limit"),
            (F.first("left") - F.coalesce(F.max(F.when(fits, upto)), F.lit(0))).alias("gap"),
        )
    )
    # The draw ends where the documents held back begin.
    held_sizes = held_back.groupBy("_held_source").agg(F.min("draw").alias("first"), F.sum("size").alias("held_size"))
    reached = F.col("limit") >= F.col("first")
    limits = written(
        limits.join(held_sizes, F.col("_source").eqNullSafe(F.col("_held_source")))
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select(
            "_source",
            F.when(reached, F.col("first") - 1).otherwise(F.col("limit")).alias("limit"),
            F.when(reached, F.col("rest") - F.col("source_size") + F.col("held_size")).otherwise(F.col("gap")).alias("gap"),
        ),
        "mix-limits",
    )
    # Of the documents held back, the largest that still fit fill the gap.
    best = (
        held_back.join(limits, F.col("_held_source").eqNullSafe(F.col("_source")))
        .where((F.col("size") <= F.col("gap")) & (F.col("size") > 0))
        .select(F.col("_source").alias("_filled"), F.struct("size", "draw").alias("doc"), "gap")
    )
    fillers = best.groupBy("_filled").agg(
        F.aggregate(
            F.sort_array(F.collect_list("doc"), asc=False),
            F.struct(F.first("gap").alias("gap"), F.array().cast("array<bigint>").alias("draws")),
            lambda s, d: F.when(
                d["size"] <= s["gap"],
                F.struct((s["gap"] - d["size"]).alias("gap"), F.array_append(s["draws"], d["draw"]).alias("draws")),
            ).otherwise(s),
            lambda s: s["draws"],
        ).alias("fillers")
    )
    return written(
        targets.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(fillers, F.col("source").eqNullSafe(F.col("_filled")), "left")
        .select(
            *["source", "source_size", "weight", "target", "whole"],
            F.coalesce("limit", F.lit(-1)).alias("limit"),
            F.coalesce("fillers", F.array().cast("array<bigint>")).alias("fillers"),
        ),
        "mix-plan",
    )


def repetitions(docs: DataFrame, plan: DataFrame, draw: Column) -> DataFrame:
    """Add source_size, target and ``repeats`` to documents, whose draw must be that of the plan."""
    chosen = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    extra = (F.col("_draw") <= F.col("_limit")) | F.array_contains("_fillers", F.col("_draw"))
    return (
        docs.withColumn("_draw", draw)
        .join(chosen, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns(
            {
                "source_size": F.col("_source_size"),
                "target": F.col("_target"),
                "repeats": (F.col("_whole") + extra.cast("int")).cast("int"),
            }
        )
        .drop("_draw", *chosen.columns)
    )
