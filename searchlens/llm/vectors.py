"""Searches of whole-number vectors: tiles of stored rows meet a set of queries.

Stored rows are cut, in an order that the index chooses, into tiles of bounded
size. A task holds one tile and streams the queries past it, so neither side
has to fit in memory or pass through the application. Tiles are searched in
growing rounds: each round's results raise the scores that later tiles must
reach, so later tiles return little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.tables import written

#: Most rows of a tile, about; 64 components take 33 MB.
TILE_ROWS = 1 << 16
#: A round searches this many times the tiles of all rounds before it.
GROWTH = 16
#: Lengths are rounded; bounds that use them are widened by this much.
SLACK = 1e-6

#: Finds a tile's matches. Takes the tile's rows once and returns a function from queries to
#: (place in the query batch, id, score) arrays.
Search = Callable[[pa.Table], Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]]


def scaled(vector: Column, scale: float) -> Column:
    """Whole-number components, floor(scale * x); null if the vector or one of its components is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")))


def whole_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """The rows that can be searched, with whole-number components in ``vector`` and its ``length``."""
    rows = rows.withColumn("vector", scaled(F.col("vector"), scale)).dropna(subset=["id", "vector"])
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return rows.withColumn("length", F.sqrt(squares))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; short ones end in zeros, and components from ``width`` on are left out."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    most = int(sizes.max(initial=0))
    if (sizes == most).all():
        full = flat.reshape(len(sizes), most)
    else:
        full = np.zeros((len(sizes), most), dtype=np.int64)
        full[np.arange(most) < sizes[:, None]] = flat
    if width is None or width == most:
        return full
    return np.pad(full[:, :width], ((0, 0), (0, max(0, width - most))))


def exact_type(largest_product: float) -> type:
    """The fastest number type in which products up to this size, and their partial sums, are exact."""
    if largest_product < 2.0**24:
        return np.float32
    return np.float64 if largest_product < 2.0**53 else np.int64


def in_tiles(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with ``tile``, a number that ascends in the given order, written once."""
    spark = rows.sparkSession
    rows = written(rows, "vectors")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TILE_ROWS))
    return written(rows.repartitionByRange(n, *order).withColumn("tile", F.spark_partition_id()), "vector-tiles")


def _streamed(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads tiles, each followed by its queries, and returns the matches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, find = None, [], None
        for batch in batches:
            place = batch.column("tile").to_numpy()
            asks = batch.column("query").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(place) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(place)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if place[start] != tile:
                    tile, held, find = place[start], [], None
                if not asks[start]:
                    held.append(part)
                elif held:
                    find = find or search(pa.Table.from_batches(held))
                    at, ids, scores = find(part)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("query").take(pa.array(at)), pa.array(ids), pa.array(scores.astype(np.int64))],
                        ["query", "id", "score"],
                    )

    return run


def best_matches(tiles: DataFrame, queries: DataFrame, search: Search, k: int) -> DataFrame:
    """The ``k`` best stored rows of every query: ``query, rank, id, score``; equal scores by smaller id.

    ``tiles`` has ``tile, id, vector, length`` and ``queries`` has ``query``
    (its key, of any type), ``id, vector, length`` and ``least`` (the lowest
    score wanted, or null); both may have further columns for the index.
    ``search`` need only return the ``k`` best of a tile. A tile whose longest
    vector can't reach a query's lowest wanted score is skipped.
    """
    top = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    bounds = written(tiles.groupBy("tile").agg(F.max("length").alias("_longest")), "tile-bounds")
    n = (bounds.agg(F.max("tile")).first()[0] or 0) + 1
    kind = queries.schema["query"].dataType.simpleString()
    in_reach = F.col("least").isNull() | (F.col("least") <= F.col("length") * F.col("_longest") * (1 + SLACK))
    asked, found, first = queries, None, 0
    while first < n:
        end = min(n, max(1, first * (GROWTH + 1)))
        in_round = F.col("tile").between(first, end - 1)
        # Every query meets every tile in reach: blocks of stored rows, not pairs of rows.
        sent = asked.join(F.broadcast(bounds.where(in_round)), in_reach).drop("_longest")
        rows = tiles.where(in_round).unionByName(sent, allowMissingColumns=True)
        dealt = rows.repartition(end - first, "tile").sortWithinPartitions("tile", F.col("query").isNotNull())
        new = dealt.mapInArrow(_streamed(search), f"query {kind}, id long, score long")
        if found is not None:
            new = new.unionByName(found.drop("rank"))
        found = written(new.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k), "best-matches")
        reached = found.where(F.col("rank") == k).select("query", F.col("score").alias("_reached"))
        asked = queries.join(reached, "query", "left").withColumn("least", F.greatest("least", "_reached")).drop("_reached")
        first = end
    return found.select("query", "rank", "id", "score")
