"""Hard negatives: stored vectors of other labels that score almost as high as a true match.

Stored vectors lie in R-trees packed by sorting and tiling: rows are sorted by
one coordinate and cut into slices, each slice is sorted by the next coordinate
and cut again, until a piece is a leaf. Spark makes the first slices, each of
which is a tree of its own in one task. A node's box gives, per coordinate, the
smallest and greatest contribution to an inner product, so their sums bound the
scores of all vectors below it. A search opens the node with the greatest bound
first. It skips boxes that lie outside the wanted scores and stops when the
best box left is below the k-th score found; boxes that equal it are opened,
since equal scores go by smaller id.

Defined cases: vectors that are null or hold null or non-finite components,
and rows without an id or a label, take no part; short vectors count as ending
in zeros; rows with the anchor's id are never its matches; repeated rows are
matches of their own; an anchor without rows of its label has no positives,
and a positive with a negative score has no negatives. Products must fit in a
long.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.tables import written
from searchlens.llm.vectors import best_matches, exact_type, in_tiles, matrix, whole_vectors

#: Rows of a leaf and children of an inner node.
LEAF_ROWS = 256
CHILDREN = 8


def pack(vectors: np.ndarray, rows: np.ndarray, coordinates: Sequence[int]) -> list[np.ndarray]:
    """The rows in leaves: sorted and cut by the first coordinate, each slice by those that follow."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1:
        return [rows]
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    if len(coordinates) == 1:
        return np.array_split(rows, leaves)
    slices = np.array_split(rows, int(np.ceil(leaves ** (1 / len(coordinates)))))
    return [leaf for part in slices for leaf in pack(vectors, part, coordinates[1:])]


class RTree:
    """A packed R-tree over the rows of a table with ``id, label, vector, length``."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        self.vectors = matrix(rows.column("vector"))
        self.longest = float(rows.column("length").to_numpy().max())
        # As many coordinates as halve the rows into leaves, the most spread ones first.
        depth = max(1, int(np.ceil(np.log2(max(2, len(self.ids) / LEAF_ROWS)))))
        spread = np.argsort(-self.vectors.std(axis=0), kind="stable")[:depth]
        self.leaves = pack(self.vectors, np.arange(len(self.ids)), spread) if len(spread) else [np.arange(len(self.ids))]
        self.blocks: dict[type, list[np.ndarray]] = {}
        # Levels from the leaves to the root; a node's children are CHILDREN neighbours on the level below.
        low = np.array([self.vectors[leaf].min(axis=0) for leaf in self.leaves])
        high = np.array([self.vectors[leaf].max(axis=0) for leaf in self.leaves])
        self.levels = [(low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), CHILDREN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def typed(self, kind: type) -> list[np.ndarray]:
        if kind not in self.blocks:
            self.blocks[kind] = [self.vectors[leaf].astype(kind) for leaf in self.leaves]
        return self.blocks[kind]

    def best(
        self, query: np.ndarray, length: float, matches: Callable[[np.ndarray], np.ndarray], least: float, most: float, k: int
    ) -> list[tuple[int, int]]:
        """The k best (score, id) from ``least`` to ``most`` among the rows that match; equal scores by smaller id."""
        kind = exact_type(length * self.longest)
        blocks, typed = self.typed(kind), query.astype(kind)
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        # Bounds of each node's scores, by level.
        highest = [high @ up + low @ down for low, high in self.levels]
        lowest = [low @ up + high @ down for low, high in self.levels]
        found: list[tuple[int, int]] = []  # (score, -id), the worst first
        top = len(self.levels) - 1
        queue = [(-highest[top][0], top, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < (max(least, found[0][0]) if len(found) == k else least):
                break
            if lowest[level][node] > most:
                continue
            if level:
                for child in range(node * CHILDREN, min(len(highest[level - 1]), (node + 1) * CHILDREN)):
                    heapq.heappush(queue, (-highest[level - 1][child], level - 1, child))
                continue
            scores, leaf = blocks[node] @ typed, self.leaves[node]
            floor = found[0][0] if len(found) == k else least
            wanted = np.flatnonzero((scores >= max(floor, least)) & (scores <= most))
            wanted = wanted[matches(leaf[wanted])]
            order = np.lexsort((self.ids[leaf[wanted]], -scores[wanted]))[:k]
            for i in wanted[order]:
                heapq.heappush(found, (int(scores[i]), -int(self.ids[leaf[i]])))
                if len(found) > k:
                    heapq.heappop(found)
        return [(score, -number) for score, number in found]


def _search(k: int) -> Callable:
    """Searches a tile for rows with the query's label (``alike``) or with another one."""

    def index(rows: pa.Table) -> Callable:
        tree = RTree(rows)

        def find(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            asked = zip(
                matrix(queries.column("vector"), tree.vectors.shape[1]),
                queries.column("length").to_numpy(),
                *[queries.column(c).to_pylist() for c in ("id", "label", "alike", "least", "most")],
            )
            found = []
            for at, (vector, length, own, label, alike, least, most) in enumerate(asked):

                def matches(rows: np.ndarray) -> np.ndarray:
                    return ((tree.labels[rows] == label) == alike) & (tree.ids[rows] != own)

                least = -np.inf if least is None else least
                most = np.inf if most is None else most
                found += [(at, number, score) for score, number in tree.best(vector, length, matches, least, most, k)]
            return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)

        return find

    return index


def hard_negatives(
    stored: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: float = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a score window.

    Both tables have ``id, vector, label``; components are first turned into
    floor(scale * x). A negative's score is from ``least_percent`` to
    ``most_percent`` of the positive's, which keeps out the easy ones and those
    that are likelier mislabeled. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.
    """
    columns = ["id", "vector", "label"]
    rows = whole_vectors(stored.select(*columns).dropna(subset=["label"]), scale)
    # The first cut is by the first coordinate; the trees cut further by the most spread ones.
    tiles = in_tiles(rows, [F.get("vector", F.lit(0)), F.col("id")])
    unbounded = F.lit(None).cast("long")
    asked = written(
        whole_vectors(anchors.select(*columns).dropna(subset=["label"]).dropDuplicates(["id"]), scale), "anchors"
    )
    first = asked.select(
        F.col("id").alias("query"), "*", F.lit(True).alias("alike"), unbounded.alias("least"), unbounded.alias("most")
    )
    matched = best_matches(tiles, first, _search(positives), positives)
    pair = F.struct(F.col("query").alias("anchor_id"), F.col("positive_id"), F.col("positive_score"))
    windows = (
        matched.withColumnsRenamed({"id": "positive_id", "score": "positive_score"})
        .join(asked, F.col("query") == F.col("id"))
        .select(
            pair.alias("query"),
            *asked.columns,
            F.lit(False).alias("alike"),
            # The smallest and greatest whole numbers inside the window.
            F.expr(f"({least_percent} * positive_score + 99) div 100").alias("least"),
            F.expr(f"({most_percent} * positive_score) div 100").alias("most"),
        )
        .where("least <= most")
    )
    return best_matches(tiles, written(windows, "negative-windows"), _search(negatives), negatives).select(
        "query.anchor_id",
        "query.positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "query.positive_score",
        F.col("score").alias("negative_score"),
    )
