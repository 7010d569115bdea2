"""Exact search for the vectors with the greatest inner products, by buckets of equal length.

Stored vectors are grouped by length, the longest first. A query that already
knows k scores needs only vectors whose product can reach the k-th of them,
which is a cosine of at least ``score / (query length * bucket length)``. This
local threshold decides, per query and bucket:

* above 1, the bucket is not searched at all;
* near 1, few vectors point the right way, and those are found by coordinates:
  for a cosine of t, each coordinate must lie in an interval around the
  query's, and sorted coordinates give the rows inside;
* otherwise the bucket's rows are searched down to the length that can still
  reach the score.

All remaining products are computed exactly.

Defined cases: vectors that are null or hold null or non-finite components,
and rows without an id, take no part; short vectors count as ending in zeros;
a row is never a match of a query with its own id; repeated rows are matches
of their own; equal scores go by smaller id; without stored rows there are no
matches. Products must fit in a long.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.tables import written
from searchlens.llm.vectors import SLACK, best_matches, exact_type, in_tiles, matrix, whole_vectors

#: Products held at once in a task.
PRODUCTS = 1 << 22
#: Coordinates compared before products are computed.
FOCUS = 3
#: Coordinates are used if they leave at most this share of the rows that the length leaves.
COORDINATE_SHARE = 0.05


class _Bucket:
    """A bucket's rows, longest first, with their coordinates in sorted order where a query needs them."""

    def __init__(self, rows: pa.Table, k: int):
        lengths = rows.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        self.k, self.lengths = k, lengths[order]
        self.ids = rows.column("id").to_numpy()[order]
        self.vectors = matrix(rows.column("vector"))[order]
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, np.ndarray] = {}
        self.typed: dict[type, np.ndarray] = {}

    def by_coordinate(self, query: np.ndarray, cosine: float, most: int) -> np.ndarray | None:
        """Rows that may have this cosine with the unit vector ``query``; None if they are too many."""
        wide = np.sqrt(max(0.0, 1 - cosine * cosine))
        rows = None
        for f in np.argsort(-np.abs(query))[:FOCUS]:
            across = wide * np.sqrt(max(0.0, 1 - query[f] ** 2))
            low = -1.0 if -query[f] >= cosine else cosine * query[f] - across
            high = 1.0 if query[f] >= cosine else cosine * query[f] + across
            if rows is None:
                if f not in self.sorted:
                    self.sorted[f] = np.argsort(self.units[:, f], kind="stable")
                order = self.sorted[f]
                start, end = np.searchsorted(self.units[:, f], [low - SLACK, high + SLACK], sorter=order)
                if end - start > most:
                    return None
                rows = order[start:end]
            else:
                rows = rows[(self.units[rows, f] >= low - SLACK) & (self.units[rows, f] <= high + SLACK)]
        return rows

    def find(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = matrix(queries.column("vector"), self.vectors.shape[1])
        lengths = queries.column("length").to_numpy()
        least = queries.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
        own = queries.column("id").to_numpy()
        kind = exact_type(float(lengths.max(initial=0)) * float(self.lengths.max(initial=0)))
        if kind not in self.typed:
            self.typed[kind] = self.vectors.astype(kind)
        rows, found, by_length = self.typed[kind], [], []
        reach = np.where(least > 0, least / np.maximum(lengths, 1e-300) * (1 - SLACK), 0)
        deepest = np.searchsorted(-self.lengths, -reach, side="right")
        for i, (score, depth) in enumerate(zip(least, deepest)):
            near = None
            if score > 0 and depth:
                cosine = min(1.0, reach[i] / self.lengths[0])
                near = self.by_coordinate(vectors[i] / lengths[i], cosine, int(COORDINATE_SHARE * depth))
            if near is not None:
                scores = rows[near] @ vectors[i].astype(kind)
                found.append(self.best(scores[None], self.ids[near], own[i : i + 1], least[i : i + 1], np.array([i])))
            elif depth:
                by_length.append(i)
        by_length = np.array(sorted(by_length, key=lambda i: deepest[i]), dtype=np.int64)
        step = max(1, PRODUCTS // max(1, len(rows)))
        for start in range(0, len(by_length), step):
            at = by_length[start : start + step]
            depth = deepest[at].max()
            scores = vectors[at].astype(kind) @ rows[:depth].T
            found.append(self.best(scores, self.ids[:depth], own[at], least[at], at))
        if not found:
            return (np.empty(0, np.int64),) * 3
        return tuple(np.concatenate(column) for column in zip(*found))

    def best(self, scores: np.ndarray, ids: np.ndarray, own: np.ndarray, least: np.ndarray, at: np.ndarray):
        """The k best of each query's scores, as (place, id, score)."""
        wanted = (scores >= least[:, None]) & (ids != own[:, None])
        if scores.shape[1] > 2 * self.k:
            # One more than k, since the query's own row may be among them.
            kth = np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
            wanted &= scores >= kth[:, None]
        i, j = np.nonzero(wanted)
        order = np.lexsort((ids[j], -scores[i, j], i))
        i, j = i[order], j[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        i, j = i[rank < self.k], j[rank < self.k]
        return at[i], ids[j], scores[i, j].astype(np.int64)


def _search(k: int) -> Callable:
    return lambda rows: _Bucket(rows, k).find


def top_products(stored: DataFrame, queries: DataFrame, k: int, scale: float = 256) -> DataFrame:
    """The ``k`` rows of ``stored`` with the greatest inner product for each query: ``query, rank, id, score``.

    Both tables have ``id`` and ``vector``; components are first turned into
    floor(scale * x). ``query`` is the id of the query.
    """
    buckets = in_tiles(whole_vectors(stored.select("id", "vector"), scale), [F.desc("length"), F.col("id")])
    asked = whole_vectors(queries.select("id", "vector").dropDuplicates(["id"]), scale).select(
        F.col("id").alias("query"), "id", "vector", "length", F.lit(None).cast("long").alias("least")
    )
    return best_matches(buckets, written(asked, "vector-queries"), _search(k), k)
