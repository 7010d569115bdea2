"""Decision trees, forests and boosted trees that may grow deep on many rows.

A tree that tells rare bookings apart has a node for every few rows, far too
many to sum statistics for all of them over all partitions. Growing has two
phases instead:

1. While a node holds more than ``GROUP_ROWS`` rows, its split is found from
   counts per feature and bin, summed per partition and then over partitions.
   A pass handles ``PASS_NODES`` nodes at most.
2. The rows of every smaller node are brought together, and one task grows the
   whole subtree from them. All subtrees grow side by side.

Features are cut into bins once, at quantiles of a sample; a bin takes a byte.
Splits lower the variance of the target the most, which for 0/1 labels is the
same as lowering the Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Nodes of at most so many rows are grown by one task.
GROUP_ROWS = 500_000
#: Most nodes whose splits are found in one pass over all rows.
PASS_NODES = 256
#: About so many rows tell where to cut the features into bins.
SAMPLE_ROWS = 20_000
#: Counts held at a time while a task grows a subtree.
CELLS = 500_000

ROWS = "bins binary, label double, margin double, draw double"
NODE_FIELDS = {
    "tree": "int32", "feature": "int32", "bin": "int32", "left": "int32",
    "value": "float64", "impurity": "float64", "gain": "float64",
}
SQL_TYPES = {"int32": "int", "float64": "double"}


@dataclass(frozen=True)
class Growth:
    """How trees grow: bins per feature, depth, and what differs between single trees, forests and boosting."""

    bins: int
    depth: int
    trees: int = 1
    #: Features tried at each split; all when None.
    tried: int | None = None
    seed: int = 42
    boosted: bool = False


Nodes = dict[str, np.ndarray]


# --- rows in bins ----------------------------------------------------------------------


def cut_points(sample: np.ndarray, bins: int) -> list[np.ndarray]:
    """Thresholds of every feature: between all its values if they are few, else at quantiles."""
    cuts = []
    for column in sample.T:
        values, counts = np.unique(column, return_counts=True)
        middles = (values[:-1] + values[1:]) / 2
        if len(values) > bins:
            wanted = np.arange(1, bins) * (len(column) / bins)
            middles = middles[np.unique(np.minimum(np.searchsorted(np.cumsum(counts), wanted), len(middles) - 1))]
        cuts.append(middles)
    return cuts


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    """A row of bytes for each row of the matrix."""
    offsets = np.arange(len(rows) + 1, dtype="int32") * rows.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def binned_rows(df: DataFrame, features_col: str, label_col: str, cuts: list[np.ndarray], draw: Column) -> DataFrame:
    """The rows with a byte per feature, their label, a margin of 0 and ``draw``."""

    def to_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                bins = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)]).astype("uint8")
                margin = pa.array(np.zeros(len(x)))
                yield pa.RecordBatch.from_arrays([_binary(bins), batch.column(1), margin, batch.column(2)], ROW_NAMES)

    rows = df.select(vector_to_array(features_col).alias("x"), F.col(label_col).cast("double").alias("y"), draw.alias("draw"))
    return rows.mapInArrow(to_bins, ROWS)


ROW_NAMES = [field.split()[0] for field in ROWS.split(", ")]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a partition joined to blocks of many rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= GROUP_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _bytes(table: pa.Table) -> np.ndarray:
    """The binned features of a table, one row of the matrix per feature."""
    parts = []
    for chunk in table.column("bins").chunks:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], dtype="int32")[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(chunk.buffers()[2], dtype="uint8")[ends[0] : ends[-1]].reshape(len(chunk), -1))
    return np.ascontiguousarray(np.concatenate(parts).T)


def _statistics(table: pa.Table, growth: Growth, tree: int) -> np.ndarray:
    """Weight, weighted target and weighted squared target of each row, for one tree."""
    label, margin, draw = (table.column(c).to_numpy() for c in ("label", "margin", "draw"))
    if growth.boosted:
        # Labels are -1 and 1; the first tree learns them, later ones the slope of the log loss.
        target = np.where(np.isnan(margin), label, 4.0 * label / (1.0 + np.exp(2.0 * label * np.nan_to_num(margin))))
        return np.stack([np.ones(len(label)), target, target**2])
    if growth.trees == 1:
        return np.stack([np.ones(len(label)), label])
    # A row's number of copies in a bootstrap sample is Poisson distributed with mean 1.
    share = np.modf((draw + 1.0) * (7919.0 + 104729.0 * (tree + 1)))[0]
    copies = np.searchsorted(np.cumsum(np.exp(-1.0) / np.array([1, 1, 2, 6, 24, 120, 720, 5040])), share)
    return np.stack([copies.astype(float), copies * label])


# --- splits ----------------------------------------------------------------------------


def _histogram(x: np.ndarray, rows: np.ndarray, slot: np.ndarray, stats: np.ndarray, slots: int, bins: int) -> np.ndarray:
    """Weight and weighted target per feature, node and bin."""
    found = np.empty((2, len(x), slots * bins))
    start, weight, target = slot * bins, stats[0][rows], stats[1][rows]
    alike, hit = bool((weight == 1).all()), np.flatnonzero(target)
    target = target[hit]
    for j, feature in enumerate(x):
        at = start + feature[rows]
        found[0, j] = np.bincount(at, None if alike else weight, slots * bins)
        found[1, j] = np.bincount(at[hit], target, slots * bins)
    return found.reshape(2, len(x), slots, bins)


def best_splits(histogram: np.ndarray, tried: int | None, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Feature (-1 for none), last bin of the left side and gain of the best split of every node."""
    below = np.cumsum(histogram, axis=-1)
    total = below[..., -1:]
    (n, s), (all_n, all_s) = below[..., :-1], total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s**2 / n + (all_s - s) ** 2 / (all_n - n) - all_s**2 / all_n
    gain[~((n > 0) & (n < all_n))] = 0.0
    cut = gain.argmax(-1)
    most = np.take_along_axis(gain, cut[..., None], -1)[..., 0]
    if tried is not None:
        order = draw.random(most.shape).argsort(0).argsort(0)
        most = np.where(order < tried, most, 0.0)
    feature = most.argmax(0)
    node = np.arange(len(feature))
    gain = most[feature, node]
    return np.where(gain > 1e-9, feature, -1), cut[feature, node], gain / np.maximum(all_n[0, :, 0], 1e-300)


def _no_nodes(count: int, tree: int) -> Nodes:
    nodes = {name: np.zeros(count, dtype=kind) for name, kind in NODE_FIELDS.items()}
    nodes["tree"][:] = tree
    nodes["feature"][:] = nodes["left"][:] = -1
    return nodes


def grow_subtree(x: np.ndarray, stats: np.ndarray, depth: int, growth: Growth, tree: int, seed: int) -> Nodes:
    """All nodes below and including one that holds the given rows, level by level; its children stand side by side."""
    draw = np.random.default_rng([growth.seed, tree, seed])
    rows = np.flatnonzero(stats[0] > 0)
    slot = np.zeros(len(rows), dtype="int64")
    levels, count, first = [], 1, 0
    for level in range(depth + 1):
        nodes = _no_nodes(count, tree)
        sums = np.stack([np.bincount(slot, s[rows], count) for s in stats])
        # For 0/1 labels the sum of squares is the sum.
        mean, square = sums[1] / sums[0], sums[-1] / sums[0]
        nodes["value"], nodes["impurity"] = mean, np.maximum(square - mean**2, 0.0)
        levels.append(nodes)
        mixed = np.flatnonzero(nodes["impurity"] > 1e-12)
        if level == depth or not len(mixed):
            break
        place = np.full(count, -1)
        place[mixed] = np.arange(len(mixed))
        slot = place[slot]
        rows, slot = rows[slot >= 0], slot[slot >= 0]
        order = np.argsort(slot, kind="stable")
        rows, slot = rows[order], slot[order]
        step = max(1, CELLS // (len(x) * growth.bins))
        for start in range(0, len(mixed), step):
            some = mixed[start : start + step]
            low, high = np.searchsorted(slot, [start, start + len(some)])
            counts = _histogram(x, rows[low:high], slot[low:high] - start, stats, len(some), growth.bins)
            nodes["feature"][some], nodes["bin"][some], nodes["gain"][some] = best_splits(counts, growth.tried, draw)
        split = np.flatnonzero(nodes["feature"] >= 0)
        if not len(split):
            break
        first += count
        nodes["left"][split] = first + 2 * np.arange(len(split))
        node = mixed[slot]
        rows, node = rows[nodes["feature"][node] >= 0], node[nodes["feature"][node] >= 0]
        right = x[nodes["feature"][node], rows] > nodes["bin"][node]
        slot, count = nodes["left"][node] - first + right, 2 * len(split)
    return {name: np.concatenate([n[name] for n in levels]) for name in NODE_FIELDS}


def leaf_of(nodes: Nodes, x: np.ndarray, root: int = 0, at: str = "bin") -> np.ndarray:
    """The leaf that each row falls into; ``x`` holds bins, or values when ``at`` is ``threshold``."""
    leaf = np.full(x.shape[1], root)
    moving = np.arange(x.shape[1])
    while len(moving):
        here = leaf[moving]
        inner = nodes["feature"][here] >= 0
        moving, here = moving[inner], here[inner]
        leaf[moving] = nodes["left"][here] + (x[nodes["feature"][here], moving] > nodes[at][here])
    return leaf


# --- growing on all rows ---------------------------------------------------------------


def _split_large_nodes(rows: DataFrame, tops: list[Nodes], large: list[tuple[int, int]], growth: Growth) -> list[np.ndarray]:
    """Weight and weighted target per feature and bin of some leaves ``(tree, node)``, over all rows.

    Cells come without zeros; the last ones hold each leaf's sum of squares.
    """

    def per_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = 0.0, np.zeros(len(large))
        for table in _blocks(batches):
            x = _bytes(table)
            for tree in sorted({t for t, _ in large}):
                place = np.full(len(tops[tree]["feature"]), -1)
                for k, (t, node) in enumerate(large):
                    if t == tree:
                        place[node] = k
                slot = place[leaf_of(tops[tree], x)]
                inside = np.flatnonzero(slot >= 0)
                stats = _statistics(table, growth, tree)
                total = total + _histogram(x, inside, slot[inside], stats, len(large), growth.bins)
                squares += np.bincount(slot[inside], stats[-1][inside], len(large))
        if not np.isscalar(total):
            flat = np.hstack([total.reshape(2, -1), [squares, squares]])
            cells = np.flatnonzero(flat[0])
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (cells, flat[0, cells], flat[1, cells])], ["cell", "n", "s"])

    sums = rows.mapInArrow(per_partition, "cell long, n double, s double").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return [c.to_numpy() for c in sums.toArrow().columns]


def grow_trees(rows: DataFrame, count: int, features: int, growth: Growth) -> Nodes:
    """``growth.trees`` trees over ``count`` binned rows. The first nodes are the trees' roots."""
    tops = [_no_nodes(1, t) for t in range(growth.trees)]
    depths, sizes = [{0: 0} for _ in tops], [{0: float(count)} for _ in tops]
    draw = np.random.default_rng(growth.seed)
    closed: set[tuple[int, int]] = set()
    while True:
        large = [
            (t, node) for t, leaves in enumerate(sizes) for node, n in leaves.items()
            if n > GROUP_ROWS and (t, node) not in closed
        ][:PASS_NODES]
        if not large:
            break
        cells, n, s = _split_large_nodes(rows, tops, large, growth)
        sums = np.zeros((2, (features * growth.bins + 1) * len(large)))
        sums[:, cells] = n, s
        histogram = sums[:, : -len(large)].reshape(2, features, len(large), growth.bins)
        for k, ((t, node), feature, cut, gain) in enumerate(zip(large, *best_splits(histogram, growth.tried, draw))):
            weight, target = histogram[:, 0, k].sum(-1)
            top, depth = tops[t], depths[t][node]
            top["value"][node] = mean = target / weight
            top["impurity"][node] = max(sums[0, k - len(large)] / weight - mean**2, 0.0)
            if feature < 0 or depth == growth.depth:
                closed.add((t, node))
                continue
            left = len(top["feature"])
            top["feature"][node], top["bin"][node], top["gain"][node], top["left"][node] = feature, cut, gain, left
            tops[t] = {name: np.concatenate([top[name], more]) for name, more in _no_nodes(2, t).items()}
            below = histogram[0, feature, k, : cut + 1].sum()
            del sizes[t][node]
            sizes[t] |= {left: below, left + 1: weight - below}
            depths[t] |= {left: depth + 1, left + 1: depth + 1}
    return _joined(tops, _grow_small_nodes(rows, tops, depths, closed, growth))


def _grow_small_nodes(
    rows: DataFrame, tops: list[Nodes], depths: list[dict[int, int]], closed: set[tuple[int, int]], growth: Growth
) -> pa.Table:
    """The subtree below every leaf that is not closed, each grown by one task from the rows of its leaf."""

    def with_leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not batch.num_rows:
                continue
            x = _bytes(table)
            for t, top in enumerate(tops):
                leaf = leaf_of(top, x)
                kept = _statistics(table, growth, t)[0] > 0
                kept &= ~np.isin(leaf, [node for tree, node in closed if tree == t])
                chosen = table.append_column("tree", pa.array(np.full(len(leaf), t, dtype="int32")))
                chosen = chosen.append_column("leaf", pa.array(leaf.astype("int32"))).filter(pa.array(kept))
                yield from chosen.combine_chunks().to_batches()

    def grow(table: pa.Table) -> pa.Table:
        tree, leaf = table.column("tree")[0].as_py(), table.column("leaf")[0].as_py()
        stats = _statistics(table, growth, tree)
        nodes = grow_subtree(_bytes(table), stats, growth.depth - depths[tree][leaf], growth, tree, leaf)
        nodes |= {"leaf": np.full(len(nodes["tree"]), leaf, dtype="int32")}
        return pa.table({name: pa.array(v) for name, v in nodes.items()})

    schema = ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in NODE_FIELDS.items())
    dealt = rows.mapInArrow(with_leaf, f"{ROWS}, tree int, leaf int")
    return dealt.groupBy("tree", "leaf").applyInArrow(grow, f"{schema}, leaf int").toArrow()


def _joined(tops: list[Nodes], grown: pa.Table) -> Nodes:
    """One node table: the trees' roots first, then the other nodes; ``left`` points into the whole table."""
    columns = {name: grown.column(name).to_numpy().copy() for name in [*NODE_FIELDS, "leaf"]}
    starts = np.flatnonzero(np.diff(columns["tree"], prepend=-1) | np.diff(columns["leaf"], prepend=-1))
    # Top nodes: root t at t, node k > 0 of tree t from offsets[t] + k on.
    offsets = len(tops) - 1 + np.concatenate([[0], np.cumsum([len(t["tree"]) - 1 for t in tops])])
    whole = {name: np.concatenate([[t[name][0] for t in tops], *[t[name][1:] for t in tops]]) for name in NODE_FIELDS}
    inner = whole["left"] >= 0
    whole["left"][inner] += offsets[whole["tree"][inner]]
    size = len(whole["tree"])
    lengths = np.diff(np.append(starts, len(columns["tree"])))
    # A subtree's first node takes the place of its leaf, the others follow at the end.
    moved = np.repeat(size - 1 + starts - np.arange(len(starts)), lengths)
    columns["left"] = np.where(columns["left"] >= 0, columns["left"] + moved, -1)
    tree, leaf = columns["tree"][starts], columns["leaf"][starts]
    place = np.where(leaf == 0, tree, offsets[tree] + leaf)
    rest = np.ones(len(columns["tree"]), dtype=bool)
    rest[starts] = False
    for name, kind in NODE_FIELDS.items():
        whole[name][place] = columns[name][starts]
        whole[name] = np.concatenate([whole[name], columns[name][rest]]).astype(kind)
    return whole


# --- estimators ------------------------------------------------------------------------


class _TreeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between root and leaf", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins per feature, at most 256", TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "trees of a forest, or rounds of boosting", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "weight of every boosted tree after the first; 0 for no boosting", TypeConverters.toFloat)


class TreeClassifier(Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Two-class Gini tree; a forest with several trees, boosted trees with a ``stepSize``.

    Trees of a forest each see a bootstrap sample and try the square root of
    the number of features at a split. Boosting lowers the log loss.
    """

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction",
        maxDepth=5, maxBins=32, numTrees=1, stepSize=0.0, seed=42,
    ):
        super().__init__()
        self._setDefault(maxDepth=5, maxBins=32, numTrees=1, stepSize=0.0, seed=42)
        self._set(**self._input_kwargs)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def _fit(self, df: DataFrame) -> "TreeModel":
        x, y, bins, seed = self.getFeaturesCol(), self.getLabelCol(), self.getOrDefault("maxBins"), self.getSeed()
        trees, step = self.getOrDefault("numTrees"), self.getOrDefault("stepSize")
        if not 2 <= bins <= 256:
            raise ValueError(f"maxBins must lie between 2 and 256, not {bins}")
        count = df.count()
        if not count:
            raise ValueError("no rows to learn from")
        drawn = df if count <= SAMPLE_ROWS else df.sample(SAMPLE_ROWS / count, seed)
        cuts = cut_points(_matrix(drawn.select(vector_to_array(x).alias("x")).toArrow().column("x").combine_chunks()), bins)
        label = F.col(y).cast("double")
        labeled = df.select(x, (2 * label - 1 if step else label).alias("_y"))
        # Only the bootstrap samples of a forest need random numbers.
        draw = F.rand(seed) if trees > 1 and not step else F.lit(0.0)
        rows = binned_rows(labeled, x, "_y", cuts, draw).persist()
        growth = Growth(bins, self.getOrDefault("maxDepth"), 1 if step else trees, seed=seed, boosted=step > 0)
        if step:
            nodes = _boost(rows, count, len(cuts), growth, trees, step)
        else:
            tried = None if trees == 1 else int(np.ceil(np.sqrt(len(cuts))))
            nodes = grow_trees(rows, count, len(cuts), replace(growth, tried=tried))
            rows.unpersist()
            # A Gini impurity is twice the variance of a 0/1 label.
            nodes["impurity"], nodes["gain"] = 2 * nodes["impurity"], 2 * nodes["gain"]
        nodes["prediction"] = nodes["value"] if step else (nodes["value"] > 0.5).astype(float)
        inner = nodes["feature"] >= 0
        nodes["threshold"] = np.zeros(len(inner))
        nodes["threshold"][inner] = [cuts[f][b] for f, b in zip(nodes["feature"][inner], nodes["bin"][inner])]
        model = TreeModel(**{p.name: v for p, v in self.extractParamMap().items()})
        model.nodes = nodes
        return model


def _boost(rows: DataFrame, count: int, features: int, growth: Growth, rounds: int, step: float) -> Nodes:
    """Trees that each learn what the sum of the earlier ones still gets wrong."""

    def with_tree(nodes: Nodes | None, weight: float) -> Callable:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in (pa.Table.from_batches([b]) for b in batches if b.num_rows):
                margin = np.full(table.num_rows, np.nan)
                if nodes is not None:
                    margin = np.nan_to_num(table.column("margin").to_numpy())
                    margin = margin + weight * nodes["value"][leaf_of(nodes, _bytes(table))]
                yield from table.set_column(2, "margin", pa.array(margin)).combine_chunks().to_batches()

        return add

    grown: list[Nodes] = []
    held = rows
    for k in range(rounds):
        added = with_tree(grown[-1] if grown else None, 1.0 if k == 1 else step)
        now = held.mapInArrow(added, ROWS).persist()
        grown.append(grow_trees(now, count, features, replace(growth, seed=growth.seed + k)))
        held.unpersist()
        held = now
    held.unpersist()
    # Roots first, as for a forest.
    starts = rounds - 1 + np.concatenate([[0], np.cumsum([len(n["tree"]) - 1 for n in grown])])
    for k, nodes in enumerate(grown):
        nodes["tree"][:] = k
        nodes["left"] = np.where(nodes["left"] >= 0, nodes["left"] + starts[k], -1).astype("int32")
    return {name: np.concatenate([[n[name][0] for n in grown], *[n[name][1:] for n in grown]]).astype(kind) for name, kind in NODE_FIELDS.items()}


class TreeModel(Model, _TreeParams, MLReadable, MLWritable):
    """Chance of class 1 as ``probability``, and the class: 1 from a chance above 0.5."""

    @keyword_only
    def __init__(
        self, featuresCol="features", labelCol="label", predictionCol="prediction",
        maxDepth=5, maxBins=32, numTrees=1, stepSize=0.0, seed=42,
    ):
        super().__init__()
        self._set(**self._input_kwargs)
        self.nodes: Nodes | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        nodes = {name: self.nodes[name] for name in ("feature", "threshold", "left", "value")}
        trees, step = self.getOrDefault("numTrees"), self.getOrDefault("stepSize")

        def chance(features: pa.Array) -> pa.Array:
            if not len(features):
                return pa.array([], pa.float64())
            x = np.ascontiguousarray(_matrix(features).T)
            values = [nodes["value"][leaf_of(nodes, x, t, "threshold")] for t in range(trees)]
            if not step:
                return pa.array(sum(values) / trees)
            margin = values[0] + step * sum(values[1:])
            return pa.array(0.5 * (1.0 + np.tanh(margin)))

        scored = df.withColumn("probability", F.arrow_udf(chance, "double")(vector_to_array(self.getFeaturesCol())))
        return scored.withColumn(self.getPredictionCol(), (F.col("probability") > 0.5).cast("double"))

    def write(self) -> MLWriter:
        return _TreeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreeReader()


class _TreeWriter(MLWriter):
    def __init__(self, instance: TreeModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        nodes = self.instance.nodes
        table = pa.table({"id": pa.array(np.arange(len(nodes["tree"]))), **{name: pa.array(v) for name, v in nodes.items()}})
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/data")


class _TreeReader(MLReader):
    def load(self, path: str) -> TreeModel:
        spark = SparkSession.getActiveSession()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = TreeModel()
        DefaultParamsReader.getAndSetParams(model, metadata)
        model._resetUid(metadata["uid"])
        table = spark.read.parquet(f"{path}/data").toArrow().sort_by("id")
        model.nodes = {name: table.column(name).to_numpy() for name in [*NODE_FIELDS, "prediction", "threshold"]}
        return model
