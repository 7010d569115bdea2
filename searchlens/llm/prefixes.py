"""The tree of conversation beginnings that conversations share.

Conversations that start with the same turns can share the tokens of these
turns when they are trained on or answered together. The tree has one node per
distinct sequence of first turns, and is built as a burst trie. A container
holds the conversations below one head, a node of the tree, as suffixes. It
starts as a single container below the root. Containers with many turns burst:
their suffixes move into one container per next turn. The remaining containers
are dealt out to tasks and sorted, so that a single sweep, which keeps only the
open path, closes each node after its last conversation. Burst heads are added
up from the nodes below them.

A turn is known by a digest of its role and text, so texts are read once and
never sorted or shuffled. Equal conversations are counted before they are dealt
out. A conversation's digests lie in one row, 40 bytes a turn.

Defined cases: null roles and texts count as empty ones; turns of the same
place have a fixed order that depends on nothing else; a row without a place
adds no turn, so a conversation of such rows alone ends at the root; rows
without a conversation id take no part; an empty table gives no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.tables import written
from searchlens.llm.words import count_words

#: Containers with more turns than this burst.
CONTAINER_TURNS = 10_000

#: ``head`` names the node itself where it heads a container, ``above`` the burst head over it. ``ended`` names the
#: sequence of the conversations that end at the node.
NODES = (
    "head string, above string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, ended string"
)


def _digest(*parts: Column) -> Column:
    """A digest that differs where any of the parts differs."""
    framed = [F.concat(F.octet_length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.substring(F.sha2(F.concat(*framed), 256), 1, 32)


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation as its turns' digests in order, their numbers of words, and a digest of the whole.

    ``turns`` has ``conv_id, place, role, text``. Returns ``conv_id, ids,
    words, sequence``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("place", _digest(role, text).alias("id"), count_words(text).alias("words"))
    gathered = (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), turn))).alias("turns"))
    )
    ids = F.col("turns")["id"]
    return gathered.select(
        "conv_id",
        ids.alias("ids"),
        F.col("turns")["words"].alias("words"),
        F.sha2(F.array_join(ids, ""), 256).alias("sequence"),
    )


class _Node:
    """An open node of the sweep."""

    __slots__ = ("below", "children", "convs", "ended", "leaves", "least", "saved", "words")

    def __init__(self, words: int):
        self.words, self.convs, self.least, self.ended = words, 0, None, None
        self.children, self.leaves, self.saved, self.below = 0, 0, 0, []

    def add(self, convs: int, least: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose suffixes arrive in order, the container's head among them."""
    names = [column.split()[0] for column in NODES.split(", ")]
    types = [pa.string() if column.split()[1] == "string" else pa.int64() for column in NODES.split(", ")]
    done: list[tuple] = []
    path: list[_Node] = []  # the head and the nodes open below it
    before: list[str] = []
    head = above = None
    depth = 0

    def close() -> None:
        node = path.pop()
        node.saved += (node.convs - 1) * node.words
        node.leaves = node.leaves or 1
        done.extend((None, None, *child[:2], node.least, *child[2:]) for child in node.below)
        row = (node.least, depth + len(path), node.convs, node.children, node.leaves, node.saved, node.ended)
        if path:
            parent = path[-1]
            parent.add(node.convs, node.least)
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.below.append(row)
        else:
            done.append((head, above, *row[:2], None, *row[2:]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        columns = [batch.column(c) for c in ("head", "above", "depth", "ids", "words", "convs", "least", "sequence")]
        for i in range(batch.num_rows):
            to, over, at, ids, words, convs, least, sequence = (c[i].as_py() for c in columns)
            ids, own_words = ids[at:], words[at:]
            if not path or to != head:
                while path:
                    close()
                head, above, depth, before = to, over, at, []
                path.append(_Node(words[at - 1] if at else 0))
            shared = 0
            while shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
                shared += 1
            while len(path) > shared + 1:
                close()
            path.extend(_Node(w) for w in own_words[shared:])
            path[-1].add(convs, least)
            path[-1].ended = sequence
            before = ids
            if len(done) >= 10_000:
                yield batch_of(done)
                done = []
    while path:
        close()
    yield batch_of(done)


def _burst(held: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Suffixes in containers of bounded size, and the heads that burst, one table for each depth."""
    settled, heads = None, []
    while True:
        sizes = held.groupBy("head").agg(F.sum(F.size("ids") - F.col("depth")).alias("_turns"), F.count("*").alias("_n"))
        large = written(sizes.where((F.col("_turns") > CONTAINER_TURNS) & (F.col("_n") > 1)).select("head"), "large-heads")
        if large.isEmpty():
            return held if settled is None else settled.unionByName(held), heads
        small = held.join(large, "head", "left_anti").select(*held.columns)
        settled = small if settled is None else settled.unionByName(small)
        bursting = held.join(large, "head")
        ends = F.size("ids") == F.col("depth")
        heads.append(
            bursting.groupBy("head", "above", "depth").agg(
                F.max(F.when(F.col("depth") > 0, F.try_element_at("words", F.greatest("depth", F.lit(1))))).alias("words"),
                F.sum("convs").alias("n_convs"),
                F.min("least").alias("conv_id"),
                F.max(F.when(ends, F.col("sequence"))).alias("ended"),
            )
        )
        next_turn = F.get("ids", F.col("depth"))
        held = written(
            bursting.where(~ends).withColumns(
                {"above": F.col("head"), "head": _digest(F.col("head"), next_turn), "depth": F.col("depth") + 1}
            ),
            "suffixes",
        )


def _add_up(nodes: DataFrame, heads: list[DataFrame]) -> DataFrame:
    """The burst heads with what lies below them, the deepest first."""
    columns = ["head", "above", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved", "ended"]
    tops = nodes.where("head IS NOT NULL").select(*columns)
    for burst in reversed(heads):
        below = tops.groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("_below")
        )
        own = (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))
        full = written(burst.join(below, "head").withColumn("saved", F.col("_below") + own).select(*columns), "burst-heads")
        tops = tops.unionByName(full)
    return tops


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations that ``sequences`` returned.

    A node's ``conv_id`` is the smallest conversation that starts with it,
    ``parent_conv_id`` that of its parent. ``n_leaves`` counts the nodes without
    children from it downwards, and ``saved`` the words that needn't be repeated
    there if each node is stored once. ``ended`` is the ``sequence`` of the
    conversations that end at the node, or null.
    """
    distinct = conversations.groupBy("sequence").agg(
        F.first("ids").alias("ids"),
        F.first("words").alias("words"),
        F.count("*").alias("convs"),
        F.min("conv_id").alias("least"),
    )
    root = {"head": F.lit(""), "above": F.lit(None).cast("string"), "depth": F.lit(0)}
    suffixes, heads = _burst(written(distinct.withColumns(root), "suffixes"))
    in_order = suffixes.repartition("head").sortWithinPartitions("head", "ids")
    nodes = written(in_order.mapInArrow(_sweep, NODES), "prefix-nodes")
    tops = _add_up(nodes, heads)
    parents = tops.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ended"]
    inner = nodes.where("head IS NULL").select(*columns)
    return inner.unionByName(tops.join(parents, "above", "left").select(*columns))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per sequence of the comma-joined conversation ids, which arrive in order."""
    last, digest, done = None, None, []
    for batch in batches:
        for sequence, conv_id in zip(*[batch.column(c).to_pylist() for c in ("sequence", "conv_id")]):
            if sequence == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = sequence, sha256()
            digest.update(str(conv_id).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], ["ended", "members_sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["ended", "members_sha256"])


def member_digests(conversations: DataFrame) -> DataFrame:
    """For each ``sequence``, as ``ended``, the SHA-256 of its conversations' ids, ascending and joined by commas.

    The ids stream through the digest, so any number of equal conversations fits.
    """
    members = conversations.select("sequence", "conv_id").repartition("sequence")
    return members.sortWithinPartitions("sequence", "conv_id").mapInArrow(
        _digest_members, "ended string, members_sha256 string"
    )
