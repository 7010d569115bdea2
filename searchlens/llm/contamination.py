"""Benchmark passages found in training documents through suffix arrays.

Every piece of a partition is a shard with a suffix array of its own: the
places of its words, sorted by the words that follow. Each suffix of a
benchmark item is then looked up by binary search, which gives all places in
the shard where it occurs. Neighbouring places join into the longest matches.

The benchmark is the query set. It is taken in blocks of bounded size, one at a
time: the documents pass a block without a shuffle, and what it found is written
before the block is released and the next one is read.

Defined cases: null and wordless texts have no words and are clean; wordless
items never match; repeated items count once by their id; repeated documents
are judged alike; columns of the input named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrow import pieces, with_columns
from searchlens.llm.suffixes import as_keys, suffix_array
from searchlens.llm.tables import written

#: Words that must match in a row; a shorter item must occur whole.
WINDOW = 13
#: Text of benchmark items in one block.
BLOCK_BYTES = 16_000_000
#: A document is contaminated if at least one word in this many is hit.
WORDS_PER_HIT = 20

#: Lower-cases A-Z, keeps digits, a-z and all non-ASCII bytes, and turns the rest into spaces.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

MATCHES = "array<struct<start:int,words:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Block:
    """Suffixes of benchmark items, as rows of word numbers, and the items that hold each."""

    vocabulary: dict[bytes, int]
    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    items: list[list[str]]


def make_block(items: list[tuple[str, list[bytes]]]) -> Block:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, words in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        for i in range(max(1, len(numbers) - WINDOW + 1)):
            found.setdefault(tuple(numbers[i : i + WINDOW]), set()).add(item)
    rows = np.zeros((len(found), WINDOW), dtype=np.uint32)
    ends = np.full((len(found), WINDOW), 2**32 - 1, dtype=np.uint32)
    for i, window in enumerate(found):
        rows[i, : len(window)] = ends[i, : len(window)] = window
    length = np.array([len(w) for w in found], dtype=np.int64)
    return Block(vocabulary, as_keys(rows), as_keys(ends), length, [sorted(x) for x in found.values()])


def blocks_of(benchmark: DataFrame, block_bytes: int, item: str = "item_id", text: str = "text") -> Iterator[Block]:
    """The benchmark in blocks that end when they reach ``block_bytes`` of text."""
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")))
    held, size = [], 0
    for name, body in rows.toLocalIterator():
        if words := words_of(body.encode()):
            held.append((name, words))
            size += len(body)
        if size >= block_bytes:
            yield make_block(held)
            held, size = [], 0
    if held:
        yield make_block(held)


def search(block: Block, docs: list[list[bytes]]) -> tuple[list[list[dict]], list[list[str]]]:
    """For each document, its matches and the items that they come from."""
    get = block.vocabulary.get
    ends = np.cumsum([len(d) + 1 for d in docs])
    numbers = np.zeros(ends[-1], dtype=np.uint32)
    for words, end in zip(docs, ends, strict=True):
        numbers[end - 1 - len(words) : end - 1] = [get(w, 0) for w in words]
    places, keys = suffix_array(numbers, int(block.length.min()), WINDOW)
    left, right = np.searchsorted(keys, block.first, "left"), np.searchsorted(keys, block.last, "right")
    matches: list[list[dict]] = [[] for _ in docs]
    items: list[set[str]] = [set() for _ in docs]
    hit = np.flatnonzero(right > left)
    if not len(hit):
        return matches, [[] for _ in docs]
    start = np.concatenate([places[left[w] : right[w]] for w in hit])
    window = np.repeat(hit, (right - left)[hit])
    doc = np.searchsorted(ends, start, "right")
    for d, w in set(zip(doc.tolist(), window.tolist(), strict=True)):
        items[d].update(block.items[w])
    # Overlapping and touching matches of a document join; the gap after each text keeps documents apart.
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + block.length[window], -1)
    inside = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
    turns = np.diff(inside)
    for a, b in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist(), strict=True):
        d = int(np.searchsorted(ends, a, "right"))
        matches[d].append({"start": a - int(ends[d]) + 1 + len(docs[d]), "words": b - a})
    return matches, [sorted(x) for x in items]


def find_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add n_words, n_hit, items, matches and ``contaminated`` to the documents.

    ``matches`` gives the place and length in words of each stretch found in
    the benchmark; ``n_hit`` counts the words in them. ``keep`` names the
    columns to carry along (all by default).
    """
    results = ["n_words", "n_hit", "items", "matches", "contaminated"]
    kept = [c for c in (keep or docs.columns) if c not in results]
    found = docs.select(*dict.fromkeys([*kept, text])).withColumns(
        {"n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"), "matches": F.array().cast(MATCHES)}
    )
    schema, context = found.schema, docs.sparkSession.sparkContext
    others = [c for c in found.columns if c not in ("n_words", "items", "matches")]

    def through(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, text):
                words = [words_of(t) for t in texts]
                matches, items = search(block.value, words)
                old = batch.select(["items", "matches"]).to_pydict()
                yield with_columns(
                    batch,
                    others,
                    {
                        "n_words": pa.array([len(w) for w in words], pa.int64()),
                        "items": pa.array([a + b for a, b in zip(old["items"], items, strict=True)], pa.list_(pa.string())),
                        "matches": pa.array(
                            [a + b for a, b in zip(old["matches"], matches, strict=True)],
                            pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())])),
                        ),
                    },
                )

        return found.select(*others, "n_words", "items", "matches").mapInArrow(run, schema)

    last = None
    for block in blocks_of(benchmark, block_bytes):
        if last:
            found = written(found, "benchmark-matches")
            last.destroy()
        last = context.broadcast(block)
        found = through(last)
    if not last:
        found = through(context.broadcast(make_block([("", [b""])])))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    n_hit = F.aggregate(
        F.sort_array("matches"),
        start,
        lambda s, m: F.struct(
            (s["covered"] + F.greatest(F.lit(0), m["start"] + m["words"] - F.greatest(s["end"], m["start"]))).alias("covered"),
            F.greatest(s["end"], m["start"] + m["words"]).alias("end"),
        ),
        lambda s: s["covered"].cast("long"),
    )
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("items", F.array_sort(F.array_distinct("items")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
        .select(*kept, *results)
    )
