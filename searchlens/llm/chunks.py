"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the text, and a word ends a chunk where the hash is the
smallest of its neighbourhood. Boundaries so depend on the nearby words alone:
an insertion shifts no boundary further on, and equal passages fall into equal
chunks wherever they stand. Chunks that follow each other and together hold at
least ``MIN_WORDS`` words form a passage. Passages are compared by digest: the
first one stays, and a later one goes, as one earlier document holds all of it in
the same order. Shorter runs of words recur in any language and are left alone.

With these settings every passage of over 50 words is found, and none under
``MIN_WORDS`` is touched; in between it depends on where its chunks end.

Defined cases: null texts stay null and blank ones unchanged; rows of one key
count as one document, which keeps repeats of itself; rows without a key stay as
they are; an empty table gives no rows; input columns named like a result are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from searchlens.llm.arrow import pieces, with_columns
from searchlens.llm.tables import written

#: A chunk ends where the hash is smallest among this many words on either side.
REACH = 2
#: Shortest run of repeated words that is removed.
MIN_WORDS = 32

#: One random 64-bit number per byte value drives the rolling hash.
GEAR = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
#: An odd number whose powers tell the places of chunks in a passage apart.
STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\x0b\f\r")] = True


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 gear numbers, each shifted by four bits per step back."""
    rolled, step = GEAR[data], 1
    while step < 16:
        older = np.zeros_like(rolled)
        older[step:] = rolled[:-step] << np.uint64(4 * step)
        rolled, step = rolled + older, step * 2
    return rolled


def cut(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the chunks of a text end, and the number of words in each.

    A chunk runs from the end of the one before it through a last word, so the
    chunks cover the text; white space after the last word joins the last one.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    space = _SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True))
    if not len(ends):
        return ends, ends
    weight = gear_hash(data)[ends]
    padded = np.concatenate([np.full(REACH, 2**64 - 1, np.uint64), weight, np.full(REACH, 2**64 - 1, np.uint64)])
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)
    last = np.flatnonzero(weight == around.min(axis=1))
    last = np.unique(np.append(last, len(ends) - 1))
    stops = ends[last] + 1
    stops[-1] = len(text)
    return stops, np.diff(last, prepend=-1)


def _digests(text: bytes, stops: np.ndarray) -> np.ndarray:
    """Digest of each chunk's words, white space aside."""
    starts = [0, *stops[:-1].tolist()]
    found = [xxh3_64_intdigest(b" ".join(text[a:b].split())) for a, b in zip(starts, stops.tolist(), strict=True)]
    return np.array(found, dtype=np.uint64)


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first chunk and end of the shortest passages from each chunk on and up to each chunk.

    Both are needed to cover a repeated run of chunks from its first to its last.
    """
    stops, words = cut(text)
    total = np.append(0, np.cumsum(words))
    if total[-1] < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    onward = np.searchsorted(total, total + MIN_WORDS)
    first = np.flatnonzero(onward < len(total))
    end = np.flatnonzero(total >= MIN_WORDS)
    back = np.searchsorted(total, total[end] - MIN_WORDS, side="right") - 1
    other = onward[back] != end
    first, end = np.append(first, back[other]), np.append(onward[first], end[other])
    # Digests weighted by powers of an odd number: the sum tells the order, and dividing by the first power the place.
    power = np.cumprod(np.full(len(stops), STEP, np.uint64))
    rolled = np.append(np.uint64(0), np.cumsum(_digests(text, stops) * power, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(stops), pow(int(STEP), -1, 2**64), np.uint64))
    return ((rolled[end] - rolled[first]) * inverse[first]).view(np.int64), first.astype(np.int32), end.astype(np.int32)


def passage_table(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """(columns, digest, start, stop), one row per passage; start and stop count chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            found = [passages(t) for t in texts]
            row = pa.array(np.repeat(np.arange(len(texts)), [len(digests) for digests, _, _ in found]))
            new = {c: pa.array(np.concatenate(x)) for c, x in zip(("digest", "start", "stop"), zip(*found, strict=True), strict=True)}
            yield with_columns(batch.select(columns).take(row), columns, new)

    fields = [T.StructField("digest", T.LongType()), T.StructField("start", T.IntegerType())]
    schema = T.StructType([*[docs.schema[c] for c in columns], *fields, T.StructField("stop", T.IntegerType())])
    return docs.select(*columns, text).mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(_id, _text, _drop, _sources) for documents with repeated passages; ``_drop`` lists their first chunks and ends."""
    named = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull())
    # Computed for both uses, as the table would take more disk than the texts.
    found = passage_table(named, [key, "_hash"], text)
    first = (
        found.groupBy("digest")
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("digest", "first")
    )
    # Written, so that the join deals out both sides itself and can split a frequent digest.
    later = found.join(written(first, "first-owners"), "digest").where(F.col(key) > F.col("first"))
    return later.groupBy(F.col(key).alias("_id"), F.col("_hash").alias("_text")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_drop"), F.array_sort(F.collect_set("first")).alias("_sources")
    )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without repeated passages, with ``n_removed`` words and ``repeats_of``, the documents that keep them."""
    docs = docs.drop("n_removed", "repeats_of")
    columns = docs.columns
    hashed = docs.withColumn("_hash", F.hash(text))
    found = written(repeated_passages(hashed, key, text), "repeats")
    same = (hashed[key] == found["_id"]) & (hashed["_hash"] == found["_text"])
    marked = hashed.join(found, same, "left").select(*columns, "_drop", "_sources", F.lit(0).cast("long").alias("n_removed"))
    names = marked.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            kept, removed = [], []
            for body, drop in zip(texts, batch.column("_drop").to_pylist(), strict=True):
                stops, words = cut(body)
                gone = np.zeros(len(stops), dtype=bool)
                for passage in drop:
                    gone[passage["start"] : passage["stop"]] = True
                spans = zip([0, *stops[:-1].tolist()], stops.tolist(), gone.tolist(), strict=True)
                kept.append(b"".join(body[a:b] for a, b, out in spans if not out))
                removed.append(int(words[gone].sum()))
            now = {c: batch.column(c) for c in names} | {text: pa.array(kept, pa.binary()).cast(pa.string())}
            now["n_removed"] = pa.array(removed, pa.int64())
            yield with_columns(batch, [], now)

    is_marked = F.col("_drop").isNotNull() & F.col(text).isNotNull()
    changed = marked.where(is_marked).mapInArrow(run, marked.schema)
    return changed.union(marked.where(~is_marked)).select(
        *columns,
        "n_removed",
        F.coalesce("_sources", F.array().cast(T.ArrayType(docs.schema[key].dataType))).alias("repeats_of"),
    )
