"""Near-duplicate texts by SimHash, with candidates filtered by the pigeonring rule.

The 64 bits of a fingerprint form a ring of segments. If two fingerprints
differ in at most ``MAX_BITS`` places, then from some segment on, every chain
of following segments stays within its proportional share of that budget: with
five segments and four bits, the first segment is equal, the first two differ
in at most one bit, the first three in at most two, and so on. The start of the
chain gives join keys of about 26 equal bits; the rest of the chain is checked
on each candidate before the full distance.

Only different fingerprints are compared, so copies cost nothing. Groups of
near copies are first tied together along each key in one pass; the pairwise
comparison then skips what is already tied.

Defined cases: null and wordless texts have fingerprint 0 and are linked like
any other; repeated rows fall into one group; a group whose doc_ids are all
null has a null component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from searchlens.llm.arrow import pieces, with_columns
from searchlens.llm.components import components
from searchlens.llm.tables import written

SEED = 42
MAX_BITS = 4
#: Hashes whose bits are counted at once.
BLOCK = 1 << 14
#: Widths of the segments around the ring: one more than the bits that may differ.
SEGMENTS = (13, 13, 13, 13, 12)


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """Hashes of all runs of ``length`` words, A-Z lower-cased; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxh64_intdigest(joined, SEED)]
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-length].tolist()]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[length - 1 :] - 1).tolist(), strict=True)]


def majority_bits(hashes: list[int]) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed number."""
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = np.array(hashes[i : i + BLOCK], dtype=np.uint64)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long; texts without words have 0."""
    kept = [c for c in (keep or docs.columns) if c != "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            prints = [majority_bits(shingle_hashes(t, shingle)) for t in texts]
            yield with_columns(batch, kept, {"fingerprint": pa.array(prints, pa.int64())})

    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("fingerprint", T.LongType())])
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def _mask(start: int, width: int) -> int:
    return sum(1 << (i % 64) for i in range(start, start + width))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def ring_masks() -> list[tuple[int, list[int]]]:
    """Key masks, each with the bits of the first two, three and four segments of its chain.

    In a chain the first segment is equal. Of the halves of the second and
    third segment, either both of the second are equal, or one of each.
    """
    masks = []
    for i in range(len(SEGMENTS)):
        widths = SEGMENTS[i:] + SEGMENTS[:i]
        start = sum(SEGMENTS[:i])
        halves = []
        for k in (1, 2):
            at, half = start + sum(widths[:k]), widths[k] // 2
            halves += [_mask(at, half), _mask(at + half, widths[k] - half)]
        a, b, c, d = halves
        chain = [_signed(_mask(start, sum(widths[:n]))) for n in (2, 3, 4)]
        masks += [(_signed(_mask(start, widths[0]) | x), chain) for x in (a | b, a | c, a | d, b | c, b | d)]
    return masks


def _close(a: Column, b: Column, key: Column) -> Column:
    """Whether the chain that starts at the key stays within its budgets, and then the whole distance."""
    differ, masks = a.bitwiseXOR(b), ring_masks()
    within = F.lit(True)
    for n in range(3):
        bits = F.element_at(F.array(*[F.lit(chain[n]).cast("long") for _, chain in masks]), key + 1)
        within = within & (F.bit_count(differ.bitwiseAND(bits)) <= n + 1)
    return within & (F.bit_count(differ) <= MAX_BITS)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, component) over distinct fingerprints, for those that have a link."""
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m, _ in ring_masks()])
    keyed = fingerprints.select("fingerprint", F.posexplode(keys).alias("key", "bits"))
    along = Window.partitionBy("key", "bits").orderBy("fingerprint")
    shared = written(
        keyed.withColumns(
            {
                "first": F.first("fingerprint").over(along),
                "before": F.lag("fingerprint").over(along),
                "after": F.lead("fingerprint").over(along),
            }
        ).where(F.col("before").isNotNull() | F.col("after").isNotNull()),
        "shared-keys",
    )
    ties = [
        shared.where(F.col("before").isNotNull() & _close(F.col("fingerprint"), F.col(other), F.col("key"))).select(
            F.col("fingerprint").alias("a"), F.col(other).alias("b")
        )
        for other in ("before", "first")
    ]
    tied = written(components(ties[0].union(ties[1])), "tied")

    # Keys that still hold several components are compared in full.
    named = shared.join(tied, shared["fingerprint"] == tied["node"], "left").select(
        "key", "bits", "fingerprint", F.coalesce("component", "fingerprint").alias("part")
    )
    mixed = named.groupBy("key", "bits").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    open_keys = written(named.join(mixed.select("key", "bits"), ["key", "bits"], "left_semi"), "open-keys")
    a, b = open_keys.alias("a"), open_keys.alias("b")
    across = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.part") < F.col("b.part"))
        & _close(F.col("a.fingerprint"), F.col("b.fingerprint"), F.col("a.key")),
    ).select(F.col("a.part").alias("a"), F.col("b.part").alias("b"))
    across = written(across.distinct(), "links-across")
    joined = components(across).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    ends = across.select(F.explode(F.array("a", "b")).alias("node"))
    parts = tied.union(ends.select("node", F.col("node").alias("component"))).distinct()
    return parts.join(joined, parts["component"] == joined["part"], "left").select(
        "node", F.coalesce("whole", "component").alias("component")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add groups to rows with a fingerprint.

    ``component_id`` is the smallest key that near-duplicate links reach, and
    ``component`` the smallest fingerprint of the group.
    """
    distinct = written(docs.groupBy("fingerprint").agg(F.min(key).alias("_least")), "fingerprints")
    linked = link_fingerprints(distinct)
    named = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_component")
    )
    named = written(named, "named")
    ids = named.groupBy("_component").agg(F.min("_least").alias("component_id"))
    groups = named.join(ids, "_component").select("fingerprint", "component_id", F.col("_component").alias("component"))
    return docs.drop("component_id", "component").join(groups, "fingerprint")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key, null keys first."""
    columns = docs.columns
    named = docs.withColumns({"_id": F.coalesce(F.col(key).cast("string"), F.lit("")), "_hash": F.xxhash64(text)})
    prints = written(add_fingerprints(named, shingle, text, keep=[key, "_id", "_hash"]), "document-prints")
    first = F.min(F.struct(key, "_id", "_hash"))
    kept = near_duplicates(prints, key).groupBy("component").agg(first.alias("first")).select("first._id", "first._hash")
    return named.join(kept, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"]).select(*columns)
