"""Texts of Arrow batches as bytes, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: A piece ends when its texts reach this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1_000_000


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the batches with their texts as UTF-8; null texts are empty."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        start, held, texts = 0, 0, []
        for i, value in enumerate(batch.column(at).cast(pa.large_binary())):
            texts.append(value.as_py() or b"")
            held += len(texts[-1])
            if held >= PIECE_BYTES:
                yield batch.slice(start, i + 1 - start), texts
                start, held, texts = i + 1, 0, []
        if texts:
            yield batch.slice(start), texts


def with_columns(batch: pa.RecordBatch, keep: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The kept columns of a batch, followed by new ones."""
    names = [*keep, *new]
    return pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(c)) for c in keep], *new.values()], names)
