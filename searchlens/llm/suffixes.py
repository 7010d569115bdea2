"""Suffix arrays over texts whose words are numbers."""

from __future__ import annotations

import numpy as np


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def suffix_array(numbers: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by the up to ``longest`` words from there on, and those words as keys.

    Number 0 ends a suffix: it stands between texts and for words that can't
    match. Suffixes under ``shortest`` words are left out.
    """
    n = len(numbers)
    stops = np.where(numbers == 0, np.arange(n), n)
    known = np.minimum.accumulate(stops[::-1])[::-1] - np.arange(n)
    places = np.flatnonzero(known >= shortest)
    padded = np.concatenate([numbers, np.zeros(longest, dtype=numbers.dtype)])
    rows = padded[places[:, None] + np.arange(longest)]
    rows[np.arange(longest) >= known[places][:, None]] = 0
    keys = as_keys(rows)
    order = np.argsort(keys, kind="stable")
    return places[order], keys[order]
