"""Builders of small document tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, _extra int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (doc_id, text[, lang, source]); two further columns have names that operators use."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1] or ""), "x", 1) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make
