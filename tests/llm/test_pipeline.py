"""Each pipeline stage keeps whole documents, whatever further columns they have."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for their own columns.
CLASHING = ["shard", "slot", "col", "n_words", "kept", "items", "target", "_id", "document", "draw", "fingerprint", "repeats"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = [" ".join(f"the {w}{i} of a {w}{i * k % 97} is in it" for i in range(12)) for k, w in enumerate("river hill road sea".split(), 2)]
QUESTION = " ".join(f"q{i}" for i in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", QUESTION)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _documents(spark):
    """Prose, an exact copy, a row that stands twice, a benchmark passage, junk and nulls."""
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(PROSE)]
    rows += [(10, PROSE[0], "en", "a", 1), rows[1], (11, f"{PROSE[0]} {QUESTION}", None, None, None)]
    rows += [(12, None, None, None, None), (13, "", "en", "a", 0), (None, "too short", None, "b", 9)]
    docs = spark.createDataFrame(rows, COLUMNS)
    return docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("text", F.lit("?"))) for c in CLASHING})


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_keep_documents_whole(spark, folder, name, stage):
    docs = _documents(spark)
    out = stage(spark, docs, folder)
    last = name == corpus_pipeline.STAGES[-1][0]
    same = [c for c in docs.columns if not last or c not in ("shard", "slot")]
    assert out.columns == (same + ["shard", "slot"] if last else same)
    before, after = (Counter(tuple(r) for r in d.select(*same).collect()) for d in (docs, out))
    assert set(after) <= set(before)
    ids = Counter(r.doc_id for r in out.select("doc_id").collect())
    if name == "quality rules":
        assert ids == {0: 1, 1: 2, 2: 1, 3: 1, 10: 1, 11: 1}
    elif name == "near duplicates":
        assert all(n == 1 for n in after.values()) and not ids[10] and ids[0] == ids[1] == ids[2] == ids[3] == 1
    elif name == "benchmark decontamination":
        assert before - after == Counter({r: n for r, n in before.items() if r[0] == 11})
    elif last:
        assert before == after
        slots = {(r.shard, r.slot) for r in out.select("shard", "slot").collect()}
        assert len(slots) == docs.count() and {s for _, s in slots} >= {0}


def test_pipeline_from_end_to_end(spark, folder):
    _documents(spark).write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids and ids <= {0, 1, 2, 3}


def test_stages_of_an_empty_table(spark, folder):
    docs = _documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs.limit(0), folder)
        assert docs.count() == 0
