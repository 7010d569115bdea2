"""Vector searches return exactly what comparing all pairs returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from searchlens.llm import retrieval, rtree
from searchlens.llm.vectors import exact_type

NAN, INFINITE = float("nan"), float("inf")


def _rows(copies: int = 30) -> list[tuple]:
    """Vectors of different lengths and directions, crowds of near and exact copies, and odd ones."""
    draw = np.random.default_rng(3)
    plain = draw.normal(size=(400, 12)) * draw.lognormal(0, 1, size=(400, 1))
    crowd = np.repeat(draw.normal(size=(2, 12)) * 4, copies, axis=0)
    crowd[:copies] += draw.normal(size=(copies, 12)) * 0.01
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate([plain, crowd]))]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [NAN] * 12, 1), (903, [INFINITE] * 12, 1), (None, [9.0] * 12, 1)]
    rows += [(910, [2.0, 1.0], 1), (920, [], 0), (930, [0.0] * 12, 2), (940, [5.0] * 12, None), (950, [3.0] * 14, 1)]
    return rows + rows[10:14]


def _whole(rows: list[tuple]) -> list[tuple]:
    """(id, whole-number vector, label) of the rows that can be searched, all as long as the longest."""
    kept = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(i, np.floor(256 * np.array(v + [0.0] * (14 - len(v)))).astype(int), label) for i, v, label in kept]


def _best(rows: list[tuple], own, vector, k: int, wanted=lambda label, score: True) -> list[tuple]:
    scored = [(-int(v @ vector), i) for i, v, label in rows if i != own and wanted(label, int(v @ vector))]
    return [(i, -score) for score, i in sorted(scored)[:k]]


def _table(spark, rows):
    # Further columns have names that the searches use.
    named = [(*r, 7, "x", 1.0) for r in rows]
    columns = "id long, vector array<double>, label int, tile int, query string, length double"
    return spark.createDataFrame(named, columns).repartition(3)


def test_top_products_equal_brute_force(spark):
    rows = _rows()
    table = _table(spark, rows)
    got = sorted(tuple(r) for r in retrieval.top_products(table, table.where("id % 10 = 0"), 4).collect())
    whole = _whole(rows)
    asked = {i: v for i, v, _ in whole if i % 10 == 0}
    expected = [(q, n + 1, i, s) for q, v in asked.items() for n, (i, s) in enumerate(_best(whole, q, v, 4))]
    assert got == sorted(expected)


def test_hard_negatives_equal_brute_force(spark):
    rows = _rows()
    table = _table(spark, rows)
    got = sorted(tuple(r) for r in rtree.hard_negatives(table, table.where("id % 10 = 0"), 3, 4).collect())
    whole = [r for r in _whole(rows) if r[2] is not None]
    expected = set()
    for anchor, vector, label in whole:
        if anchor % 10:
            continue
        for positive, score in _best(whole, anchor, vector, 3, lambda other, _: other == label):

            def hard(other, s):
                return other != label and 80 * score <= 100 * s <= 100 * score

            for n, (negative, s) in enumerate(_best(whole, anchor, vector, 4, hard)):
                expected.add((anchor, positive, n + 1, negative, score, s))
    # Copies of an anchor's positive are one pair.
    assert set(got) == expected and len(got) == len(expected)


def test_searches_of_empty_tables(spark):
    table = _table(spark, _rows())
    empty = table.limit(0)
    assert retrieval.top_products(empty, table, 3).count() == retrieval.top_products(table, empty, 3).count() == 0
    assert rtree.hard_negatives(empty, table).count() == rtree.hard_negatives(table, empty).count() == 0


def test_close_directions_are_found_by_coordinates():
    draw = np.random.default_rng(1)
    units = draw.normal(size=(5000, 8))
    units[:20] = units[0] + draw.normal(size=(20, 8)) * 0.01
    vectors = np.floor(units * 1000).astype(np.int64)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    rows = pa.table({"id": np.arange(5000), "vector": pa.array(vectors.tolist()), "length": lengths})
    bucket = retrieval._Bucket(rows, 5)
    near = bucket.by_coordinate(vectors[0] / lengths[0], 0.999, 250)
    cosines = (vectors @ vectors[0]) / (lengths * lengths[0])
    assert near is not None and set(np.flatnonzero(cosines >= 0.999)) <= set(bucket.ids[near])
    assert bucket.by_coordinate(vectors[0] / lengths[0], 0.1, 250) is None


@pytest.mark.parametrize(("largest", "kind"), [(100.0, np.float32), (2.0**24, np.float64), (2.0**60, np.int64)])
def test_products_are_exact(largest, kind):
    assert exact_type(largest) is kind
