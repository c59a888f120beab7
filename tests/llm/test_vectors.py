"""Exact vector search and hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from parcelkit.llm import negatives, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, pivot string, shelf string"


def rows_with_oddities(n: int, seed: int) -> list[tuple]:
    """Clustered vectors with many ties, a third of them equal, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        v = centres[0] if i % 3 == 0 else centres[rng.integers(6)] + rng.integers(-1, 2, 8) / 8
        rows.append((int(i), [float(x) for x in v], int(rng.integers(4)), "x", "y"))
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(n + 50 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return rows + rows[:20] + [(n + 1001, rows[1][1], None, None, None)]


def whole(rows, labelled: bool) -> dict:
    ok = {i: v for i, v, label, *_ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and (label is not None or not labelled)}
    return {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in ok.items()}


@pytest.fixture(params=[64 << 20, 2048])
def shelf_bytes(request, monkeypatch):
    """One shelf, and many small ones."""
    monkeypatch.setattr(vectors, "SHELF_BYTES", request.param)
    monkeypatch.setattr(vectors, "RING_ROWS", 32)
    monkeypatch.setattr(topk, "RING_ROWS", 32)


def test_search_finds_the_highest_products(spark, shelf_bytes):
    rows = rows_with_oddities(500, 1)
    table = vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    got = sorted(tuple(r) for r in topk.top_k(table, table.where("_id % 25 = 0"), 5).collect())
    all_vectors, want = whole(rows, False), []
    for q in [i for i in all_vectors if i % 25 == 0]:
        found = sorted((-int(v @ all_vectors[q]), i) for i, v in all_vectors.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(found, 1)]
    assert got == sorted(want)


def test_negatives_fill_every_window(spark, shelf_bytes):
    rows = rows_with_oddities(400, 2)
    table = vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", "label")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, table.where("_id % 20 = 0")).collect())
    all_vectors, label, want = whole(rows, True), {r[0]: r[2] for r in rows}, []
    for a in [i for i in all_vectors if i % 20 == 0]:
        scored = sorted((-int(v @ all_vectors[a]), i) for i, v in all_vectors.items() if i != a)
        for p_score, p in [s for s in scored if label[s[1]] == label[a]][:5]:
            window = [(s, i) for s, i in scored if label[i] != label[a] and 80 * -p_score <= 100 * -s <= 100 * -p_score]
            want += [(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(window[:5], 1)]
    assert len(want) > 50 and got == sorted(want)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_small_tables(spark, n):
    table = spark.createDataFrame([(i, [1.0, 0.0], i, None, None) for i in range(n)], SCHEMA)
    found = topk.top_k(*[vectors.whole_vectors(table, "vec_id", "embedding")] * 2)
    assert found.count() == n * (n - 1)
    assert negatives.mined_negatives(table).count() == 0


def test_shorter_vectors_end_in_zeros_and_huge_ones_are_refused(spark):
    rows = [(0, [1.0, 1.0]), (1, [2.0]), (2, [0.0, 4.0]), (3, [])]
    table = vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", scale=1)
    assert [tuple(r)[2:] for r in topk.top_k(table, table.where("_id = 0")).orderBy("rank").collect()] == [(2, 4), (1, 2), (3, 0)]
    huge = spark.createDataFrame([(0, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(ArithmeticError):
        topk.top_k(*[vectors.whole_vectors(huge, "vec_id", "embedding")] * 2)
