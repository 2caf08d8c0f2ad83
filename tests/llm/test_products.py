"""Largest inner products against comparing all vectors with all queries."""

import math
import random

import numpy as np
import pytest

from stocktally.llm import products
from stocktally.llm.products import largest_in_block, largest_products

SCHEMA = "vec_id bigint, embedding array<double>"


def by_hand(vectors, queries, top=5):
    def whole(vec):
        if vec is None or any(x is None or not math.isfinite(x) for x in vec):
            return None
        return [math.floor(256 * x) for x in vec]

    rows = []
    for q, asked in {(q, tuple(v)) if v else (q, v) for q, v in queries}:
        if (a := whole(asked)) is None:
            continue
        scores = [(-sum(x * y for x, y in zip(a, b)), k) for k, v in vectors
                  if k != q and (b := whole(v)) is not None and len(a) == len(b)]
        rows += [(q, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [50_000, 100])
def test_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(products, "BLOCK_ROWS", block)
    draw = random.Random(block)
    rows = [(i, [draw.gauss(0, 1 + i % 3) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, [1.0] * 8) for i in range(200)]  # ties
    rows += [(3, rows[3][1]), (50, rows[50][1])]  # repeated rows
    rows += [(2000, None), (2050, [0.0] * 8), (2100, [None] + [1.0] * 7), (2150, [math.nan] * 8), (2200, [math.inf] * 8),
             (2250, [1.0, 2.0]), (2251, [3.0, 1.0]), (2300, [1e5] * 8)]
    asked = [row for row in rows if row[0] % 50 == 0]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "2 as rank").repartition(5)
    result = largest_products(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, result.collect())) == by_hand(rows, asked)


def test_bars_leave_out_short_vectors():
    """Vectors whose length can't reach the bar aren't returned; all others are, also in many small steps."""
    draw = np.random.default_rng(4)
    vectors = draw.integers(-300, 300, (5000, 16)) // draw.integers(1, 60, (5000, 1))
    queries, keys = vectors[:40], np.arange(5000)
    scores = queries @ vectors.T
    scores[np.arange(40), np.arange(40)] = -10**9
    expected = [(q, k, s) for q in range(40) for s, k in sorted((-s, k) for k, s in enumerate(scores[q].tolist()))[:3]]
    rotation = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
    found = largest_in_block(queries, keys[:40], np.full(40, -np.inf), vectors, keys, rotation, 3)
    assert list(zip(*(c.tolist() for c in found))) == [(q, k, -s) for q, k, s in expected]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert largest_products(empty, empty).collect() == []
