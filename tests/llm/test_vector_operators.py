"""Embedding operators against brute force, with odd vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from salescope.llm.exact_search import inner_products, top_matches
from salescope.llm.near_vectors import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string, bucket string"
ODD = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]


def vectors(spark, n: int = 600):
    random = np.random.default_rng(3)
    centres = random.normal(size=(n // 6, 24))
    matrix = np.float32(np.repeat(centres, 6, axis=0) + random.normal(size=(n, 24)) * 0.25)
    matrix[5] = matrix[4]
    labels = random.integers(0, 2, n)
    rows = [(i, v.tolist(), int(c), "x", "y") for i, (v, c) in enumerate(zip(matrix, labels))]
    rows += [(n + i, v, 1, "x", "y") for i, v in enumerate(ODD)] + [(n + 50, matrix[0].tolist(), None, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA), matrix.astype(float), labels


def test_links_match_brute_force(spark):
    table, matrix, labels = vectors(spark)
    found = {r["vec_id"]: r for r in near_duplicates(table).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    got = np.array([found[i]["n_links"] for i in range(len(matrix))])
    assert (got <= close.sum(axis=1)).all()
    assert got.sum() >= 0.98 * close.sum()
    for i, row in found.items():
        assert row["kept"] == (row["component_id"] == i)
        if i >= len(matrix):
            assert (row["n_links"], row["component_id"]) == (0, i)


def test_best_matches_are_exact_with_ties_by_id(spark):
    table, matrix, _ = vectors(spark)
    whole = np.floor(256 * matrix).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 24), np.int64), whole[:1]])
    ids = np.array([*range(600), 602, 650])
    rows = top_matches(table.where("vec_id % 50 = 0"), table).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    expected = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        expected |= {(ids[q], n): (ids[k], scores[k]) for n, k in enumerate(order, start=1)}
    assert got == expected


def test_large_products_stay_exact_and_empty_tables_work(spark):
    big = np.array([[2.0**40, 1.0]])
    assert inner_products(big, np.array([[2.0**20, 1.0]]))[0, 0] == 2**60 + 1
    table, _, _ = vectors(spark, 6)
    assert top_matches(table.limit(0), table.limit(0)).count() == 0
    assert near_duplicates(table.limit(0)).count() == 0
