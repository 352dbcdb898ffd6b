"""The correlation matrix equals a brute-force pairwise computation on odd rows."""

import math

import numpy as np

from attritionlab.operators.explore import correlation_matrix


def _brute_force(rows, names):
    out = {}
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            xs = np.array([p[0] for p in pairs], dtype=float)
            ys = np.array([p[1] for p in pairs], dtype=float)
            if len(pairs) < 2 or xs.var() == 0 or ys.var() == 0:
                out[(a, b)] = None
            elif a == b:
                out[(a, b)] = 1.0
            else:
                out[(a, b)] = float(np.corrcoef(xs, ys)[0, 1])
    return out


def test_correlation_matrix_matches_brute_force(spark):
    names = ["a", "b", "flat", "empty", "sparse"]
    rows = [
        (1, 10, 5, None, None),
        (2, 7, 5, None, 3),
        (3, 9, 5, None, None),
        (4, 1, 5, None, None),
        (None, 4, 5, None, 8),
        (6, None, 5, None, None),
        (7, 2, 5, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, names).collect()}
    expected = _brute_force(rows, names)
    assert set(got) == set(expected)
    for pair, value in expected.items():
        if value is None:
            assert got[pair] is None, pair
        else:
            assert math.isclose(got[pair], value, rel_tol=1e-9, abs_tol=1e-12), pair


def test_large_values_with_little_spread_keep_their_correlation(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=500)
    rows = [(1e9 + float(b), float(1e9 - b + e), 1e9 + 0.1) for b, e in zip(base, rng.normal(size=500))]
    rows[7] = (float("nan"), *rows[7][1:])
    df = spark.createDataFrame(rows, "a double, b double, flat double").repartition(6)
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b", "flat"]).collect()}
    kept = np.array([r[:2] for i, r in enumerate(rows) if i != 7])
    assert math.isclose(found["a", "b"], np.corrcoef((kept - 1e9).T)[0, 1], rel_tol=1e-9)
    assert found["a", "b"] == found["b", "a"] and found["a", "a"] == 1.0
    assert found["a", "flat"] is None and found["flat", "flat"] is None


def test_correlation_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert [r.r for r in correlation_matrix(df, ["a", "b"]).collect()] == [None] * 4
