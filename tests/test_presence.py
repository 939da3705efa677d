"""Training on rated pairs against dense matrices in NumPy."""

import numpy as np
import pytest
from helpers import assert_same_by_key
from pyspark.sql import functions as F

from latentspark.operators import factors as fx
from latentspark.plans.presence import fit_presence
from latentspark.session import list_children, state_path
from test_training import _seeded


def _dense(pairs, rank, reg, weight, iterations):
    """Alternating weighted regressions over every combination of user and item."""
    users, items = (sorted({p[k] for p in pairs}) for k in (0, 1))
    rated = np.array([[(u, i) in pairs for i in items] for u in users])
    w, y = np.where(rated, weight, 1.0), rated.astype(float)
    q, costs = _seeded("item", items, rank), []
    for _ in range(iterations):
        p = np.stack([np.linalg.solve((q.T * w[u]) @ q + reg * np.eye(rank), (q.T * w[u]) @ y[u]) for u in range(len(users))])
        q = np.stack([np.linalg.solve((p.T * w[:, i]) @ p + reg * np.eye(rank), (p.T * w[:, i]) @ y[:, i]) for i in range(len(items))])
        costs.append((w * (y - p @ q.T) ** 2).sum() + reg * ((p ** 2).sum() + (q ** 2).sum()))
    return dict(zip(users, p)), dict(zip(items, q)), costs


def test_vectors_and_costs_equal_dense_regressions(spark, scratch):
    draw = np.random.default_rng(2)
    rows = [(int(u), int(i), int(r)) for u, i, r in zip(draw.integers(0, 40, 300), draw.integers(0, 15, 300) ** 2, draw.integers(0, 9, 300))]
    table = spark.createDataFrame([*rows, *rows[:20], (99, 1, None)], "user_id long, item_id long, rating int")
    result = fit_presence(table, reg=1.0, max_iter=4, rank=5, tol=None, state_dir=f"{scratch}/model")
    users, items, costs = _dense({(u, i) for u, i, _ in rows}, 5, 1.0, 10.0, 4)
    history = result.history.orderBy("iteration").collect()
    np.testing.assert_allclose([r["cost"] for r in history], costs, rtol=1e-9)
    assert all(a["cost"] >= b["cost"] for a, b in zip(history, history[1:]))
    for factors, key, expected in ((result.user_factors, "user_id", users), (result.item_factors, "item_id", items)):
        found = {r[key]: r["features"] for r in factors.collect()}
        assert found.keys() == expected.keys()
        np.testing.assert_allclose([found[k] for k in sorted(found)], [expected[k] for k in sorted(found)], rtol=1e-7, atol=1e-9)
    again = fit_presence(table, reg=1.0, max_iter=4, rank=5, tol=None, state_dir=f"{scratch}/model")
    assert (again.iterations, again.final_cost) == (4, result.final_cost)


def test_parameters_and_empty_input_are_checked(spark):
    none = spark.createDataFrame([(1, 1, None)], "user_id long, item_id long, rating int")
    with pytest.raises(ValueError, match="no training rows"):
        fit_presence(none, reg=1.0, max_iter=1, rank=2)
    with pytest.raises(ValueError, match="weight > 1"):
        fit_presence(none, reg=1.0, max_iter=1, weight=1.0)


def test_large_tables_give_the_same_model(spark, monkeypatch):
    def copies():
        return sum(name.startswith("fixed-vectors") for name in list_children(spark, state_path(spark)))

    rows = spark.range(600).select((F.col("id") % 40).alias("user_id"), (F.col("id") % 70).alias("item_id"), F.lit(3).alias("rating"))
    options = dict(reg=1.0, max_iter=2, rank=3, tol=None)
    small, before, solve = fit_presence(rows, **options), copies(), fx.solve_layout
    monkeypatch.setattr(fx, "solve_layout", lambda *a, **b: solve(*a, **b, broadcast_bytes=0))
    large = fit_presence(rows, **options)
    assert_same_by_key(large.item_factors, small.item_factors, 1)
    assert_same_by_key(large.user_factors, small.user_factors, 1)
    # Only the seeded vectors are stored for the solves.
    assert copies() == before + 1
