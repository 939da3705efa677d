import hashlib
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_by_key, data_dir
from latentspark.operators import factors as fx
from latentspark.plans.training import fit, load_fit
from latentspark.session import fresh_state_path

# A small made-up matrix: every user and item has two or more ratings.
SMALL = [(1, 10, 5), (1, 20, 1), (2, 10, 4), (2, 30, 2), (2, 40, 3), (3, 20, 2), (3, 30, 5),
         (4, 10, 1), (4, 40, 4), (4, 50, 5), (5, 20, 3), (5, 50, 2)]
RANK2_START = [(10, [1.0, 2.0]), (20, [2.0, 1.0]), (30, [1.5, 0.5]), (40, [0.5, 3.0]), (50, [2.5, 2.0])]


@pytest.fixture
def small(spark):
    return spark.createDataFrame(SMALL, "user_id long, item_id long, rating int")


@pytest.fixture
def rank2_start(spark):
    return spark.createDataFrame(RANK2_START, "item_id long, features array<double>")


def vectors(df, key):
    return {r[key]: list(r["features"]) for r in df.collect()}


def small_by_numpy(reg, iters, start=RANK2_START):
    u, i, r = (np.array(x) for x in zip(*SMALL))
    return numpy_als(u, i, r.astype(float), len(start[0][1]), reg, iters, np.array([v for _, v in start]))


def test_first_iterations_match_numpy(spark, small, rank2_start):
    res = fit(small, reg=1.0, max_iter=3, rank=2, tol=None, initial_item_factors=rank2_start)
    costs, users, items = small_by_numpy(1.0, 3)
    hist = res.history.orderBy("iteration").collect()
    assert np.allclose([r["cost"] for r in hist], costs, rtol=1e-12)
    assert hist[1]["delta"] == pytest.approx(abs(costs[1] - costs[0]))
    assert hist[0]["delta_delta"] is None
    for got, expected in ((vectors(res.user_factors, "user_id"), users), (vectors(res.item_factors, "item_id"), items)):
        assert set(got) == set(expected)
        assert all(np.allclose(got[k], v, rtol=1e-10) for k, v in expected.items())


def test_rank_one_closed_form_and_repeats_count(spark, small):
    start = [(i, [1.0]) for i in (10, 20, 30, 40, 50)]
    ones = spark.createDataFrame(start, "item_id long, features array<double>")
    res = fit(small, reg=1.0, max_iter=1, rank=1, tol=None, initial_item_factors=ones)
    users = vectors(res.user_factors, "user_id")
    # With unit item vectors: sum of ratings / (rows + reg), reg not scaled by the rows.
    assert np.allclose([users[u][0] for u in (1, 2, 3, 4, 5)], [6 / 3, 9 / 4, 7 / 3, 10 / 4, 5 / 3])
    assert res.final_cost == pytest.approx(small_by_numpy(1.0, 1, start)[0][0])
    extra = small.unionByName(spark.createDataFrame([(2, 10, 4)], small.schema))
    again = fit(extra, reg=1.0, max_iter=1, rank=1, tol=None, initial_item_factors=ones)
    assert math.isclose(vectors(again.user_factors, "user_id")[2][0], 13 / 5)


def test_layout_paths_agree(spark, small, rank2_start):
    base = fit(small, reg=1.0, max_iter=3, rank=2, tol=None, initial_item_factors=rank2_start)
    routed = fit(small, reg=1.0, max_iter=3, rank=2, tol=None, initial_item_factors=rank2_start,
                 broadcast_bytes=0)
    salted = fit(small, reg=1.0, max_iter=3, rank=2, tol=None, initial_item_factors=rank2_start,
                 hot_threshold=2, partitions=3)
    for other in (routed, salted):
        assert_same_by_key(other.history, base.history, 1, rtol=1e-12)
        assert_same_by_key(other.item_factors, base.item_factors, 1, rtol=1e-10, atol=1e-12)


def test_null_ratings_are_skipped(spark, small, rank2_start):
    with_null = small.unionByName(spark.createDataFrame([(1, 50, None)], small.schema))
    a = fit(with_null, reg=1.0, max_iter=1, rank=2, tol=None, initial_item_factors=rank2_start)
    b = fit(small, reg=1.0, max_iter=1, rank=2, tol=None, initial_item_factors=rank2_start)
    assert math.isclose(a.final_cost, b.final_cost, rel_tol=1e-12)


def test_parameter_checks(spark, small):
    with pytest.raises(ValueError):
        fit(small, reg=0.0, max_iter=1, rank=2)
    with pytest.raises(ValueError):
        fit(small, reg=-1.0, max_iter=1, rank=2)
    empty = small.where(F.lit(False))
    with pytest.raises(ValueError):
        fit(empty, reg=1.0, max_iter=1, rank=2)
    none = fit(small, reg=1.0, max_iter=0, rank=2)
    assert none.history.count() == 0 and none.iterations == 0 and none.final_cost is None


def test_resume_equals_uninterrupted(spark, small):
    state = fresh_state_path(spark, "test-resume")
    first = fit(small, reg=0.5, max_iter=4, rank=3, tol=None, state_dir=state, stop_after=2)
    assert first.iterations == 2
    again = fit(small, reg=0.5, max_iter=4, rank=3, tol=None, state_dir=state, stop_after=2)
    assert again.iterations == 2
    resumed = fit(small, reg=0.5, max_iter=4, rank=3, tol=None, state_dir=state)
    straight = fit(small, reg=0.5, max_iter=4, rank=3, tol=None)
    assert_same_by_key(resumed.history, straight.history, 1, rtol=1e-12)
    assert_same_by_key(resumed.user_factors, straight.user_factors, 1, rtol=1e-10)
    stored = load_fit(spark, state)
    assert stored.iterations == 4 and stored.final_cost == pytest.approx(resumed.final_cost, rel=1e-15)
    assert_same_by_key(stored.item_factors, resumed.item_factors, 1, rtol=0)
    with pytest.raises(ValueError):
        fit(small, reg=0.7, max_iter=4, rank=3, tol=None, state_dir=state)


def test_warm_start_continues_the_series(spark, small):
    a = fit(small, reg=1.0, max_iter=2, rank=2, tol=None)
    last = a.history.orderBy(F.col("iteration").desc()).first()
    b = fit(small, reg=1.0, max_iter=5, rank=2, tol=None, initial_item_factors=a.item_factors,
            start=(2, last["cost"], last["delta"]))
    full = fit(small, reg=1.0, max_iter=5, rank=2, tol=None)
    assert_same_by_key(a.history.unionByName(b.history), full.history, 1, rtol=1e-10)


def test_stop_rule_stops_after_converged_iteration(spark, small):
    res = fit(small, reg=1.0, max_iter=60, rank=2, tol=0.5)
    hist = res.history.orderBy("iteration").collect()
    assert hist[-1]["converged"] == res.converged
    assert sum(r["converged"] for r in hist) <= 1
    costs = [r["cost"] for r in hist]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_seeded_initial_value(spark):
    df = spark.createDataFrame([(29,)], "item_id long")
    row = fx.init_factors(df, "item", rank=3, seed=123).first()
    assert row["features"][0] == pytest.approx(4.871980153955519, rel=1e-15)
    assert all(2.0 <= v < 6.0 for v in row["features"])


def test_normal_equations_and_solve_law(spark, small, rank2_start):
    eq = {r["user_id"]: r for r in fx.normal_equations(small, rank2_start, "user", rank=2).collect()}
    assert list(eq[2]["gram"]) == [3.5, 4.25, 4.25, 13.25]
    assert list(eq[2]["rhs"]) == [8.5, 18.0]
    salted = {r["user_id"]: r for r in fx.normal_equations(small, rank2_start, "user", rank=2,
                                                            hot_threshold=1).collect()}
    assert list(salted[4]["gram"]) == list(eq[4]["gram"])
    solved = vectors(fx.solve_factors(small, rank2_start, "user", 0.1, rank=2), "user_id")
    for u, r in eq.items():
        g = np.array(r["gram"]).reshape(2, 2) + 0.1 * np.eye(2)
        assert np.allclose(g @ np.array(solved[u]), r["rhs"], rtol=1e-10)


def _seeded(side, ids, k, seed=123):
    out = np.empty((len(ids), k))
    for a, e in enumerate(ids):
        for j in range(k):
            h = int(hashlib.md5(f"{seed}:{side}:{e}:{j}".encode()).hexdigest()[:8], 16)
            out[a, j] = 2 + 4 * h / 2**32
    return out


def numpy_als(u, i, r, k, reg, iters, start=None):
    """Plain NumPy alternating least squares, the brute-force version of the fit."""
    uids, ui = np.unique(u, return_inverse=True)
    iids, ii = np.unique(i, return_inverse=True)
    q = _seeded("item", iids, k) if start is None else start
    costs = []
    for _ in range(iters):
        p = np.array([np.linalg.solve(q[ii[ui == a]].T @ q[ii[ui == a]] + reg * np.eye(k),
                                      q[ii[ui == a]].T @ r[ui == a]) for a in range(len(uids))])
        q = np.array([np.linalg.solve(p[ui[ii == b]].T @ p[ui[ii == b]] + reg * np.eye(k),
                                      p[ui[ii == b]].T @ r[ii == b]) for b in range(len(iids))])
        pred = np.einsum("ij,ij->i", p[ui], q[ii])
        costs.append(((r - pred) ** 2).sum() + reg * ((p ** 2).sum() + (q ** 2).sum()))
    return costs, dict(zip(uids.tolist(), p)), dict(zip(iids.tolist(), q))


def test_full_rank_matches_numpy(spark):
    path = f"{data_dir('sf0.001')}/ratings.parquet"
    u, i, r = (np.array(x) for x in zip(*duckdb.sql(
        f"SELECT user_id, item_id, rating::DOUBLE FROM '{path}' WHERE rating IS NOT NULL").fetchall()))
    costs, users, _ = numpy_als(u, i, r, 50, 0.1, 2)
    ratings = spark.read.parquet(path)
    res = fit(ratings, reg=0.1, max_iter=2, rank=50, tol=None)
    got = [row["cost"] for row in res.history.orderBy("iteration").collect()]
    assert np.allclose(got, costs, rtol=1e-9)
    mine = vectors(res.user_factors, "user_id")
    worst = max(np.max(np.abs(np.array(mine[k]) - v)) / max(1.0, np.max(np.abs(v))) for k, v in users.items())
    assert worst < 1e-6


def test_many_hot_items_give_no_more_sums_than_slices(spark, monkeypatch):
    rows = (spark.range(5500 * 6).select((F.col("id") % 11).alias("user_id"), (F.col("id") % 5500).alias("item_id"),
                                         (F.col("id") % 5 + 1).cast("int").alias("rating")))
    users = fx.init_factors(rows, "user", 2)
    layout = fx.layout_for(rows, "item", 2, hot_threshold=4)
    assert layout.normal.count() == 0 and layout.hot.count() == 5500 * 6
    assert layout.hot.select("bucket", "item_id").distinct().count() <= 5500 * 2
    plain = fx.solve_factors(rows, users, "item", 0.5, rank=2)
    sliced = fx.solve_factors(rows, users, "item", 0.5, rank=2, hot_threshold=4)
    assert_same_by_key(sliced, plain, 1, rtol=1e-9)
    monkeypatch.setattr(fx, "_MERGE_WIDTH", 1)
    two_steps = fx.solve_factors(rows, users, "item", 0.5, rank=2, hot_threshold=4, broadcast_bytes=0)
    assert_same_by_key(two_steps, plain, 1, rtol=1e-9)
    merged_twice = fx.solve_factors(rows, users, "item", 0.5, rank=2, hot_threshold=4)
    assert_same_by_key(merged_twice, plain, 1, rtol=1e-9)


def test_groups_follow_the_data(spark, small):
    few = fx.plan_layout(small, "user", 50, n_rows=12)
    many = fx.plan_layout(small, "user", 50, n_rows=12 * 10**7)
    wide = fx.plan_layout(small, "user", 50, n_rows=12, n_entities=10**6, entity_bytes=20_000)
    assert few.n_buckets < wide.n_buckets and few.n_buckets < many.n_buckets


def test_copies_of_large_tables_follow_the_shares(spark, monkeypatch):
    rows = (spark.range(60_000).select((F.col("id") % 300).alias("user_id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("item_id"),
                                       (F.col("id") % 5 + 1).cast("int").alias("rating")))
    users = fx.init_factors(rows, "user", 3)
    monkeypatch.setattr(fx, "_LISTED_ROWS", 150)
    layout = fx.layout_for(rows, "item", 3)
    lists, cut = layout.lists()
    assert cut.count() == 300 and lists.count() <= 300 * 2 * layout.n_shares < 60_000
    assert lists.select(F.sum(F.size("keys"))).first()[0] == 60_000
    for solve in (lambda **how: fx.solve_factors(rows, users, "item", 0.5, rank=3, **how),
                  lambda **how: fx.normal_equations(rows, users, "item", rank=3, **how)):
        assert_same_by_key(solve(broadcast_bytes=0), solve(), 1, rtol=1e-9)


def test_shares_follow_the_entities(spark, small):
    few, many = (fx.plan_layout(small, "user", 50, n_rows=12, n_entities=n).n_shares for n in (5, 10**7))
    assert few == 12 and 200 < many < 400
