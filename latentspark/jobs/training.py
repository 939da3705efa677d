"""Training jobs over the ratings table.

Each job takes the session and the warehouse folder and returns a DataFrame. The
parameters a job fixes (rank, reg, iteration cap, seed, user bound) are those the team
runs in production; the library functions underneath take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.jobs.tables import model_dir, read_table
from latentspark.operators import factors as fx
from latentspark.operators.objective import factor_norms, regularized_cost, score_ratings, squared_error
from latentspark.operators.ratings import filter_max_user, training_rows
from latentspark.plans.presence import fit_presence
from latentspark.plans.training import FitResult, fit

# The production training run: rank 50, reg 0.1, at most 10 iterations, users up to 9e9.
PRODUCTION = dict(rank=50, reg=0.1, max_iter=10, tol=0.05, seed=123)
PRODUCTION_MAX_USER = 9_000_000_000
# The model the reporting jobs score with: rank 50, reg 1.0, 5 iterations.
REPORTING = dict(rank=50, reg=1.0, max_iter=5, tol=0.05, seed=123)
# Parameters of the one-iteration diagnostics.
DIAGNOSTIC = dict(rank=50, reg=0.1, seed=123)


def training_ratings(spark: SparkSession, data_dir: str, max_user_id: int | None = None) -> DataFrame:
    """Training rows (non-null rating) as (user_id, item_id, rating), optionally bounded by raw user id."""
    rows = training_rows(read_table(spark, data_dir, "ratings"))
    return filter_max_user(rows, max_user_id).select("user_id", "item_id", "rating")


def production_fit(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                   stop_after: int | None = None) -> FitResult:
    """The production training run (rank 50, reg 0.1, at most 10 iterations), resumable in its state
    folder."""
    rows = training_ratings(spark, data_dir, PRODUCTION_MAX_USER)
    state_dir = state_dir or model_dir(spark, data_dir, ["ratings"], "production",
                                       max_user_id=PRODUCTION_MAX_USER, **PRODUCTION)
    return fit(rows, state_dir=state_dir, stop_after=stop_after, **PRODUCTION)


def reporting_fit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> FitResult:
    """The shared reporting model; stored once per data version and reused by reports."""
    rows = training_ratings(spark, data_dir)
    state_dir = state_dir or model_dir(spark, data_dir, ["ratings"], "reporting", **REPORTING)
    return fit(rows, state_dir=state_dir, **REPORTING)


def train_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production training run; returns its cost history (factors stay in the state folder)."""
    return production_fit(spark, data_dir).history


def train_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on which items users rated, not on how they rated them; returns the cost history (the factor
    tables stay in the state folder)."""
    rows = training_ratings(spark, data_dir)
    return fit_presence(rows, weight=10.0, state_dir=model_dir(spark, data_dir, ["ratings"], "presence", weight=10.0, **REPORTING), **REPORTING).history


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run until iteration 3 is persisted, stop, then restart from the stored state."""
    rows = training_ratings(spark, data_dir, PRODUCTION_MAX_USER)
    state_dir = model_dir(spark, data_dir, ["ratings"], "resumed", max_user_id=PRODUCTION_MAX_USER,
                          **PRODUCTION)
    fit(rows, state_dir=state_dir, stop_after=3, **PRODUCTION)
    return fit(rows, state_dir=state_dir, **PRODUCTION).history


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost history of the reporting model."""
    return reporting_fit(spark, data_dir).history


def fit_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained user factor table of the reporting model, keyed by raw user id."""
    return reporting_fit(spark, data_dir).user_factors


def fit_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained item factor table of the reporting model, keyed by raw item id."""
    return reporting_fit(spark, data_dir).item_factors


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two iterations, then three more started from the stored item factors."""
    rows = training_ratings(spark, data_dir)
    params = dict(rank=REPORTING["rank"], reg=REPORTING["reg"], seed=REPORTING["seed"], tol=None)
    first = fit(rows, max_iter=2, state_dir=model_dir(spark, data_dir, ["ratings"], "warm-a", **params),
                **params)
    last = first.history.orderBy(F.col("iteration").desc()).first()
    second = fit(rows, max_iter=5, initial_item_factors=first.item_factors,
                 start=(int(last["iteration"]), float(last["cost"]), float(last["delta"])),
                 state_dir=model_dir(spark, data_dir, ["ratings"], "warm-b", **params), **params)
    return first.history.unionByName(second.history).select("iteration", "cost", "delta")


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 10, reg 0.1: train until the stop rule fires (cap 100 iterations)."""
    rows = training_ratings(spark, data_dir)
    params = dict(rank=10, reg=0.1, max_iter=100, tol=0.05, seed=123)
    result = fit(rows, state_dir=model_dir(spark, data_dir, ["ratings"], "until-converged", **params), **params)
    return result.history.orderBy(F.col("iteration").desc()).limit(1).select(
        F.col("iteration").alias("iterations"), "cost", "converged")


def _one_iteration(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FitResult]:
    rows = training_ratings(spark, data_dir)
    params = dict(DIAGNOSTIC, tol=None)
    result = fit(rows, max_iter=1, state_dir=model_dir(spark, data_dir, ["ratings"], "one-iteration", **params),
                 **params)
    return rows, result


def initial_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded rank-50 starting vectors of the training items."""
    return fx.init_factors(training_ratings(spark, data_dir), "item", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])


def init_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded rank-50 vectors of the training users."""
    return fx.init_factors(training_ratings(spark, data_dir), "user", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])


def init_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded rank-50 vectors of the training items."""
    return initial_item_factors(spark, data_dir)


def gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows and the sum of outer products of its items' seeded vectors (row-major)."""
    rows = training_ratings(spark, data_dir)
    items = fx.init_factors(rows, "item", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])
    return fx.normal_equations(rows, items, "user", rank=DIAGNOSTIC["rank"]).select("user_id", "n_rows", "gram")


def rating_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the rating-weighted sum of its items' seeded vectors."""
    rows = training_ratings(spark, data_dir)
    items = fx.init_factors(rows, "item", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])
    return fx.normal_equations(rows, items, "user", rank=DIAGNOSTIC["rank"]).select("user_id", "rhs")


def item_gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: rows, sum of outer products and rating-weighted sum of its users' seeded vectors; the
    hot item is summed in slices."""
    rows = training_ratings(spark, data_dir)
    users = fx.init_factors(rows, "user", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])
    return fx.normal_equations(rows, users, "item", rank=DIAGNOSTIC["rank"]).select(
        "item_id", "n_rows", "gram", "rhs")


def solve_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge solve per user (reg 0.1) against the seeded item vectors."""
    rows = training_ratings(spark, data_dir)
    items = fx.init_factors(rows, "item", DIAGNOSTIC["rank"], DIAGNOSTIC["seed"])
    return fx.solve_factors(rows, items, "user", DIAGNOSTIC["reg"], rank=DIAGNOSTIC["rank"])


def solve_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item vectors after one full iteration (users solved first, reg 0.1)."""
    _, result = _one_iteration(spark, data_dir)
    return result.item_factors


def squared_error_after_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of all training rows after one iteration."""
    rows, result = _one_iteration(spark, data_dir)
    return squared_error(score_ratings(rows, result.user_factors, result.item_factors))


def factor_norms_after_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Frobenius norms of both factor tables after one iteration."""
    _, result = _one_iteration(spark, data_dir)
    return factor_norms(result.user_factors, result.item_factors)


def regularized_cost_after_one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error, penalty and cost after one iteration."""
    rows, result = _one_iteration(spark, data_dir)
    return regularized_cost(rows, result.user_factors, result.item_factors, DIAGNOSTIC["reg"])


def score_with_seeded_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row with rank-2 seeded stand-in factors for users and items."""
    rows = training_ratings(spark, data_dir)
    users = fx.init_factors(rows, "user", 2, 123)
    items = fx.init_factors(rows, "item", 2, 123)
    return score_ratings(rows, users, items)


# DuckDB statements of the seeded-factor results over the ``ratings`` table.
def _seeded_sql(side: str, id_col: str, rank: int) -> str:
    return (f"list_transform(range({rank}), lambda j: 2 + 4 * (('0x' || substr(md5('123:{side}:' || {id_col} || ':' || j),"
            f" 1, 8))::BIGINT / 4294967296.0))")


INIT_USER_FACTORS_SQL = f"""
SELECT user_id, {_seeded_sql('user', 'user_id', 50)} AS features
FROM (SELECT DISTINCT user_id FROM ratings WHERE rating IS NOT NULL)
"""

INIT_ITEM_FACTORS_SQL = f"""
SELECT item_id, {_seeded_sql('item', 'item_id', 50)} AS features
FROM (SELECT DISTINCT item_id FROM ratings WHERE rating IS NOT NULL)
"""

SCORE_RATINGS_SQL = f"""
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT *, {_seeded_sql('user', 'user_id', 2)} AS p, {_seeded_sql('item', 'item_id', 2)} AS q FROM r)
SELECT user_id, item_id, rating, p[1] * q[1] + p[2] * q[2] AS prediction, rating - (p[1] * q[1] + p[2] * q[2]) AS residual
FROM s
"""

RATING_PRODUCTS_SQL = f"""
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
q AS (SELECT item_id, unnest({_seeded_sql('item', 'item_id', 50)}) AS v, unnest(range(50)) AS j
      FROM (SELECT DISTINCT item_id FROM r))
SELECT user_id, list(s ORDER BY j) AS rhs
FROM (SELECT user_id, j, sum(rating * v) AS s FROM r JOIN q USING (item_id) GROUP BY user_id, j)
GROUP BY user_id
"""
