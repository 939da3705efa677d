"""Jobs built on trained models: quality reports, predictions, recommendations, tuning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.jobs.tables import model_dir, read_table
from latentspark.jobs.training import REPORTING, reporting_fit, training_ratings
from latentspark.operators import recommend
from latentspark.operators.factors import init_factors
from latentspark.operators.objective import score_ratings
from latentspark.operators.profiles import top_items_by_count as most_rated
from latentspark.plans.training import fit, vectors_solved_from
from latentspark.session import fresh_state_path
from latentspark.sources.flat import valid_rating_lines

# Regularization strengths compared on the hold-out split.
REG_CANDIDATES = (0.01, 0.1, 1.0, 10.0)
# Fits of a parameter grid that run at the same time.
GRID_CONCURRENCY = 4


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    result = reporting_fit(spark, data_dir)
    rows = training_ratings(spark, data_dir)
    return score_ratings(rows, result.user_factors, result.item_factors), result


def user_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, squared error and rmse of the reporting model on its own ratings."""
    scored, _ = _scored(spark, data_dir)
    return recommend.residual_summary(scored, "user_id")


def item_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: rows, squared error, rmse and mean residual of the reporting model."""
    scored, _ = _scored(spark, data_dir)
    return recommend.residual_summary(scored, "item_id", with_mean=True)


def training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, squared error and rmse of the reporting model over all training rows, with the iterations
    it ran."""
    scored, result = _scored(spark, data_dir)
    return recommend.overall_rmse(scored).withColumn("iterations", F.lit(result.iterations).cast("int"))


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the reporting model for the distinct (user, item) pairs of valid incoming flat-
    file lines; null when a vector is missing."""
    result = reporting_fit(spark, data_dir)
    pairs = valid_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return recommend.predict_pairs(pairs, result.user_factors, result.item_factors)


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the ten unrated items with the highest predicted rating."""
    result = reporting_fit(spark, data_dir)
    rows = training_ratings(spark, data_dir)
    return recommend.top_n_recommendations(rows, result.user_factors, result.item_factors, n=10,
                                           rank=REPORTING["rank"])


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation with the rated item that contributed most to it."""
    result = reporting_fit(spark, data_dir)
    rows = training_ratings(spark, data_dir)
    start = vectors_solved_from(spark, result.state_dir)
    if start is None:
        start = init_factors(rows, "item", REPORTING["rank"], REPORTING["seed"])
    found = recommend.top_n_recommendations(rows, result.user_factors, result.item_factors, n=10, rank=REPORTING["rank"])
    return recommend.explain_recommendations(rows, found, result.item_factors, start, REPORTING["reg"], REPORTING["rank"])


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 100 most-rated items, the ten items with the most similar trained vectors (cosine)."""
    result = reporting_fit(spark, data_dir)
    sources = most_rated(read_table(spark, data_dir, "ratings"), 100).select("item_id")
    return recommend.similar_items(result.item_factors, sources, n=10)


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for users seen only in incoming flat files, solved against the trained item factors."""
    result = reporting_fit(spark, data_dir)
    known = training_ratings(spark, data_dir).select("user_id").distinct()
    lines = valid_rating_lines(read_table(spark, data_dir, "rating_lines"))
    new_rows = lines.select("user_id", "item_id", "rating").join(known, "user_id", "left_anti")
    return recommend.fold_in(new_rows, result.item_factors, REPORTING["reg"], REPORTING["rank"])


def factor_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both trained tables in long form, partitioned by side, and read them back."""
    result = reporting_fit(spark, data_dir)
    out = fresh_state_path(spark, "factor-export")
    recommend.long_form(result.user_factors, result.item_factors) \
        .write.partitionBy("side").parquet(out)
    return spark.read.parquet(out).select("side", "id", "component", "value")


def _holdout_fit(spark: SparkSession, data_dir: str, reg: float, rank: int = REPORTING["rank"],
                 max_iter: int = REPORTING["max_iter"], tol: float | None = REPORTING["tol"]):
    rows = training_ratings(spark, data_dir)
    kept, held = recommend.holdout_split(rows)
    params = dict(rank=rank, reg=reg, max_iter=max_iter, tol=tol, seed=REPORTING["seed"])
    result = fit(kept, state_dir=model_dir(spark, data_dir, ["ratings"], "holdout-pairs", **params), **params)
    return recommend.holdout_error(held, result.user_factors, result.item_factors), result


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error: fit on about nine tenths of the (user, item) pairs, score the rows of the others."""
    error, _ = _holdout_fit(spark, data_dir, REPORTING["reg"])
    return error


def run_grid(function, items: list) -> list:
    """Run one fit per grid entry, a few at a time: each fit is a sequence of small Spark
    jobs, and the scheduler interleaves the jobs of concurrent fits."""
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(GRID_CONCURRENCY, len(items))) as pool:
        return list(pool.map(function, items))


def select_reg_by_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each candidate reg on the kept rows; the lowest hold-out rmse wins (ties: larger reg)."""
    def score(reg: float) -> tuple[float, float | None]:
        error, _ = _holdout_fit(spark, data_dir, reg)
        return float(reg), error.first()["rmse"]
    scores = run_grid(score, list(REG_CANDIDATES))
    valid = [(r, e) for r, e in scores if e is not None]
    best = min(valid, key=lambda t: (t[1], -t[0]))[0] if valid else None
    return spark.createDataFrame([(r, e, r == best) for r, e in scores], "reg double, rmse double, chosen boolean")


def train_from_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job once per parameter-grid row and report how each run ended."""
    grid = read_table(spark, data_dir, "fit_params").orderBy("param_id").collect()

    def run(p) -> tuple:
        if p["reg"] is None or not p["reg"] > 0 or p["rank"] is None or p["rank"] < 1:
            return int(p["param_id"]), "rejected", None, None, None
        rows = training_ratings(spark, data_dir, p["max_user_id"])
        params = dict(rank=int(p["rank"]), reg=float(p["reg"]), max_iter=int(p["max_iter"]),
                      tol=None if p["tol"] is None else float(p["tol"]), seed=int(p["seed"]))
        state = model_dir(spark, data_dir, ["ratings"], f"grid-{p['param_id']}", max_user_id=p["max_user_id"],
                          **params)
        result = fit(rows, state_dir=state, **params)
        return int(p["param_id"]), "done", int(result.iterations), result.final_cost, bool(result.converged)

    return spark.createDataFrame(run_grid(run, grid), "param_id bigint, status string, iterations int, "
                                                       "final_cost double, converged boolean")


def tune_rank_and_reg(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Try each valid (rank, reg) of the parameter grid on a hold-out split of (user, item)
    pairs, with the stop rule as early stopping and at most ``max_iter`` iterations, and mark the lowest hold-out rmse.

    The split hashes the pair, so held-out rows keep their users and items on the training
    side and every candidate gets a real hold-out error."""
    grid = read_table(spark, data_dir, "fit_params").select("rank", "reg").distinct().collect()
    trials = sorted({(int(g["rank"]), float(g["reg"])) for g in grid
                     if g["reg"] is not None and g["reg"] > 0 and g["rank"] is not None and g["rank"] >= 1})

    def trial(pair: tuple[int, float]) -> tuple:
        rank, reg = pair
        error, result = _holdout_fit(spark, data_dir, reg, rank=rank, max_iter=max_iter, tol=0.05)
        return rank, reg, int(result.iterations), error.first()["rmse"]

    out = run_grid(trial, trials)
    valid = [t for t in out if t[3] is not None]
    best = min(valid, key=lambda t: (t[3], t[0], -t[1])) if valid else None
    return spark.createDataFrame([(r, g, i, e, (r, g) == (best[0], best[1]) if best else False) for r, g, i, e in out],
                                 "rank int, reg double, iterations int, holdout_rmse double, chosen boolean")


def fit_on_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Fit the reporting model on a ``fraction`` of the users and judge it on all of them.

    Users are drawn by a hash of their id, with all their ratings. The others get vectors by
    one solve against the fitted items. ``n_scored`` counts the rows whose item a drawn user
    rated; only those have a prediction and enter ``full_rmse``.
    """
    rows = training_ratings(spark, data_dir)
    sampled = rows.where(F.pmod(F.xxhash64("user_id"), F.lit(1_000_000)) < int(fraction * 1_000_000))
    result = fit(sampled, state_dir=model_dir(spark, data_dir, ["ratings"], "user-sample", fraction=fraction, **REPORTING),
                 **REPORTING)
    users = recommend.fold_in(rows, result.item_factors, REPORTING["reg"], REPORTING["rank"])
    summary = recommend.overall_rmse(score_ratings(rows, users, result.item_factors))
    return summary.select(
        F.lit(float(fraction)).alias("sample_fraction"),
        F.lit(sampled.count()).cast("bigint").alias("n_sampled"),
        F.lit(result.iterations).cast("int").alias("iterations"),
        F.lit(result.final_cost).cast("double").alias("sample_cost"),
        F.lit(rows.count()).cast("bigint").alias("n_rows"),
        F.col("n_rows").alias("n_scored"), F.col("rmse").alias("full_rmse"))
