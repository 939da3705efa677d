"""Reporting jobs: profiles and sketches of the ratings table, and training-log analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latentspark.jobs.tables import read_table
from latentspark.operators import costlogs, profiles, sketches

# Rows kept per item by the per-item sample.
SAMPLE_ROWS_PER_ITEM = 1000


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_logs")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, items, distinct pairs, density and rating range of the training rows."""
    return profiles.dataset_profile(_ratings(spark, data_dir))


def filter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of each parameter-grid bound (the grid is a small fixed table)."""
    grid = read_table(spark, data_dir, "fit_params").select("param_id", "max_user_id").collect()
    bounds = [(int(r["param_id"]), None if r["max_user_id"] is None else int(r["max_user_id"])) for r in grid]
    return profiles.filter_profile(_ratings(spark, data_dir), bounds)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value (null as its own group), share of all rows, validity."""
    return profiles.rating_distribution(_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct items, mean rating, first and last rating day."""
    return profiles.user_rating_stats(_ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: rows, distinct users, mean and sample stddev of ratings, low and high counts."""
    return profiles.item_rating_stats(_ratings(spark, data_dir))


def top_items_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated items, ties broken by item id."""
    return profiles.top_items_by_count(_ratings(spark, data_dir), 100)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding at least 1% of the training rows, the keys that need salting at scale."""
    return profiles.hot_items(_ratings(spark, data_dir), 0.01)


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item) pairs rated more than once, with how their ratings differ and the latest one."""
    return profiles.repeated_pairs(_ratings(spark, data_dir))


def link_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users and items have each number of training rows."""
    return profiles.link_degree_histogram(_ratings(spark, data_dir))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating day: rows, distinct users and items, mean rating."""
    return profiles.daily_rating_counts(_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, items and pairs (HyperLogLog++, 1% relative standard deviation)."""
    return sketches.approx_distinct_counts(_ratings(spark, data_dir))


def approx_item_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: exact row count and an approximate median rating."""
    return sketches.approx_item_rating_median(_ratings(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items carrying about 1% of the rows or more, with their counts, in one pass."""
    return sketches.approx_top_items(_ratings(spark, data_dir))


def approx_user_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per user."""
    return sketches.approx_user_degree_quantiles(_ratings(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating day: estimated distinct raters."""
    return sketches.approx_daily_active_users(_ratings(spark, data_dir))


def sampled_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of rank-2 seeded stand-in factors, estimated from a sample of rows."""
    return sketches.sampled_squared_error(_ratings(spark, data_dir))


def sample_ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform sample of at most 1,000 rows per item."""
    return sketches.sample_per_item(_ratings(spark, data_dir), SAMPLE_ROWS_PER_ITEM)


def parse_cost_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost record per training run and iteration from the console logs."""
    return costlogs.parse_cost_logs(_logs(spark, data_dir))


def convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run and iteration: cost change, change ratio and the stop decision, recomputed."""
    return costlogs.log_convergence(_logs(spark, data_dir), 0.05)


def cost_log_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: iterations printed, where the stop rule would have ended it, finished, any NaN cost."""
    return costlogs.cost_log_convergence(_logs(spark, data_dir), 0.05)


def cost_log_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged iterations whose cost rose above the previous iteration's cost."""
    return costlogs.cost_log_regressions(_logs(spark, data_dir))
