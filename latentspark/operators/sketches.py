"""Approximate answers from mergeable sketches and samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use Spark's
mergeable quantile summaries (``percentile_approx``); both are combined map-side, so a hot
key never needs its rows in one place. Samples draw per-row uniform keys and keep the
smallest keys, first per salted slice of an entity, then per entity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latentspark.functions.columns import dot, seeded_vector
from latentspark.operators.ratings import RATING_COLUMNS, training_rows

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summaries: rank error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct users, items and (user, item) pairs."""
    rows = training_rows(ratings)
    return rows.agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("item_id", rsd).alias("items"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).alias("pairs"))


def approx_item_rating_median(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item: exact row count and an approximate median rating (a rating that occurs)."""
    return training_rows(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def approx_top_items(ratings: DataFrame, min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Items holding about ``min_share`` of the rows or more, with their counts.

    Counts are exact per-item sums combined map-side (one pass over the rows, one shuffle
    of per-partition counts); items down to ``min_share - slack`` are reported so that no
    item at the threshold is missed.
    """
    rows = training_rows(ratings)
    total = rows.count()
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit((min_share - slack) * total))


def approx_user_degree_quantiles(ratings: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the number of rows per user."""
    degrees = training_rows(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    qs = [float(q) for q in quantiles]
    est = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("_d"))
    return est.select(F.posexplode("_d").alias("_i", "degree")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("degree").cast("bigint"))


def approx_daily_active_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per rating day: estimated number of distinct raters."""
    return (training_rows(ratings).where(F.col("rated_on").isNotNull())
            .groupBy(F.col("rated_on").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_users")))


def sampled_squared_error(ratings: DataFrame, rank: int = 2, seed: int = 123,
                          target_rows: int = 50_000, sample_seed: int = 7) -> DataFrame:
    """Estimate the squared error of seeded stand-in factors from a Bernoulli sample.

    The sampling fraction aims at ``target_rows`` scored rows; the estimate is the mean
    squared residual of the sample times the exact row count (a ratio estimator).
    """
    rows = training_rows(ratings).select("user_id", "item_id", "rating")
    n = rows.count()
    fraction = 1.0 if n == 0 else min(1.0, max(target_rows / n, 0.001))
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=sample_seed) if fraction < 1 else rows
    p = seeded_vector(F.col("user_id"), "user", rank, seed)
    q = seeded_vector(F.col("item_id"), "item", rank, seed)
    resid = F.col("rating") - dot(p, q)
    return sample.agg(F.avg(resid * resid).alias("_mean"), F.count(F.lit(1)).alias("n_scored")).select(
        (F.coalesce(F.col("_mean"), F.lit(0.0)) * F.lit(float(n))).alias("est_squared_error"), "n_scored")


def sample_per_item(ratings: DataFrame, per_item: int = 1000, seed: int = 11,
                    slices: int | None = None) -> DataFrame:
    """Uniform sample without replacement of ``min(n, per_item)`` rows of every item.

    Each row gets a uniform key; the rows with the smallest keys form the sample. Keys are
    first cut to ``per_item`` within salted slices of an item (so a hot item is spread over
    many tasks), then to ``per_item`` within the item.
    """
    rows = training_rows(ratings)
    if slices is None:
        n = rows.count()
        slices = max(8, math.ceil(n / 2_000_000))
    keyed = rows.select(*RATING_COLUMNS, F.rand(seed).alias("_u"), F.rand(seed + 1).alias("_s"))
    keyed = keyed.withColumn("_slice", F.floor(F.col("_s") * slices).cast("int"))
    in_slice = F.row_number().over(Window.partitionBy("item_id", "_slice").orderBy("_u"))
    first = keyed.withColumn("_r", in_slice).where(F.col("_r") <= per_item)
    in_item = F.row_number().over(Window.partitionBy("item_id").orderBy("_u"))
    return first.withColumn("_r", in_item).where(F.col("_r") <= per_item).select(*RATING_COLUMNS)
