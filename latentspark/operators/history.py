"""How ratings change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_history(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, valid_from, valid_to``: one row per period in which a user's rating
    of an item stayed the same.

    Valid ratings (1 to 5) with a day count. On a day with several, the last that arrived holds
    (ties: the larger). The pair's last period has a null ``valid_to``.
    """
    days = (ratings.where(F.col("rating").between(1, 5) & F.col("rated_on").isNotNull())
            .groupBy("user_id", "item_id", "rated_on").agg(F.max(F.struct("loaded_at", "rating"))["rating"].alias("rating")))
    pair = Window.partitionBy("user_id", "item_id").orderBy("rated_on")
    starts = days.withColumn("before", F.lag("rating").over(pair)).where(~F.col("rating").eqNullSafe(F.col("before")))
    return starts.select("user_id", "item_id", "rating", F.col("rated_on").alias("valid_from"),
                         F.lead("rated_on").over(pair).alias("valid_to"))


def rating_drift(ratings: DataFrame) -> DataFrame:
    """``item_id, month, n_rows, mean_rating, long_run_mean, change`` per item and month with ratings.

    Rows with a rating and a day count, each as often as it repeats. The long-run mean comes from
    the monthly sums, so ratings are read and shuffled once.
    """
    months = (ratings.where(F.col("rating").isNotNull() & F.col("rated_on").isNotNull())
              .groupBy("item_id", F.trunc("rated_on", "month").alias("month"))
              .agg(F.count("*").alias("n_rows"), F.sum("rating").alias("total")))
    item = Window.partitionBy("item_id")
    mean, long_run = F.col("total") / F.col("n_rows"), F.sum("total").over(item) / F.sum("n_rows").over(item)
    return (months.select("item_id", "month", "n_rows", mean.alias("mean_rating"), long_run.alias("long_run_mean"))
            .withColumn("change", F.col("mean_rating") - F.col("long_run_mean")))


def with_known_mean(ratings: DataFrame) -> DataFrame:
    """``ratings`` with ``n_known`` and ``known_mean``: how many of the user's ratings had arrived before
    the day of each rating began, and their mean.

    Rows without a rating are left out. Both columns are null without a day, and the mean also where
    nothing was known. Arrivals are added up per user and day, so no step holds all rows of a user.
    """
    rows = ratings.where(F.col("rating").isNotNull())
    # What arrives on a day is known from the next day on.
    arrived = rows.select("user_id", F.date_add(F.to_date("loaded_at"), 1).alias("rated_on"), F.lit(1).cast("bigint").alias("n"),
                          F.col("rating").cast("bigint").alias("total"))
    asked = rows.where(F.col("rated_on").isNotNull()).select("user_id", "rated_on", F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    before = Window.partitionBy("user_id").orderBy("rated_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (arrived.union(asked).groupBy("user_id", "rated_on").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .select("user_id", "rated_on", F.sum("n").over(before).alias("n_known"), F.sum("total").over(before).alias("total")))
    mean = F.when(F.col("n_known") > 0, F.col("total") / F.col("n_known"))
    return rows.join(known, ["user_id", "rated_on"], "left").select(*ratings.columns, "n_known", mean.alias("known_mean"))


KNOWN_MEAN_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
d AS (SELECT DISTINCT user_id, rated_on FROM r WHERE rated_on IS NOT NULL),
k AS (SELECT d.user_id, d.rated_on, count(o.rating) AS n_known, avg(o.rating) AS known_mean
      FROM d LEFT JOIN r o ON o.user_id = d.user_id AND o.loaded_at < d.rated_on GROUP BY d.user_id, d.rated_on)
SELECT r.*, n_known, known_mean FROM r LEFT JOIN k USING (user_id, rated_on)
"""

RATING_HISTORY_SQL = """
WITH d AS (SELECT user_id, item_id, rated_on, arg_max(rating, (loaded_at, rating)) AS rating
           FROM ratings WHERE rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_on) AS before FROM d)
SELECT user_id, item_id, rating, rated_on AS valid_from,
       lead(rated_on) OVER (PARTITION BY user_id, item_id ORDER BY rated_on) AS valid_to
FROM p WHERE rating IS DISTINCT FROM before
"""

RATING_DRIFT_SQL = """
WITH r AS (SELECT item_id, CAST(date_trunc('month', rated_on) AS DATE) AS month, rating
           FROM ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL),
i AS (SELECT item_id, avg(rating) AS long_run_mean FROM r GROUP BY item_id)
SELECT item_id, month, count(*) AS n_rows, avg(rating) AS mean_rating, long_run_mean, avg(rating) - long_run_mean AS change
FROM r JOIN i USING (item_id) GROUP BY item_id, month, long_run_mean
"""
