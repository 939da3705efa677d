"""Users that items or periods have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentspark.session import checkpointed

#: Pairs of hash minima that are compared. Two items with 30 % of their users in common share one of 48
#: pairs with a probability of 99 %.
BANDS = 48
#: Logarithm of the entries that a sketch of a day's users keeps: the error is below 1 % of all users compared.
SKETCH_SIZE = 14


def similar_audiences(ratings: DataFrame, least: float = 0.3, bands: int = BANDS) -> DataFrame:
    """Pairs of items that were rated by largely the same users: ``item_id, other_item_id, n_common,
    similarity`` (users of both items among the users of either), at least ``least``.

    Items are compared only where two minima over hashes of their users agree, which misses about one in a
    hundred pairs at 0.3 and fewer above. What is found is counted exactly.
    """
    audience = checkpointed(ratings.where("rating is not null").select("item_id", "user_id").distinct())
    minima = [F.min(F.xxhash64(F.lit(j), "user_id")) for j in range(2 * bands)]
    signed = audience.groupBy("item_id").agg(F.count("*").alias("n"), F.array(*minima).alias("minima"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.get("minima", 2 * b), F.get("minima", 2 * b + 1)))
    banded = checkpointed(signed.select("item_id", "n", F.explode(keys).alias("band")))
    other = banded.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("other_n"), "band")
    # Sizes too different cannot have enough in common.
    alike = (banded.join(other, "band").where(F.col("item_id") < F.col("other_item_id"))
             .where(F.least("n", "other_n") >= least * F.greatest("n", "other_n")).drop("band").distinct())
    smaller = F.col("n") <= F.col("other_n")
    asked = alike.withColumn("few", F.when(smaller, F.col("item_id")).otherwise(F.col("other_item_id"))) \
        .withColumn("many", F.when(smaller, F.col("other_item_id")).otherwise(F.col("item_id")))
    # The users of the smaller item are looked up among those of the larger.
    common = (asked.join(audience.withColumnRenamed("item_id", "few"), "few")
              .join(audience.withColumnRenamed("item_id", "many"), ["many", "user_id"])
              .groupBy("item_id", "other_item_id", "n", "other_n").agg(F.count("*").alias("n_common")))
    similarity = F.col("n_common") / (F.col("n") + F.col("other_n") - F.col("n_common"))
    return common.select("item_id", "other_item_id", "n_common", similarity.alias("similarity")).where(F.col("similarity") >= least)


def daily_user_sketches(ratings: DataFrame) -> DataFrame:
    """One summary of bounded size per day of the users who rated: ``day, users`` (a theta sketch)."""
    return (ratings.where("rating is not null and rated_on is not null")
            .groupBy(F.col("rated_on").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def shared_users(sketches: DataFrame, first: str, second: str, period: str) -> DataFrame:
    """For any two periods (``month``, ``quarter`` or ``year``) with users, about how many rated in both:
    ``<first>, <second>, est_shared``, the earlier period first. Reads the daily summaries only."""
    steps = {"month": 1, "quarter": 3, "year": 12}[period]
    periods = checkpointed(sketches.groupBy(F.trunc("day", period).alias(first)).agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users")))
    last = periods.agg(F.max(first)).first()[0]
    later = F.sequence(F.add_months(first, steps), F.lit(last), F.make_ym_interval(F.lit(0), F.lit(steps)))
    asked = periods.where(F.col(first) < F.lit(last)).select(first, "users", F.explode(later).alias(second))
    other = periods.select(F.col(first).alias(second), F.col("users").alias("others"))
    estimate = F.theta_sketch_estimate(F.theta_intersection("users", "others"))
    return asked.join(other, second).select(first, second, estimate.cast("bigint").alias("est_shared"))


SIMILAR_AUDIENCES_SQL = """
WITH a AS (SELECT DISTINCT item_id, user_id FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM a GROUP BY item_id),
c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS n_common
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT c.*, n_common / (n.n + m.n - n_common) AS similarity
FROM c JOIN n USING (item_id) JOIN n m ON m.item_id = c.other_item_id
WHERE n_common / (n.n + m.n - n_common) >= 0.3
"""

SHARED_USERS_SQL = """
WITH u AS (SELECT DISTINCT CAST(date_trunc('month', rated_on) AS DATE) AS month, user_id
           FROM ratings WHERE rating IS NOT NULL AND rated_on IS NOT NULL),
m AS (SELECT DISTINCT month FROM u)
SELECT a.month AS month_a, b.month AS month_b,
       (SELECT count(*) FROM u x JOIN u y USING (user_id) WHERE x.month = a.month AND y.month = b.month) AS shared
FROM m a JOIN m b ON a.month < b.month
"""
