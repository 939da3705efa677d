"""Jobs that prepare the ratings table: bounds, dense indexes, encoding and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.jobs.tables import read_table
from latentspark.operators import audiences, current, history
from latentspark.operators import ratings as ops
from latentspark.session import fresh_state_path

# User bound of the small experiments: raw user ids up to 50 million.
EXPERIMENT_MAX_USER = 50_000_000


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.training_rows(read_table(spark, data_dir, "ratings"))


def filter_max_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of users whose raw id is at most 50,000,000, all columns, repeats and nulls kept."""
    return ops.filter_max_user(read_table(spark, data_dir, "ratings"), EXPERIMENT_MAX_USER)


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense positions 0..U-1 of the training users in ascending raw id order."""
    return ops.dense_index(_training(spark, data_dir), "user")


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense positions of the items rated by users up to the 50,000,000 bound, in ascending raw id order."""
    bounded = ops.filter_max_user(_training(spark, data_dir), EXPERIMENT_MAX_USER)
    return ops.dense_index(bounded, "item")


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with raw ids replaced by dense positions; every row kept."""
    return ops.encode_ratings(_training(spark, data_dir))


def transpose_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training rows keyed by item position first."""
    return ops.transpose_ratings(ops.encode_ratings(_training(spark, data_dir)))


def user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user position, the ascending list of item positions it rated (repeats kept)."""
    return ops.links(ops.encode_ratings(_training(spark, data_dir)), "user")


def item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item position, the ascending list of user positions that rated it (repeats kept)."""
    return ops.links(ops.encode_ratings(_training(spark, data_dir)), "item")


def item_link_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user positions that rated each item, in blocks of 100,000 positions: for items whose whole
    list would be too long for one row."""
    return ops.link_blocks(ops.encode_ratings(_training(spark, data_dir)), "item")


def item_link_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user positions that rated each item, in chunks of 1,000 entries."""
    return ops.link_chunks(ops.encode_ratings(_training(spark, data_dir)), "item", size=1000)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that pass every check as a clean ratings table and the others, with the first
    check that they fail, to a quarantine table. Returns both; ``reason`` is null for clean rows."""
    clean, quarantine = write_validated(read_table(spark, data_dir, "ratings"), fresh_state_path(spark, "validated"))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantine)


def write_validated(ratings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Check ``ratings`` and write ``clean`` and ``quarantine`` tables below ``folder``; returns both."""
    checked = ops.validate_ratings(ratings)
    # One pass writes both, so exactly one copy of a repeated row passes.
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("kind", kind).write.partitionBy("kind").parquet(folder)
    reader = ratings.sparkSession.read.schema(checked.schema)
    return reader.parquet(f"{folder}/kind=clean").drop("reason"), reader.parquet(f"{folder}/kind=quarantine")


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user thought of each item, and from when until when."""
    return history.rating_history(read_table(spark, data_dir, "ratings"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's monthly mean rating and its change against the item's long-run mean."""
    return history.rating_drift(read_table(spark, data_dir, "ratings"))


def ratings_with_known_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with the user's mean as known at the start of its day."""
    return history.with_known_mean(read_table(spark, data_dir, "ratings"))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items with at least 30 % of their users in common."""
    return audiences.similar_audiences(read_table(spark, data_dir, "ratings"))


def shared_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of users who rated in both of any two months, from stored daily summaries."""
    path = fresh_state_path(spark, "daily-users")
    audiences.daily_user_sketches(read_table(spark, data_dir, "ratings")).write.parquet(path)
    return audiences.shared_users(spark.read.parquet(path), "month_a", "month_b", "month")


def build_dense_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set of valid current ratings in which every user and every item has at least ten,
    and read it back."""
    valid = read_table(spark, data_dir, "ratings").where(F.col("rating").between(1, 5))
    path = fresh_state_path(spark, "dense-ratings")
    current.dense_ratings(current.current_ratings(valid), min_per_user=10, min_per_item=10).write.parquet(path)
    return spark.read.parquet(path)


def upsert_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a table of current ratings up to date with newly delivered flat files; returns what changed
    per pair. Lines that do not parse are kept in the table's quarantine."""
    table = current.CurrentRatings(spark, fresh_state_path(spark, "current-ratings"))
    table.load(read_table(spark, data_dir, "ratings"))
    table.upsert(read_table(spark, data_dir, "rating_lines"))
    return table.changes()


# DuckDB statements of the same results over the ``ratings`` table.
_TRAINING_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL"

USER_INDEX_SQL = f"""
SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM ({_TRAINING_SQL}))
"""

ITEM_INDEX_SQL = f"""
SELECT item_id, dense_rank() OVER (ORDER BY item_id) - 1 AS idx
FROM (SELECT DISTINCT item_id FROM ({_TRAINING_SQL}) WHERE user_id <= {EXPERIMENT_MAX_USER})
"""

ENCODE_RATINGS_SQL = f"""
WITH r AS ({_TRAINING_SQL}),
u AS (SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM r)),
i AS (SELECT item_id, dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx FROM (SELECT DISTINCT item_id FROM r))
SELECT user_idx, item_idx, rating FROM r JOIN u USING (user_id) JOIN i USING (item_id)
"""

TRANSPOSE_RATINGS_SQL = f"SELECT item_idx, user_idx, rating FROM ({ENCODE_RATINGS_SQL})"

USER_LINKS_SQL = f"""
SELECT user_idx, list(item_idx ORDER BY item_idx) AS item_idxs FROM ({ENCODE_RATINGS_SQL}) GROUP BY user_idx
"""

ITEM_LINKS_SQL = f"""
SELECT item_idx, list(user_idx ORDER BY user_idx) AS user_idxs FROM ({ENCODE_RATINGS_SQL}) GROUP BY item_idx
"""

ITEM_LINK_BLOCKS_SQL = f"""
SELECT item_idx, user_idx // 100000 AS block, list(user_idx ORDER BY user_idx) AS user_idxs
FROM ({ENCODE_RATINGS_SQL}) GROUP BY ALL
"""

ITEM_LINK_CHUNKS_SQL = f"""
SELECT item_idx, place // 1000 AS chunk_no, list(user_idx ORDER BY user_idx) AS user_idxs
FROM (SELECT *, row_number() OVER (PARTITION BY item_idx ORDER BY user_idx) - 1 AS place FROM ({ENCODE_RATINGS_SQL}))
GROUP BY ALL
"""

VALIDATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_on, loaded_at,
  CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       WHEN rated_on IS NULL THEN 'null_day'
       WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, rated_on, loaded_at) > 1 THEN 'repeat'
  END AS reason
FROM ratings
"""
