import math

import numpy as np
import pytest

from helpers import assert_same_by_key, assert_same_rows, data_dir, duck
from latentspark.jobs import ratings as rating_jobs
from latentspark.operators import costlogs, history, ratings as ops, sketches

SCALES = ["sf0.01", "odd"]


def ratings(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/ratings.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_dense_index_and_encoding(spark, scale):
    rows = ops.training_rows(ratings(spark, scale))
    idx = ops.dense_index(rows, "user", partitions=5)
    expected = duck("SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS idx "
                    "FROM (SELECT DISTINCT user_id FROM ratings WHERE rating IS NOT NULL)", scale)
    assert_same_by_key(idx, expected, 1)
    encoded = ops.encode_ratings(rows)
    assert encoded.count() == rows.count()
    links = ops.links(encoded, "item").collect()
    assert sum(len(r["user_idxs"]) for r in links) == rows.count()
    assert all(list(r["user_idxs"]) == sorted(r["user_idxs"]) for r in links)


def test_validate_ratings(spark):
    got = ops.validate_ratings(ratings(spark, "odd"))
    expected = duck("""
        SELECT user_id, item_id, rating, rated_on, loaded_at,
          CASE WHEN rating IS NULL THEN 'null_rating'
               WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
               WHEN rated_on IS NULL THEN 'null_day'
               WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, rated_on, loaded_at) > 1 THEN 'repeat'
          END AS reason
        FROM ratings""", "odd")
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_cost_log_parse_matches_sql(spark, scale):
    logs = spark.read.parquet(f"{data_dir(scale)}/cost_logs.parquet")
    assert_same_by_key(costlogs.parse_cost_logs(logs), duck(costlogs.PARSE_COST_LOGS_SQL, scale), 2)


def test_log_stop_rule_and_regressions(spark):
    # Made-up console lines: prefixes, a repeated iteration, a restart, NaN from iteration 4.
    lines = ["17/06/01 07:51:59 INFO Driver: starting",
             "Iteration(1) Cost: 100.0 Delta: 100.0", "x INFO root: Iteration(1) Cost: 100.0 Delta: 100.0",
             "Iteration(2) Cost: 60.0 Delta: 40.0", "Iteration(3) Cost: 70.0 Delta: 10.0",
             "INFO Driver: restarting from last checkpoint", "Iteration(3) Cost: 70.0 Delta: 10.0",
             "Iteration(4) Cost: NaN Delta: NaN", "INFO root: Cost History", "INFO root: List(100.0, 60.0)"]
    logs = spark.createDataFrame([("r1", i + 1, None, v) for i, v in enumerate(lines)],
                                 "run_id string, line_no int, logged_at timestamp, value string")
    parsed = {r["iteration"]: r for r in costlogs.parse_cost_logs(logs).collect()}
    assert sorted(parsed) == [1, 2, 3, 4] and parsed[1]["first_line_no"] == 2
    assert math.isnan(parsed[4]["cost"])
    conv = costlogs.cost_log_convergence(logs).first()
    # delta: 100, 40, 10, NaN; dd: huge, 1.5, 3, NaN -> the rule first stops at iteration 4.
    assert (conv["iterations"], conv["stop_iteration"], conv["finished"], conv["has_nan"]) == (4, 4, True, True)
    regress = [(r["iteration"], r["cost"], r["previous_cost"]) for r in costlogs.cost_log_regressions(logs).collect()]
    assert regress == [(3, 70.0, 60.0)]


def test_sketches_within_bounds(spark):
    df = ratings(spark, "sf0.01")
    est = sketches.approx_distinct_counts(df).first()
    exact = duck("SELECT count(DISTINCT user_id) u, count(DISTINCT item_id) i, "
                 "count(DISTINCT (user_id, item_id)) p FROM ratings WHERE rating IS NOT NULL", "sf0.01")[0]
    for a, b in zip((est["users"], est["items"], est["pairs"]), exact):
        assert abs(a - b) <= 0.05 * b
    med = sketches.approx_item_rating_median(df).collect()
    values = duck("SELECT item_id, list(rating ORDER BY rating) AS r FROM ratings WHERE rating IS NOT NULL "
                  "GROUP BY item_id", "sf0.01")
    sorted_by_item = {int(k): list(v) for k, v in values}
    for row in med:
        vals = sorted_by_item[row["item_id"]]
        n = len(vals)
        positions = [p + 1 for p, v in enumerate(vals) if v == row["median_rating"]]
        assert any(abs(p - n / 2) <= 0.01 * n + 1 for p in positions)
    q = {r["q"]: r["degree"] for r in sketches.approx_user_degree_quantiles(df).collect()}
    degrees = np.sort(np.array([d for (d,) in duck(
        "SELECT count(*) d FROM ratings WHERE rating IS NOT NULL GROUP BY user_id", "sf0.01")]))
    u = len(degrees)
    for level, d in q.items():
        positions = np.flatnonzero(degrees == d) + 1
        assert np.any(np.abs(positions - level * u) <= 0.01 * u + 1)


def test_history_and_drift_match_sql(spark):
    for job, sql in ((rating_jobs.rating_history, history.RATING_HISTORY_SQL), (rating_jobs.rating_drift, history.RATING_DRIFT_SQL)):
        assert_same_rows(job(spark, data_dir("sf0.001")), duck(sql, "sf0.001"))


def test_clean_and_quarantined_rows_add_up(spark, scratch):
    ratings = spark.read.parquet(data_dir("sf0.001") + "/ratings.parquet")
    clean, quarantine = rating_jobs.write_validated(ratings, scratch + "/validated")
    assert clean.count() + quarantine.count() == ratings.count()
    assert clean.where("rating not between 1 and 5 or rated_on is null").isEmpty()
    assert quarantine.where("reason is null").isEmpty() and clean.count() == clean.distinct().count()


def test_item_link_blocks_match_sql_and_make_up_the_lists(spark):
    got = rating_jobs.item_link_blocks(spark, data_dir("sf0.01"))
    assert_same_by_key(got, duck(rating_jobs.ITEM_LINK_BLOCKS_SQL, "sf0.01"), 2)
    encoded = spark.createDataFrame([(u, 0, 3) for u in (7, 1, 4, 4, 12)] + [(5, 1, 2)],
                                    "user_idx long, item_idx long, rating int")
    blocks = [tuple(r) for r in ops.link_blocks(encoded, "item", span=5).orderBy("item_idx", "block").collect()]
    assert blocks == [(0, 0, [1, 4, 4]), (0, 1, [7]), (0, 2, [12]), (1, 1, [5])]
