"""Common users of items and months, and means as known on a day, against DuckDB."""

import pytest

from helpers import assert_same_rows, data_dir, duck
from latentspark.jobs import ratings as jobs
from latentspark.operators import audiences
from latentspark.operators.history import KNOWN_MEAN_SQL, with_known_mean


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_similar_items_are_found_and_counted_exactly(spark, scale):
    expected = {tuple(r[:3]): r[3] for r in duck(audiences.SIMILAR_AUDIENCES_SQL, scale)}
    found = {tuple(r)[:3]: r[3] for r in jobs.similar_audiences(spark, data_dir(scale)).collect()}
    assert found.items() <= expected.items() and len(found) >= 0.95 * len(expected) > 0


def test_estimates_of_shared_users(spark, monkeypatch):
    monkeypatch.setattr(audiences, "SKETCH_SIZE", 12)  # Smaller than the number of users, so that it estimates
    months = [f"date '2020-{m:02d}-05'" for m in (1, 2, 5)]
    rows = spark.range(30_000).selectExpr("id as user_id", "1 as item_id", "5 as rating", f"element_at(array({','.join(months)}), cast(id % 3 as int) + 1) as rated_on")
    again = spark.range(0, 30_000, 3).selectExpr("id as user_id", "2 as item_id", "4 as rating", f"{months[1]} as rated_on")
    none = spark.createDataFrame([(1, 1, None, None), (2, 1, 3, None)], "user_id long, item_id long, rating int, rated_on date")
    found = audiences.shared_users(audiences.daily_user_sketches(rows.union(again).union(none)), "a", "b", "month").orderBy("a", "b").collect()
    assert [(r["a"].month, r["b"].month) for r in found] == [(1, 2), (1, 5), (2, 5)]
    assert abs(found[0]["est_shared"] - 10_000) < 0.05 * 20_000 and found[1]["est_shared"] == found[2]["est_shared"] == 0


def test_shared_users_of_few_are_exact(spark):
    assert_same_rows(jobs.shared_users_by_month(spark, data_dir("sf0.01")), duck(audiences.SHARED_USERS_SQL, "sf0.01"))


def test_known_means(spark):
    assert_same_rows(jobs.ratings_with_known_mean(spark, data_dir("sf0.01")), duck(KNOWN_MEAN_SQL, "sf0.01"), rtol=1e-12)


def test_late_rows_count_from_the_day_after_their_arrival(spark):
    rows = spark.sql("""select * from values (1L, 1L, 4, date '2020-01-01', timestamp_ntz '2020-01-02 00:00:00'),
        (1, 2, 2, date '2020-01-02', timestamp_ntz '2020-01-02 23:59:59'), (1, 3, 5, date '2020-01-03', timestamp_ntz '2020-01-03 08:00:00'),
        (1, 4, 1, null, timestamp_ntz '2020-01-09 00:00:00'), (1, 5, null, date '2020-01-09', timestamp_ntz '2020-01-01 00:00:00')
        as t(user_id, item_id, rating, rated_on, loaded_at)""")
    found = {r["item_id"]: (r["n_known"], r["known_mean"]) for r in with_known_mean(rows).collect()}
    assert found == {1: (0, None), 2: (0, None), 3: (2, 3.0), 4: (None, None)}
