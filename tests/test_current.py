"""Current ratings: the dense part against peeling in plain Python, and updates from files."""

import collections

import pytest

from helpers import assert_same_by_key, assert_same_rows, data_dir, duck
from latentspark.jobs import ratings as rating_jobs
from latentspark.operators import current


def peeled(pairs, per_user, per_item):
    """The same set by dropping one user or item at a time."""
    pairs = set(pairs)
    while True:
        users, items = (collections.Counter(p[k] for p in pairs) for k in (0, 1))
        kept = {p for p in pairs if users[p[0]] >= per_user and items[p[1]] >= per_item}
        if kept == pairs:
            return pairs
        pairs = kept


def test_dense_part_of_a_chain(spark):
    # Each user shares one item with the next, so dropping the last unravels the chain turn by turn.
    chain = [(u, i, 3) for u in range(7) for i in (100 + u, 101 + u)]
    block = [(u, i, 4) for u in range(50, 54) for i in range(500, 503)] + [(0, 500, 5), (50, 100, 1)]
    pairs = spark.createDataFrame(chain + block, "user_id bigint, item_id bigint, rating int")
    for per_user, per_item in [(2, 2), (3, 2), (3, 4)]:
        got = current.dense_ratings(pairs, per_user, per_item)
        assert {tuple(r) for r in got.collect()} == peeled(chain + block, per_user, per_item)
    again = current.dense_ratings(current.dense_ratings(pairs, 3, 4), 3, 4)
    assert again.count() == len(peeled(chain + block, 3, 4)) > 0
    assert current.dense_ratings(pairs, 9, 9).count() == 0
    assert current.dense_ratings(pairs.limit(0), 2, 2).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dense_ratings_of_a_warehouse(spark, scale):
    pairs = duck("SELECT user_id, item_id, arg_max(rating, (loaded_at, rating)) FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY ALL", scale)
    assert_same_rows(rating_jobs.build_dense_ratings(spark, data_dir(scale)), sorted(peeled(pairs, 10, 10)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updates_from_files_match_sql(spark, scale):
    got = rating_jobs.upsert_rating_files(spark, data_dir(scale))
    assert_same_by_key(got, duck(current.UPSERT_SQL, scale), 2)


def test_updates_are_whole_and_repeatable(spark, scratch, monkeypatch):
    table = current.CurrentRatings(spark, scratch + "/current")
    assert table.read().count() == 0
    table.load(spark.createDataFrame([(1, 1, 3, "a"), (1, 1, 4, "b"), (1, 2, 5, "a"), (2, 2, None, "a"), (3, 1, 2, "a")],
                                     "user_id bigint, item_id bigint, rating int, loaded_at string"))
    lines = spark.createDataFrame([("f1", 1, "1,1,5"), ("f1", 2, "1,1,2\r"), ("f2", 1, " 1 ,2,5,more"), ("f0", 9, "1,2,1"), ("f2", 2, "2,2,1"),
                                   ("f2", 3, "2,x,1"), ("f2", 4, "")], "file_name string, line_no bigint, value string")
    table.upsert(lines)
    assert_same_rows(table.changes(), [(1, 1, 2, 4, "changed"), (1, 2, 5, 5, "same"), (2, 2, 1, None, "new"), (3, 1, 2, 2, "untouched")])
    assert_same_rows(table.quarantine(), [("f2", 3, "bad_number", "2,x,1"), ("f2", 4, "blank", "")])
    before = sorted(map(tuple, table.read().collect()))
    # An update that stops before its record is written leaves the table as it was.
    with monkeypatch.context() as patch:
        patch.setattr(current, "write_json_record", lambda *_: False)
        with pytest.raises(RuntimeError, match="same time"):
            table.upsert(lines.limit(1))
    assert sorted(map(tuple, table.read().collect())) == before
    table.upsert(lines)
    assert sorted(map(tuple, table.read().collect())) == before
    assert {r["change"] for r in table.changes().collect()} == {"same", "untouched"}
