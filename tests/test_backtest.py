import math
from latentspark.operators.ratings import link_chunks

PAIRS = "user_id long, item_id long"


def test_link_chunks_join_to_the_whole_list(spark):
    # User 7 rated item 0 eight times, so its repeats reach over three chunks of three.
    users = [1, 1, 3, 5, *[7] * 8, 12, 31]
    encoded = spark.createDataFrame([(u, 0) for u in users] + [(4, 2)], "user_idx long, item_idx long")
    rows = sorted(link_chunks(encoded, "item", size=3, span=5).collect())
    expected = [(0, n, users[3 * n:3 * n + 3]) for n in range(math.ceil(len(users) / 3))] + [(2, 0, [4])]
    assert [tuple(r) for r in rows] == expected
    assert link_chunks(encoded.limit(0), "item").count() == 0
