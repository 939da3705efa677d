import hashlib
import numpy as np
import pytest

from pyspark.sql import functions as F

from helpers import  data_dir
from latentspark.jobs import model as model_jobs


@pytest.fixture
def model(spark):
    rng = np.random.default_rng(3)
    users = {u: rng.normal(size=3).round(3) for u in range(1, 9)}
    items = {i: rng.normal(size=3).round(3) for i in range(100, 130)}
    # Two items share a vector so that score ties must fall back to the item id.
    items[129] = items[128].copy()
    rated = [(u, i, int(rng.integers(1, 6))) for u in users for i in items if rng.random() < 0.3]
    rated.append((1, 100, 4))
    rated.append((1, 100, 4))
    uf = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id long, features array<double>")
    itf = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "item_id long, features array<double>")
    ratings = spark.createDataFrame(rated, "user_id long, item_id long, rating int")
    return users, items, rated, uf, itf, ratings


def test_explanations_of_the_trained_model(spark):
    got = model_jobs.explain_recommendations(spark, data_dir("sf0.001"))
    assert got.columns == ["user_id", "rank", "item_id", "score", "because_item_id", "contribution"]
    rows = {tuple(r)[:4]: r for r in got.collect()}
    listed = [tuple(r) for r in model_jobs.top_n_recommendations(spark, data_dir("sf0.001")).collect()]
    assert {r[:3] for r in rows} == {r[:3] for r in listed}
    # Of a user with one rated item, that item explains the whole score.
    one = {r["user_id"]: r["i"] for r in spark.read.parquet(data_dir("sf0.001") + "/ratings.parquet").where("rating is not null")
           .groupBy("user_id").agg(F.min("item_id").alias("i"), F.countDistinct("item_id").alias("n")).where("n = 1").collect()}
    single = [r for r in rows.values() if r["user_id"] in one]
    assert single and all(r["because_item_id"] == one[r["user_id"]] and r["contribution"] == pytest.approx(r["score"], rel=1e-6) for r in single)
