"""Physical plans: what moves between tasks, and what reaches the parquet scan."""

import pytest
from helpers import assert_same_by_key, data_dir
from pyspark.sql import functions as F

from latentspark.operators import factors as fx
from latentspark.operators.ratings import filter_max_user, training_rows
from latentspark.plans.training import fit
from latentspark.session import list_children, state_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    rows = filter_max_user(training_rows(ratings), 50_000_000).select("user_id", "item_id", "rating")
    text = plan_text(rows)
    assert "IsNotNull(rating)" in text and "LessThanOrEqual(user_id,50000000)" in text
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:int>" in text


def test_half_step_moves_no_rating_rows(spark):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    rows = training_rows(ratings).select("user_id", "item_id", "rating")
    layout = fx.plan_layout(rows, "user", 4, n_rows=rows.count(), persist=True)
    try:
        layout.normal.count()
        items = fx.init_factors(rows, "item", 4, 123)
        solved = fx.solve_layout(layout, items, 0.1, n_fixed=items.count())
        text = plan_text(solved)
        scan_to_udf = text.split("FlatMapGroupsInArrow", 1)[1].split("InMemoryTableScan", 1)[0]
        assert "Exchange" not in scan_to_udf and "Sort " not in scan_to_udf
        assert solved.count() == rows.select("user_id").distinct().count()
    finally:
        layout.release()


def test_kept_ratings_are_few_long_lists(spark):
    rows = spark.range(40_000).select((F.col("id") % 900).alias("user_id"), (F.col("id") % 701).alias("item_id"), (F.col("id") % 5 + 1).cast("int").alias("rating"))
    heavy = rows.where("user_id < 9").groupBy("user_id").agg(F.count("*").alias("n"))
    layout = fx.plan_layout(rows, "user", 4, n_rows=40_000, hot_keys=heavy, n_hot=9, n_hot_rows=400, slice_rows=20, persist=True)
    try:
        kept = layout.normal.unionByName(layout.hot)
        assert kept.select(F.sum(F.size("item_id"))).first()[0] == 40_000 and kept.count() < 4_000
        items = fx.init_factors(rows, "item", 4)
        solved = fx.solve_layout(layout, items, 0.5, n_fixed=701).select(F.col("key").alias("user_id"), "features")
        plain = {r["user_id"]: r["features"] for r in fx.solve_factors(rows, items, "user", 0.5, rank=4).collect()}
        found = {r["user_id"]: r["features"] for r in solved.collect()}
        assert found.keys() == plain.keys() and all(found[k] == pytest.approx(plain[k], rel=1e-9) for k in plain)
    finally:
        layout.release()


def test_all_shares_read_the_same_shuffled_vectors(spark):
    rows = spark.range(6000).select((F.col("id") % 40).alias("user_id"), (F.col("id") % 700).alias("item_id"), F.lit(3).alias("rating"))
    layout = fx.plan_layout(rows, "item", 4, n_rows=6000, n_entities=700, persist=True)
    try:
        solved = fx.solve_layout(layout, fx.init_factors(rows, "user", 4), 0.1).withColumn("task", F.spark_partition_id())
        found = solved.collect()
        assert len(found) == 700 and len({row["task"] for row in found}) == layout.n_shares
        assert plan_text(solved).count("ReusedExchange") >= layout.n_shares - 1
    finally:
        layout.release()


def test_large_vectors_are_stored_once(spark):
    def copies():
        return sum(name.startswith("fixed-vectors") for name in list_children(spark, state_path(spark)))

    rows = spark.range(600).select((F.col("id") % 40).alias("user_id"), (F.col("id") % 70).alias("item_id"), (F.col("id") % 5 + 1).cast("int").alias("rating"))
    before, options = copies(), dict(reg=1.0, max_iter=2, rank=3, tol=None)
    found = fit(rows, broadcast_bytes=0, **options)
    # Only the seeded vectors are stored for the solves; the others lie in the tables of their iteration.
    assert copies() == before + 1
    assert_same_by_key(found.item_factors, fit(rows, **options).item_factors, 1)


def test_shares_sort_few_partitions(spark):
    rows = spark.range(600).select((F.col("id") % 40).alias("user_id"), (F.col("id") % 70).alias("item_id"), F.lit(3).alias("rating"))
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        solved = fx.solve_factors(rows, fx.init_factors(rows, "user", 4), "item", 0.1, rank=4, broadcast_bytes=0)
        # Each share's task sorts the vectors of every partition: their number follows the ratings, not the session.
        assert "Exchange hashpartitioning(sent_id" in plan_text(solved) and ", 40), REPARTITION_BY_NUM" not in plan_text(solved)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_fitted_tables_do_not_carry_the_iterations(spark):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    result = fit(ratings, reg=1.0, max_iter=3, rank=3, tol=None)
    for table in (result.user_factors, result.item_factors):
        text = plan_text(table)
        assert "FileScan parquet" in text and "ArrowEvalPython" not in text and "FlatMapGroupsInArrow" not in text
