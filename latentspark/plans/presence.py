"""Training on which items users rated, whatever the rating.

Every combination of a user and an item counts: a rated one aims at 1 with weight ``w``, all others at 0
with weight 1. The solution for a user needs one matrix over all items, shared by all users, plus a
correction from the user's own items:

    (G + reg I + (w - 1) sum q q') p = w sum q,    G = sum of q q' over all items

With ``G + reg I = L L'`` and ``x = sqrt(w - 1) L^-1 q``, this is a plain ridge regression of ones on the
user's own ``x`` with ridge 1, whose solution ``z`` gives ``p = w / sqrt(w - 1) L'^-1 z``. So the solves of
explicit ratings do the work, and no combination without a rating is ever looked at.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentspark.operators import factors as fx
from latentspark.operators.kernels import list_column, vectors
from latentspark.operators.ratings import training_rows
from latentspark.plans.training import FitResult, next_delta
from latentspark.session import fresh_state_path, path_exists, write_json_record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HISTORY = "iteration int, cost double, delta double, delta_delta double, converged boolean"


def transformed(factors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """``factors`` with ``matrix`` times each vector in ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("features")
            yield batch.set_column(at, "features", list_column(vectors(batch.column(at), matrix.shape[0]) @ matrix.T))

    return factors.mapInArrow(run, factors.schema)


def gram_of_all(factors: DataFrame, rank: int) -> np.ndarray:
    """The sum of ``x x'`` over all vectors of a factor table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            x = vectors(batch.column(0), rank)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rank * rank)), pa.array(total.ravel())], ["place", "value"])

    sums = factors.select("features").mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(rank * rank)
    for place, value in sums.collect():
        found[place] = value
    return found.reshape(rank, rank)


def fit_presence(ratings: DataFrame, *, reg: float, max_iter: int, weight: float = 10.0, rank: int = 50, tol: float | None = 0.05,
                 seed: int = 123, state_dir: str | None = None) -> FitResult:
    """Fit user and item vectors to the pairs of ``ratings`` (user_id, item_id) that have a rating.

    The vectors of each iteration and the cost history are written below ``state_dir``; a later call with the
    same folder returns a finished run. Start, stop rule and history are those of ``training.fit``.
    """
    if not reg > 0 or not weight > 1 or rank < 1:
        raise ValueError(f"reg must be > 0, weight > 1 and rank >= 1, got {reg}, {weight} and {rank}")
    spark = ratings.sparkSession
    state = state_dir or fresh_state_path(spark, "presence-fit")
    if path_exists(spark, f"{state}/model.json"):
        return _stored_fit(spark, state)
    pairs = training_rows(ratings).select(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint")).distinct().withColumn("rating", F.lit(1))
    attempt = fresh_state_path(spark, "presence-vectors")
    pairs.write.parquet(f"{attempt}/pairs")
    pairs = spark.read.parquet(f"{attempt}/pairs")
    layouts, count = {}, {}
    threshold = fx.hot_key_threshold(rank)
    for side in ("user", "item"):
        degrees = fx.degrees(pairs, side)
        size = degrees.agg(*fx.size_columns(threshold)).first()
        count[side] = size["entities"]
        layouts[side] = fx.plan_layout(pairs, side, rank, n_rows=size["rows"], n_entities=size["entities"], n_hot=size["hot"], n_hot_rows=size["hot_rows"], slice_rows=threshold,
                                       hot_keys=degrees.where(F.col("n") > threshold) if size["hot"] else None, persist=True)
    if not count["user"]:
        raise ValueError("no training rows: every rating is null or the input is empty")
    more = weight - 1

    def half_step(side: str, fixed: DataFrame, gram: np.ndarray, path: str) -> tuple[DataFrame, np.ndarray]:
        key, other = fx.side_columns(side)
        lower = np.linalg.cholesky(gram + reg * np.eye(rank))
        inverse = np.linalg.inv(lower)
        solved = fx.solve_layout(layouts[side], transformed(fixed.select(other, "features"), math.sqrt(more) * inverse), 1.0,
                                 n_fixed=count["item" if side == "user" else "user"], with_sse=True, from_files=fixed is not seeded)
        own = solved.select(F.col("key").alias(key), "features", "n_rows", "sse")
        transformed(own, weight / math.sqrt(more) * inverse.T).write.parquet(path)
        table = spark.read.parquet(path)
        return table, gram_of_all(table, rank)

    try:
        items = seeded = fx.init_factors(pairs, "item", rank, seed)
        item_gram = gram_of_all(items, rank)
        history, cost, delta, converged = [], 0.0, None, False
        while len(history) < max_iter and not converged:
            t = len(history) + 1
            users, user_gram = half_step("user", items, item_gram, f"{attempt}/users/iteration={t}")
            items, item_gram = half_step("item", users, user_gram, f"{attempt}/items/iteration={t}")
            error, n = items.agg(F.sum("sse"), F.sum("n_rows")).first()
            # All combinations as if none were rated, and what the rated ones change.
            before, cost = cost, (float((user_gram * item_gram).sum()) + (weight ** 2 * error - weight * n) / more
                                  + reg * float(np.trace(user_gram) + np.trace(item_gram)))
            delta, ratio, converged = next_delta(t, cost, before, delta, tol)
            history.append((t, cost, delta, ratio, converged))
    finally:
        for layout in layouts.values():
            layout.release()
    if not history:
        raise ValueError(f"max_iter must be at least 1, got {max_iter}")
    spark.createDataFrame(history, _HISTORY).coalesce(1).write.parquet(f"{attempt}/history")
    # The record names the folder of the attempt that finished first.
    write_json_record(spark, f"{state}/model.json", {"folder": attempt})
    return _stored_fit(spark, state)


def _stored_fit(spark, state: str) -> FitResult:
    folder = spark.read.json(f"{state}/model.json").first()["folder"]
    history = spark.read.schema(_HISTORY).parquet(f"{folder}/history")
    last = history.orderBy(F.desc("iteration")).first()
    users, items = (spark.read.parquet(f"{folder}/{side}s/iteration={last['iteration']}").select(f"{side}_id", "features") for side in ("user", "item"))
    return FitResult(users, items, history, state, last["iteration"], last["converged"], last["cost"])
