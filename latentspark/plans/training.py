"""The training job: alternating ridge regressions with a persisted, resumable state.

Each iteration solves every user with the item factors fixed, then every item with the
new user factors fixed, and records

    cost_t        = sum (r - p.q)^2 + reg (|P|^2 + |Q|^2)
    delta_t       = |cost_t - cost_(t-1)|,            cost_0 = 0
    delta_delta_t = |delta_t - delta_(t-1)| / delta_t  (null at t = 1 or when delta_t = 0)
    converged_t   = t > 1 and (delta_t = 0 ? delta_(t-1) = 0 : delta_delta_t < tol)

and stops after a converged iteration or at ``max_iter``.

State layout under ``state_dir`` (all parquet, written through Spark):

    items/start/attempt=a              given starting item factors (named in start.json;
                                       seeded ones are recomputed, not stored)
    users/iteration=t/attempt=a        user factors after iteration t
    items/iteration=t/attempt=a        item factors after iteration t (with each item's error)
    history/iteration=t.json           the cost row of iteration t and the folders of the
                                       attempt that wrote it; written last

An iteration counts as finished once its history row exists, so a rerun with the same
``state_dir`` continues after the last finished iteration and never repeats one. Only
scalars (the cost sums and the history) reach the driver; factor tables stay on the
cluster, and writing them each iteration also cuts the lineage.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from latentspark.operators import factors as fx
from latentspark.operators.ratings import training_rows
from latentspark.session import (fresh_state_path, list_children, path_exists, read_json_records,
                                 write_json_record)

HISTORY_COLUMNS = ["iteration", "cost", "delta", "delta_delta", "converged"]

_HISTORY_SCHEMA = StructType([
    StructField("iteration", IntegerType()),
    StructField("cost", DoubleType()),
    StructField("delta", DoubleType()),
    StructField("delta_delta", DoubleType()),
    StructField("converged", BooleanType()),
    StructField("squared_error", DoubleType()),
    StructField("user_norm", DoubleType()),
    StructField("item_norm", DoubleType()),
    StructField("params", StringType()),
    StructField("run_iteration", IntegerType()),
    StructField("users_path", StringType()),
    StructField("items_path", StringType()),
])


@dataclass
class FitResult:
    """Outcome of :func:`fit`: both factor tables keyed by raw id, and the cost history."""

    user_factors: DataFrame
    item_factors: DataFrame
    history: DataFrame
    state_dir: str
    iterations: int
    converged: bool
    final_cost: float | None


def next_delta(t: int, cost: float, prev_cost: float, prev_delta: float | None,
               tol: float | None) -> tuple[float, float | None, bool]:
    """(delta, delta_delta, converged) of iteration ``t`` from the previous cost and delta."""
    delta = abs(cost - prev_cost)
    first = t == 1 or prev_delta is None
    delta_delta = None if first or delta == 0 else abs(delta - prev_delta) / delta
    if tol is None or first:
        converged = False
    elif delta == 0:
        converged = prev_delta == 0
    else:
        converged = delta_delta is not None and delta_delta < tol
    return delta, delta_delta, bool(converged)


def _finished(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1].split(".")[0]) for name in list_children(spark, f"{state_dir}/history")
                  if name.startswith("iteration=") and name.endswith(".json"))


def _history_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_json_records(spark, f"{state_dir}/history", _HISTORY_SCHEMA)


def _read_history(spark: SparkSession, state_dir: str, upto: int) -> DataFrame:
    if upto < 1:
        return spark.createDataFrame([], "iteration int, cost double, delta double, "
                                         "delta_delta double, converged boolean")
    return _history_table(spark, state_dir).where(F.col("iteration") <= upto).select(*HISTORY_COLUMNS)


def _history_rows(spark: SparkSession, state_dir: str, upto: int) -> list:
    return (_read_history(spark, state_dir, upto)
            .select("iteration", "cost", "delta", "converged").orderBy("iteration").collect())


def fit(ratings: DataFrame, *, reg: float, max_iter: int, rank: int = 50, tol: float | None = 0.05,
        seed: int = 123, min_rating: float = 1.0, max_rating: float = 5.0,
        state_dir: str | None = None, initial_item_factors: DataFrame | None = None,
        start: tuple[int, float, float] | None = None, stop_after: int | None = None,
        broadcast_bytes: int = fx.DEFAULT_BROADCAST_BYTES, hot_threshold: int | None = None,
        partitions: int | None = None) -> FitResult:
    """Fit user and item factor tables by alternating least squares.

    ``ratings`` needs user_id, item_id and rating; rows with a null rating are skipped and
    repeats count every time. ``reg`` must be > 0 (it is added once per solve, not scaled
    by row counts). ``tol=None`` disables the stop rule.

    ``state_dir`` holds the per-iteration state; a rerun with the same folder resumes after
    the last finished iteration. ``stop_after`` ends this run after that iteration is
    persisted (a later call resumes it). ``initial_item_factors`` (item_id, features)
    replaces the seeded start, and ``start=(t0, cost_t0, delta_t0)`` continues an earlier
    series: numbering resumes at t0 + 1 and deltas use the given cost and delta.
    """
    if reg is None or not reg > 0:
        raise ValueError(f"reg must be > 0, got {reg}")
    if rank < 1:
        raise ValueError(f"rank must be >= 1, got {rank}")
    spark = ratings.sparkSession
    rows = training_rows(ratings).select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"), F.col("rating").cast("int"))
    state_dir = state_dir or fresh_state_path(spark, "fit")
    params = json.dumps({"reg": float(reg), "rank": int(rank), "seed": int(seed),
                         "tol": None if tol is None else float(tol), "start": list(start) if start else None},
                        sort_keys=True)

    t0, base_cost, base_delta = (0, 0.0, None) if start is None else (int(start[0]), float(start[1]), float(start[2]))
    done = _finished(spark, state_dir)
    last = max(done) if done else t0
    end = max_iter if stop_after is None else min(max_iter, stop_after)
    if done:
        stored = _history_table(spark, state_dir).where(F.col("iteration") == last).select("params").first()
        if stored is not None and stored["params"] != params:
            raise ValueError(f"{state_dir} holds a run with other parameters: {stored['params']}")
    prior = _history_rows(spark, state_dir, last) if done else []
    prev_cost = prior[-1]["cost"] if prior else base_cost
    prev_delta = prior[-1]["delta"] if prior else base_delta
    stopped = bool(prior and prior[-1]["converged"])

    if not done and end <= t0:
        empty_users = spark.createDataFrame([], "user_id bigint, features array<double>")
        start_items = (initial_item_factors.select(F.col("item_id").cast("bigint"), "features")
                       if initial_item_factors is not None
                       else fx.init_factors(rows, "item", rank, seed, min_rating, max_rating))
        return FitResult(empty_users, start_items, _read_history(spark, state_dir, 0), state_dir, 0, False, None)
    if last >= end or stopped:
        return _result(spark, state_dir, last, stopped, prev_cost if prior else None, t0)

    # Degrees are fixed for the whole run: they size the layouts and pick the hot entities.
    # One job measures both sides.
    threshold = fx.hot_key_threshold(rank) if hot_threshold is None else hot_threshold
    degrees = (fx.degrees(rows, "user").select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n")
               .unionByName(fx.degrees(rows, "item")
                            .select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "n"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    stats = {r["side"]: r for r in degrees.groupBy("side").agg(*fx.size_columns(threshold)).collect()}
    if "user" not in stats or not stats["user"]["entities"]:
        degrees.unpersist()
        raise ValueError("no training rows: every rating is null or the input is empty")
    layouts, n_entities, cached = {}, {}, [degrees]
    for side in ("user", "item"):
        key, _ = fx.side_columns(side)
        st = stats[side]
        n_entities[side] = int(st["entities"])
        hot = (degrees.where((F.col("side") == side) & (F.col("n") > threshold)).select(F.col("id").alias(key), "n")
               if st["hot"] else None)
        layouts[side] = fx.plan_layout(rows, side, rank, n_rows=int(st["rows"]), n_entities=n_entities[side], hot_keys=hot,
                                       n_hot=int(st["hot"]), n_hot_rows=int(st["hot_rows"]), slice_rows=threshold,
                                       partitions=partitions, persist=True,
                                       broadcast_bytes=broadcast_bytes)
    token = uuid.uuid4().hex[:12]
    pending: list = []
    # Seeded vectors are computed from the ratings; all later ones are read from files, if they are large.
    stored = bool(done) or initial_item_factors is not None
    try:
        if done:
            items = spark.read.parquet(_record(spark, state_dir, last)["items_path"]).select("item_id", "features")
        elif initial_item_factors is not None:
            items = spark.read.parquet(_start_items(spark, state_dir, initial_item_factors, token)) \
                .select("item_id", "features")
        else:
            # Seeded starting vectors are a pure function of the ids: recomputed, not stored.
            items = fx.init_factors(rows, "item", rank, seed, min_rating, max_rating)

        t = last
        while t < end and not stopped:
            t += 1
            # Every attempt writes to folders of its own; the history record names the
            # folders of the attempt that finished, so nothing is ever overwritten.
            users_out = fx.solve_layout(layouts["user"], items, reg, n_fixed=n_entities["item"],
                                        broadcast_bytes=broadcast_bytes, from_files=stored)
            stored = True
            for df in pending:
                df.unpersist()
            users_path = f"{state_dir}/users/iteration={t}/attempt={token}"
            user_sums = Observation(f"users-{t}")
            users, pending = _write_factors(
                users_out.observe(user_sums, F.sum("sq_norm").alias("pn"))
                .select(F.col("key").alias("user_id"), "features", "n_rows", "sq_norm"),
                users_path, small=n_entities["user"] * fx.row_bytes(rank) <= broadcast_bytes)

            items_out = fx.solve_layout(layouts["item"], users.select("user_id", "features"), reg,
                                        n_fixed=n_entities["user"], with_sse=True,
                                        broadcast_bytes=broadcast_bytes, from_files=True)
            for df in pending:
                df.unpersist()
            items_path = f"{state_dir}/items/iteration={t}/attempt={token}"
            item_sums = Observation(f"items-{t}")
            items, pending = _write_factors(
                items_out.observe(item_sums, F.sum("sq_norm").alias("qn"), F.sum("sse").alias("se"))
                .select(F.col("key").alias("item_id"), "features", "n_rows", "sq_norm", "sse"),
                items_path, small=n_entities["item"] * fx.row_bytes(rank) <= broadcast_bytes)
            items = items.select("item_id", "features")

            # The sums were observed while the tables were written: no extra pass.
            pn = float(user_sums.get["pn"] or 0.0)
            qn = float(item_sums.get["qn"] or 0.0)
            sse = float(item_sums.get["se"] or 0.0)
            cost = sse + reg * (pn + qn)
            if not math.isfinite(cost):
                raise FloatingPointError(f"iteration {t}: cost is not finite ({cost})")
            delta, dd, conv = next_delta(t, cost, prev_cost, prev_delta, tol)
            write_json_record(spark, f"{state_dir}/history/iteration={t:06d}.json", {
                "iteration": t, "cost": cost, "delta": delta, "delta_delta": dd, "converged": conv,
                "squared_error": sse, "user_norm": pn, "item_norm": qn, "params": params, "run_iteration": t - t0,
                "users_path": users_path, "items_path": items_path})
            prev_cost, prev_delta, stopped = cost, delta, conv
        return _result(spark, state_dir, t, stopped, prev_cost if t > t0 else None, t0,
                       paths=(users_path, items_path) if t > last else None)
    finally:
        for df in pending:
            df.unpersist()
        for layout in layouts.values():
            layout.release()
        for df in cached:
            df.unpersist()


def _write_factors(table: DataFrame, path: str, small: bool) -> tuple[DataFrame, list]:
    """Write a factor table; return the frame the next half-step should use and the caches
    to release once that half-step is planned.

    A small table is kept in memory for the single collect that shares it with the tasks
    (the solve then refers to the shared arrays, not to this lineage). A large one is read
    back from the files just written, which cuts the lineage.
    """
    spark = table.sparkSession
    if not small:
        table.write.parquet(path)
        return spark.read.parquet(path), []
    cached = table.persist(StorageLevel.MEMORY_AND_DISK)
    cached.write.parquet(path)
    return cached, [cached]


def _record(spark: SparkSession, state_dir: str, iteration: int):
    return _history_table(spark, state_dir).where(F.col("iteration") == iteration).first()


def _start_items(spark: SparkSession, state_dir: str, initial: DataFrame, token: str) -> str:
    """Folder of the given starting item factors, stored once per state folder."""
    marker = f"{state_dir}/start.json"
    if path_exists(spark, marker):
        return spark.read.json(marker).first()["items_path"]
    path = f"{state_dir}/items/start/attempt={token}"
    initial.select(F.col("item_id").cast("bigint"), "features").write.parquet(path)
    if not write_json_record(spark, marker, {"items_path": path}):
        return spark.read.json(marker).first()["items_path"]
    return path


def _result(spark: SparkSession, state_dir: str, last: int, converged: bool,
            final_cost: float | None, t0: int, paths: tuple[str, str] | None = None) -> FitResult:
    if paths is None:
        record = _record(spark, state_dir, last)
        paths = (record["users_path"], record["items_path"])
    users = spark.read.parquet(paths[0]).select("user_id", "features")
    items = spark.read.parquet(paths[1]).select("item_id", "features")
    history = _read_history(spark, state_dir, last).where(F.col("iteration") > t0)
    return FitResult(users, items, history, state_dir, last - t0, converged, final_cost)


def load_fit(spark: SparkSession, state_dir: str) -> FitResult:
    """The latest finished state of a run, without training."""
    done = _finished(spark, state_dir)
    if not done:
        raise FileNotFoundError(f"no finished iteration under {state_dir}")
    last = max(done)
    row = _history_table(spark, state_dir).where(F.col("iteration") == last).first()
    return _result(spark, state_dir, last, bool(row["converged"]), float(row["cost"]), 0)


def vectors_solved_from(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The item vectors that a run's newest user vectors were solved from: those of the iteration before.
    None after the first iteration, which started from given or seeded vectors."""
    last = max(_finished(spark, state_dir), default=0)
    before = _record(spark, state_dir, last - 1)
    return None if before is None else spark.read.parquet(before["items_path"]).select("item_id", "features")
