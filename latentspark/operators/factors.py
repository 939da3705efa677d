"""Factor tables: seeded initial vectors, per-entity normal equations and ridge solves.

A *half-step* solves one ridge regression per entity on one side (users or items) with
the other side's factors fixed:

    p_e = (sum_rows x x' + reg I)^-1 sum_rows r x

How the work is laid out on Spark:

* The rating rows of one side are hash-partitioned once by an entity *bucket* and kept
  sorted by it (:class:`SideLayout`). Each solve then joins the fixed factors to those rows
  and runs one grouped Arrow function per bucket, so many entities share one Python call
  and one batched LAPACK solve.
* The fixed factor table is broadcast when its measured size is below a limit; then the
  half-step needs no shuffle at all. Beyond the limit, the entities are dealt into a few
  *shares*, as many as their normal equations need memory. The fixed vectors are shuffled once,
  and the task of every share reads them from there and adds them to the equations of the
  entities that need them. So the bytes written follow the number of vectors alone.
* Entities with more rows than one bucket should hold (a hot item may hold a third of all
  rows) are cut into *slices* that are spread over buckets of their own in the same way.
  Each bucket adds up one set of normal equations per entity it has slices of, so there are
  never more partial sums than slices; these are merged per entity and solved there. The
  result is the same sum over all of the entity's rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentspark.functions.columns import seeded_vector
from latentspark.operators import kernels
from latentspark.session import fresh_state_path

# The Arrow functions run on the workers; shipping this module by value means the workers
# need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(kernels)

SIDES = {"user": ("user_id", "item_id"), "item": ("item_id", "user_id")}

FACTOR_SCHEMA = "key bigint, n_rows bigint, features array<double>, sq_norm double, sse double"
EQUATION_SCHEMA = "key bigint, n_rows bigint, gram array<double>, rhs array<double>, sum_sq_rating double"
SCHEMAS = {"solve": FACTOR_SCHEMA, "equations": EQUATION_SCHEMA}

# Default size limit for broadcasting a fixed factor table to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Target bytes of joined rows (ids, rating, one vector) that one grouped call holds.
_GROUP_BYTES = 32 * 1024 * 1024
# Bytes of normal equations that the task of one share may hold, and the least number of shares.
_SHARE_BYTES = 384 * 1024 * 1024
_LEAST_SHARES = 12
# Rows of one fixed vector that are listed together; more are cut into slices.
_LISTED_ROWS = 20_000
# Partial sums one entity may have before they are merged in two steps instead of one.
_MERGE_WIDTH = 1024
# Target bytes of compact rating rows per persisted partition.
_PARTITION_BYTES = 128 * 1024 * 1024
# The same where each share reads all partitions in one task, which sorts the vectors of each.
_LIST_BYTES = 256 * 1024 * 1024


def side_columns(side: str) -> tuple[str, str]:
    """(key column, counterpart column) for ``side`` in {'user', 'item'}."""
    if side not in SIDES:
        raise ValueError(f"side must be 'user' or 'item', not {side!r}")
    return SIDES[side]


def init_factors(ratings: DataFrame, side: str, rank: int = 50, seed: int = 123,
                 min_rating: float = 1.0, max_rating: float = 5.0) -> DataFrame:
    """Seeded initial vector for every distinct entity of ``side`` in ``ratings``.

    Component j of entity e is ``min + u * (max - min) + 1`` with u from
    md5('<seed>:<side>:<e>:<j>'), so [2, 6) for ratings 1..5. Values depend only on the
    seed, side, id and component.
    """
    key, _ = side_columns(side)
    ids = ratings.select(key).distinct()
    return ids.select(key, seeded_vector(F.col(key), side, rank, seed, min_rating, max_rating).alias("features"))


def row_bytes(rank: int) -> int:
    """Approximate bytes of one joined row: ids, rating and a rank-length vector."""
    return 8 * rank + 48


@dataclass
class SideLayout:
    """Rating rows of one side arranged for repeated solves.

    ``normal`` holds (bucket, key, other, rating) hash-partitioned by ``bucket`` and sorted
    by it; ``hot`` holds the rows of sliced entities likewise, or is None. Where they are kept for
    many solves, each row holds lists of keys, others and ratings. ``rows`` are the rows of both,
    as they were given.
    """

    side: str
    rank: int
    normal: DataFrame
    hot: DataFrame | None
    n_partitions: int
    n_buckets: int
    n_hot_buckets: int = 0
    rows: DataFrame | None = None
    n_entities: int = 0
    n_list_partitions: int = 1
    _lists: tuple | None = None
    _cached: list = field(default_factory=list)
    _shared: list = field(default_factory=list)

    @property
    def key(self) -> str:
        return side_columns(self.side)[0]

    @property
    def other(self) -> str:
        return side_columns(self.side)[1]

    @property
    def n_shares(self) -> int:
        """Shares of the entities whose normal equations fit into one task each."""
        equations = 8 * (self.rank * (self.rank + 1) // 2 + self.rank) + 400
        return max(_LEAST_SHARES, math.ceil(self.n_entities * equations / _SHARE_BYTES))

    def lists(self) -> tuple[DataFrame, DataFrame]:
        """Per counterpart and share, the entities that need its vector (keys) and their ratings; and the
        counterparts with so many rows that these are cut into slices."""
        if self._lists is None:
            key, other = self.key, self.other
            cut = (self.rows.groupBy(other).agg(F.ceil(F.count(F.lit(1)) / _LISTED_ROWS).cast("int").alias("slices"))
                   .where(F.col("slices") > 1))
            if self._cached:
                cut = cut.persist(StorageLevel.MEMORY_AND_DISK)
                self._cached.append(cut)
            lists = (self.rows.join(F.broadcast(cut), other, "left")
                     .withColumn("slice", F.pmod(F.hash(key), F.coalesce("slices", F.lit(1))))
                     .withColumn("share", F.pmod(F.xxhash64(key), F.lit(self.n_shares)).cast("int"))
                     .repartition(self.n_list_partitions, other, "slice").groupBy(other, "slice", "share")
                     .agg(F.collect_list(F.struct(F.col(key).alias("key"), "rating")).alias("listed"))
                     .select(other, "slice", "share", F.col("listed.key").alias("keys"), F.col("listed.rating").alias("ratings"))
                     .sortWithinPartitions("share", other, "slice"))
            if self._cached:
                lists = lists.persist(StorageLevel.MEMORY_AND_DISK)
                self._cached.append(lists)
            self._lists = lists, cut
        return self._lists

    def share(self, value):
        """Broadcast ``value`` to the tasks; released with the layout."""
        bc = self.normal.sparkSession.sparkContext.broadcast(value)
        self._shared.append(bc)
        return bc

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
        for bc in self._shared:
            bc.destroy()
        self._shared.clear()


def degrees(rows: DataFrame, side: str) -> DataFrame:
    """Rows per entity of ``side``: (key, n)."""
    key, _ = side_columns(side)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def size_columns(threshold: int) -> list:
    """Aggregates over a table of degrees that size a layout: entities, rows, hot, hot_rows."""
    hot = F.when(F.col("n") > threshold, F.col("n"))
    return [F.count(F.lit(1)).alias("entities"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count(hot).alias("hot"), F.coalesce(F.sum(hot), F.lit(0)).alias("hot_rows")]


def _in_buckets(rows: DataFrame, unit: list[str], side: str, n_partitions: int, n_buckets: int, in_lists: bool) -> DataFrame:
    """``rows`` partitioned and sorted by a bucket that all rows of one ``unit`` share, and ``in_lists`` put
    together before they move."""
    key, other = side_columns(side)
    rows = rows.select(F.pmod(F.xxhash64(*unit), F.lit(n_buckets)).cast("int").alias("bucket"), key, other, "rating")
    if in_lists:
        lists = "bucket int, key array<bigint>, other array<bigint>, rating array<int>"
        rows = rows.toDF("bucket", "key", "other", "rating").mapInArrow(kernels.packed, lists).toDF("bucket", key, other, "rating")
    return rows.repartition(n_partitions, "bucket").sortWithinPartitions("bucket")


def plan_layout(rows: DataFrame, side: str, rank: int, *, n_rows: int, n_entities: int = 0,
                hot_keys: DataFrame | None = None, n_hot: int = 0, n_hot_rows: int = 0, slice_rows: int = 1,
                entity_bytes: int = 0, partitions: int | None = None, persist: bool = False,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> SideLayout:
    """Arrange ``n_rows`` rating rows (user_id, item_id, rating) for solving ``side``.

    ``hot_keys`` (the side's key, n) lists the entities to cut into slices of about
    ``slice_rows`` rows; ``n_hot`` is its row count, used to decide whether that small table
    may be broadcast, and ``n_hot_rows`` the sum of n. ``entity_bytes`` is what a call holds
    per entity besides its rows.
    """
    key, other = side_columns(side)
    given = rows = rows.select(key, other, F.col("rating").cast("int").alias("rating"))
    # At least the session's parallelism, more when the compact rows need it.
    base = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = partitions or max(base, math.ceil(n_rows * 24 / _PARTITION_BYTES))
    n_buckets = max(4 * n_partitions,
                    math.ceil((n_rows * row_bytes(rank) + n_entities * entity_bytes) / _GROUP_BYTES))
    hot, n_hot_buckets = None, 0
    if hot_keys is not None and n_hot > 0:
        keys = hot_keys.select(key, F.ceil(F.col("n") / slice_rows).alias("slices"))
        if n_hot * 16 <= broadcast_bytes:
            keys = F.broadcast(keys)
        n_hot_buckets = max(n_partitions, math.ceil(n_hot_rows * row_bytes(rank) / _GROUP_BYTES))
        sliced = rows.join(keys, key).withColumn("slice", F.pmod(F.xxhash64(other, "rating"), F.col("slices")))
        hot = _in_buckets(sliced, [key, "slice"], side, n_partitions, n_hot_buckets, persist)
        rows = rows.join(keys, key, "left_anti")
    normal = _in_buckets(rows, [key], side, n_partitions, n_buckets, persist)
    cached = []
    if persist:
        normal = normal.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(normal)
        if hot is not None:
            hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(hot)
    n_list_partitions = partitions or max(_LEAST_SHARES, math.ceil(n_rows * 24 / _LIST_BYTES))
    return SideLayout(side, rank, normal, hot, n_partitions, n_buckets, n_hot_buckets, given, n_entities, n_list_partitions,
                      _cached=cached)


def hot_key_threshold(rank: int) -> int:
    """Row count above which an entity is sliced: a quarter of a grouped call's budget."""
    return max(4 * rank, (_GROUP_BYTES // 4) // row_bytes(rank))


def _fixed_side(fixed: DataFrame, other: str) -> DataFrame:
    cols = fixed.columns
    id_col = other if other in cols else [c for c in cols if c.endswith("_id")][0]
    return fixed.select(F.col(id_col).cast("bigint").alias(other), F.col("features"))


def _run_shares(layout: SideLayout, fixed: DataFrame, *, mode: str, reg: float, with_sse: bool, from_files: bool) -> DataFrame:
    """The half-step for a large fixed table: one task for each share of the entities.

    All shares read the same shuffled vectors, next to the lists that are dealt out alike, so no copies
    are written and no list moves again.
    """
    # A union of tables that are known to have one partition each runs as one task. The last coalesce hides
    # that and moves nothing, so each share has a task of its own.
    lists, cut = layout.lists()
    slices = F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)
    if not from_files:
        # Vectors may be computed from the ratings that they are joined with: stored first, they are a plain table.
        spark = fixed.sparkSession
        path = fresh_state_path(spark, "fixed-vectors")
        fixed.write.parquet(path)
        fixed = spark.read.parquet(path)
    sent = (fixed.join(F.broadcast(cut), layout.other, "left")
            .select(F.col(layout.other).alias("sent_id"), F.explode(slices).alias("sent_slice"), F.col("features").alias("vector"))
            .repartition(layout.n_list_partitions, "sent_id", "sent_slice"))
    add = kernels.summed(mode=mode, rank=layout.rank, reg=reg, with_sse=with_sse)
    met = (F.col(layout.other) == F.col("sent_id")) & (F.col("slice") == F.col("sent_slice"))
    shares = [lists.where(F.col("share") == share).join(sent.hint("merge"), met)
              .select("keys", "ratings", F.col("vector").alias("features")).coalesce(1).mapInArrow(add, SCHEMAS[mode]).coalesce(2)
              for share in range(layout.n_shares)]
    return reduce(DataFrame.unionAll, shares)


def _run_side(layout: SideLayout, fixed: DataFrame, n_fixed: int | None, *, mode: str,
              reg: float, with_sse: bool, broadcast_bytes: int, from_files: bool = False) -> DataFrame:
    key, other = layout.key, layout.other
    rank = layout.rank
    fixed = _fixed_side(fixed, other)
    if n_fixed is None or n_fixed * row_bytes(rank) > broadcast_bytes:
        return _run_shares(layout, fixed, mode=mode, reg=reg, with_sse=with_sse, from_files=from_files)
    # The fixed table is small (checked): every task gets it once as a NumPy matrix and
    # looks vectors up itself, so rating rows travel to Python as three numbers each.
    lookup = layout.share(kernels.fixed_vectors(fixed.toArrow(), other, rank))

    def per_bucket(part: str, **how) -> DataFrame:
        schema = SCHEMAS[how["mode"]]
        rows = getattr(layout, part).select("bucket", F.col(key).alias("key"), F.col(other).alias("other"), "rating")
        return rows.groupBy("bucket").applyInArrow(kernels.grouped_lookup(lookup, rank=rank, **how), schema)

    how = dict(mode=mode, reg=reg, with_sse=with_sse)
    out = per_bucket("normal", **how)
    if layout.hot is not None:
        sums = dict(mode="equations", reg=0.0, with_sse=False)
        partials = per_bucket("hot", **sums)
        if layout.n_hot_buckets > _MERGE_WIDTH:
            # One entity may have a partial sum in every bucket: no single task adds up all.
            share = F.pmod(F.spark_partition_id(), F.lit(math.isqrt(layout.n_hot_buckets)))
            partials = (partials.withColumn("share", share).groupBy("key", "share")
                        .applyInArrow(kernels.merged(rank=rank, **sums), EQUATION_SCHEMA))
        out = out.unionByName(partials.groupBy("key").applyInArrow(kernels.merged(rank=rank, **how), SCHEMAS[mode]))
    return out


def solve_layout(layout: SideLayout, fixed: DataFrame, reg: float, *, n_fixed: int | None = None,
                 with_sse: bool = False, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, from_files: bool = False) -> DataFrame:
    """One ridge solve per entity of the layout's side, with ``fixed`` (id, features) held.

    Returns (key, n_rows, features, sq_norm, sse); ``sse`` is the entity's squared error
    with the new vector when ``with_sse`` is set, else null. ``from_files`` says that ``fixed`` is
    read from files of its own, so a large table is not stored once more before it is dealt out.
    """
    if reg <= 0:
        raise ValueError(f"reg must be > 0, got {reg}")
    return _run_side(layout, fixed, n_fixed, mode="solve", reg=float(reg), with_sse=with_sse,
                     broadcast_bytes=broadcast_bytes, from_files=from_files)


def equations_layout(layout: SideLayout, fixed: DataFrame, *, n_fixed: int | None = None,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per entity: n_rows, gram (row-major), rhs and sum of squared ratings; no regularization."""
    return _run_side(layout, fixed, n_fixed, mode="equations", reg=0.0, with_sse=False,
                     broadcast_bytes=broadcast_bytes)


def layout_for(ratings: DataFrame, side: str, rank: int, hot_threshold: int | None = None,
               entity_bytes: int = 0) -> SideLayout:
    """A layout for one solve, sized by counting the rows of every entity first."""
    threshold = hot_key_threshold(rank) if hot_threshold is None else hot_threshold
    counts = degrees(ratings, side)
    size = counts.agg(*size_columns(threshold)).first()
    return plan_layout(ratings, side, rank, n_rows=size["rows"], n_entities=size["entities"],
                       hot_keys=counts.where(F.col("n") > threshold) if size["hot"] else None, n_hot=size["hot"],
                       n_hot_rows=size["hot_rows"], slice_rows=threshold, entity_bytes=entity_bytes)


def _count_or_none(df: DataFrame, limit_rows: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit_rows``; otherwise None."""
    n = df.limit(limit_rows + 1).count()
    return n if n <= limit_rows else None


def normal_equations(ratings: DataFrame, fixed: DataFrame, side: str, *, rank: int,
                     hot_threshold: int | None = None,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per entity of ``side``: n_rows, ``gram = sum x x'`` (row-major) and ``rhs = sum r x``.

    ``x`` is the counterpart's vector from ``fixed`` (id, features); repeated rows count
    again and no regularization is added. Hot entities are summed in slices.
    """
    key, _ = side_columns(side)
    layout = layout_for(ratings, side, rank, hot_threshold, entity_bytes=8 * rank * rank)
    n_fixed = _count_or_none(fixed, broadcast_bytes // row_bytes(rank))
    out = equations_layout(layout, fixed, n_fixed=n_fixed, broadcast_bytes=broadcast_bytes)
    return out.select(F.col("key").alias(key), "n_rows", "gram", "rhs")


def solve_factors(ratings: DataFrame, fixed: DataFrame, side: str, reg: float, *, rank: int,
                  hot_threshold: int | None = None,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One ridge regression per entity of ``side`` with ``fixed`` (id, features) held.

    Returns (id, features) with ``features = (G + reg I)^-1 b``; reg is added once,
    not scaled by the entity's row count.
    """
    key, _ = side_columns(side)
    layout = layout_for(ratings, side, rank, hot_threshold)
    n_fixed = _count_or_none(fixed, broadcast_bytes // row_bytes(rank))
    out = solve_layout(layout, fixed, reg, n_fixed=n_fixed, broadcast_bytes=broadcast_bytes)
    return out.select(F.col("key").alias(key), "features")

