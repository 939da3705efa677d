"""Nearest vectors by inner product, by counting collisions of query-centred windows."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROJECTIONS = 64
SEED = 42
#: Share of the projections in which a vector must fall into the query's window to be verified.
THRESHOLD = 0.7
#: Half the first window's width, and its growth by round, in units of the vectors' spread.
FIRST_REACH, GROWTH = 0.7, 1.1
#: Vectors are verified until this share of a block has been (and enough for the answer).
VERIFIED = 0.25
#: Places in a sorted array are 16-bit numbers, so a block stays well under 65,536 vectors.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


class CollisionIndex:
    """Sorted arrays of a block's vectors along single random directions.

    No component may exceed 1, so that squares stay finite; ``longest`` is the largest length of any vector."""

    def __init__(self, vectors: np.ndarray, longest: float, projections: int = PROJECTIONS) -> None:
        # One more component gives all vectors the same length: then the nearest by distance have
        # the largest inner product.
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        self.directions = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, projections))
        values = np.column_stack([vectors, rest]) @ self.directions
        self.sorted = np.sort(values, axis=0).T.copy()
        # Where each vector stands in each sorted array.
        self.places = np.argsort(np.argsort(values, axis=0, kind="stable"), axis=0).T.astype(np.uint16).copy()
        self.spread = float(values.std()) or 1.0
        self.longest = longest

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share enough windows with it.

        A window is a stretch of a sorted array around the query. All windows grow round by round
        until ``least`` vectors or a set share of the block are in enough of them.
        """
        queries = queries / np.abs(queries).max(1, keepdims=True)
        queries *= self.longest / np.sqrt((queries ** 2).sum(1, keepdims=True))
        centres = np.column_stack([queries, np.zeros(len(queries))]) @ self.directions
        projections, n = self.places.shape
        wanted = min(n, max(least, int(VERIFIED * n)))
        needed = int(np.ceil(THRESHOLD * projections))
        found: list[np.ndarray] = [np.arange(0)] * len(queries)
        active, reach = np.arange(len(queries)), FIRST_REACH * self.spread
        while len(active):
            low = np.stack([np.searchsorted(s, centres[active, j] - reach) for j, s in enumerate(self.sorted)], 1)
            high = np.stack([np.searchsorted(s, centres[active, j] + reach, "right") for j, s in enumerate(self.sorted)], 1)
            more = []
            for q, a, b in zip(active.tolist(), low.astype(np.uint16), (high - low).astype(np.uint16)):
                # Places before a window wrap round to large numbers.
                within = (self.places - a[:, None]) < b[:, None]
                found[q] = np.flatnonzero(within.view(np.uint8).sum(0, dtype=np.uint8) >= needed)
                if len(found[q]) < wanted:
                    more.append(q)
            active, reach = np.array(more, int), reach * GROWTH
        return found


def _usable(vector: Column) -> Column:
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds:
    ``query_id, rank, vec_id, score``, ties by the smaller id, never the query's own id.

    Every vector is indexed. Vectors and queries are cut into blocks of bounded size, and each pair
    of blocks is searched in a task of its own. Most, not all, of the true nearest are found. Rows
    without an id, and vectors that are null, zero, of another dimension than most (the larger, if
    two are as frequent), or hold null or non-finite components, take no part. No usable vectors give no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(_usable(F.col("v")))
    # Lengths as logarithms, as the square of a component may be too large or small for a double.
    largest = F.array_max(F.transform("v", F.abs))
    # The largest component is a variable here, so that it is looked for once and not for every component.
    length = F.get(F.transform(F.array(largest), lambda m: F.log(m) + F.log(
        F.aggregate("v", F.lit(0.0), lambda a, x: a + (x / m) * (x / m))) / 2), F.lit(0))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks"), F.max(length), F.max(largest))
    size, count, asking, longest, unit = sizes.orderBy(F.desc("n"), F.desc("size")).first() or (0, 0, 0, 0.0, 1.0)
    longest = float(np.exp(longest - np.log(unit)))
    blocks, query_blocks = -(-count // BLOCK_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    rows = rows.where(F.size("v") == size)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(query_blocks)).cast("int")
    spread = (rows.select("id", "v", F.lit(False).alias("asks"), own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
              .union(rows.where("asks").select("id", "v", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), asked)))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found: list[list[np.ndarray]] = []
        if asks.any() and not asks.all():
            vectors, queries, names, owners = flat[~asks], flat[asks], ids[~asks], ids[asks]
            index = CollisionIndex(vectors / unit, longest)
            for at in range(0, len(queries), 256):
                part = queries[at:at + 256]
                for q, query, near in zip(owners[at:at + 256], part, index.candidates(part, k + 1)):
                    near = near[names[near] != q]
                    scores = vectors[near] @ query
                    best = np.lexsort((names[near], -scores))[:k]
                    found.append([np.full(len(best), q), names[near][best], scores[best]])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    hits = spread.groupBy("block", "part").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
