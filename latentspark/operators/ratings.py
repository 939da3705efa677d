"""Rating tables: training rows, the user bound, dense indexes, encoding and link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latentspark.operators.factors import side_columns
from latentspark.session import checkpointed

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_on", "loaded_at"]


def training_rows(ratings: DataFrame) -> DataFrame:
    """Rows usable for training: a non-null rating. Repeats and out-of-range values stay."""
    return ratings.where(F.col("rating").isNotNull())


def filter_max_user(ratings: DataFrame, max_user_id: int | None) -> DataFrame:
    """Keep rows whose raw ``user_id`` is at most ``max_user_id`` (inclusive); None keeps all."""
    if max_user_id is None:
        return ratings
    return ratings.where(F.col("user_id") <= F.lit(int(max_user_id)))


def dense_index(ratings: DataFrame, side: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct ids of ``side`` 0..n-1 in ascending numeric order.

    A global ``row_number()`` would run in one task. Instead the distinct ids are range
    partitioned, materialized (so the sampled bounds stay fixed), numbered within each range
    and shifted by the count of all earlier ranges, taken from a table with one row per
    range.
    """
    key, _ = side_columns(side)
    spark = ratings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (ratings.select(key).distinct()
              .repartitionByRange(n, key)
              .withColumn("_range", F.spark_partition_id()))
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return (ranged.join(F.broadcast(offsets), "_range")
            .select(key, (local + F.col("_offset")).cast("bigint").alias("idx")))


def encode_ratings(ratings: DataFrame, user_index: DataFrame | None = None,
                   item_index: DataFrame | None = None) -> DataFrame:
    """Replace raw ids by dense positions; every row is kept, repeats are never merged."""
    users = user_index if user_index is not None else dense_index(ratings, "user")
    items = item_index if item_index is not None else dense_index(ratings, "item")
    return (ratings.select("user_id", "item_id", "rating")
            .join(users.withColumnRenamed("idx", "user_idx"), "user_id")
            .join(items.withColumnRenamed("idx", "item_idx"), "item_id")
            .select("user_idx", "item_idx", "rating"))


def transpose_ratings(encoded: DataFrame) -> DataFrame:
    """The encoded ratings keyed by item position first."""
    return encoded.select("item_idx", "user_idx", "rating")


def links(encoded: DataFrame, side: str) -> DataFrame:
    """For each position of ``side``, the ascending list of counterpart positions.

    A counterpart appears as often as rows name it. ``collect_list`` is combined map-side;
    the list of one entity is one value, so it must fit in a row (see :func:`link_blocks`).
    """
    key, other = _positions(side)
    return encoded.groupBy(key).agg(F.sort_array(F.collect_list(other)).alias(f"{other}s"))


def link_blocks(encoded: DataFrame, side: str, span: int = 100_000) -> DataFrame:
    """The lists of :func:`links` cut into blocks, for entities with very many rows.

    Block b of an entity lists its counterparts at positions b * span up to (b + 1) * span,
    so its blocks in order make up the whole list and no row grows with the entity.
    """
    key, other = _positions(side)
    block = F.floor(F.col(other) / span).alias("block")
    return encoded.groupBy(key, block).agg(F.sort_array(F.collect_list(other)).alias(f"{other}s"))


def link_chunks(encoded: DataFrame, side: str, size: int = 1000, span: int = 100_000) -> DataFrame:
    """The lists of :func:`links` cut every ``size`` entries; ``chunk_no`` counts from 0.

    Where an entry stands in its list follows from the row counts of the spans of ``span``
    counterpart positions before it, so no window holds all rows of an entity.
    """
    key, other = _positions(side)
    pairs = encoded.groupBy(key, other).agg(F.count("*").alias("_n")).withColumn("_span", F.floor(F.col(other) / span))
    spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "_span").orderBy(other).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pairs.groupBy(key, "_span").agg(F.sum("_n").alias("_rows"))
               .select(key, "_span", F.coalesce(F.sum("_rows").over(spans), F.lit(0)).alias("_offset")))
    placed = (pairs.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(offsets, [key, "_span"])
              .select(key, other, (F.col("_offset") + F.col("_before")).alias("_start"), "_n"))
    end = F.col("_start") + F.col("_n")
    chunk = F.col("chunk_no")
    # The repeats of a counterpart may reach over several chunks.
    held = F.least(end, (chunk + 1) * size) - F.greatest(F.col("_start"), chunk * size)
    pieces = placed.withColumn("chunk_no", F.explode(F.sequence(F.floor(F.col("_start") / size), F.floor((end - 1) / size))))
    entries = F.array_sort(F.collect_list(F.struct(F.col(other).alias("at"), held.cast("int").alias("times"))))
    return pieces.groupBy(key, "chunk_no").agg(
        F.flatten(F.transform(entries, lambda x: F.array_repeat(x["at"], x["times"]))).alias(f"{other}s"))


def _positions(side: str) -> tuple[str, str]:
    key, other = side_columns(side)
    return key.replace("_id", "_idx"), other.replace("_id", "_idx")


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every ratings row with the first failing check as ``reason`` (null when it passes).

    Checks in order: null rating, rating outside 1..5, null day, and 'repeat' for every copy
    but one of rows equal in all five columns. Rows get an id, materialized once; the
    smallest id of each set of equal passing rows is kept (a grouped minimum, combined
    map-side, so a set of copies holding a third of all rows is never gathered in one
    task), and the kept ids are joined back on the unique id.
    """
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~F.col("rating").between(1, 5), "rating_out_of_range")
              .when(F.col("rated_on").isNull(), "null_day"))
    tagged = checkpointed(ratings.select(*RATING_COLUMNS, reason.alias("_first"),
                                         F.monotonically_increasing_id().alias("_rid")))
    kept = (tagged.where(F.col("_first").isNull()).groupBy(*RATING_COLUMNS)
            .agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias("_kept")))
    return tagged.join(kept, "_rid", "left").select(
        *RATING_COLUMNS,
        F.when(F.col("_first").isNotNull(), F.col("_first"))
        .when(F.col("_kept").isNull(), F.lit("repeat")).alias("reason"))
