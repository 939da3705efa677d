"""The current rating of each user–item pair: finding it, keeping it up to date, and the dense part of it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.session import fresh_state_path, list_children, write_json_record
from latentspark.sources.flat import parse_flat_lines

CURRENT_COLUMNS = "user_id bigint, item_id bigint, rating int, previous_rating int, change string"


def _latest() -> Column:
    return F.max(F.struct("loaded_at", "rating"))["rating"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, rating``: per pair the rating that was loaded last (ties: the largest). Rows
    without a rating are ignored."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(_latest().alias("rating"))


def dense_ratings(pairs: DataFrame, min_per_user: int = 10, min_per_item: int = 10) -> DataFrame:
    """The largest part of ``pairs`` (one row per user and item) in which every user has at least
    ``min_per_user`` rows and every item at least ``min_per_item``.

    Dropping a user takes rows from items, and the other way round, so users and items with too few
    rows go in turns until none is left. Only their counts are written each turn: the pairs are read
    to find whose counts fall, and written again once half of them are gone. Empty if no part is dense.
    """
    spark = pairs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_state_path(spark, f"dense-{name}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = stored(pairs, "pairs")
    least = {"user_id": min_per_user, "item_id": min_per_item}
    counts = {key: stored(pairs.groupBy(key).agg(F.count("*").alias("n")), key) for key in least}
    written = left = pairs.count()
    settled, key, other = 0, "user_id", "item_id"
    while settled < 2 and left:
        few = F.col("n") < least[key]
        dropped, left = counts[key].agg(F.count(F.when(few, 1)), F.coalesce(F.sum(F.when(~few, F.col("n"))), F.lit(0))).first()
        settled = 1 if dropped else settled + 1
        if dropped:
            gone = counts[key].where(few).select(key)
            counts[key] = counts[key].where(~few)
            lost = pairs.join(gone, key, "left_semi").groupBy(other).agg(F.count("*").alias("lost"))
            remaining = F.col("n") - F.coalesce("lost", F.lit(0))
            counts[other] = stored(counts[other].join(lost, other, "left").select(other, remaining.alias("n")), other)
            if 2 * left < written:
                pairs = stored(_among(pairs, counts), "pairs")
                written = left
        key, other = other, key
    return _among(pairs, counts) if left else pairs.limit(0)


def _among(pairs: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    kept = pairs
    for key, table in counts.items():
        kept = kept.join(table.select(key), key, "left_semi")
    return kept.select(*pairs.columns)


class CurrentRatings:
    """A table of current ratings in a folder, replaced as a whole by each update.

    Every update writes a folder of its own and then one small record that names it. Readers follow
    the newest record, so a job that stops part way leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self) -> list[str]:
        return [n for n in list_children(self.spark, f"{self.folder}/versions") if n.endswith(".json")]

    def _newest(self, kind: str, schema: str) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        attempt = self.spark.read.schema("attempt string").json(f"{self.folder}/versions/{versions[-1]}").first()["attempt"]
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{attempt}/{kind}")

    def changes(self) -> DataFrame:
        """``user_id, item_id, rating, previous_rating, change`` of the last update, a row for each pair
        of the table. ``change`` is 'new', 'changed', 'same' (delivered as it was) or 'untouched'."""
        return self._newest("ratings", CURRENT_COLUMNS)

    def read(self) -> DataFrame:
        """``user_id, item_id, rating`` as of the last update."""
        return self.changes().select("user_id", "item_id", "rating")

    def quarantine(self) -> DataFrame:
        """``file_name, line_no, reason, value`` of the lines that the last update could not use."""
        return self._newest("quarantine", "file_name string, line_no bigint, reason string, value string")

    def load(self, ratings: DataFrame) -> None:
        """Set ratings from a ratings table, the last loaded of each pair."""
        self._update(current_ratings(ratings), None)

    def upsert(self, lines: DataFrame) -> None:
        """Set ratings from the lines of flat files (``file_name, line_no, value``).

        Files apply in the order of their names and lines in that of their numbers, so the last valid
        line of a pair decides. Applying the same files again changes no rating.
        """
        parsed = parse_flat_lines(lines)
        delivered = (parsed.where(F.col("reason").isNull()).groupBy("user_id", "item_id")
                     .agg(F.max(F.struct("file_name", "line_no", "rating"))["rating"].alias("rating")))
        self._update(delivered, parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "value"))

    def _update(self, delivered: DataFrame, rejects: DataFrame | None) -> None:
        version, attempt = len(self._versions()) + 1, f"attempt={uuid.uuid4().hex[:12]}"
        nothing = F.lit(None).cast("int")
        # Both sides have one row per pair at most, so their union needs one shuffle and no join.
        both = (self.read().select("user_id", "item_id", F.col("rating").alias("before"), nothing.alias("after"))
                .unionByName(delivered.select("user_id", "item_id", nothing.alias("before"), F.col("rating").cast("int").alias("after")))
                .groupBy("user_id", "item_id").agg(F.max("before").alias("before"), F.max("after").alias("after")))
        change = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "untouched")
                  .when(F.col("after") == F.col("before"), "same").otherwise("changed"))
        (both.select("user_id", "item_id", F.coalesce("after", "before").alias("rating"), F.col("before").alias("previous_rating"),
                     change.alias("change")).write.parquet(f"{self.folder}/{attempt}/ratings"))
        if rejects is None:
            rejects = self.quarantine().limit(0)
        rejects.write.parquet(f"{self.folder}/{attempt}/quarantine")
        if not write_json_record(self.spark, f"{self.folder}/versions/{version:09d}.json", {"attempt": attempt}):
            raise RuntimeError(f"another job updated {self.folder} at the same time; run this update again")


UPSERT_SQL = r"""
WITH f AS (SELECT file_name, line_no, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM rating_lines),
t AS (SELECT file_name, line_no, trim(f[1], ' ' || chr(9)) AS a, trim(f[2], ' ' || chr(9)) AS b, trim(f[3], ' ' || chr(9)) AS c FROM f),
l AS (SELECT TRY_CAST(a AS BIGINT) AS user_id, TRY_CAST(b AS BIGINT) AS item_id,
             arg_max(TRY_CAST(c AS INTEGER), (file_name, line_no)) AS after
      FROM t WHERE regexp_full_match(a, '-?[0-9]+') AND regexp_full_match(b, '-?[0-9]+') AND regexp_full_match(c, '-?[0-9]+')
        AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL AND TRY_CAST(c AS INTEGER) IS NOT NULL
      GROUP BY ALL),
r AS (SELECT user_id, item_id, arg_max(rating, (loaded_at, rating)) AS before FROM ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT user_id, item_id, coalesce(after, before) AS rating, before AS previous_rating,
       CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'untouched' WHEN after = before THEN 'same' ELSE 'changed' END AS change
FROM r FULL JOIN l USING (user_id, item_id)
"""
