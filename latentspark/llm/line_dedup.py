"""Removal of repeated passages, found as windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import row_key, stored

WINDOW_LINES = 3
#: A line of these alone is blank.
BLANKS = " \t\r\v\f"


def _windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per window: the document, the window's first line and a 128-bit hash.

    A document shorter than a window is one window. Windows of blank lines only are left out.
    """
    lines = docs.select(*row_key(docs, doc_id, text), F.split(F.col(text), "\n", -1).alias("_lines"))
    hashed = lines.select(
        "_id", "_text_hash",
        F.transform("_lines", lambda x: F.xxhash64(x)).alias("_a"),
        F.transform("_lines", lambda x: F.xxhash64(F.lit(1), x)).alias("_b"),
        F.transform("_lines", lambda x: F.trim(x, F.lit(BLANKS)) != "").alias("_filled"))

    def window(column: str, i: Column) -> list[Column]:
        return [F.get(column, i + k) for k in range(WINDOW_LINES)]

    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_a") - WINDOW_LINES, F.lit(0))),
        lambda i: F.when(F.coalesce(F.array_contains(F.slice("_filled", i + 1, WINDOW_LINES), True), F.lit(False)),
                         F.struct(i.alias("line"), F.xxhash64(*window("_a", i)).alias("h1"),
                                  F.xxhash64(*window("_b", i)).alias("h2"))))
    return (hashed.where(F.col("_a").isNotNull())
            .select("_id", "_text_hash", F.explode(windows).alias("w"))
            .where(F.col("w").isNotNull())
            .select("_id", "_text_hash", "w.line", "w.h1", "w.h2"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the later occurrences of passages of three or more lines.

    Every window of three consecutive lines is hashed. Of equal windows the first stays (by
    document id, null ids first, then line); the lines that the others cover go. Columns added
    or replaced: ``text`` (the lines kept), ``n_lines`` and ``n_removed`` (lines before, and
    taken out). A document shorter than three lines is compared as a whole. A null text stays
    null with zero lines, an empty one stays empty. Rows equal in id and text count as one
    document and keep the same lines.
    """
    windows = stored(_windows(docs, doc_id, text), "line-windows")
    place = F.struct("_id", "_text_hash", "line")
    firsts = stored(windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "line-firsts")
    later = (windows.join(firsts, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
             .groupBy("_id", "_text_hash").agg(F.sort_array(F.collect_set("line")).alias("_starts")))

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                      *row_key(docs, doc_id, text))
    joined = row.join(later, row["_id"].eqNullSafe(later["_id"]) & (row["_text_hash"] == later["_text_hash"]), "left")
    body = F.col("_row")[text]
    lines, starts = F.split(body, "\n", -1), F.coalesce("_starts", F.array().cast("array<int>"))
    split = joined.select("_row", lines.alias("_lines"), starts.alias("_starts"))
    # What stays lies between the end of one covered stretch and the start of the next.
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("_starts")),
        lambda k: F.struct(
            F.when(k == 0, F.lit(0)).otherwise(F.get("_starts", k - 1) + WINDOW_LINES).alias("a"),
            F.coalesce(F.get("_starts", k), F.size("_lines")).alias("b")))
    kept = F.flatten(F.transform(F.filter(gaps, lambda g: g["b"] > g["a"]),
                                 lambda g: F.slice("_lines", g["a"] + 1, g["b"] - g["a"])))
    result = split.select("_row", "_lines",
                          F.when(F.size("_starts") == 0, F.col("_lines")).otherwise(kept).alias("_kept"))
    made = {text.lower(), "n_lines", "n_removed"}
    total, left = F.coalesce(F.size("_lines"), F.lit(0)), F.coalesce(F.size("_kept"), F.lit(0))
    total, left = F.greatest(total, F.lit(0)), F.greatest(left, F.lit(0))
    return result.select(*[F.array_join("_kept", "\n").alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c)
                           for c in docs.columns if c.lower() not in made - {text.lower()}],
                         total.alias("n_lines"), (total - left).alias("n_removed"))
