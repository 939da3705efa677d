"""Helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.session import fresh_state_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and return its reader.

    Later steps then read the same rows however often they run, also after executors are lost.
    """
    path = fresh_state_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def signed(value: int) -> int:
    """An unsigned 64-bit number as the signed one with the same bits."""
    return value - (1 << 64) if value >= 1 << 63 else value


def row_key(df: DataFrame, doc_id: str, text: str) -> list[Column]:
    """What identifies a document: its id and a hash of its text, so that null or repeated ids
    do not mix up different texts."""
    return [F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text_hash")]
