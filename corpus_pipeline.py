"""The corpus pipeline: documents in, encoded training text out.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last return the columns of ``documents``, whatever others it has
besides ``doc_id, text, lang, source``. A null text counts as empty and passes every stage; of equal rows one stays.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.jobs.tables import read_table
from latentspark.llm.bpe import ByteBpe
from latentspark.llm.common import stored
from latentspark.llm.decontamination import benchmark_hits
from latentspark.llm.jobs import TOXIC_SCORE, toxicity_model
from latentspark.llm.line_dedup import drop_repeated_lines
from latentspark.llm.pieces import vocabulary_path
from latentspark.llm.simhash import keep_one_of_each


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns, and whole rows in ``_row``, so that no column can clash with those a step adds."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold, learned from two thirds of the labels."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score("text") < TOXIC_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of passages; those with nothing left go, and ``n_chars``
    follows the text."""
    kept = drop_repeated_lines(_with_row(docs, "doc_id", "text")).where("n_removed = 0 or text != ''")
    made = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0))}
    return kept.select(*[made.get(c, F.col("_row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = benchmark_hits(_with_row(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return found.where("hits.n_hit = 0").select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids: ``doc_id, lang, source, n_tokens, ids``."""
    ids = docs.select("doc_id", "lang", "source", ByteBpe(spark, vocabulary_path()).encode("text").alias("ids"))
    return ids.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as a table before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
