"""The text operators applied to the tables of a warehouse folder.

Each job is ``job(spark, data_dir) -> DataFrame`` over whole tables: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.jobs.tables import read_table
from latentspark.llm.bpe import ByteBpe
from latentspark.llm.decontamination import benchmark_hits
from latentspark.llm.language_model import fit_language_model
from latentspark.llm.line_dedup import drop_repeated_lines
from latentspark.llm.packing import WordTokenizer, pack_sequences, token_pieces
from latentspark.llm.pieces import read_byte_bpe, vocabulary_path
from latentspark.llm.simhash import near_duplicates
from latentspark.llm.source_divergence import source_divergence
from latentspark.llm.token_counts import PieceCounter
from latentspark.llm.toxicity import ToxicityModel, fit_toxicity
from latentspark.llm.url_filters import filter_urls
from latentspark.llm.vector_search import nearest_vectors
from latentspark.llm.warc import capture_history, capture_runs, write_warc
from latentspark.session import fresh_state_path

#: Host and path rules that decide a URL before any mined rule does.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
TOXIC_SCORE = 0.7


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: a checksum of its id written as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated passages: ``doc_id, text, n_lines, n_removed``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: ``doc_id, fingerprint`` (16 hex digits), ``component_id``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    bpe = ByteBpe(spark, vocabulary or vocabulary_path())
    made = read_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip("text").alias("made"))
    return made.select("doc_id", F.floor(F.length("made.ids") / 4).alias("n_tokens"), F.sha2("made.ids", 256).alias("ids_sha256"),
                       F.sha2("made.decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces per document by greedy longest match: ``doc_id, n_stretches, n_tokens, longest``."""
    special, texts, _ = read_byte_bpe(vocabulary or vocabulary_path())
    counter = PieceCounter(spark, [t for i, t in enumerate(texts) if i not in special.values()])
    return read_table(spark, data_dir, "documents").select("doc_id", counter.count("text").alias("r")).select("doc_id", "r.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back through the merged capture index:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to`` and the capture's place."""
    folder = fresh_state_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return capture_history(capture_runs(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: ``query_id, rank, vec_id, score``."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: ``page_id, host, path, rule, verdict``."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated``."""
    found = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "hits").select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A toxicity model from two thirds of the labels; the others can measure it."""
    return fit_toxicity(docs, labels.where(_fold(F.col("doc_id"), 3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity per document: ``doc_id, held_out, score, predicted``. Labels of held-out documents
    are not learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity_model(docs, labels)
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``. Held-out documents are not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(F.col("doc_id"), 7) == 2).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return model.score(docs).withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents packed into sequences of 4,096 tokens: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Token 1 ends every document."""
    words = WordTokenizer(spark, vocabulary or vocabulary_path("word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs.select("doc_id", "text"), words.encode("text", end=1))
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def differing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sources of one language differ in their words: ``lang, source, part, item, value, rank``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
