"""Differences between sources against DuckDB, on whole tables and on odd rows."""

import duckdb
import pytest

from latentspark.llm import source_divergence as module
from latentspark.llm.jobs import differing_sources
from latentspark.llm.source_divergence import SOURCE_DIVERGENCE_SQL, share, source_divergence
from pyspark.sql import functions as F


def _same(found, documents):
    with duckdb.connect() as db:
        db.register("documents", documents)
        expected = db.sql(SOURCE_DIVERGENCE_SQL).fetchall()
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows) == sorted(expected)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, data_dir, folder, monkeypatch):
    path = f"{data_dir}/{folder}"
    monkeypatch.setattr(module, "BLOCK_BYTES", 100_000)
    found = differing_sources(spark, path)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"] and dict(found.dtypes)["rank"] == "int"
    assert {r[2] for r in _same(found, duckdb.read_parquet(f"{path}/documents.parquet").arrow())} == {"pair", "term"}


def test_odd_rows_and_blocks(spark, monkeypatch):
    """Made-up texts: nulls, repeated rows, terms in several chunks of one document, many sources."""
    monkeypatch.setattr(module, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(module, "BLOCK_TERMS", 3)
    texts = ["The cat, the CAT; (cat)", "cat dog café-CAFÉ", None, "", "1234 !?", "dog dog \x1cdog", "x" * 100_000 + " cat", "cat"]
    rows = [(i % 50, texts[i % len(texts)], ("en", None, "de")[i % 3], f"s{i % 7}" if i % 11 else None, "n") for i in range(700)]
    docs = spark.createDataFrame([*rows, (1, "rare", "xx", "only", "n")], "doc_id int, text string, lang string, source string, term string")
    rows = _same(source_divergence(docs), docs.toPandas().astype(object).where(lambda d: d.notna(), None))
    assert {r[0] for r in rows} == {"", "en", "de"}
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    count, total, terms = 7 * 10 ** 14 + 1, 10 ** 15 + 3, 12_345
    found = spark.range(1).select(share(F.lit(count), F.lit(total), F.lit(terms))).first()[0]
    assert found == 1 + 10 ** 9 * (count + 5) // (total + 5 * terms)
