"""The corpus pipeline on a small made-up warehouse: each stage's decisions, odd rows and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from latentspark.llm.pieces import vocabulary_path

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re") for b in ("la", "so", "ne", "di") for c in ("", "m", "rk", "st")]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Texts of invented words; "glorp" marks the toxic ones, and document 900 quotes the benchmark."""
    folder, draw = str(tmp_path_factory.mktemp("warehouse")), random.Random(8)
    line = lambda n=12: " ".join(draw.choices(WORDS, k=n)) + "."
    texts = {i: "\n".join(line() for _ in range(5)) for i in range(300)}
    for i in range(0, 300, 3):
        texts[i] = texts[i].replace(" ", " glorp ", 4)
    passage, question = "\n".join(line() for _ in range(4)), line(15)
    texts |= {900: f"{line()}\n{question}\n{line()}", 901: f"{line()}\n{passage}\n{line()}", 902: f"{line()}\n{passage}\n{line()}",
              903: texts[1], 904: None, 905: ""}
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, _score int, hits string, n_lines int, n_removed int, `a.b` int"
    rows = [(i, t, "en", "s", len(t or ""), 1, "h", 2, 3, 4) for i, t in texts.items()]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_every_stage_takes_effect(spark, warehouse):
    folder, texts, passage = warehouse
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        assert name == "encoding" or docs.columns == columns
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    ids = {name: set(rows) for name, rows in kept.items()}
    toxic = {i for i in range(0, 300, 3)}
    assert texts.keys() - ids["toxicity"] == toxic
    assert ids["toxicity"] - ids["line dedup"] == {903}
    assert passage in kept["line dedup"][901]["text"] and passage not in kept["line dedup"][902]["text"]
    assert all(r["n_chars"] == len(r["text"] or "") and (r["hits"], r["n_lines"], r["a.b"]) == ("h", 2, 4) for r in kept["line dedup"].values())
    assert len(ids["line dedup"] - ids["near duplicates"]) == 1  # the null and the empty text
    assert ids["near duplicates"] - ids["decontamination"] == {900}
    library = Tokenizer.from_file(vocabulary_path())
    assert ids["encoding"] == ids["decontamination"]
    for i, row in kept["encoding"].items():
        assert row["ids"] == library.encode(kept["decontamination"][i]["text"] or "", add_special_tokens=False).ids


def test_an_empty_table_stays_empty(spark, warehouse, tmp_path):
    folder = warehouse[0]
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
