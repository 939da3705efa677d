"""Web archives as an exact round trip, and vector search measured against all inner products."""

import glob
import gzip
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from latentspark.llm.vector_search import nearest_vectors
from latentspark.llm.warc import capture_history, capture_runs, merge_runs, parse_records, write_warc


def test_archives_give_back_every_page(spark, scratch):
    rng = random.Random(8)
    bodies = [None, "", "short", "é" * 60, "x\r\n\r\nWARC/1.1\r\n" * 20, "long " * 200_000] + ["".join(rng.choices("ab\n", k=150)) for _ in range(10)]
    rows = [(i, f"http://{rng.choice('abc')}.example.com/{rng.randrange(5)}", rng.choice(bodies), "x") for i in range(200)]
    rows += [rows[-1], (None, None, None, None), (500, "http://a/\r\nX: 1", "é" * 60, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(4)
    write_warc(pages, scratch + "/archives", records_per_file=30)
    runs = capture_runs(spark, scratch + "/archives")
    history = capture_history(runs)
    keys = [(r["url_key"], r["captured_at"], -1 if r["page_id"] is None else r["page_id"]) for r in history.collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)
    first = {}
    for i, _, body, _ in rows:
        if i is not None and len((body or "").encode()) >= 100:
            first[body] = min(i, first.get(body, i))
    expected = [(i, len((b or "").encode()), hashlib.sha256((b or "").encode()).hexdigest(),
                 *(("revisit", first[b]) if first.get(b, i) != i else ("response", None))) for i, _, b, _ in rows]
    got = history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    read = 0
    for name in glob.glob(scratch + "/archives/*/*.gz"):
        with gzip.open(name) as file:
            types = [f["warc-type"] for _, f, _ in parse_records([file.read()])]
        assert {*types} <= {"response", "revisit"} and len(types) <= 30
        read += len(types)
    assert read == len(rows)


def test_archives_of_large_pages_are_bounded(spark, scratch):
    rng = random.Random(12)
    sizes = [rng.choice([10, 3000, 40_000, 1_000_000]) for _ in range(80)] + [5_000_000]
    pages = spark.createDataFrame([(i, "http://a.example.com/", f"{i:09d} " * (n // 10)) for i, n in enumerate(sizes)], "page_id bigint, url string, html string")
    write_warc(pages.coalesce(1), scratch + "/large", records_per_file=50, archive_bytes=3_000_000)
    held = []
    for name in glob.glob(scratch + "/large/*/*.gz"):
        with gzip.open(name) as file:
            held.append([len(b) for _, _, b in parse_records(iter(lambda: file.read(1000), b""))])
    assert sum(map(len, held)) == len(sizes) and len(held) < 60
    assert all(sum(x) <= 3_000_000 + 200 * len(x) or len(x) == 1 for x in held)
    found = capture_history(capture_runs(spark, scratch + "/large")).collect()
    assert [r["page_id"] for r in found] == [*range(len(sizes))] and [r["payload_bytes"] for r in found] == sizes


def test_dates_are_utc_in_any_time_zone(spark, scratch):
    pages = spark.createDataFrame([(0, "http://a.example.com/", "x"), (1, "http://b.example.com/", None)], "page_id bigint, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The second is in the hour that New York's clocks skipped, had it been local time.
        write_warc(pages, scratch + "/dates", captured_at=F.timestamp_seconds(F.lit(1_583_634_600) + F.col("page_id") * 86400))
        found = capture_history(capture_runs(spark, scratch + "/dates")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["captured_at"] for r in found] == ["2020-03-08T02:30:00Z", "2020-03-09T02:30:00Z"]


def test_archives_with_a_member_per_record(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a.example.com/{i}", f"page {i} " * 9000 * i) for i in range(5)], "page_id bigint, url string, html string")
    write_warc(pages.coalesce(1), scratch + "/whole")
    data = b""
    for name in glob.glob(scratch + "/whole/*/*.gz"):
        with gzip.open(name) as file:
            data += file.read()
    starts = [at for at, *_ in parse_records([data])]
    members = [gzip.compress(data[a:b]) for a, b in zip(starts, [*starts[1:], len(data)])]
    os.mkdir(scratch + "/parts")
    with open(scratch + "/parts/a.warc.gz", "wb") as file:
        file.write(b"".join(members))
    found = capture_runs(spark, scratch + "/parts").orderBy("member").collect()
    assert [(r["member"], r["offset"]) for r in found] == [(sum(map(len, members[:i])), 0) for i in range(5)]
    assert sorted(r["page_id"] for r in found) == [*range(5)]


def test_merging_runs():
    rng = random.Random(9)
    row = lambda: {"url_key": rng.choice("abc"), "captured_at": str(rng.randrange(9)), "page_id": rng.choice([None, 1, 2])}
    order = lambda r: (r["url_key"], r["captured_at"], r["page_id"] or -1)
    for count in range(12):
        runs = [sorted((row() for _ in range(rng.randrange(6))), key=order) for _ in range(count)]
        assert [*merge_runs(runs)] == sorted((r for run in runs for r in run), key=order)


def test_nearest_vectors_reach_the_recall(spark):
    random_state = np.random.default_rng(10)
    vectors = random_state.normal(size=(3000, 32)) * random_state.uniform(0.5, 2, (3000, 1))
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(3000, None, "x"), (3020, [0.0] * 32, "x"), (3040, [float("nan")] * 32, "x"), (3060, [None] * 32, "x"), (None, rows[0][1], "x"), (3080, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect()
    scores, hits = vectors @ vectors.T, 0
    np.fill_diagonal(scores, -np.inf)
    assert [r["query_id"] for r in found] == [q for q in range(0, 3000, 20) for _ in range(20)]
    for q in range(0, 3000, 20):
        own = [r for r in found if r["query_id"] == q]
        assert all(abs(r["score"] - scores[q, r["vec_id"]]) < 1e-9 for r in own)
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores[q])[:20].tolist()))
    assert hits >= 0.9 * len(found)
    few = nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0, k=20).collect()
    assert {r["vec_id"] for r in few} == {1, 2}
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("latentspark.llm.vector_search.BLOCK_VECTORS", 700)
    monkeypatch.setattr("latentspark.llm.vector_search.BLOCK_QUERIES", 60)
    vectors = np.random.default_rng(11).normal(size=(2500, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, v) for q in range(0, 2500, 20) for v in np.argsort(-scores[q])[:20].tolist()}
    assert len(found) == len(true) and len(true & {*zip(found["query_id"], found["vec_id"])}) >= 0.9 * len(true)


def test_extreme_components_and_mixed_dimensions(spark):
    rows = [(i, [1.0 + i, float(i % 5), 0.5, -1.0]) for i in range(60)]
    odd = [(60, [1e200, 0.0, 0.0, 1.0]), (61, [1e-300, 0.0, 0.0, 0.0]), (62, [1.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id").isin(0, 60, 61), k=3).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [60, 59, 58, 59, 58, 57, 60, 59, 58]
