"""Jobs over a small made-up warehouse against plain Python: digests, links, hits and archived pages."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from latentspark.llm import jobs

ODD_TEXTS = [None, "", " \t\n", "one", "One", "two words", "café CAFÉ x", "a " * 3000]


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, edited copies and quotes of one another."""
    draw = random.Random(21)
    found = [" ".join(draw.choices("Ab cd ef, gh-ij kl mn. op qr st".split(), k=draw.randrange(5, 90))) for _ in range(60)]
    found += [t + " zz" for t in found[:15]] + found[:5] + [found[20] + "\n" + found[21]]
    return dict(enumerate(found + ODD_TEXTS))


@pytest.fixture(scope="module")
def items(texts):
    return [("q2", texts[20]), ("q10", texts[30]), ("q1", "two words"), ("q3", None), ("q4", ""), ("q5", "zz yy xx")]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, texts, items):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "en", "s", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, hits int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://a.org/{i % 7}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_link_all_close_fingerprints(spark, warehouse, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.document_components(spark, warehouse).collect()}
    assert found == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_contaminated_documents(spark, warehouse, texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    def expected(text):
        own, hit, found = words(text), set(), []
        for item, passage in items:
            other = words(passage)
            size = min(10, len(other))
            windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            found += [item] * bool(at)
        return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)

    rows = jobs.contaminated_documents(spark, warehouse).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {i: expected(t) for i, t in texts.items()} and len(rows) == len(texts)


def test_archived_pages(spark, warehouse, texts):
    payloads = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i, p in payloads.items():
        first.setdefault(p, i)
    rows = jobs.archived_pages(spark, warehouse).collect()
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows}
    revisit = {i: len(p) >= 100 and first[p] != i for i, p in payloads.items()}
    assert len(rows) == len(texts) and found == {
        i: (len(p), hashlib.sha256(p).hexdigest(), "revisit" if revisit[i] else "response", first[p] if revisit[i] else None)
        for i, p in payloads.items()}


def test_language_model_counts(spark, warehouse, texts):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [" "]

    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    seen = Counter(t for i, text in texts.items() if not held[i] for t in tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    rows = jobs.language_model_scores(spark, warehouse).collect()
    assert len(rows) == len(texts) and any(held.values())
    for row in rows:
        own = tokens(texts[row["doc_id"]])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held[row["doc_id"]], len(own), sum(t in seen for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in own))
        assert row["score"] < 0


def test_nearest_embeddings(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(400, 8)))}
    vectors |= {20: None, 41: [0.0] * 8, 42: [None] + [9.0] * 7, 43: [math.inf] + [9.0] * 7, 60: vectors[61]}
    spark.createDataFrame([*vectors.items()], "vec_id bigint, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    valid = {i: np.array(v) for i, v in vectors.items() if i not in (20, 41, 42, 43)}
    found = {}
    for row in jobs.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row)
    assert set(found) == {i for i in valid if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        scores = {i: float(valid[query] @ v) for i, v in valid.items() if i != query}
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert [r["score"] for r in rows] == pytest.approx([scores[r["vec_id"]] for r in rows])
        assert [(-r["score"], r["vec_id"]) for r in rows] == sorted((-r["score"], r["vec_id"]) for r in rows)
        hits += len({r["vec_id"] for r in rows} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.9 * 20 * len(found)
