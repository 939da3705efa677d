"""Decontamination and URL filters against brute force, toxicity and language model on made-up texts."""

import math
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latentspark.llm.decontamination import benchmark_hits, without_spans
from latentspark.llm.language_model import fit_language_model
from latentspark.llm.toxicity import _finder, clause_features, clause_grammar, fit_toxicity, learn_lexicon, outcome_weights
from latentspark.llm.url_filters import filter_urls

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("part_chars", [1 << 26, 400])
def test_benchmark_hits_match_brute_force(spark, part_chars):
    rng = random.Random(5)
    vocabulary = ["Aé", "b2", "c", "D", "ß", "f"]
    join = lambda ws: "".join(w + rng.choice([" ", ", ", ".\n", "_"]) for w in ws)
    items = [(i, join(rng.choices(vocabulary, k=rng.choice([1, 4, 12, 20])))) for i in range(9)] + [(9, ""), (10, None), (None, "c c")]
    texts = [join(rng.choices(vocabulary, k=30)) for _ in range(20)] + [join(["x"] + words(t) + ["y"]) for _, t in items] + [None, "", "!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, hits string")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string"), part_chars=part_chars)
    for row in found.withColumn("rest", without_spans(F.col("text"), F.col("hits.spans"))).collect():
        mine, hit, own = words(row["text"]), set(), set()
        for item, text in items:
            other = words(text)
            n = min(10, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n and item is not None else set()
            for i in range(len(mine)):
                if n and tuple(mine[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    own.add(str(item))
        assert (row["hits"]["n_words"], row["hits"]["n_hit"], row["hits"]["items"]) == (len(mine), len(hit), sorted(own))
        assert words(row["rest"]) == [w for i, w in enumerate(mine) if i not in hit]


def test_toxicity_learns_insults_and_their_stems(spark):
    # Made-up words; "zorg..." and "blarf" stand for insults.
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeioklmnt") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(plain, k=40)
        bad = i % 3 == 0
        for _ in range(4 if bad else 0):
            text.insert(rng.randrange(40), rng.choice(["blarf", "zorg" + rng.choice(plain)]))
        rows.append((i, " ".join(text), int(bad), "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score string")
    model = fit_toxicity(docs, docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    scored = docs.withColumn("score", model.score("text")).where("doc_id % 2 = 1").collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("blarf " * 100_000,)], "text string").select(model.score("text")).collect()
    assert odd[0][0] == odd[1][0] < 0.5 < odd[2][0] <= 1
    nothing = fit_toxicity(docs, docs.limit(0))
    assert {r[0] for r in docs.limit(3).select(nothing.score("text")).collect()} == {0.5}


@pytest.mark.parametrize("edited", [False, True])
def test_copies_of_a_long_text_do_not_displace_insults(spark, edited):
    # Made-up words; "blarf" stands for an insult, and the copied text has 3,000 words of its own.
    rng = random.Random(9)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    plain = [word("aeioklmnt", 5) for _ in range(300)]
    copied = ["q" + word("uvwxyz", 7) for _ in range(3000)]
    rows = [(" ".join(rng.choices(plain, k=30) + ["blarf"] * (i % 5 == 0) + rng.choices(plain, k=9)), int(i % 5 == 0)) for i in range(400)]
    for i in range(120):
        rows.append((" ".join(copied[:i * 25] + [word("aeiou", 9)] * edited + copied[i * 25:]), 1))
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    assert lexicon and all(u.startswith("blar") for u in lexicon)


def test_toxicity_of_labels_that_no_word_explains(spark):
    docs = spark.createDataFrame([(i, "" if i % 3 else None, i % 2) for i in range(12)], "doc_id bigint, text string, toxic int")
    scores = {r["s"] for r in docs.select(fit_toxicity(docs, docs).score("text").alias("s")).collect()}
    assert len(scores) == 1 and abs(scores.pop() - 0.5) < 0.01


def test_language_model_scores(spark):
    rng = random.Random(7)
    # Words come in a fixed order, which the counts alone cannot know.
    cycle = ["one", "two", "three", "four", "five", "six"]
    rows = [(i, " ".join((cycle * 9)[s:s + 40] + [f"Rare{rng.randrange(500)}"])) for i in range(300) for s in [rng.randrange(6)]]
    rows += [(300, None), (301, ""), (302, "one"), (302, "one")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, score string")
    train = [r for r in rows if (r[0] or 0) % 5]
    counts = Counter(w for _, t in train for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    for frequent in (50_000, 3):
        model = fit_language_model(docs.where("doc_id % 5 != 0"), frequent_words=frequent, symbol_words=6)
        found = model.score(docs).collect()
        assert len(found) == len(rows) and model.tokens == total
        texts = dict(rows)
        for r in found:
            tokens = [*(texts[r["doc_id"]] or "").lower().split(), None]
            assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
            assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens), rel_tol=1e-9)
            assert r["score"] < 0
        held = [r for r in found if r["doc_id"] % 5 == 0]
        assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) or frequent == 3


def test_every_frequent_word_has_its_own_context(spark):
    # Made-up words, each too rare to be among the first few hundred and always followed by the same one.
    rng = random.Random(8)
    pairs = [f"left{i} right{i}" for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(pairs, k=60))) for i in range(1500)], "doc_id int, text string")
    model = fit_language_model(docs)
    tests = spark.createDataFrame([(i, f"left{i} right{(i + wrong) % 600}", wrong) for i in range(600) for wrong in (0, 7)], "i int, text string, wrong int")
    scores = {(r["i"], r["wrong"]): r["score"] for r in model.score(tests).collect()}
    assert sum(scores[i, 0] > scores[i, 7] + 0.5 for i in range(600)) > 540


def test_url_filter(spark):
    urls = [("https://Shop.Example.com/en/1?x=1", "block", "example.com/en/"), ("http://www.example.com/en/2", "allow", "www.example.com/en/"),
            ("http://a.net/es/1#x", "block", "net/es/"), ("http://com?q/", "allow", None), ("http://com/", "allow", "com/"), (None, "allow", None), ("nothing", "allow", None),
            ("http://x.org?a/b", "allow", None), ("http://telecom/", "allow", None)]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    # Labelled and open URLs under the path "spam", made up so that the path decides.
    more = [(f"http://h{i}.net/es/spam/{i}", "block", "net/es/") for i in range(40)] + [(f"http://h{i}.com/fine/{i}", "allow", "com/") for i in range(40)]
    more += [(f"http://h{i}.org/spam/{i}", "block", None) for i in range(9)] + [(f"http://h{i}.org/fine/{i}", "allow", None) for i in range(9)]
    rows = [(i, u, "x") for i, (u, *_) in enumerate(urls + more)]
    found = filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string"), rules).orderBy("page_id").collect()
    for row, (url, verdict, rule) in zip(found, urls + more):
        assert row["rule"] == rule, url
        if rule or "spam" in (url or "") or "fine" in (url or "") or not url:
            assert row["verdict"] == verdict, url
        host = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        assert (row["host"], row["path"]) == ((host[1].lower(), host[2]) if host else ("", ""))
    assert filter_urls(spark.createDataFrame([], "page_id bigint, url string"), rules).count() == 0


def test_listed_rules_say_nothing_of_other_hosts(spark):
    # Made-up URLs: only English pages of one host are listed, and most English pages are elsewhere.
    urls = ["http://bad.com/en/"] * 40 + ["http://fine.org/en/"] * 60
    pages = spark.createDataFrame([*enumerate(urls)], "page_id int, url string")
    found = filter_urls(pages, [("bad.com/en/", "block")])
    assert {(r["host"], r["verdict"]) for r in found.collect()} == {("bad.com", "block"), ("fine.org", "allow")}


def test_rules_of_four_tokens(spark):
    # Made-up URLs: any three of the four tokens are mostly allowed, all four together are blocked.
    urls = ["http://a.b.c/d/"] * 40 + ["http://b.c/d/", "http://a.c/d/", "http://a.b/d/", "http://a.b.c/"] * 20 + ["http://b.a.c/d/"]
    found = filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id int, url string"), [("a.b.c/d/", "block")])
    assert {r["host"] + r["path"] for r in found.where("verdict = 'block'").collect()} == {"a.b.c/d/", "b.a.c/d/"}


def test_repeated_words_in_text_and_benchmark_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "word " * 100_000), (2, "word " * 9)], "doc_id int, text string")
    items = spark.createDataFrame([(i, "word " * 100_000) for i in (1, 1, 2)], "item_id int, text string")
    started = time.monotonic()
    hits = [r["hits"] for r in benchmark_hits(docs, items).orderBy("doc_id").collect()]
    assert time.monotonic() - started < 30
    assert [(h["n_words"], h["n_hit"], h["items"]) for h in hits] == [(100_000, 100_000, ["1", "2"]), (9, 0, [])]


def test_clauses_of_insults_threats_denials_and_reports():
    """Made-up clauses; "blarf" stands for an insult."""
    grammar, lexicon = clause_grammar(), {"blarf": 1.0}

    def outcomes(text):
        found = clause_features(text, lexicon, grammar, _finder(lexicon))
        return {name for name, value in zip(("hit", "aimed", "denied", "reported", "threat"), found) if value}

    assert outcomes("I will kill you") == outcomes("you they will hurt") == {"hit", "threat"}
    assert outcomes("we kill time") == set()
    assert outcomes("you blarf") == outcomes("blarf, you") == {"hit", "aimed"}
    assert outcomes("you are not a blarf") == {"hit", "aimed", "denied"}
    assert outcomes("she said you are a blarf") >= {"hit", "reported"}
    assert outcomes("you. blarf") == {"hit"}


def test_denials_and_reports_never_add_toxicity():
    draw = np.random.default_rng(3)
    outcomes = draw.integers(0, 2, (400, 5)).astype(float)
    weights = outcome_weights(outcomes, (outcomes[:, 0] + outcomes[:, 2] + draw.normal(0, 0.3, 400) > 0.9).astype(float))
    assert weights[0] > 1 and weights[2] == 0 and weights[3] <= 0


def test_language_model_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr("latentspark.llm.language_model.TOKENS_PER_SYMBOL", 20)
    monkeypatch.setattr("latentspark.llm.language_model.START_TOKENS", 2000)
    rng = random.Random(13)
    rows = [(i, " ".join(rng.choices("a b c d e f g h".split(), range(1, 9), k=rng.randrange(60))), {"k": i}) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, extra map<string,bigint>")
    scores = [{r["doc_id"]: r["score"] for r in fit_language_model(docs.repartition(n)).score(docs).collect()} for n in (1, 7)]
    assert scores[0] == scores[1] and len(scores[0]) == 400
