"""Line de-duplication, SimHash search and components against brute force on small made-up rows."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from latentspark.llm.components import connected_components
from latentspark.llm.line_dedup import drop_repeated_lines
from latentspark.llm.simhash import keep_one_of_each, linked_fingerprints, near_duplicates

SCHEMA = "doc_id bigint, text string, _lines string, first string, n_lines string"


def plain_line_dedup(rows):
    """First windows stay, by id (null first) and line; lines covered by the others go."""
    docs = sorted({(r[0], r[1]) for r in rows if r[1] is not None},
                  key=lambda r: (r[0] is not None, r[0] or 0))
    seen, kept = set(), {}
    for doc_id, text in docs:
        lines, gone = text.split("\n"), set()
        for i in range(max(1, len(lines) - 2)):
            window = tuple(lines[i:i + 3])
            if any(x.strip(" ") for x in window):
                if window in seen:
                    gone |= set(range(i, min(i + 3, len(lines))))
                seen.add(window)
        kept[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)
    return kept


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choice("abcdef ") for _ in range(rng.randint(1, 12))), "x", None, "y") for i in range(60)]
    rows += [(rows[3][0], rows[3][1], "x", None, "y"), (100, None, None, None, None), (101, "", None, None, None),
             (None, rows[5][1], None, None, None), (102, "\n\n\n\n", None, None, None), (103, "\n\n\n\n", None, None, None),
             (104, "\n".join(["same"] * 5000), None, None, None)]
    expected = plain_line_dedup(rows)
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "_lines", "first", "n_lines", "n_removed"]
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in found.collect()), key=str)
    assert got == sorted(((d, *(expected[d, t] if t is not None else (None, 0, 0))) for d, t, *_ in rows), key=str)


def test_line_dedup_of_an_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_simhash(text, size):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    n = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeÄß") for _ in range(3))
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(30)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(5):
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts + ["", None, "\n\t", "One", "one"])]
    prints = {i: plain_simhash(t, 4) for i, t, *_ in rows}
    expected = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], expected[i]) for i in prints}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_one_document_stays_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "other words stand here"), (None, "other words stand here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_of_each(docs).collect()), key=str) == [(1, "a b c d e"), (None, "other words stand here")]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [3, 4])
def test_crowds_of_similar_fingerprints_link_as_pairs_do(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(40)}
    for base in list(values)[:10]:
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(base)
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    expected = plain_components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance)
    for crowded in (2048, 1):
        links = linked_fingerprints(prints, distance, crowded)
        assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= distance for r in links.collect())
        found = dict(map(tuple, connected_components(links).collect()))
        assert {v: found.get(v, v) for v in signed} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(201)}


def test_lines_of_white_space_are_blank(spark):
    blank = "\r\n \t\r\n\r\n\r"
    docs = spark.createDataFrame([(1, "a" + blank), (2, "b" + blank), (3, blank), (4, blank)], "doc_id bigint, text string")
    assert all(r["n_removed"] == 0 for r in drop_repeated_lines(docs).collect())
