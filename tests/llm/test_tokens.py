"""Encoding against the tokenizers library, decoding as a round trip, and piece counts by brute force."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from latentspark.llm.bpe import ByteBpe
from latentspark.llm.pieces import vocabulary_path
from latentspark.llm.token_counts import PieceCounter, build_automaton, count_pieces

ODD_TEXTS = [None, "", " ", "\n\n  x", "it's I'LL we're", "a<|endoftext|>b <|endoftext|>", " x y\x1cz\x85", "naïve ß 12½ 三 🙂🙂", "\x00\x01",
             "word " * 300_000, "x" * 5000, "  trailing  ", "a\r\n\tb", "don't 'sure' 'S"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_and_decoded_text_equal_the_librarys(spark, library):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("aábcde ' \n.,1ñ　") for _ in range(rng.randint(0, 200))) for _ in range(100)]
    bpe = ByteBpe(spark, vocabulary_path())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, ids string")
    docs = docs.withColumn("ids", bpe.encode("text")).withColumn("packed", bpe.encode("text", packed=True))
    rows = docs.withColumn("back", bpe.decode("ids")).withColumn("back_packed", bpe.decode("packed")).collect()
    for row in rows:
        expected = library.encode(texts[row["id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected, repr(texts[row["id"]])[:80]
        assert row["back"] == row["back_packed"] == library.decode(expected, skip_special_tokens=False)
        assert hashlib.sha256(row["packed"]).digest() == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in expected)).digest()
    assert docs.limit(0).select(bpe.encode("text")).count() == 0


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(4)
    for _ in range(200):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        automaton = build_automaton(pieces)
        for _ in range(50):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 15)))
            assert count_pieces(word, *automaton) == greedy(word, pieces), (word, pieces)


def test_counts_per_text(spark):
    counter = PieceCounter(spark, [b"ab", b"a", b"b", b" ab", b" ", b"\n"])
    docs = spark.createDataFrame([("ab abb\n",), ("",), (None,), ("abzz",)], "text string")
    assert [tuple(r[0]) for r in docs.select(counter.count("text")).collect()] == [(3, 4, 2), (0, 0, 0), (0, 0, 0), (1, 1, 1)]
