"""Documents in sequences of a set length: every token in its place, few sequences, odd rows."""

import itertools
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from latentspark.llm.jobs import packed_documents
from latentspark.llm.packing import SwapSearch, WordTokenizer, best_fit, pack_sequences, token_pieces
from latentspark.llm.pieces import vocabulary_path


def _fewest(sizes, room):
    """The fewest bins that any arrangement needs, by trying them all."""
    best = len(sizes)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(sizes):
            best = len(fills)
            return
        for b in range(len(fills)):
            if fills[b] + sizes[i] <= room and fills[b] not in fills[:b]:
                place(i + 1, [*fills[:b], fills[b] + sizes[i], *fills[b + 1:]])
        place(i + 1, [*fills, sizes[i]])

    place(0, [])
    return best


def test_the_search_finds_the_fewest_bins_of_small_sets():
    draw = random.Random(5)
    missed = 0
    for _ in range(150):
        sizes = [draw.randint(1, 60) for _ in range(draw.randint(1, 9))]
        bins = SwapSearch(best_fit(sizes, 100), sizes, 100).run()
        assert sorted(itertools.chain(*bins)) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins)
        missed += len(bins) > _fewest(sizes, 100)
    assert missed <= 3


def test_a_bin_empties_after_an_exchange_between_two_others():
    sizes = [50, 35, 45, 30, 20, 20]
    found = SwapSearch([[0, 1], [2, 3], [4, 5]], sizes, 100).run()
    assert len(found) == 2 and {sum(sizes[i] for i in b) for b in found} == {100}


def test_documents_as_the_tokenizer_has_them(spark, tmp_path):
    texts = ["The cat's hat, THE CAT'S HAT.", "", None, " \t\n", "<|endoftext|>A<|EndOfText|> ", "é É x ΣΣ  end",
             "word " * 9000, "9" * 5000, "same", "same", "it's 'll x'. ..!? \U0001f600"]
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_documents(spark, str(tmp_path)).toPandas()
    assert dict(packed_documents(spark, str(tmp_path)).dtypes) == {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint"}
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = set()
    for doc, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            expected.add((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
    made = found[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(found.notna(), None)
    assert set(made.itertuples(index=False, name=None)) == expected and len(found) == len(expected)
    assert found["sequence_id"].nunique() == -(-found["length"].sum() // 4096)


def test_empty_tables_and_clashing_names(spark):
    words = WordTokenizer(spark, vocabulary_path("word_bpe_49k.json"))
    docs = spark.createDataFrame([("a b", 7, "x", "y")], "text string, ids int, `offset` string, `odd.name` string")
    pieces = token_pieces(docs, words.encode("text", end=1))
    assert pieces.columns == ["text", "offset", "odd.name", "piece", "start", "length", "ids"]
    (row,) = pack_sequences(pieces).collect()
    assert row["offset"] == 0 and row["odd.name"] == "y" and row["length"] == 3
    assert pack_sequences(token_pieces(docs.limit(0), words.encode("text", end=1))).count() == 0
