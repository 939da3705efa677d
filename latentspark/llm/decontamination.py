"""Finding and removing benchmark passages in training documents."""

from __future__ import annotations

import itertools
import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 10
#: Benchmark text that one broadcast carries, in characters; a larger benchmark is searched in
#: several passes over the same rows.
PART_CHARS = 1 << 24
#: Turns lower-cased UTF-8 into words and white space: letters, digits and non-ASCII bytes stay.
SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HITS = ("struct<n_words bigint, n_hit bigint, items array<string>, "
        "words array<struct<a:int,b:int>>, spans array<struct<a:int,b:int>>>")
_RANGES = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("words", _RANGES), ("spans", _RANGES)])


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().lower().translate(SEPARATORS).split()


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive codes."""
    total = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        total = total * MULTIPLIER + codes[k:k + len(total)]
    return total


def index_windows(items: list[tuple[str, str | None]], length: int) -> dict:
    """The word windows of benchmark items in flat arrays: a code for each word, the codes of all
    items one after the other, and by window length the sorted hashes of distinct windows with the place of
    each, and the items that have it."""
    codes: dict[bytes, int] = {}
    found: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
    parts, at = [np.zeros(0, np.int32)], 0
    for number, (_, text) in enumerate(items):
        own = np.array([codes.setdefault(w, len(codes) + 1) for w in words_of(text)], np.int32)
        if size := min(length, len(own)):
            hashes = rolling(own.astype(np.uint64), size)
            places = np.arange(at, at + len(hashes), dtype=np.int32)
            found[size].append((hashes, places, np.full(len(hashes), number, np.int64)))
        parts.append(own)
        at += len(own)
    words, tables = np.concatenate(parts), []
    for size, some in found.items():
        hashes, places, owners = map(np.concatenate, zip(*some))
        order = np.argsort(hashes, kind="stable")
        hashes, places, owners = hashes[order], places[order], owners[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | ~equal_windows(words, places[1:], words, places[:-1], size)))
        # Repeats within an item count once.
        pairs = np.unique((np.cumsum(new) - 1) * len(items) + owners)
        ends = np.concatenate(([0], np.cumsum(np.bincount(pairs // len(items), minlength=int(new.sum())))))
        tables.append((size, hashes[new], places[new], ends, pairs % len(items)))
    return {"codes": codes, "words": words, "items": [item for item, _ in items], "tables": tables}


def equal_windows(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` numbers of ``a`` from each place ``at`` are those of ``b`` from ``bt``."""
    same = np.ones(len(at), bool)
    for k in range(size):
        same &= a[at + k] == b[bt + k]
    return same


def occurring(codes: np.ndarray, windows: dict) -> Iterator[tuple[np.ndarray, int, set[str]]]:
    """First words, length and items of the indexed windows that occur among a text's word codes."""
    unknown = np.concatenate(([0], np.cumsum(codes == 0)))
    for size, hashes, places, ends, owners in windows["tables"]:
        starts = np.flatnonzero(unknown[size:] == unknown[:-size])
        if not len(starts):
            continue
        seen = rolling(codes, size)[starts]
        entry, last = np.searchsorted(hashes, seen), np.searchsorted(hashes, seen, "right")
        # Different windows with one hash are next to each other.
        while len(starts := starts[entry < last]):
            entry, last = entry[entry < last], last[entry < last]
            same = equal_windows(codes, starts, windows["words"], places[entry], size)
            found = np.unique(entry[same])
            if len(found):
                items = np.unique(np.concatenate([owners[ends[e]:ends[e + 1]] for e in found]))
                yield starts[same], size, {windows["items"][i] for i in items}
            entry = entry + 1


def scan(text: str | None, windows: dict, before: dict | None) -> dict:
    """The words and items hit in one text, with what an earlier pass found."""
    words = words_of(text)
    codes = np.fromiter(map(windows["codes"].get, words, itertools.repeat(0)), np.uint64, len(words))
    change = np.zeros(len(words) + 1, np.int64)
    for r in before["words"] if before else ():
        change[r["a"]] += 1
        change[r["b"]] -= 1
    items = set(before["items"]) if before else set()
    for starts, size, some in occurring(codes, windows):
        np.add.at(change, starts, 1)
        np.add.at(change, starts + size, -1)
        items |= some
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
    ranges, spans = [*zip(edges[::2], edges[1::2])], []
    if ranges:
        body = text.encode()
        places = [m.span() for m in WORD.finditer(body)]
        known, at = 0, 0
        for a, b in ranges:
            first, last = places[a][0], places[b - 1][1]
            start = known + len(body[at:first].decode())
            known, at = start + len(body[first:last].decode()), last
            spans.append({"a": start, "b": known})
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in ranges), "items": sorted(items),
            "words": [{"a": a, "b": b} for a, b in ranges], "spans": spans}


def _scanner(shared, text: Column, before: Column | None) -> Column:
    @F.arrow_udf(HITS)
    def first(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py(), shared.value, None) for t in texts], _HITS)

    @F.arrow_udf(HITS)
    def again(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py(), shared.value, e.as_py()) for t, e in zip(texts, earlier)], _HITS)

    return first(text) if before is None else again(text, before)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window_words: int = WINDOW_WORDS,
                   part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with a column ``hits`` on the benchmark items whose passages each text repeats.

    A passage is ``window_words`` consecutive words of an item, or a whole shorter one. ``hits``
    holds ``n_words``, ``n_hit`` (words inside any passage), ``items`` (ids as strings, sorted),
    ``words`` (the merged ranges of word positions) and ``spans`` (the same as character ranges).
    Null and empty texts and items have no words; items without an id are not searched for.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body")).where("item is not null")
    chars = items.agg(F.sum(F.length("body"))).first()[0] or 0
    parts = -(-chars // part_chars) or 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(index_windows([tuple(r) for r in own.collect()], window_words))
        docs = docs.withColumn("hits", _scanner(shared, F.col(text), F.col("hits") if part else None))
        if part < parts - 1:
            # One part of the benchmark is in memory at a time.
            docs = stored(docs, "searched-texts")
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the character ranges of ``spans``, which are sorted and do not overlap."""
    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda k: F.struct(
        F.when(k == 0, F.lit(0)).otherwise(F.get(spans, k - 1)["b"]).alias("a"),
        F.coalesce(F.get(spans, k)["a"], F.length(text)).alias("b")))
    return F.array_join(F.transform(gaps, lambda g: F.substring(text, g["a"] + 1, g["b"] - g["a"])), "")
