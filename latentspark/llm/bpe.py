"""Byte-pair encoding and decoding of text columns."""

from __future__ import annotations

import heapq
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from latentspark.llm.pieces import KEPT_STRETCHES, read_byte_bpe, stretches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Token ids of one text that are turned into bytes in one step, to bound memory.
IDS_AT_ONCE = 1 << 16


def merge_symbols(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols, lowest rank first and leftmost first among equals.

    The symbols form a doubly linked list; the queue holds every mergeable pair ever seen. An
    entry is stale, and skipped, once either of its symbols has changed or moved on.
    """
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue = []

    def offer(i: int) -> None:
        j = after[i]
        if j < end and (found := pairs.get((symbols[i], symbols[j]))):
            queue_push(queue, (found[0], i, symbols[i], symbols[j], found[1]))

    queue_push = heapq.heappush
    for i in range(end - 1):
        offer(i)
    while queue:
        _, i, left, right, merged = heapq.heappop(queue)
        j = after[i]
        if j >= end or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = merged, -1, after[j]
        if after[j] < end:
            before[after[j]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [s for s in symbols if s >= 0]


def concatenated(ids: np.ndarray, signs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """The vocabulary strings of ``ids`` one after the other; string i is ``sizes[i]`` bytes of
    ``signs`` from ``starts[i]``."""
    parts = []
    for at in range(0, len(ids), IDS_AT_ONCE):
        some = ids[at:at + IDS_AT_ONCE]
        own = sizes[some]
        shift = np.repeat(starts[some] - (np.cumsum(own) - own), own)
        parts.append(signs[shift + np.arange(len(shift))].tobytes())
    return b"".join(parts)


class Encoder(dict):
    """Packed ids of each stretch of text, made when first asked for."""

    def __init__(self, texts: list[bytes], pairs: dict[tuple[int, int], tuple[int, int]]) -> None:
        super().__init__()
        self.pairs = pairs
        self.ids = {t[0]: i for i, t in reversed([*enumerate(texts)]) if len(t) == 1}

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        found = array("i", merge_symbols([self.ids[b] for b in stretch.encode()], self.pairs)).tobytes()
        if len(stretch) < 64:
            self[stretch] = found
        return found


def encoder(known: dict) -> Callable[[str], bytes]:
    """Encodes texts into packed ids; ``known`` holds what is shared, and the results kept, in a process."""
    special = known["special"]
    marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
    if "encoder" not in known:
        known["encoder"] = Encoder(known["texts"], known["pairs"])
    look = known["encoder"].__getitem__

    def ids(text: str) -> bytes:
        plain = [text] if not marks or not marks.search(text) else marks.split(text)
        return b"".join(array("i", [special[part]]).tobytes() if i % 2 else b"".join(map(look, some))
                        for i, part in enumerate(plain)
                        for some in ([None] if i % 2 else stretches(part)))

    return ids


class ByteBpe:
    """A byte-level BPE vocabulary, shared with all tasks. ``encode`` and ``decode`` work on columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """``path``: a tokenizer's JSON file that the Spark driver can read."""
        special, texts, pairs = read_byte_bpe(path)
        sizes = np.array([len(t) for t in texts], np.int32)
        self.merges = spark.sparkContext.broadcast({"special": special, "texts": texts, "pairs": pairs})
        self.strings = spark.sparkContext.broadcast({
            "sizes": sizes, "starts": np.cumsum(sizes, dtype=np.int32) - sizes, "signs": np.frombuffer(b"".join(texts), np.uint8)})

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Token ids as ``array<int>``, or if ``packed`` as binary, each id as four bytes, lowest
        first. Special tokens written out in a text are encoded as such; none are added. Null and
        empty texts have no tokens."""
        shared = self.merges

        @F.arrow_udf("binary" if packed else "array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = encoder(shared.value)
            for texts in batches:
                found = [ids(t.as_py() or "") for t in texts]
                if packed:
                    yield pa.array([np.frombuffer(f, np.int32).astype("<i4", copy=False).tobytes() for f in found], pa.binary())
                else:
                    ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                    yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

        return encoded(text)

    def round_trip(self, text: Column | str) -> Column:
        """What :meth:`encode` and then :meth:`decode` give, as ``struct<ids: binary, decoded: binary>``: packed
        ids and the decoded text in UTF-8. One worker process does both, with one copy of the vocabulary."""
        merges, strings = self.merges, self.strings

        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = encoder(merges.value)
            for texts in batches:
                found = [np.frombuffer(ids(t.as_py() or ""), np.int32).astype("<i4", copy=False) for t in texts]
                decoded = [concatenated(x, **strings.value).decode("utf-8", "replace").encode() for x in found]
                yield pa.StructArray.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

        return both(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ids stand for, given in either form of :meth:`encode`, special tokens included;
        bytes that are no UTF-8 become U+FFFD. Null for null."""
        shared = self.strings

        def numbers(some: pa.Scalar) -> np.ndarray:
            return some.values.to_numpy() if isinstance(some, pa.ListScalar) else np.frombuffer(some.as_buffer(), "<i4")

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            strings = shared.value
            for rows in batches:
                yield pa.array([concatenated(numbers(x), **strings).decode("utf-8", "replace") if x.is_valid else None
                                for x in rows], pa.string())

        return decoded(ids)
