"""How many word pieces a text has under greedy longest matching, counted in linear time."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from latentspark.llm.pieces import KEPT_STRETCHES, stretches

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_automaton(pieces: Iterable[bytes]) -> tuple[dict[int, int], list[int], list[int]]:
    """A trie of the pieces with failure links: ``(steps, fails, popped)``.

    ``steps`` leads from ``node * 256 + byte`` to a node; node 0 is the root. Where no step fits,
    the greedy match of what has been read gives ``popped[node]`` pieces and goes on from
    ``fails[node]``, the node of the bytes left over; -1 means that no piece fits there.
    """
    steps: dict[int, int] = {}
    ends, count = {0: False}, 1
    for piece in pieces:
        node = 0
        for byte in piece:
            node = steps.setdefault(node * 256 + byte, count)
            if node == count:
                ends[node], count = False, count + 1
        ends[node] = node > 0
    below: dict[int, list[tuple[int, int]]] = {}
    for at, node in steps.items():
        below.setdefault(at // 256, []).append((at % 256, node))
    fails, popped, todo = [-1] * count, [0] * count, deque([0])
    while todo:
        parent = todo.popleft()
        for byte, node in below.get(parent, ()):
            todo.append(node)
            if ends[node]:
                fails[node], popped[node] = 0, 1
                continue
            back, out = fails[parent], popped[parent]
            while back >= 0 and back * 256 + byte not in steps:
                back, out = fails[back], out + popped[back]
            if back >= 0:
                fails[node], popped[node] = steps[back * 256 + byte], out
    return steps, fails, popped


def count_pieces(word: bytes, steps: dict[int, int], fails: list[int], popped: list[int]) -> int:
    """Pieces of one word; a word that the pieces cannot spell is one unknown token."""
    node = count = 0
    for byte in word:
        while (following := steps.get(node * 256 + byte)) is None:
            count += popped[node]
            node = fails[node]
            if node < 0:
                return 1
        node = following
    while node > 0:
        count += popped[node]
        node = fails[node]
    return count if node == 0 else 1


class Counter(dict):
    """Piece counts of stretches of text, made when first asked for."""

    def __init__(self, automaton: tuple[dict[int, int], list[int], list[int]]) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, stretch: str) -> int:
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        found = count_pieces(stretch.encode(), *self.automaton)
        if len(stretch) < 64:
            self[stretch] = found
        return found


class PieceCounter:
    """A vocabulary's automaton, shared with all tasks."""

    def __init__(self, spark: SparkSession, pieces: Iterable[bytes]) -> None:
        self.shared = spark.sparkContext.broadcast({"automaton": build_automaton(pieces)})

    def count(self, text: Column | str) -> Column:
        """``struct<n_stretches, n_tokens, longest>``: the stretches of a text (words with the space
        before them, numbers, signs, white space), their pieces, and the most pieces of one stretch.
        All are 0 for null and empty texts."""
        shared = self.shared

        @F.arrow_udf("struct<n_stretches bigint, n_tokens bigint, longest bigint>")
        def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = shared.value
            if "counter" not in known:
                known["counter"] = Counter(known["automaton"])
            look = known["counter"].__getitem__
            for texts in batches:
                rows = []
                for text in texts:
                    n = total = longest = 0
                    for some in stretches(text.as_py() or ""):
                        if some:
                            counts = list(map(look, some))
                            n, total, longest = n + len(counts), total + sum(counts), max(longest, max(counts))
                    rows.append({"n_stretches": n, "n_tokens": total, "longest": longest})
                yield pa.array(rows, pa.struct([("n_stretches", pa.int64()), ("n_tokens", pa.int64()), ("longest", pa.int64())]))

        return counted(text)
