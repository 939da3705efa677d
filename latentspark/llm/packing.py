"""Training sequences of equal length, filled with whole documents as far as possible."""

from __future__ import annotations

import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 4096
#: Chunks of text whose ids a worker process keeps, and the longest chunk that it keeps.
KEPT_CHUNKS, KEPT_BYTES = 600_000, 64
#: Bytes of a text that are cut into chunks in one step.
TEXT_BYTES = 1 << 22
#: Pieces packed together in one task, and how many of their least full bins go on to the next round.
BLOCK_PIECES, REOPENED_BINS = 8192, 16
#: The search in a block ends once so many of its least full bins in turn found nothing to exchange.
STUCK_BINS = 8


def chunks(text: str) -> Iterator[list[bytes]]:
    """What stands between the white space of ``text``, in lists of bounded size, A-Z in lower case.
    Texts that may hold the name of a special token stay as they are."""
    body = text.encode()
    if b"<|" not in body:
        body = body.lower()
    at, space = 0, re.compile(rb"[ \t-\r]")
    while len(body) - at > TEXT_BYTES and (found := space.search(body, at + TEXT_BYTES)):
        yield body[at:found.start()].split()
        at = found.end()
    yield body[at:].split()


class WordTokenizer:
    """A tokenizer that drops white space and ignores case, shared with all tasks.

    Such a tokenizer never joins what white space parts, so each distinct chunk is encoded once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """``path``: a tokenizer's JSON file that the Spark driver can read."""
        with open(path, encoding="utf-8") as file:
            self.shared = spark.sparkContext.broadcast({"json": file.read()})

    def encode(self, text: Column | str, end: int) -> Column:
        """The ids of a text and then ``end``, as binary, each id as four bytes, lowest first. Null and
        empty texts have the end alone."""
        shared = self.shared

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
            from tokenizers import Tokenizer

            state = shared.value
            if "tokenizer" not in state:
                state["tokenizer"], state["known"] = Tokenizer.from_str(state["json"]), {}
                state["tokenizer"].no_truncation()
                state["tokenizer"].no_padding()
            tokenizer, known, closing = state["tokenizer"], state["known"], np.array([end], "<u4").tobytes()

            def ids(parts: list[bytes]) -> bytes:
                if len(known) > KEPT_CHUNKS:
                    known.clear()
                new = [*{p for p in parts if p not in known}]
                found = tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
                made = {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(new, found)}
                known.update((p, i) for p, i in made.items() if len(p) <= KEPT_BYTES)
                return b"".join([known[p] if p in known else made[p] for p in parts])

            for texts in batches:
                yield pa.array([b"".join(map(ids, chunks(t.as_py() or ""))) + closing for t in texts], pa.binary())

        return encoded(text)


def token_pieces(docs: DataFrame, ids: Column, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``docs`` with one row per piece of ``ids`` (four bytes each): ``piece`` (from 0), ``start``,
    ``length`` and ``ids``. Only documents of more than ``tokens`` ids are cut. Columns of these names
    are replaced."""
    made = {"piece", "start", "length", "ids"}
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    size = (F.length("_ids") / 4).cast("bigint")
    cut = (docs.select(row.alias("_row"), ids.alias("_ids"))
           .select("_row", "_ids", F.posexplode(F.sequence(F.lit(0).cast("bigint"), F.greatest(size - 1, F.lit(0)), F.lit(tokens).cast("bigint")))
                   .alias("piece", "start")))
    part = F.substring(F.col("_ids"), (F.col("start") * 4 + 1).cast("int"), F.lit(4 * tokens))
    return cut.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in made],
                      "piece", "start", (F.length(part) / 4).cast("bigint").alias("length"), part.alias("ids"))


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Pieces in bins: each piece, the longest first, goes to the fullest bin that can take it."""
    bins: list[list[int]] = []
    by_left: list[list[int]] = [[] for _ in range(room + 1)]
    left_of_any = 0  # Bit i is set if a bin has i left.
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        enough = left_of_any >> sizes[i]
        if enough:
            left = sizes[i] + (enough & -enough).bit_length() - 1
            own = by_left[left].pop()
            if not by_left[left]:
                left_of_any ^= 1 << left
        else:
            left, own = room, len(bins)
            bins.append([])
        bins[own].append(i)
        by_left[left - sizes[i]].append(own)
        left_of_any |= 1 << left - sizes[i]
    return bins


def _sums(pieces: list[int], sizes: list[int]) -> tuple[dict[int, tuple[int, ...]], dict[int, tuple[int, ...]]]:
    """Single pieces and pairs of a bin by their total length; one example of each length."""
    alike: dict[int, list[int]] = defaultdict(list)
    for i in pieces:
        if sizes[i] and len(alike[sizes[i]]) < 2:
            alike[sizes[i]].append(i)
    lengths = sorted(alike)
    pairs = {a + b: (alike[a][0], alike[b][0]) for k, a in enumerate(lengths) for b in lengths[k + 1:]}
    pairs |= {2 * a: tuple(alike[a]) for a in lengths if len(alike[a]) == 2}
    return {a: (alike[a][0],) for a in lengths}, pairs


def _largest_growth(gone: np.ndarray, left: np.ndarray | int, come: np.ndarray) -> tuple[int, int]:
    """Which of ``gone`` to replace by which of ``come`` (sorted lengths) so that a bin with ``left`` to
    spare grows most; (-1, -1) if none grows."""
    at = np.searchsorted(come, gone + left, "right") - 1
    growth = np.where(at >= 0, come[at] - gone, 0)
    k = int(growth.argmax()) if len(growth) else -1
    return (k, int(at[k])) if k >= 0 and growth[k] > 0 else (-1, -1)


class SwapSearch:
    """Empties bins by exchanges between underfull ones, each of which increases the sum of squared fills."""

    def __init__(self, bins: list[list[int]], sizes: list[int], room: int) -> None:
        self.bins, self.sizes, self.room = [set(b) for b in bins], sizes, room
        self.size = np.array(sizes, np.int64)
        self.owner = np.zeros(len(sizes), np.int64)
        for b, own in enumerate(bins):
            self.owner[own] = b
        self.fill = np.bincount(self.owner, self.size, len(bins)).astype(np.int64)

    def exchange(self, giver: int, taker: int, out: tuple[int, ...], into: tuple[int, ...]) -> None:
        for pieces, source, target in ((out, taker, giver), (into, giver, taker)):
            for i in pieces:
                self.bins[source].remove(i)
                self.bins[target].add(i)
                self.owner[i] = target
                self.fill[source] -= self.sizes[i]
                self.fill[target] += self.sizes[i]

    def give(self, giver: int) -> bool:
        """The exchange that fills a fuller bin most: one or two pieces for one of its own, or for nothing."""
        one, two = _sums([*self.bins[giver]], self.sizes)
        offers = two | one
        takers = np.flatnonzero((self.fill < self.room) & (self.fill >= self.fill[giver]))
        takers = takers[takers != giver]
        able = np.zeros(len(self.bins), bool)
        able[takers] = True
        pieces = np.flatnonzero(able[self.owner])
        homes = np.concatenate([takers, self.owner[pieces]])
        come = np.sort(np.fromiter(offers, np.int64, len(offers)))
        k, at = _largest_growth(np.concatenate([np.zeros(len(takers), np.int64), self.size[pieces]]), self.room - self.fill[homes], come)
        if k < 0:
            return False
        self.exchange(giver, int(homes[k]), () if k < len(takers) else (int(pieces[k - len(takers)]),), offers[int(come[at])])
        return True

    def give_one_for_two(self, giver: int) -> bool:
        """One piece for two of a fuller bin, with every bin that grows by it."""
        changed = False
        for taker in np.argsort(-self.fill, kind="stable").tolist():
            if taker == giver or not self.fill[giver] <= self.fill[taker] < self.room:
                continue
            one, two = _sums([*self.bins[giver]], self.sizes)[0], _sums([*self.bins[taker]], self.sizes)[1]
            gone, come = np.fromiter(two, np.int64, len(two)), np.fromiter(sorted(one), np.int64, len(one))
            k, at = _largest_growth(gone, self.room - int(self.fill[taker]), come)
            if k >= 0:
                self.exchange(giver, taker, two[int(gone[k])], one[int(come[at])])
                changed = True
        return changed

    def run(self) -> list[list[int]]:
        """The bins that are left, the fullest first. This ends when no arrangement can have fewer bins, or
        when several of the least full bins find nothing to exchange."""
        fewest, stuck = -(-int(self.fill.sum()) // self.room), 0
        while True:
            order = [b for b in np.argsort(self.fill, kind="stable").tolist() if self.fill[b]]
            if len(order) <= max(1, fewest) or stuck >= min(STUCK_BINS, len(order)):
                break
            giver, changed = order[stuck], False
            while self.fill[giver] and self.give(giver):
                changed = True
            changed = changed or self.give_one_for_two(giver)
            stuck = 0 if changed else stuck + 1
        # Pieces without length may be left in bins that are otherwise empty.
        spare = [i for b, own in enumerate(self.bins) if not self.fill[b] for i in own]
        found = [sorted(self.bins[b]) for b in reversed(order)] or [[]]
        found[0] = sorted(found[0] + spare)
        return [b for b in found if b]


def pack_sequences(pieces: DataFrame, length: str = "length", room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in a sequence of at most ``room``
    tokens, one after the other without gaps. As few sequences as the search finds.

    Pieces are dealt into blocks that are packed apart. The least full sequences of each block are
    opened again and packed together in the next round, until one block is left. A null length counts
    as 0; a length over ``room`` is an error. No rows give no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    size = F.greatest(F.coalesce(F.col(length).cast("bigint"), F.lit(0)), F.lit(0))
    fits = F.when(size > room, F.raise_error(F.format_string(f"a piece of %d tokens is longer than {room}", size)).cast("bigint")).otherwise(size)
    waiting, first_block, rounds = pieces.select(row.alias("row"), fits.alias("size")), 0, []
    while True:
        # Numbered by length, so that blocks get equal shares of long and short pieces.
        waiting = stored(waiting.sortWithinPartitions("size").withColumn("place", F.monotonically_increasing_id()), "pieces")
        count = waiting.count()
        blocks = -(-count // BLOCK_PIECES) or 1
        base, last = first_block, blocks == 1

        def pack(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            sizes = table["size"].to_pylist()
            bins = SwapSearch(best_fit(sizes, room), sizes, room).run()
            closed = len(bins) if last else max(0, len(bins) - REOPENED_BINS)
            sequence, offset = np.full(len(sizes), -1, np.int64), np.zeros(len(sizes), np.int64)
            block = base + table["block"][0].as_py() if len(sizes) else 0
            for number, own in enumerate(bins[:closed]):
                sequence[own] = block * BLOCK_PIECES + number
                offset[own] = np.cumsum([0, *(sizes[i] for i in own[:-1])])
            return table.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

        packed = stored(waiting.withColumn("block", ((F.col("place") + F.shiftright("place", 33)) % blocks).cast("int")).groupBy("block").applyInArrow(
            pack, waiting.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema), "packed-pieces")
        rounds.append(packed.where("sequence_id >= 0"))
        if last:
            break
        waiting, first_block = packed.where("sequence_id < 0").select("row", "size"), first_block + blocks
    return reduce(DataFrame.union, rounds).select(
        *[F.col("row")[c].alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")], "sequence_id", "offset")
