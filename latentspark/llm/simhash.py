"""Near-duplicate documents by SimHash fingerprints and a pigeonring search."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import row_key, signed, stored
from latentspark.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
SEED = 42
BLOCK = 1 << 16
#: A key shared by more fingerprints than this is searched by meeting points instead of pairs:
#: above it, pairs would outnumber the points of the balls around the fingerprints.
CROWDED = 2048


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is set if over half the shingles' hashes have it.

    Words are what white space separates, A-Z in lower case; fewer words than a shingle make
    one shingle, none make the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, counts = len(words) - size + 1, np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, BLOCK):
        part = words[at:min(at + BLOCK, total) + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        hashes = np.array([digest(joined[a:b], SEED)
                           for a, b in zip(starts[:len(part) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << b for b in bits)


def ring_keys(max_distance: int, chain: int, pieces: int) -> list[tuple[int, list[int]]]:
    """Bit masks under which two fingerprints within ``max_distance`` must agree at least once,
    each with the masks of the growing chains that start at its segment.

    The bits form a ring of ``max_distance + 1`` segments. Were the differences over budget from
    every starting segment, they would add up to more than ``max_distance``; so from some segment
    on, the first l segments differ in at most l - 1 bits, for every l. The first is thus equal,
    and of the rest of a chain cut into ``pieces``, all but ``chain - 1`` pieces are.
    """
    n = max_distance + 1
    bounds = [BITS * i // n for i in range(n + 1)]
    segments = [list(range(a, b)) for a, b in itertools.pairwise(bounds)]
    keys = []
    for i in range(n):
        ring = segments[i:] + segments[:i]
        chains = [_mask(itertools.chain(*ring[:k])) for k in range(1, n + 1)]
        rest = list(itertools.chain(*ring[1:chain]))
        parts = [rest[len(rest) * p // pieces:len(rest) * (p + 1) // pieces] for p in range(pieces)]
        for equal in itertools.combinations(parts, max(0, pieces - chain + 1)):
            keys.append((_mask(itertools.chain(ring[0], *equal)), chains))
    return keys


def _keys_for(count: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Keys long enough that ``count`` scattered fingerprints seldom share one; any choice finds
    the same links."""
    for chain, pieces in ((2, 4), (3, 5), (4, 7)):
        keys = ring_keys(max_distance, min(chain, max_distance + 1), pieces)
        if count <= 4 << min(m.bit_count() for m, _ in keys):
            break
    return keys


def _long_array(values: list[int]) -> Column:
    return F.array(*[F.lit(signed(v)).cast("bigint") for v in values])


def linked_fingerprints(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints.fingerprint`` that join all those
    within ``max_distance`` bits, directly or over others that are."""
    keys = _keys_for(prints.count(), max_distance)
    value = F.col("fingerprint")
    keyed = prints.select("fingerprint", F.posexplode(
        F.array(*[value.bitwiseAND(F.lit(signed(m)).cast("bigint")) for m, _ in keys])).alias("slot", "key"))
    shared = stored(keyed.groupBy("slot", "key").count().where("count > 1"), "shared-keys")

    near = keyed.join(shared.where(F.col("count") <= crowded), ["slot", "key"], "left_semi")
    left = near.withColumnRenamed("fingerprint", "a")
    right = near.withColumnRenamed("fingerprint", "b")
    chains = F.array(*[_long_array(c) for _, c in keys])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, ["slot", "key"]).where("a < b")
    for k in range(max_distance + 1):
        pairs = pairs.where(F.bit_count(differ.bitwiseAND(F.get(F.get(chains, F.col("slot")), F.lit(k)))) <= k)
    links = pairs.select("a", "b").distinct()

    full = shared.where(F.col("count") > crowded)
    if full.isEmpty():
        return links
    # Two values are within the distance exactly if a value lies half-way between them. A value
    # has a fixed number of such neighbours, so a crowd costs in proportion to its size.
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    flips = [_mask(c) for r in range(outer + 1) for c in itertools.combinations(range(BITS), r)]
    close = sum(m.bit_count() <= inner for m in flips)
    masks = F.broadcast(prints.sparkSession.createDataFrame([([signed(m) for m in flips],)], "flips array<bigint>"))
    crowd = keyed.join(full, ["slot", "key"], "left_semi").select("fingerprint").distinct()
    points = (crowd.withColumn("one", F.lit(1)).join(masks.withColumn("one", F.lit(1)), "one")
              .select("fingerprint", F.posexplode("flips").alias("i", "flip"))
              .select("fingerprint", (F.col("i") < close).alias("close"), value.bitwiseXOR(F.col("flip")).alias("point")))
    met = (points.groupBy("point").agg(F.min(F.when(F.col("close"), value)).alias("a"),
                                       F.collect_set("fingerprint").alias("all"))
           .where((F.size("all") > 1) & F.col("a").isNotNull())
           .select("a", F.explode("all").alias("b")).where("a != b").distinct())
    return links.union(met)


def _labelled(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Every document's key and fingerprint, with ``first``: the key of its component's first
    document by id (null ids last), then text hash."""
    key = row_key(docs, doc_id, text)
    prints = stored(docs.select(key[0].alias("doc_id"), key[1].alias("text_hash"),
                                fingerprint(text, shingle_words).alias("fingerprint")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("own_first")), "fingerprint-groups")
    parts = connected_components(linked_fingerprints(groups.select("fingerprint"), max_distance))
    members = groups.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = members.groupBy("component").agg(F.min("own_first").alias("linked_first"))
    linked = members.join(smallest, "component").select("fingerprint", "linked_first")
    named = stored(groups.join(linked, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("linked_first", "own_first").alias("first")), "components")
    return prints.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among
    the documents linked to it over fingerprints at most ``max_distance`` bits apart.

    Null and empty texts have fingerprint 0 and link like any other. Repeated rows each get a row.
    A component whose ids are all null has a null ``component_id``. An empty table gives no rows.
    """
    found = _labelled(docs, doc_id, text, shingle_words, max_distance)
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id
    (null ids last; ties: one of them, also of rows that are equal)."""
    found = stored(_labelled(docs, doc_id, text, shingle_words, max_distance)
                   .select("doc_id", "text_hash",
                           (F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
                            & (F.col("first.text_hash") == F.col("text_hash"))).alias("is_first")), "near-duplicates")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *row_key(docs, doc_id, text))

    def matches(other: DataFrame) -> Column:
        return row["_id"].eqNullSafe(other["doc_id"]) & (row["_text_hash"] == other["text_hash"])

    extra = found.where("not is_first").select("doc_id", "text_hash")
    repeated = found.where("is_first").groupBy("doc_id", "text_hash").count().where("count > 1")
    if repeated.isEmpty():
        return row.join(extra, matches(extra), "left_anti").select("_row.*")
    extra = extra.union(repeated.select("doc_id", "text_hash"))
    single = row.join(extra, matches(extra), "left_anti").select("_row")
    several = (row.join(repeated, matches(repeated), "left_semi")
               .groupBy("_id", "_text_hash").agg(F.first("_row").alias("_row")).select("_row"))
    return single.union(several).select("_row.*")
