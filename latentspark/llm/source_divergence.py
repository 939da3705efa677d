"""How much sources differ in their choice of words, by language."""

from __future__ import annotations

import itertools
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms are runs of ASCII letters and non-ASCII characters.
TERM = r"([^\x00-\x40\x5B-\x60\x7B-\x7F]+)"
LEAST_DOCUMENTS, SMOOTHING, TOP_TERMS = 30, 5, 50
#: Shares of words are whole numbers of this part.
UNIT = 1_000_000_000
#: Text whose chunks are counted together, in bytes; terms and sources compared together in one task.
BLOCK_BYTES, BLOCK_TERMS, BLOCK_SOURCES = 1 << 25, 4096, 256

#: What ``source_divergence`` returns, for DuckDB over a table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select doc_id, coalesce(text, '') as text, coalesce(lang, '') as lang, coalesce(source, '') as source from documents
), numbered as (
  select row_number() over () as n, * from docs
), words as (
  select n, lang, source,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from numbered
), kept as (
  select lang, term from words group by lang, term having count(distinct n) >= 30
), sizes as (
  select g.lang, g.source, (select count(*) from kept k where k.lang = g.lang) as v,
         (select count(*) from words w join kept k using (lang, term) where w.lang = g.lang and (g.source is null or w.source = g.source)) as n
  from (select distinct lang, source from docs union all select distinct lang, null from docs) g
), counts as (
  select lang, source, term, count(*) as c from words join kept using (lang, term) group by grouping sets ((lang, source, term), (lang, term))
), shares as (
  select s.lang, s.source, k.term, coalesce(c.c, 0) as c,
         (1 + (1000000000::hugeint * (coalesce(c.c, 0) + 5)) // (s.n + 5 * s.v))::bigint as p
  from sizes s join kept k using (lang)
  left join counts c on c.lang = s.lang and c.term = k.term and c.source is not distinct from s.source
), pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item,
         coalesce((select sum(abs(x.p - y.p)) from shares x join shares y using (lang, term)
                   where x.lang = a.lang and x.source = a.source and y.source = b.source), 0)::bigint as value
  from sizes a join sizes b on a.lang = b.lang and a.source <> b.source
), terms as (
  select x.lang, x.source, 'term' as part, x.term as item, x.p - y.p as value
  from shares x join shares y on x.lang = y.lang and x.term = y.term and y.source is null
  where x.source is not null and x.c > 0 and x.p > y.p
), ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
  from (select * from pairs union all select * from terms)
)
select lang, source, part, item, value, rank from ranked where part = 'pair' or rank <= 50
"""


def _counted(docs: list[tuple[str, str, bytes]], least: int, block: int) -> Iterator[pa.RecordBatch]:
    """The chunks of some documents; see ``chunk_counts``."""
    docs.sort(key=lambda d: d[:2])
    first = 0
    for language, own in itertools.groupby(docs, key=lambda d: d[0]):
        found: dict[bytes, list[int]] = defaultdict(list)
        origins: list[str] = []
        for number, (_, origin, body) in enumerate(own, first):
            origins.append(origin)
            for chunk in body.split():
                found[chunk].append(number)
        names, codes = np.unique(np.array(origins, object), return_inverse=True)
        chunks, places = [*found], [*found.values()]
        for at in range(0, len(chunks), 100_000):
            some = places[at:at + 100_000]
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            row = np.repeat(np.arange(len(some)), sizes)
            flat = np.fromiter(itertools.chain.from_iterable(some), np.int32, len(row))

            def runs(values: np.ndarray) -> np.ndarray:
                """Where a new value or row starts. Documents are in order of their sources, so equal ones are neighbours."""
                return np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (row[1:] != row[:-1]))))

            once, used = runs(flat), runs(codes[flat - first])
            in_docs = np.bincount(row[once], minlength=len(some))
            few = once[in_docs[row[once]] < least]
            sources, uses = pa.array(names, pa.string()).take(pa.array(codes[flat[used] - first])), np.diff(np.append(used, len(flat)))

            def ends(rows: np.ndarray) -> pa.Array:
                return pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(some))))), pa.int32())

            yield pa.RecordBatch.from_arrays([
                pa.array([block] * len(some), pa.int64()), pa.array([language] * len(some), pa.string()), pa.array(chunks[at:at + 100_000], pa.binary()),
                pa.array(in_docs, pa.int64()), pa.ListArray.from_arrays(ends(row[few]), pa.array(flat[few])),
                pa.ListArray.from_arrays(ends(row[used]), sources), pa.ListArray.from_arrays(ends(row[used]), pa.array(uses, pa.int32()))],
                ["block", "lang", "chunk", "docs", "few", "sources", "uses"])
        first += len(origins)


def chunk_counts(docs: DataFrame, text: str, lang: str, source: str, least: int) -> DataFrame:
    """How often documents use each chunk between white space: ``block, lang, chunk, docs, few, sources, uses``.

    Documents are counted in blocks of bounded size. A chunk is in ``docs`` documents of the block; if these
    are fewer than ``least``, ``few`` has their numbers. ``uses`` has the occurrences in each of ``sources``. A-Z are in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, waiting = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for language, origin, body in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append((language, origin, body.encode().lower()))
                held += len(waiting[-1][2])
                if held >= BLOCK_BYTES:
                    yield from _counted(waiting, least, block)
                    block, held, waiting = block + 1, 0, []
        yield from _counted(waiting, least, block)

    return _named(docs, lang, source, text).mapInArrow(
        count, "block bigint, lang string, chunk binary, docs bigint, few array<int>, sources array<string>, uses array<int>")


def _named(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n``: the occurrences of each term in at least ``least`` documents of its language.

    Each distinct chunk is taken apart once, and its terms are joined back to the chunk's counts. A term is
    in as many documents as one of its chunks at least, and as all of them together at most. Only where that leaves
    it open are documents told apart.
    """
    counted = stored(chunk_counts(docs, text, lang, source, least), "chunk-counts")
    terms = F.regexp_extract_all(F.col("chunk").cast("string"), F.lit(TERM), F.lit(1))
    forms = stored(counted.groupBy("lang", "chunk").agg(F.sum("docs").alias("docs")).select("lang", "chunk", "docs", F.explode(terms).alias("term")), "term-forms")
    likely = (forms.groupBy("lang", "term").agg(F.sum("docs").alias("most"), F.max("docs").alias("fewest"))
              .where(F.col("most") >= least).select("lang", "term", (F.col("fewest") >= least).alias("sure")))
    used = stored(counted.join(forms.drop("docs").join(likely, ["lang", "term"]), ["lang", "chunk"])
                  .select("lang", "term", "sure", "block", F.when(~F.col("sure"), F.col("few")).alias("few"), "sources", "uses"), "term-uses")
    open_terms = (used.where("not sure").groupBy("lang", "term", "block").agg(F.size(F.array_distinct(F.flatten(F.collect_list("few")))).alias("docs"))
                  .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs"))
    columns = ["lang", "term", "sources", "uses"]
    kept = used.where("sure").select(columns).union(used.where("not sure").join(open_terms, ["lang", "term"]).select(columns))
    return (kept.select("lang", "term", "uses", F.posexplode("sources").alias("i", "source"))
            .groupBy("lang", "source", "term").agg(F.sum(F.get("uses", "i")).alias("n")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, as a whole number of parts of ``UNIT``, rounded down, plus one."""
    def exact(c: Column, digits: int) -> Column:
        return c.cast(f"decimal({digits},0)")

    above = (exact(F.lit(UNIT), 10) * exact(count + SMOOTHING, 19)).cast("decimal(38,0)")
    below = exact(total + SMOOTHING * terms, 38)
    # The remainder is taken off first, so the quotient is whole.
    return F.when(terms > 0, 1 + ((above - above % below) / below).cast("bigint")).otherwise(F.lit(1).cast("bigint"))


def _distances(entries: pa.Table) -> pa.Table:
    """The distance of every two sources over one block of terms. Entries without a term give what a
    source has for terms that it never uses."""
    names, source = np.unique(entries["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    share, side = entries["p"].to_numpy(), entries["source_block"].to_numpy()
    unused = entries["term"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    code = entries["term"].combine_chunks().dictionary_encode()
    terms = code.indices.fill_null(0).to_numpy()
    matrix = np.zeros((len(names), len(code.dictionary)), np.int64)
    base, block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    base[source[unused]], block[source] = share[unused], side
    matrix += base[:, None]
    matrix[source[~unused], terms[~unused]] = share[~unused]
    first, second = entries["first"][0].as_py(), entries["second"][0].as_py()
    left, right, values = [], [], []
    for a in np.flatnonzero(block == first):
        others = np.flatnonzero(block == second)
        others = others[others != a]
        found = np.abs(matrix[others] - matrix[a]).sum(1)
        for x, y in ((np.full(len(others), a), others), (others, np.full(len(others), a)))[:1 if first == second else 2]:
            left.append(x)
            right.append(y)
            values.append(found)
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right, values)]
    return pa.table({"lang": pa.array(entries["lang"].to_pylist()[:1] * len(joined[0]), pa.string()), "source": pa.array(names[joined[0]], pa.string()),
                     "item": pa.array(names[joined[1]], pa.string()), "value": pa.array(joined[2], pa.int64())})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: ``lang, source, part, item, value, rank``.

    Only terms in at least ``least_documents`` documents of the language count. A term's share of a
    source is smoothed and counted in parts of ``UNIT``. Part ``pair`` has the distance of a source to
    every other source of its language, summed over all terms; part ``term`` the terms that a source
    uses more than its language does, the ``top_terms`` first. Ranks go by value, then by item. Null texts, languages
    and sources count as empty strings; equal rows are separate documents. An empty table has no rows.
    """
    own = stored(term_counts(docs, text, lang, source, least_documents), "term-counts")
    kept = own.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = _named(docs, lang, source).toDF("lang", "source").distinct()
    groups = (groups.join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
              .join(own.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(languages, "lang", "left")
              .fillna(0, ["terms", "lang_total", "total"]))
    groups = stored(groups.select("lang", "source", "terms", "total", "lang_total", share(F.lit(0), F.col("total"), F.col("terms")).alias("unused"),
                                  F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int").alias("term_blocks"),
                                  F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int").alias("source_blocks"))
                    .withColumn("source_block", F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")), "sources")
    shares = own.join(kept, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block"), "source_blocks", "source_block")

    blocks = ["term_block", "source_blocks", "source_block"]
    entries = shares.select("lang", "source", "term", "p", *blocks).union(
        groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
        .select("lang", "source", F.lit(None).cast("string"), "unused", *blocks))
    entries = (entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
               .withColumn("first", F.least("source_block", "other")).withColumn("second", F.greatest("source_block", "other")))
    pairs = (entries.groupBy("lang", "term_block", "first", "second").applyInArrow(_distances, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    telling = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
            .union(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns)))
