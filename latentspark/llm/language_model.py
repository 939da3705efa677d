"""A log-bilinear language model with an open vocabulary, and unigram statistics beside it.

Frequent words are symbols of the neural model, each with vectors of its own. A symbol's
probability is that of its class times its own within the class, so both sums over all choices stay
short. Other words share a symbol; a word's share of it follows its count, so every word has a
probability.
"""

from __future__ import annotations

import itertools
import math
import operator
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import lower_ascii, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The token that ends every text. It holds a space, as no word does.
END = " "
SEED = 42
#: Words known to every task with their counts and vectors, by frequency, besides as many as the square
#: root of the number of tokens. The others are looked up in a join.
FREQUENT_WORDS = 50_000
DIMENSIONS = 16
BATCH = 1024
NOISE = 64
STEP = 0.1
#: Squared change that every number of the model starts with; steps shrink as changes add up.
FIRST_CHANGE = 0.1
#: About how many tokens the start that all learners share is trained on.
START_TOKENS = 1_500_000
#: Tokens scored at a time, and numbers of the model that are averaged at a time.
SCORED_TOKENS, BLOCK = 1 << 15, 1 << 12
#: Tokens that a learner reads for each symbol of its model, so that models take less room than the text.
TOKENS_PER_SYMBOL = 128


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(word, word_hash, n)`` for the words of all texts and the end token of each."""
    words = F.concat(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), F.array(F.lit(END)))
    return (texts.select(F.explode(words).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count("*").alias("n"))
            .select("word", F.xxhash64("word").alias("word_hash"), "n"))


def encode_text(text: str | None, known: dict[bytes, int]) -> tuple[np.ndarray, list[bytes]]:
    """Numbers of a text's tokens (0 for words not among the frequent ones), and its words."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(known.get, words, itertools.repeat(0)), np.int32, len(words))
    return np.append(codes, np.int32(known[END.encode()])), words


def contexts(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two symbols before each symbol; texts start as if after two ends."""
    one = np.concatenate(([end], symbols[:-1]))
    two = np.where(one == end, end, np.concatenate(([end, end], symbols[:-2]))[:len(symbols)])
    return one, two


def symbol_classes(masses: np.ndarray) -> np.ndarray:
    """The class of each symbol: runs of symbols with equal sums of the roots of their counts, about as
    many as a class has symbols. The first two symbols have classes of their own."""
    roots = np.cumsum(np.sqrt(masses[2:] + 1))
    count = math.isqrt(len(masses))
    runs = np.minimum(roots * count / max(1, *roots[-1:]), count - 1).astype(np.int32)
    return np.concatenate(([0, 1], np.unique(runs, return_inverse=True)[1] + 2)).astype(np.int32)


def predictions(model: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What each context predicts, and a one that meets the biases."""
    out = np.ones((len(first), DIMENSIONS + 1), np.float32)
    np.add(model["near"].take(first, 0), model["far"].take(second, 0), out=out[:, :-1])
    return out


def step(table: np.ndarray, seen: np.ndarray, rows: np.ndarray, at: np.ndarray) -> None:
    """Move the rows ``at`` of ``table`` along the sums of their ``rows``, the less the more they moved before."""
    order = np.argsort(at, kind="stable")
    own = at[order]
    starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    total, own = np.add.reduceat(rows.take(order, 0), starts), own[starts]
    changed = total * total
    changed += seen.take(own, 0)
    seen[own] = changed
    total *= STEP
    total /= np.sqrt(changed, out=changed)
    total += table.take(own, 0)
    table[own] = total


def train_nce(model: dict[str, np.ndarray], seen: dict[str, np.ndarray], symbols: np.ndarray, end: int, classes: np.ndarray,
              noise: dict[str, np.ndarray], random: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over a run of symbols, changing ``model`` and ``seen``,
    the squared changes so far.

    The score of a symbol, and that of its class, is the product of its vector with the prediction
    from the context. Each is told apart from ``NOISE`` others drawn from ``noise``, shared by a batch.
    """
    first, second = contexts(symbols, end)
    targets = {"word": symbols, "class": classes[symbols]}
    sums = {k: np.cumsum(p) for k, p in noise.items()}
    log_noise = {k: np.log(NOISE * p).astype(np.float32) for k, p in noise.items()}
    for at in range(0, len(symbols), BATCH):
        c1, c2 = first[at:at + BATCH], second[at:at + BATCH]
        predicted = predictions(model, c1, c2)
        back = np.zeros_like(predicted)
        for name, goals in targets.items():
            w, logs = goals[at:at + BATCH], log_noise[name]
            drawn = np.minimum(np.searchsorted(sums[name], random.random(NOISE)), len(logs) - 1).astype(np.int32)
            target, other = model[name].take(w, 0), model[name].take(drawn, 0)
            right = np.einsum("ij,ij->i", predicted, target) - logs[w]
            wrong = logs[drawn] - predicted @ other.T
            up = 1 / (1 + np.exp(np.minimum(right, 80)))
            down = np.exp(np.minimum(wrong, 80, out=wrong), out=wrong)
            down += 1
            np.divide(-1, down, out=down)
            back += up[:, None] * target + down @ other
            step(model[name], seen[name], np.concatenate([up[:, None] * predicted, down.T @ predicted]), np.concatenate([w, drawn]))
        step(model["near"], seen["near"], back[:, :-1], c1)
        step(model["far"], seen["far"], back[:, :-1], c2)


def symbol_log_probabilities(model: dict[str, np.ndarray], classes: np.ndarray, symbols: np.ndarray, end: int) -> np.ndarray:
    """The natural log probability of each symbol after its context: that of its class among all
    classes, and its own among the symbols of the class."""
    first, second = contexts(symbols, end)
    starts = np.searchsorted(classes, np.arange(classes[-1] + 2))
    out = np.zeros(len(symbols), np.float32)

    def among(predicted: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        scores = predicted @ vectors.T
        scores -= scores.max(1, keepdims=True)
        own = scores[np.arange(len(chosen)), chosen]
        return own - np.log(np.exp(scores, out=scores).sum(1))

    for at in range(0, len(symbols), SCORED_TOKENS):
        w = symbols[at:at + SCORED_TOKENS]
        predicted, group = predictions(model, first[at:at + SCORED_TOKENS], second[at:at + SCORED_TOKENS]), classes[w]
        found = out[at:at + SCORED_TOKENS]
        for i in range(0, len(w), BATCH):
            found[i:i + BATCH] = among(predicted[i:i + BATCH], model["class"], group[i:i + BATCH])
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(starts)))
        for c in np.flatnonzero((np.diff(starts) > 1) & (np.diff(ends) > 0)):
            for i in range(ends[c], ends[c + 1], BATCH):
                own = order[i:min(i + BATCH, ends[c + 1])]
                found[own] += among(predicted.take(own, 0), model["word"][starts[c]:starts[c + 1]], w[own] - starts[c])
    return out


class LanguageModel:
    """Word counts of a corpus and a log-bilinear model trained on it; see ``fit_language_model``."""

    def __init__(self, counts: DataFrame, tokens: int, distinct: int, shared, rare_total: int) -> None:
        self.counts, self.tokens, self.distinct = counts, tokens, distinct
        self.shared, self.rare_total = shared, rare_total

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` (log10 probability
        under the smoothed word counts) and ``score`` (under the neural model).

        Both cover whole texts and the end token. Null and empty texts consist of the end alone.
        """
        shared = self.shared

        @F.arrow_udf("struct<n_tokens bigint, n_known bigint, counted double, neural double, rare array<bigint>>")
        def read(texts: pa.Array) -> pa.Array:
            known, rows, read = shared.value, [], []
            for text in texts:
                codes, words = encode_text(text.as_py(), known["codes"])
                rare = [xxhash.xxh64_intdigest(w, SEED) for w in itertools.compress(words, codes[:-1] == 0)]
                read.append(known["symbol"][codes])
                rows.append((len(codes), len(codes) - len(rare), float(known["log_count"][codes].sum()), float(known["share"][codes].sum()),
                             np.array(rare, np.uint64).view(np.int64)))
            columns = [*zip(*rows)] if rows else [[]] * 5
            neural = np.array(columns[3], np.float64)
            if read:
                logs = symbol_log_probabilities(known["model"], known["classes"], np.concatenate(read), known["end"])
                neural += np.add.reduceat(logs, np.cumsum([0, *columns[0][:-1]]), dtype=np.float64) / math.log(10)
            ends = np.cumsum([0, *map(len, columns[4])], dtype=np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *columns[4]])))
            return pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64()), pa.array(neural), rare],
                ["n_tokens", "n_known", "counted", "neural", "rare"])

        kept = [c for c in docs.columns if c.lower() != text.lower()]
        row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(None).alias("_"))
        # Row numbers are written with the rows, so they stay the same for both sides of the join.
        scored = stored(docs.select(F.monotonically_increasing_id().alias("_n"), row.alias("_row"), read(text).alias("r"))
                        .select("_n", "_row", "r.*"), "scored-texts")
        seen = (scored.select("_n", F.explode("rare").alias("word_hash"))
                .join(self.counts.select("word_hash", "n"), "word_hash")
                .groupBy("_n").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
        full = scored.drop("rare", "_row").join(seen, "_n", "left") if not kept else scored.drop("rare").join(seen, "_n", "left")
        more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
        made = {"n_tokens", "n_known", "base_score", "score"}
        return full.select(
            *[F.col("_row")[c].alias(c) for c in kept if c.lower() not in made],
            "n_tokens", (F.col("n_known") + found).alias("n_known"),
            (F.col("counted") + more - F.col("n_tokens") * math.log10(self.tokens + self.distinct + 1)).alias("base_score"),
            (F.col("neural") + more - (F.col("n_tokens") - F.col("n_known")) * math.log10(self.rare_total + 1)).alias("score"))


def fit_language_model(texts: DataFrame, text: str = "text", frequent_words: int | None = None,
                       symbol_words: int | None = None) -> LanguageModel:
    """Count the words of all ``texts`` and train the neural model on all of them.

    Word counts stay a table; only the ``frequent_words`` most frequent words reach the tasks whole,
    by default 50,000 and the square root of the number of tokens. All of them have vectors, or the
    first ``symbol_words``; then the others share symbols by size of count. Each learner reads its
    share of the texts once, from the same start, and each number of the model is averaged by how much
    the learners changed it. Shares follow from hashes of the rows and the number of tokens, so the
    model does not depend on the cluster. An empty table gives a model that knows the end token alone.
    """
    spark = texts.sparkSession
    counts = stored(word_counts(texts, text), "word-counts")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = totals[0] or 0, totals[1]
    if frequent_words is None:
        frequent_words = FREQUENT_WORDS + math.isqrt(tokens)
    top = [(r["word"].encode(), r["n"]) for r in counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(frequent_words).collect()]
    ended = counts.where(F.col("word") == END).select("n").first()
    n = np.array([0, ended[0] if ended else 0, *(c for _, c in top)], np.int64)
    codes = {END.encode(): 1} | {w: i + 2 for i, (w, _) in enumerate(top)}
    rare_total = tokens - int(n.sum()) + distinct - len(top) - bool(ended)

    # Symbol 0 is a rare word, 1 the end, then the most frequent words, then words by size of count.
    symbol = np.arange(len(n), dtype=np.int32)
    symbol_words = len(top) if symbol_words is None else symbol_words
    tail = slice(symbol_words + 2, None)
    sizes = np.log2(np.maximum(n[tail], 1)).astype(np.int32)
    symbol[tail] = np.unique(sizes, return_inverse=True)[1] + symbol_words + 2
    size = int(symbol.max()) + 1
    masses = np.bincount(symbol, n, size)
    masses[0] = tokens - n.sum()
    # Log10 of each word's share of its symbol; a rare word's share depends on its count.
    share = np.log10(np.maximum(n, 1)) - np.log10(np.maximum(masses[symbol], 1))
    share[:2] = 0.0

    classes = symbol_classes(masses)
    random = np.random.default_rng(SEED)
    noise = {"word": (masses + 1) / (masses + 1).sum()}
    noise["class"] = np.bincount(classes, noise["word"])
    start = {k: random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32) for k in ("near", "far")}
    for name, p in noise.items():
        start[name] = np.column_stack([np.zeros((len(p), DIMENSIONS)), np.log(p)]).astype(np.float32)
    setup = {"codes": codes, "symbol": symbol, "classes": classes, "noise": noise, "start": start}
    # Maps have no hash; the other columns tell copies of a text apart.
    place = F.xxhash64(*[F.col(f"`{c}`") for c, kind in texts.dtypes if "map<" not in kind])
    model = _train(texts.select(F.col(text).alias("text"), place.alias("place")), setup, tokens)
    shared = spark.sparkContext.broadcast({
        "codes": codes, "symbol": symbol, "end": 1, "share": share, "model": model, "classes": classes,
        "log_count": np.where(np.arange(len(n)) == 0, 0.0, np.log10(n + 1))})
    return LanguageModel(counts, tokens, distinct, shared, rare_total)


def _learn(texts: Iterator[str | None], setup: dict) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """A copy of the start trained on ``texts``, and how much each of its numbers was changed."""
    model = {k: v.copy() for k, v in setup["start"].items()}
    seen = {k: np.full_like(v, FIRST_CHANGE) for k, v in model.items()}
    random, waiting, held = np.random.default_rng(SEED), [], 0
    for text in texts:
        waiting.append(setup["symbol"][encode_text(text, setup["codes"])[0]])
        held += len(waiting[-1])
        if held >= 128 * BATCH:
            train_nce(model, seen, np.concatenate(waiting), 1, setup["classes"], setup["noise"], random)
            waiting, held = [], 0
    if held:
        train_nce(model, seen, np.concatenate(waiting), 1, setup["classes"], setup["noise"], random)
    return model, {k: v - np.float32(FIRST_CHANGE) for k, v in seen.items()}


def _train(texts: DataFrame, setup: dict, tokens: int) -> dict[str, np.ndarray]:
    """Train copies of one start on shares of ``texts`` (text, place) and average them.

    Models that start at random learn vectors that do not fit together, so the start is trained first,
    on whole texts drawn by their place. Each share is read in the order of places.
    """
    context = texts.sparkSession.sparkContext

    def learners(rows: DataFrame, count: int) -> DataFrame:
        """What each of ``count`` learners changed, and how much it changed each number, in blocks."""
        sent = context.broadcast(setup)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = ((learner, text.as_py()) for b in batches for learner, text in zip(b.column(0).to_pylist(), b.column(1)))
            for learner, own in itertools.groupby(rows, operator.itemgetter(0)):
                model, seen = _learn((text for _, text in own), sent.value)
                weight = np.concatenate([seen[k].ravel() for k in model])
                moved = np.concatenate([(model[k] - sent.value["start"][k]).ravel() for k in model]) * weight
                for at in range(0, len(moved), 64 * BLOCK):
                    blocks = range(at, min(at + 64 * BLOCK, len(moved)), BLOCK)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b // BLOCK for b in blocks]), pa.array([learner] * len(blocks)),
                         *[pa.array([x[b:b + BLOCK] for b in blocks], pa.list_(pa.float32())) for x in (moved, weight)]],
                        ["block", "learner", "moved", "weight"])

        return (rows.select(F.pmod("place", F.lit(count)).alias("learner"), "text", "place")
                .repartitionById(count, F.col("learner").cast("int")).sortWithinPartitions("learner", "place").select("learner", "text")
                .mapInArrow(learn, "block bigint, learner bigint, moved array<float>, weight array<float>"))

    def average(learned: pa.Table) -> pa.Table:
        learned = learned.sort_by("learner")
        moved, weight = (sum(x.values.to_numpy().astype(np.float64) for x in learned[c]) for c in ("moved", "weight"))
        return pa.table({"block": learned["block"][:1], "moved": pa.array([moved / np.maximum(weight, 1e-12)], pa.list_(pa.float32()))})

    drawn = F.pmod(F.xxhash64(F.lit(SEED), "place"), F.lit(1 << 30)) < int(min(1.0, START_TOKENS / max(1, tokens)) * (1 << 30))
    size = len(setup["start"]["near"])
    for rows, count in ((texts.where(drawn), 1), (texts, math.ceil(tokens / (TOKENS_PER_SYMBOL * size)) or 1)):
        start = setup["start"]
        flat = np.concatenate([v.ravel() for v in start.values()])
        found = learners(rows, count).groupBy("block").applyInArrow(average, "block bigint, moved array<float>").toArrow()
        for block, moved in zip(found["block"].to_pylist(), found["moved"]):
            flat[block * BLOCK:(block + 1) * BLOCK] += moved.values.to_numpy()
        ends = np.cumsum([v.size for v in start.values()])
        setup = setup | {"start": {k: part.reshape(start[k].shape) for k, part in zip(start, np.split(flat, ends[:-1]))}}
    return setup["start"]
