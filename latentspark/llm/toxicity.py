"""Toxicity scores from a weighted grammar of clauses.

Words become symbols (insult, threat, target, negation, report, other). Small transducers read
the symbols of a clause and weigh its insults and threats: aimed at somebody, denied, or
reported from somebody else. What each outcome counts for is fitted to labelled documents.
"""

from __future__ import annotations

import itertools
import math
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Function words of the grammar in English, German, French and Spanish.
GRAMMAR_WORDS = {
    TARGET: "you your yours yourself he she him her they them du dich dir dein ihr euch tu te toi vous ton votre tú ti usted ustedes",
    NEGATION: "not no never neither nor nicht kein keine nie niemals pas jamais non ni nunca jamás",
    REPORT: "said says saying wrote writes called claimed quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    THREAT: "kill hurt destroy beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
}
CLAUSE_END = re.compile(r"[.!?;:\n|]+")
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that can carry a meaning of their own.
STEM_LENGTHS = (4, 5, 6, 7)
LABELLED_ROWS = 4000
FEATURES = 5


class Transducer:
    """States with steps ``(state, symbol) -> (state, weight bits)``; other symbols keep the state."""

    def __init__(self, states: int, steps: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.states, self.steps = states, steps

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.steps.get((state, symbol), (state, 0))

    def __mul__(self, other: Transducer) -> Transducer:
        """Both at once: pairs of states, with the weight bits of both."""
        steps = {}
        for a, b, symbol in itertools.product(range(self.states), range(other.states), range(6)):
            (x, out), (y, more) = self.step(a, symbol), other.step(b, symbol)
            steps[a * other.states + b, symbol] = x * other.states + y, out | more
        return Transducer(self.states * other.states, steps)


HIT, AIMED, DENIED, REPORTED, THREATENED = (1 << i for i in range(FEATURES))


def clause_grammar() -> Transducer:
    """The composed transducer of a clause. An insult gives a hit, and a threat does with a target before or
    after it; a target before or after an insult aims it. A negation up to three words before either denies it, a
    reporting verb before reports it."""
    insult = Transducer(1, {(0, INSULT): (0, HIT)})
    # States: nothing yet, a target seen, a threat or insult that waits for its target.
    threat = Transducer(3, {(0, TARGET): (1, 0), (0, THREAT): (2, 0), (1, THREAT): (1, HIT | THREATENED), (2, TARGET): (1, HIT | THREATENED)})
    target = Transducer(3, {(0, TARGET): (1, 0), (0, INSULT): (2, 0), (1, INSULT): (1, AIMED), (2, TARGET): (1, AIMED)})
    fading = {(s, symbol): (max(0, s - 1), 0) for s in range(4) for symbol in range(6)}
    negation = Transducer(4, fading | {(s, NEGATION): (3, 0) for s in range(4)}
                          | {(s, x): (s - 1, DENIED) for s in (1, 2, 3) for x in (INSULT, THREAT)})
    report = Transducer(2, {(0, REPORT): (1, 0), (1, INSULT): (1, REPORTED), (1, THREAT): (1, REPORTED)})
    return insult * threat * target * negation * report


def clause_features(text: str | None, lexicon: dict[str, float], grammar: Transducer, finder: re.Pattern | None) -> list[float]:
    """Per outcome (any hit, aimed, denied, reported, threat), the summed weight over all clauses,
    damped so that long texts do not win by length."""
    totals = [0.0] * FEATURES
    low = (text or "").lower()
    if finder is None or not finder.search(low):
        return totals
    words = {w: s for s, some in GRAMMAR_WORDS.items() for w in some.split()}
    for clause in CLAUSE_END.split(low):
        if not finder.search(clause):
            continue
        state = 0
        for word in WORD.findall(clause):
            weight = max((lexicon[u] for u in units(word) if u in lexicon), default=0.0)
            symbol = INSULT if weight else words.get(word, OTHER)
            state, out = grammar.step(state, symbol)
            if out:
                for i in range(FEATURES):
                    totals[i] += (weight or 1.0) * (out >> i & 1)
    return [math.log1p(t) for t in totals]


def units(word: str) -> list[str]:
    """What the lexicon may hold of a word: the word itself, and its beginnings followed by ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def _shorter(unit: str) -> list[str]:
    """The beginnings in ``units`` that also stand for every word that ``unit`` does."""
    return [b for b in units(unit.rstrip("*"))[1:] if b != unit]


def _finder(lexicon: dict[str, float]) -> re.Pattern | None:
    """Finds any word that may count as an insult or threat."""
    whole = [re.escape(u) + r"(?![^\W\d_])" for u in lexicon if not u.endswith("*")]
    whole += [re.escape(w) + r"(?![^\W\d_])" for w in GRAMMAR_WORDS[THREAT].split()]
    begun = [re.escape(u[:-1]) for u in lexicon if u.endswith("*")]
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(sorted(whole + begun)) + ")")


class ToxicityModel:
    """A lexicon of insults with weights, and what the outcomes of the grammar count for."""

    def __init__(self, lexicon: dict[str, float], weights: list[float], bias: float) -> None:
        self.lexicon, self.weights, self.bias = lexicon, weights, bias

    def score(self, text: Column | str) -> Column:
        """The probability (0 to 1) that a text is toxic. Null and empty texts have that of a text
        without any insult."""
        return F.round(1 / (1 + F.exp(-self._logit(text))), 6)

    def _logit(self, text: Column | str) -> Column:
        features = clause_outcomes(text, self.lexicon)
        total = F.aggregate(F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w),
                            F.lit(self.bias), lambda a, x: a + x)
        return total


def clause_outcomes(text: Column | str, lexicon: dict[str, float]) -> Column:
    """``clause_features`` of a text column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def outcomes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar, finder = clause_grammar(), _finder(lexicon)
        for texts in batches:
            yield pa.array([clause_features(t.as_py(), lexicon, grammar, finder) for t in texts], pa.list_(pa.float64()))

    return outcomes(text)


def _gains(p: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """How much better the ``n`` documents of each unit, ``p`` of them with label 1, fit the label share
    among them than ``share``, in nats; 0 for units that are no more frequent under label 1."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = p * np.log(p / (n * share)) + np.where(n > p, (n - p) * np.log((n - p) / (n * (1 - share))), 0)
    return np.where(p > n * share, np.nan_to_num(gains), 0)


def _units(word: Column) -> Column:
    """``units`` of a word column; null where the word is too short for a beginning."""
    return F.array(word, *[F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS])


def learn_lexicon(labelled: DataFrame, text: str, label: str) -> dict[str, float]:
    """Words and word beginnings that mark documents with label 1, each with its log odds.

    A unit counts if it is so much more frequent there that chance would not explain it among all
    units tried. Equal texts with the same label are one document. So are edited copies: in each
    document a unit stands for the pair of neighbours with the smallest hash, which copies share, and
    documents with the same pair count once.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(label).alias("y")).distinct()
    near = F.transform("words", lambda w, i: F.struct(_units(w).alias("units"), F.xxhash64(
        F.when(i > 0, F.get("words", i - 1)), F.lit(0), F.get("words", i + 1)).alias("near")))
    sizes = {r["y"]: r["count"] for r in texts.groupBy("y").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return {}
    docs = stored(texts.select("y", F.xxhash64("text", "y").alias("doc"), F.split(F.lower("text"), r"[^\p{L}]+").alias("words"))
                  .select("y", "doc", F.explode(near).alias("x")).select("y", "doc", "x.near", F.explode("x.units").alias("unit"))
                  .where("unit is not null and length(unit) > 2").groupBy("y", "doc", "unit").agg(F.min("near").alias("near")), "text-units")
    p, q = F.col("p"), F.col("n") - F.col("p")
    odds = F.log((p + 0.5) / (bad + 1)) - F.log((q + 0.5) / (good + 1))
    tried = (docs.select("unit", "y", "near").distinct().groupBy("unit").agg(F.sum("y").alias("p"), F.count("*").alias("n"))
             .withColumn("odds", odds).where("p >= 3 and odds > 2").orderBy("unit").toArrow())
    names, odds = tried["unit"].to_pylist(), tried["odds"].to_numpy()
    least, share = math.log(100 * (bad + good)), bad / (bad + good)
    telling = _gains(tried["p"].to_numpy(), tried["n"].to_numpy(), share) >= least
    lexicon = {names[i]: float(odds[i]) for i in np.flatnonzero(telling)}

    # Rarer units enter, the most telling first, if they explain documents that no other unit does.
    marks = labelled.sparkSession.createDataFrame([*zip(names, range(len(names)), telling.tolist())], "unit string, i int, telling boolean")
    mark = F.struct("i", F.xxhash64("i", "y", "near").alias("near"))
    rows = (docs.join(marks, "unit").groupBy("doc", "y")
            .agg(F.max("telling").alias("told"), F.collect_list(F.when(~F.col("telling"), mark)).alias("rare"))
            .select("y", "told", F.when(~F.col("told"), F.col("rare")).alias("rare")).collect())
    left = {y: sizes.get(y, 0) - sum(r["told"] and r["y"] == y for r in rows) for y in (0, 1)}
    open_rows = [r for r in rows if not r["told"]]
    doc = np.repeat(np.arange(len(open_rows)), [len(r["rare"]) for r in open_rows])
    unit, place = np.array([m for r in open_rows for m in r["rare"]], np.int64).reshape(-1, 2).T
    toxic = np.array([r["y"] for r in open_rows], bool)
    while left[1] and len(unit):
        once = np.unique(place, return_index=True)[1]
        p, n = (np.bincount(unit[x], minlength=len(names)) for x in (once[toxic[doc[once]]], once))
        gains = _gains(p, n, left[1] / (left[0] + left[1]))
        best = int(gains.argmax())
        if gains[best] < least:
            break
        lexicon[names[best]] = float(odds[best])
        told = np.unique(doc[unit == best])
        left = {y: left[y] - int((toxic[told] == y).sum()) for y in (0, 1)}
        kept = ~np.isin(doc, told)
        doc, unit, place = doc[kept], unit[kept], place[kept]
    return {u: w for u, w in lexicon.items() if not any(lexicon.get(b, 0) >= w for b in _shorter(u))}


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", rows_per_label: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit a model to documents and their labels (0 or 1; other labels are ignored).

    At most ``rows_per_label`` documents of each label are used, chosen by a hash of the id. Without
    labels of both kinds, every text scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_y"))
    some = [known.where(F.col("_y") == y).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for y in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))
    sample = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")).join(chosen, "_id").persist()
    try:
        lexicon = learn_lexicon(sample, "_text", "_y")
        rows = sample.select("_y", clause_outcomes("_text", lexicon)).collect()
    finally:
        sample.unpersist()
    y = np.array([r[0] for r in rows], float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel({}, [0.0] * FEATURES, 0.0)
    weights = outcome_weights(np.array([r[1] for r in rows], float), y)
    return ToxicityModel(lexicon, weights[:-1].tolist(), float(weights[-1]))


def outcome_weights(outcomes: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of labels on the outcomes of the grammar, the bias last. What is denied or
    reported never makes a text more toxic: such a weight is left out where it would be positive."""
    x, lessening = np.column_stack([outcomes, np.ones(len(outcomes))]), [FEATURES - 3, FEATURES - 2]
    ridge = np.diag([0.01] * FEATURES + [0.0])
    while True:
        weights = np.zeros(FEATURES + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + ridge @ weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(FEATURES + 1)
            change = np.linalg.solve(curve, slope)
            weights -= change * min(1.0, 5 / max(1e-9, np.abs(change).max()))
        wrong = [i for i in lessening if weights[i] > 1e-9]
        if not wrong:
            return weights
        x[:, wrong] = 0
