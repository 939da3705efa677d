"""Repaired conversations against trying all edits, in one piece and in parts. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from latentspark.llm import conversation_repair as module
from latentspark.llm.conversation_repair import repair_conversations, with_digests

SOUND = re.compile("(s?(ua)+)?")


def _every_edit(turns, most):
    """All audits of cost up to ``most`` that make a conversation sound, with their results."""
    found = []

    def go(i, cost, audit, out):
        if cost > most or len(out) > 2 * len(turns) + 4:
            return
        if i == len(turns):
            if SOUND.fullmatch("".join(r[:1] for r, _ in out)):
                found.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in out)))
        else:
            role, text, fault = turns[i]
            go(i + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                go(i + 1, cost + more, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 3 + more, audit + "R", [*out, (other, text)])
        for other in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*out, (other, "")])

    go(0, 0, "", [])
    return min(found)


def _expected(rows):
    """The report of one conversation by plain loops."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        plain = text.strip(" \t\n\v\f\r")
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [r[0] for r in rows if r[0] is not None]
    cost, audit, text = next(x for x in (_try(turns, most) for most in range(3, 4 * len(turns) + 1)) if x)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def _try(turns, most):
    try:
        return _every_edit(turns, most)
    except ValueError:
        return None


@pytest.mark.parametrize("stretch", [512, 2])
def test_the_cheapest_repair_is_found(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH_TURNS", stretch)
    draw = random.Random(3)
    texts = ["Hello there.", "Hello there.", "What?", "cut off", "  ", "", "fine!\n", "é."]
    rows = [(c, draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(["user", "assistant", "system", "user", "assistant", "tool"]), draw.choice(texts))
            for c in range(60) for _ in range(1 + c % 5)]
    rows += [(None, 1, "user", "Equal rows."), (None, 1, "user", "Equal rows.")]
    found = with_digests(repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    made = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert made == {c: _expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_a_long_conversation_is_repaired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(module, "STRETCH_TURNS", 50)
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1000) if i != 500] + [(0, 0, "user", "Hi."), (2, 0, "user", "Hi.")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).where("conv_id = 1").collect()
    found.sort(key=lambda r: r["number"])
    assert len(found) == found[0]["parts"] >= 20 and [r["number"] for r in found] == [*range(len(found))]
    assert (found[0]["gaps"], found[0]["illegal"], found[0]["cost"]) == (1, 1, 3) and found[1]["cost"] is None
    turns = [t for r in found for t in r["turns"]]
    assert len(turns) == 1000 and turns[500] == ("user", "") and len(found[0]["audit"]) == 1000


def test_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", None, None, None, 1), ("a", None, "user", "Hi.", 2)], "conv_id string, turn int, role string, text string, number int")
    (row,) = repair_conversations(rows).collect()
    assert (row["conv_id"], row["gaps"], row["blank"], row["cost"], row["audit"]) == ("a", 0, 1, 7, "DKI")
    assert with_digests(repair_conversations(rows.limit(0))).count() == 0
