"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong role."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentspark.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A sound conversation is empty, or a system turn at most and then user and assistant by turns. Roles
#: count by their first letter.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STEPS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
SOUND_ENDS = (START, AFTER_ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")
#: What the edits cost. Each is written as its first letter: Keep, Rerole, Delete, Insert.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns, and characters of text, that are repaired together.
STRETCH_TURNS, STRETCH_CHARS = 512, 1 << 23
FILLED = re.compile(r"[^ \t-\r]")

Way = tuple[int, str]
Link = dict[tuple[int, int], Way]


def next_role(state: int) -> str:
    """The role of a turn that an edit adds or changes after ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def turn_link(role: str, fault: str) -> Link:
    """How one turn can lead from state to state: cost and letter of the cheapest edit."""
    link = {(q, q): (DELETE, "D") for q in range(4)}
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        for q in range(4):
            link[q, STEPS[q, next_role(q)[0]]] = REROLE + more, "R"
            if (q, role[:1]) in STEPS:
                link[q, STEPS[q, role[:1]]] = more, "K"
    return link


def lightest(links: list[Link], ends: Iterable[int], goals: set[int], inserts: bool) -> dict[tuple[int, int], tuple[int, str, int]]:
    """Knuth's agenda over a chain of links: the lightest derivation of each item ``(place, state)``.

    An item stands for everything from a place in the chain to one of ``ends``, started in a state. It
    is derived from a way through the link at its place together with the item behind that link, or by
    an insertion before an item. Its weight is its cost, then its audit, the letters of its edits. Neither gets
    less by a deduction among items of one place, so the first derivation to leave the queue is the
    lightest. The search ends when the items of all ``goals`` at the first place are final. The last
    number of a result is the state behind the link.
    """
    count = len(links)
    before: list[dict[int, list[tuple[int, Way]]]] = [{} for _ in links]
    for place, link in enumerate(links):
        for (start, stop), way in link.items():
            before[place].setdefault(stop, []).append((start, way))
    final: dict[tuple[int, int], tuple[int, str, int]] = {}
    agenda = [(0, 0, "", end, end) for end in ends]
    left = set(goals)
    while agenda and left:
        cost, passed, audit, state, behind = heapq.heappop(agenda)
        place = count - passed
        if (place, state) in final:
            continue
        final[place, state] = cost, audit, behind
        if not place:
            left.discard(state)
        else:
            for start, (more, edits) in before[place - 1].get(state, ()):
                if (place - 1, start) not in final:
                    heapq.heappush(agenda, (cost + more, passed + 1, edits + audit, start, state))
        if inserts:
            for start in range(4):
                if STEPS[start, next_role(start)[0]] == state and (place, start) not in final:
                    heapq.heappush(agenda, (cost + INSERT, passed, "I" + audit, start, behind))
    return final


def edited(turns: Iterable[tuple[str, str]], audit: str, state: int = START) -> list[dict[str, str]]:
    """The turns after the edits of ``audit``, from a state on."""
    left, out = iter(turns), []
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit != "D":
            role = role if edit == "K" else next_role(state)
            state = STEPS[state, role[0]]
            out.append({"role": role, "text": text})
    return out


def _fault(text: str, again: bool) -> str:
    if not FILLED.search(text):
        return "blank"
    if again:
        return "duplicate"
    return "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def _illegal(initials: Iterable[str]) -> int:
    return sum(a + b not in SOUND_PAIRS for a, b in itertools.pairwise(initials))


def _stretch(rows: list[tuple], whole: bool) -> dict:
    """What is known of consecutive turns: repaired if they are a whole conversation, else with the
    lightest way from each state to each other."""
    roles, faults = [r[2] for r in rows], [_fault(r[3], r[4]) for r in rows]
    numbers = [r[1] for r in rows if r[1] is not None]
    links = [turn_link(*x) for x in zip(roles, faults)]
    turns = [(r[2], r[3]) for r in rows]
    found = {"id": rows[0][0], "whole": whole, "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None,
             "turn_numbers": len({*numbers}), "first_role": roles[0][:1], "last_role": roles[-1][:1], "illegal": _illegal(r[:1] for r in roles),
             **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")}}
    if whole:
        cost, audit, _ = lightest(links, SOUND_ENDS, {START}, True)[0, START]
        return found | {"cost": cost, "audit": audit, "turns": edited(turns, audit)}
    ways = []
    for end in range(4):
        reached = lightest(links, [end], {*range(4)}, True)
        ways += [{"start": q, "stop": end, "cost": reached[0, q][0], "audit": reached[0, q][1]} for q in range(4) if (0, q) in reached]
    return found | {"ways": ways, "turns": [{"role": role, "text": text} for role, text in turns]}


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COUNTS = ["turn_numbers", "blank", "duplicate", "truncated", "illegal"]
_FIELDS = [("part", pa.int64()), ("whole", pa.bool_()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("first_role", pa.string()),
           ("last_role", pa.string()), *[(c, pa.int64()) for c in _COUNTS], ("cost", pa.int64()), ("audit", pa.string()), ("turns", _TURNS),
           ("ways", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))]
_SCHEMA = ("part bigint, whole boolean, first_turn bigint, last_turn bigint, first_role string, last_role string, "
           + ", ".join(f"{c} bigint" for c in _COUNTS) + ", cost bigint, audit string, turns array<struct<role:string,text:string>>, "
           "ways array<struct<start:int,stop:int,cost:bigint,audit:string>>")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of a partition of sorted turns. Conversations that may go on in another partition,
    or are longer than a stretch, come in parts."""
    part, schema, done = TaskContext.get().partitionId() << 32, None, []
    rows: list[tuple] = []
    held, begun_before = 0, True

    def finish(whole: bool) -> Iterator[pa.RecordBatch]:
        nonlocal part, rows, held, done
        done.append(_stretch(rows, whole) | {"part": part})
        part, rows, held = part + 1, [], 0
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []

    for batch in batches:
        schema = schema or pa.schema([("id", batch.schema.field("id").type), *_FIELDS])
        for conversation, turn, role, text, copies, again in zip(*(c.to_pylist() for c in batch.columns)):
            for copy in range(copies):
                other = bool(rows) and rows[0][0] != conversation
                if other or len(rows) >= STRETCH_TURNS or held >= STRETCH_CHARS:
                    yield from finish(whole=other and not begun_before)
                    begun_before = not other
                rows.append((conversation, turn, role, text, again or copy > 0))
                held += len(text)
    if rows:
        yield from finish(whole=False)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _joined(parts: pa.Table) -> pa.Table:
    """The lightest way through all parts of one conversation: the state before each part and the edits in
    it, and the counts of the whole, which stand beside the first."""
    parts = parts.sort_by("part")
    rows = parts.to_pylist()
    final = lightest([{(w["start"], w["stop"]): (w["cost"], w["audit"]) for w in r["ways"]} for r in rows], SOUND_ENDS, {START}, False)
    out, state = [], START
    for place, row in enumerate(rows):
        behind = final[place, state][2]
        (own,) = (w["audit"] for w in row["ways"] if (w["start"], w["stop"]) == (state, behind))
        out.append({"part": row["part"], "number": place, "parts": len(rows), "state": state, "edits": own})
        state = behind
    numbered = [r for r in rows if r["first_turn"] is not None]
    total = {c: sum(r[c] for r in rows) for c in _COUNTS}
    total["illegal"] += sum(a["last_role"] + b["first_role"] not in SOUND_PAIRS for a, b in itertools.pairwise(rows))
    total["turn_numbers"] -= sum(a["last_turn"] == b["first_turn"] for a, b in itertools.pairwise(numbered))
    ends = {"first_turn": numbered[0]["first_turn"], "last_turn": numbered[-1]["last_turn"]} if numbered else {}
    out[0] |= total | ends | {"cost": final[0, START][0], "audit": final[0, START][1]}
    types = dict(_FIELDS)
    names = ["first_turn", "last_turn", *_COUNTS, "cost", "audit"]
    return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("number", pa.int32()), ("parts", pa.int32()), ("state", pa.int32()), ("edits", pa.string()),
                                                *[(n, types[n]) for n in names]]))


def _edited(turns: pa.Array, edits: pa.Array, state: pa.Array) -> pa.Array:
    return pa.array([edited([(x["role"], x["text"]) for x in t], e, s) for t, e, s in
                     zip(turns.to_pylist(), edits.to_pylist(), state.to_pylist())], _TURNS)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation to turns of user and assistant, perhaps after a system turn.

    A turn is kept, given another role, or deleted; turns without text can be inserted. Blank turns, and
    those that repeat an earlier role and text, must go; keeping one whose text is cut off (no ``.!?`` at its
    end) costs extra. Columns: ``conv_id, number, parts, gaps`` (turn numbers that are missing), ``blank, duplicate,
    truncated, illegal`` (neighbours whose roles do not follow each other), ``cost, audit`` (the edits' first
    letters; of equally cheap repairs the first in order) and ``turns``, the repaired ones. A long
    conversation takes several rows, ``parts`` in number and numbered from 0, with the counts in the first.

    Turns are sorted by number (nulls first), then role and text. Null roles and texts count as a space,
    null ids as one conversation; equal rows are repeats. No rows give no rows.
    """
    rows = (turns.select(F.col(conv_id).alias("id"), F.col(turn).cast("bigint").alias("turn"),
                         *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
            .groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    number = F.struct(F.col("turn").isNotNull(), "turn")
    hashes = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    firsts = (rows.where(F.col("text").rlike(FILLED.pattern)).groupBy(F.col("id").alias("same"), F.col("role").alias("speaker"), F.array(*hashes).alias("said"))
              .agg(F.min(number).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(firsts, F.col("id").eqNullSafe(F.col("same")) & (F.col("role") == F.col("speaker")) & (F.array(*hashes) == F.col("said")), "left")
    again = F.coalesce(number > F.col("first"), F.lit(False))
    # Ranges end between turns, so one conversation may spread over many tasks.
    ordered = (marked.select("id", "turn", "role", "text", "copies", again.alias("again"))
               .repartitionByRange("id", "turn", "role", F.substring("text", 1, 100)).sortWithinPartitions("id", "turn", "role", "text"))
    kind = turns.schema[conv_id].dataType.simpleString()
    found = stored(ordered.mapInArrow(_stretches, f"id {kind}, {_SCHEMA}"), "conversation-stretches")

    totals = ["first_turn", "last_turn", *_COUNTS, "cost", "audit"]
    parts = found.where("not whole")
    chosen = parts.drop("turns", "whole", "cost", "audit").groupBy("id").applyInArrow(
        _joined, "part bigint, number int, parts int, state int, edits string, " + ", ".join(f"{c} {dict(found.dtypes)[c]}" for c in totals))
    edit = F.arrow_udf(_edited, "array<struct<role:string,text:string>>")
    joined = parts.select("id", "part", "turns").join(chosen, "part").select("id", "number", "parts", *totals, edit("turns", "edits", "state").alias("turns"))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turn_numbers"), F.when(F.col("cost").isNotNull(), F.lit(0).cast("bigint")))
    return (found.where("whole").select("id", F.lit(0).alias("number"), F.lit(1).alias("parts"), *totals, "turns").union(joined)
            .select(F.col("id").alias(conv_id), "number", "parts", gaps.alias("gaps"), *_COUNTS[1:], "cost", "audit", "turns"))


def written(turns: Column) -> Column:
    """Turns as text: ``role:text`` on a line each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def with_digests(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per repaired conversation, with the SHA-256 of all its turns as text instead of ``turns``.

    The rows of a long conversation pass through one task in order, without being held there.
    """
    bodies = repaired.withColumn("body", F.when(F.size("turns") > 0, written(F.col("turns")))).drop("turns")
    schema = bodies.drop("number", "parts", "body").withColumn("repaired_sha256", F.lit("")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, state, empty = None, None, True
        for batch in batches:
            for i, (number, body) in enumerate(zip(batch["number"].to_pylist(), batch["body"])):
                if not number:
                    if first:
                        yield first.append_column("repaired_sha256", pa.array([state.hexdigest()]))
                    first, state, empty = batch.slice(i, 1).drop_columns(["number", "parts", "body"]), hashlib.sha256(), True
                if body.is_valid:
                    state.update((b"" if empty else b"\n") + body.as_py().encode())
                    empty = False
        if first:
            yield first.append_column("repaired_sha256", pa.array([state.hexdigest()]))

    long = bodies.where("parts > 1").repartition(conv_id).sortWithinPartitions(conv_id, "number").mapInArrow(digest, schema)
    return (bodies.where("parts = 1").withColumn("repaired_sha256", F.sha2(F.coalesce("body", F.lit("")).cast("binary"), 256))
            .drop("number", "parts", "body").union(long))
