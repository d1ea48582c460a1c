"""Repair chat logs with the fewest edits: an optional system turn, then user and assistant in turn.

Turns are kept, given another role, deleted or inserted. All ways to do so form a graph whose nodes are the roles
reached after each turn. A path is weighed by one integer: its high digits hold the cost, the digits below them the
letters of its edits from left to right, with zeros after the last. The smallest integer is then the cheapest repair and,
among equally cheap ones, the one whose edit letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.llm.streams import joined_sha256
from cgmspark.llm.text import ASCII_SPACES, digest
from cgmspark.operators.sizing import materialize

ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# Digits of the letters in alphabetical order; zero stands for no letter.
DIGIT = {letter: i for i, letter in enumerate(sorted(COST), 1)}
BITS = 3

# Role initials that may follow: nothing yet, a system turn, a user turn, an assistant turn.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
# Any role can go on like any other one for at most this much more, so dearer paths to a role are given up.
SLACK = 8
# Turns whose edits share one integer; longer conversations carry ranks from stretch to stretch.
STRETCH = 64

EDIT_SCHEMA = (
    "conv_id long, step long, edit string, cost long, fault string, out_of_order boolean, turn long, role string, text string"
)
EDITS = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()),
     ("out_of_order", pa.bool_()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
)


def _edges(state: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """Ways past one turn: edit letters, role reached, cost. An insertion goes with the turn that it precedes."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    inserted = [(INSERT, NEXT[state][r], COST[INSERT]) for r in ROLES if r in NEXT[state]]
    for letters, at, cost in [("", state, 0), *inserted]:
        yield letters + DELETE, at, cost + COST[DELETE]
        if fault in ("blank", "duplicate"):
            continue
        if initial in NEXT[at]:
            yield letters + KEEP, NEXT[at][initial], cost + COST[KEEP] + extra
        for role in ROLES:
            if role in NEXT[at]:
                yield letters + REROLE, NEXT[at][role], cost + COST[REROLE] + extra


EDGES = {
    (state, initial, fault): list(_edges(state, initial, fault))
    for state in NEXT
    for initial in ("s", "u", "a", "")
    for fault in (None, "blank", "duplicate", "truncated")
}


@dataclass(frozen=True)
class Path:
    """The cheapest way to one role: its weight, number of letters, the role it began from and its edit letters."""

    weight: int
    length: int
    origin: str
    edits: str

    def extended(self, letters: str, cost: int, width: int) -> Path:
        weight = self.weight + (cost << BITS * (width + 1))
        for k, letter in enumerate(letters, self.length + 1):
            weight += DIGIT[letter] << BITS * (width - k)
        return Path(weight, self.length + len(letters), self.origin, self.edits + letters)


def cheapest_paths(start: dict[str, tuple[int, int]], turns: list[tuple[str, str | None]], last: bool) -> tuple[dict[str, Path], dict]:
    """The cheapest path to each role reachable after ``turns``, and the cost and rank of each to go on from.

    ``turns`` holds role initials and faults. ``start`` gives the cost of every role reached before, and its rank by
    earlier edit letters, which is the digit between the cost and this stretch's letters. No path to a role is the
    beginning of another one, because each ends with the edit of the same turn, so what follows cannot change their
    order. One insertion before a turn is enough: two in a row cost more than deleting the turn that needs them.
    ``last`` closes the conversation, if need be with an assistant turn.
    """
    width = 2 * len(turns) + 1
    best = {role: Path(((cost << BITS) + rank) << BITS * width, 0, role, "") for role, (cost, rank) in start.items()}
    for initial, fault in turns:
        reached: dict[str, Path] = {}
        for role, path in best.items():
            for letters, to, cost in EDGES[role, initial if initial in ("s", "u", "a") else "", fault]:
                new = path.extended(letters, cost, width)
                if to not in reached or new.weight < reached[to].weight:
                    reached[to] = new
        best = reached
    if last:
        closed = [p for role, p in best.items() if role in COMPLETE]
        closed += [best["u"].extended(INSERT, COST[INSERT], width)] if "u" in best else []
        return {"": min(closed, key=lambda p: p.weight)}, {}
    cheapest = min(p.weight for p in best.values()) >> BITS * (width + 1)
    best = {role: p for role, p in best.items() if p.weight >> BITS * (width + 1) <= cheapest + SLACK}
    letters = {role: p.weight & ((1 << BITS * (width + 1)) - 1) for role, p in best.items()}
    ranks = {role: i for i, role in enumerate(sorted(letters, key=letters.get))}
    return best, {role: (p.weight >> BITS * (width + 1), ranks[role]) for role, p in best.items()}


class Conversation:
    """Repairs one conversation turn by turn and returns edits as soon as no later turn can change them."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns: list[dict] = []
        self.pending: list[tuple[list[dict], dict[str, Path]]] = []
        self.start = {"": (0, 0)}
        self.role, self.step, self.before = "", 0, None

    def add(self, turn: dict) -> list[dict]:
        done = self._solve(False) if len(self.turns) == STRETCH else []
        self.turns.append(turn)
        return done

    def finish(self) -> list[dict]:
        return self._solve(True)

    def _solve(self, last: bool) -> list[dict]:
        paths, self.start = cheapest_paths(self.start, [((t["role"] or "")[:1], t["fault"]) for t in self.turns], last)
        self.pending.append((self.turns, paths))
        self.turns = []
        # Walk back from every role still possible; where all lead to one role, everything before it is settled.
        live, settled, at = set(paths), len(self.pending) if last else 0, None
        if last:
            at = next(iter(live))
        else:
            for k in range(len(self.pending) - 1, 0, -1):
                live = {self.pending[k][1][role].origin for role in live}
                if len(live) == 1:
                    settled, at = k, next(iter(live))
                    break
        chosen = []
        for turns, known in reversed(self.pending[:settled]):
            chosen.append((turns, known[at].edits))
            at = known[at].origin
        del self.pending[:settled]
        return [row for turns, edits in reversed(chosen) for row in self._rows(turns, edits)]

    def _rows(self, turns: list[dict], edits: str) -> Iterator[dict]:
        left = iter(turns)
        for edit in edits:
            self.step += 1
            row = {"conv_id": self.conv_id, "step": self.step, "edit": edit, "cost": COST[edit]}
            if edit == INSERT:
                turn = {"fault": None, "turn": None, "role": "", "text": ""}
            else:
                turn = next(left)
                initial = (turn["role"] or "")[:1]
                row["out_of_order"] = self.before is not None and self.before + initial not in ("su", "ua", "au")
                self.before = initial
            row |= {k: turn[k] for k in ("fault", "turn", "role", "text")}
            if edit in (INSERT, REROLE):
                row["role"] = ROLES[next(r for r in ROLES if r in NEXT[self.role])]
            if edit != DELETE:
                row["cost"] += TRUNCATED_COST if turn["fault"] == "truncated" else 0
                self.role = NEXT[self.role][row["role"][:1]]
            yield row


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit, in order: ``conv_id, step, edit, cost, fault, out_of_order, turn, role, text``.

    ``turns`` needs ``conv_id, turn, role, text`` and is taken by turn (nulls first), equal turns by role and text.
    ``edit`` is K (keep), R (new role), D (delete) or I (insert an empty turn); ``role`` and ``text`` are those after the
    edit, or the deleted ones. ``fault`` is the first that applies: blank (white space only, or null), duplicate (role
    and text came before) or truncated (no final ``.``, ``!`` or ``?``); blank and duplicate turns are always deleted.
    ``out_of_order`` marks turns whose role may not follow the one before them. Rows without a ``conv_id`` are left out;
    other columns are ignored; an empty table gives an empty table. Memory does not grow with a conversation's length.
    """
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(ASCII_SPACES))
    same = Window.partitionBy("conv_id", "key").orderBy(F.asc_nulls_first("turn"))
    checked = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", digest(F.col("role"), F.col("text")).alias("key"))
        .repartition("conv_id")
        .withColumn("again", F.row_number().over(same) > 1)
        .withColumn(
            "fault",
            F.when(said == "", "blank").when(F.col("again"), "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
        .select("conv_id", "turn", "role", "text", "fault")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if current is None or turn["conv_id"] != current.conv_id:
                    done += current.finish() if current else []
                    current = Conversation(turn["conv_id"])
                done += current.add(turn)
            yield pa.RecordBatch.from_pylist(done, schema=EDITS)
        if current:
            yield pa.RecordBatch.from_pylist(current.finish(), schema=EDITS)

    return checked.mapInArrow(run, EDIT_SCHEMA)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: its faults, the cost and letters of its repair, and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last one. ``repaired_sha256`` is the digest of the
    repaired conversation, one ``role:text`` after the other on new lines.
    """
    edits = materialize(edits)

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    figures = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[faults(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("out_of_order").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda e: e["edit"]), "").alias("audit"),
    )
    said = edits.where(F.col("edit") != DELETE).select(
        "conv_id", "step", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).alias("line")
    )
    digests = joined_sha256(said, "conv_id", ["step"], "line", "\n", "repaired_sha256")
    return figures.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )
