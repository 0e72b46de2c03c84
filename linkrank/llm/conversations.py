"""Repair of damaged conversations by their lightest derivation.

A sound conversation has the turns of ``(system? (user assistant)+)?``.  Its
rows are mended by edits, each with a cost: *Keep*, *Rerole*, *Delete* and
*Insert*.  Which edits are cheapest is a weighted deduction problem.  An item
``(i, last)`` says that the first ``i`` rows are settled and the repaired
conversation ends in role ``last``; an edit of the next row deduces a new item
from it.  Every item weighs ``(cost, audit)``, the audit being the edits'
initials, and a deduction never makes that lighter.  So an agenda that always
takes the lightest item settles each item once (Knuth's generalisation of
Dijkstra's algorithm), and the first goal item taken is the answer.

A conversation is never held as a whole.  Its rows come in order from a sorted
partition and are settled in blocks; between blocks only the lightest item of
each role is carried on, with its audit and the running hash of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\x0c\r"
#: Rows settled by one agenda.
BLOCK_ROWS = 256
#: Which roles may follow a role, by initial; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


@dataclass(frozen=True)
class Costs:
    """What edits cost; a truncated row that stays costs ``truncated`` more."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass
class Repair:
    """One way to mend the rows so far: its cost, edits and hashed text."""

    cost: int = 0
    edits: tuple = ()  # (edits of earlier blocks, edits of the last block)
    text: object = field(default_factory=hashlib.sha256)

    def audit(self) -> str:
        parts, edits = [], self.edits
        while edits:
            edits, part = edits
            parts.append(part)
        return "".join(reversed(parts))


def settle(starts: list[tuple[int, str]], rows: list[tuple[str, bool, bool]], costs: Costs, last: bool) -> dict:
    """The lightest way through a block of rows to each role it can end in.

    ``starts`` are the items to go on from, ``(cost, role)``, by ascending
    audit; ``rows`` are ``(role's initial, must go, truncated)``.  Returns
    ``role: (cost, start's number, audit of the block)``, for the ``last``
    block only the goal's.
    """
    agenda = [(cost, k, "", 0, role) for k, (cost, role) in enumerate(starts)]
    agenda.sort()
    settled, ends = set(), {}
    while agenda:
        cost, start, audit, i, role = heappop(agenda)
        if (i, role) in settled:
            continue
        settled.add((i, role))
        if i == len(rows) and (not last or role in GOALS):
            ends[role] = cost, start, audit
            if last:
                break
            continue  # turns are inserted before a row, or at the very end
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            heappush(agenda, (cost + costs.delete, start, audit + "D", i + 1, role))
            if not must_go:
                stay = cost + truncated * costs.truncated
                if initial and initial in FOLLOWS[role]:
                    heappush(agenda, (stay, start, audit + "K", i + 1, initial))
                for new in FOLLOWS[role]:
                    if new in ROLES:
                        heappush(agenda, (stay + costs.rerole, start, audit + "R", i + 1, new))
        for new in FOLLOWS[role]:
            if new in ROLES:
                heappush(agenda, (cost + costs.insert, start, audit + "I", i, new))
    return ends


def repaired_rows(role: str, audit: str, rows: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` rows that a block's edits leave after a turn of role ``role``.

    A changed or inserted row answers the turn before it, so its role follows
    from that turn's.
    """
    rows = iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(rows)
        if edit == "K":
            yield row
            role = row[0][:1]
        elif edit != "D":
            role = "a" if role == "u" else "u"
            yield ROLES[role], "" if row is None else row[1]


class Conversation:
    """The state of one conversation while its rows stream by."""

    def __init__(self, costs: Costs):
        self.costs, self.rows, self.repairs = costs, [], {"": Repair()}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first, self.turn, self.initial = 0, None, None, None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.rows) == BLOCK_ROWS:
            self.finish_block(False)
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        self.rows.append(((role, text), (initial, fault in ("blank", "duplicate"), fault == "truncated")))

    def finish_block(self, last: bool) -> None:
        starts = list(self.repairs.items())
        ends = settle([(r.cost, role) for role, r in starts], [facts for _, facts in self.rows], self.costs, last)
        rows, self.repairs = [row for row, _ in self.rows], {}
        for role, (cost, start, audit) in sorted(ends.items(), key=lambda end: end[1][1:]):
            before, old = starts[start]
            text, begun = old.text.copy(), before != ""
            for line in repaired_rows(before, audit, rows):
                text.update((b"\n" if begun else b"") + ":".join(line).encode())
                begun = True
            self.repairs[role] = Repair(cost, (old.edits, audit), text)
        self.rows = []

    def result(self) -> dict:
        self.finish_block(True)
        repair, = self.repairs.values()
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        return {"gaps": gaps, **self.counts, "cost": repair.cost, "audit": repair.audit(),
                "repaired_sha256": repair.text.hexdigest()}


def in_order(conversations: DataFrame) -> DataFrame:
    """The rows ``conv_id, turn, role, text, seen``, conversation by conversation in the order of their turns.

    ``seen`` marks rows whose role and text came earlier.  Both sorts spill to
    disk and use one shuffle, so a conversation of any length fits.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
            .repartition("conv_id")
            .withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))


def repairs(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation with its faults and the cheapest edits that mend it.

    ``conversations`` needs ``conv_id, turn, role, text``.  Rows are taken by
    turn (null first), rows of one turn by role and text.  A null role or text
    counts as one space; a null ``conv_id`` is a conversation of its own.

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: rows by their first fault: no
      visible character, role and text seen earlier, or no ``.``, ``!`` or
      ``?`` at the end;
    * ``illegal``: neighbouring rows whose roles must not follow each other;
    * ``cost`` and ``audit``: the cheapest edits' cost and initials, in order.
      Blank and repeated rows must be deleted.  Of equally cheap edits, the
      least audit in ASCII order wins;
    * ``repaired_sha256``: hash of the repaired ``role:text`` lines.

    An empty table gives no rows.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                "illegal bigint, cost bigint, audit string, repaired_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, key, open_, done = to_arrow_schema(schema), None, None, []
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or conv_id != key:
                    if open_ is not None:
                        done.append({"conv_id": key, **open_.result()})
                    key, open_ = conv_id, Conversation(costs)
                open_.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": key, **open_.result()}], schema=arrow)

    return in_order(conversations).mapInArrow(run, schema)


def repaired(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The repaired conversations, a row per turn: ``conv_id, turn, role, text``.

    Turns are numbered from 1.  Conversations of which nothing is left have no
    rows.  The edits of a conversation travel ahead of its rows, so it is read
    as a stream here too.
    """
    rows = in_order(conversations).withColumn("edits", F.lit(None).cast("string"))
    edits = repairs(conversations, costs).select("conv_id", F.col("audit").alias("edits"))
    both = edits.unionByName(rows, allowMissingColumns=True).select("conv_id", "edits", "role", "text", "turn", "seen")
    schema = StructType.fromDDL(f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, turn bigint, "
                                "role string, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, key, edits, at, turn, last = to_arrow_schema(schema), None, "", 0, 0, ""
        for batch in batches:
            out = []

            def apply(audit: str, rows: list[tuple[str, str]]) -> None:
                nonlocal turn, last
                for role, text in repaired_rows(last, audit, rows):
                    turn, last = turn + 1, role[:1]
                    out.append({"conv_id": key, "turn": turn, "role": role, "text": text})

            for conv_id, audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if audit is not None:
                    apply(edits[at:], [])
                    key, edits, at, turn, last = conv_id, audit, 0, 0, ""
                    continue
                end = at
                while edits[end] == "I":
                    end += 1
                apply(edits[at:end + 1], [(role, text)])
                at = end + 1
            yield pa.RecordBatch.from_pylist(out, schema=arrow)
        if edits[at:]:
            out = []
            apply(edits[at:], [])
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").desc_nulls_last(), "turn", "role", "text", "seen")
            .mapInArrow(run, schema))
