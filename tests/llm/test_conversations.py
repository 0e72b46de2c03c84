"""Repairs are the cheapest ones: compared with a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from linkrank.llm import conversations
from linkrank.llm.conversations import Costs

SOUND = re.compile("(s?(ua)+)?")


def _ordered(rows: list[tuple]) -> list[tuple]:
    rows = [(turn, role or " ", text or " " if text is None else text) for turn, role, text in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def _search(rows: list[tuple], costs: Costs, most: int) -> tuple[dict, list]:
    """Faults and cheapest repair of one conversation, by trying all edits that cost ``most`` or less."""
    rows, seen, faults = _ordered(rows), set(), []
    for _, role, text in rows:
        visible = text.strip(conversations.BLANKS)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    best = [(most + 1, "", [])]

    def go(i, cost, audit, out):
        if cost > min(most, best[0][0]):
            return
        if i == len(rows) and SOUND.fullmatch("".join(role[:1] for role, _ in out)):
            best[0] = min(best[0], (cost, audit, out))
        for role in ("user", "assistant"):
            go(i, cost + costs.insert, audit + "I", out + [(role, "")])
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, cost + costs.delete, audit + "D", out)
            if faults[i] not in ("blank", "duplicate"):
                stay = cost + (faults[i] == "truncated") * costs.truncated
                go(i + 1, stay, audit + "K", out + [(role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, stay + costs.rerole, audit + "R", out + [(new, text)])

    go(0, 0, "", [])
    cost, audit, out = best[0]
    turns = {t for t, *_ in rows if t is not None}
    pairs = zip([r[1][:1] for r in rows], [r[1][:1] for r in rows][1:])
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}, out


def _made_up(seed: int, n: int) -> dict[int, list]:
    rng = random.Random(seed)
    return {c: [(rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                 rng.choice(["Hi.", "Yes!", "Why? ", "cut", "", " \t", None, "é漢?"])) for _ in range(rng.randint(1, 5))]
            for c in range(n)}


SCHEMA = "conv_id bigint, turn bigint, role string, text string, seen string, edits int"


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=2, truncated=1)])
def test_repairs_equal_a_search_over_all_edits(spark, costs):
    talks = _made_up(5, 60) | {None: [(1, "user", "Hi."), (2, "assistant", "Yes.")]}
    rows = spark.createDataFrame([(c, *row, "x", 1) for c, turns in talks.items() for row in turns], SCHEMA)
    found = {r.conv_id: r.asDict() for r in conversations.repairs(rows, costs).collect()}
    lines = {}
    for r in sorted(conversations.repaired(rows, costs).collect(), key=lambda r: r.turn):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == talks.keys()
    for c, turns in talks.items():
        want, out = _search(turns, costs, found[c]["cost"])
        assert found[c] == {"conv_id": c} | want, turns
        assert lines.get(c, []) == out


def test_blocks_do_not_change_the_repair(spark, monkeypatch):
    """A long conversation, settled in blocks of three rows or in one."""
    rng = random.Random(3)
    turns = [(i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No.", "cut"]) + str(rng.randint(0, 40)) + ".?x"[i % 3])
             for i in range(400)]
    results = []
    for block in (3, 7, 10_000):
        monkeypatch.setattr(conversations, "BLOCK_ROWS", block)
        talk = conversations.Conversation(Costs())
        for turn, role, text in turns:
            talk.add(turn, role, text, False)
        results.append(talk.result())
    assert results[0] == results[1] == results[2] and len(results[0]["audit"]) >= 400


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repairs(none).count() == 0 and conversations.repaired(none).count() == 0
