"""Repaired conversations against a search for the cheapest edits that tries them in order of cost."""

import hashlib
import heapq
import random

import pytest

from roadlake.llm import turn_repair
from roadlake.llm.turn_repair import repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string, code string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """(cost, audit, repaired lines) by Dijkstra's search over the place in the conversation and the last role."""
    seen, faults = set(), []
    for role, text in turns:
        faults.append("blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen
                      else "truncated" if text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines, faults
        if (i, last) in done:
            continue
        done.add((i, last))
        for new in FOLLOWS[last].replace("s", ""):
            heapq.heappush(queue, (cost + 2, audit + "I", i, new, (*lines, f"{NAMES[new]}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                for new in FOLLOWS[last].replace("s", ""):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, new, (*lines, f"{NAMES[new]}:{text}")))


def made_up_turns():
    """Conversations of invented turns, regular, random, and with faults only."""
    draw = random.Random(2)
    talks = {None: [("user", "a.")], 1: [("system", "x!"), ("user", "b"), ("assistant", "c.")], 2: [("", "")] * 40, 3: [("user", f"{i}.") for i in range(99)]}
    for conv in range(4, 200):
        roles = draw.choice((["user", "assistant"], ["user", "assistant", "system", "tool", ""]))
        talks[conv] = [(roles[i % 2] if len(roles) == 2 and draw.random() < 0.9 else draw.choice(roles), draw.choice((f"{i}.", f"{i}", "same?", " \n", f"{i}! \t")))
                       for i in range(draw.choice((1, 2, 5, 12, 70)))]
    return talks


@pytest.mark.parametrize("bits", [3, 12])
def test_repairs_equal_the_cheapest_edits(rows, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", bits)  # many small chunks, and one for almost all conversations
    talks = made_up_turns()
    turns = rows([(c, i, role, text, "n") for c, talk in talks.items() for i, (role, text) in enumerate(talk)], TURNS).repartition(5)
    lines = {}
    for row in sorted(repair_turns(turns).collect(), key=lambda r: r["turn"]):
        lines.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    reports = {r["conv_id"]: r for r in repair_report(turns, rows([(1000,)], "conv_id long")).collect()}
    assert len(reports) == len(talks) + 1
    for conv, talk in talks.items():
        cost, audit, want, faults = plain_repair(talk)
        row = reports[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), talk
        assert tuple(lines.get(conv, ())) == want
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(want).encode()).hexdigest()
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
    assert tuple(reports[1000]) == (1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_odd_turn_numbers_and_no_turns(rows):
    data = [(1, None, "user", None, None), (1, 7, "assistant", "b.", None), (1, 3, None, "a.", None), (1, 7, "assistant", "b.", None)]
    (report,) = repair_report(rows(data, TURNS)).collect()
    assert tuple(report)[:8] == (1, 3, 1, 1, 0, 3, 8, "DRKD")
    assert [tuple(r) for r in repair_turns(rows(data, TURNS)).collect()] == [(1, 0, "user", "a."), (1, 1, "assistant", "b.")]
    assert repair_turns(rows([], TURNS)).count() == 0 and repair_report(rows([], TURNS)).count() == 0
