"""Turn repair against a search over all edits.  All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

from souk.llm import turn_repair
from souk.llm.turn_repair import repair_report, repaired_turns

WHITE = " \t\n\v\f\r"


def cheapest(faults, roles):
    """Edits, roles and cost of the cheapest repair, found by trying the cheapest beginnings first."""
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, edits, done, letters, given = heapq.heappop(waiting)
        if done == len(roles) and re.fullmatch("(s?(ua)+)?", letters):
            return edits, given, cost
        options = [("I", done, "user", 2), ("I", done, "assistant", 2)]
        if done < len(roles):
            options.append(("D", done + 1, None, 3))
            if faults[done] not in ("blank", "duplicate"):
                more = faults[done] == "truncated"
                options += [("K", done + 1, roles[done], more), ("R", done + 1, "user", 2 + more), ("R", done + 1, "assistant", 2 + more)]
        for edit, then, role, price in options:
            now = letters + (role or "")[:1] if role is not None else letters
            if role == "" or not re.fullmatch("s?(ua)*u?", now):
                continue
            heapq.heappush(waiting, (cost + price, edits + edit, then, now, (*given, role)))


def by_brute_force(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for conv_id, turns in conversations.items():
        turns.sort()
        faults, seen = [], set()
        for _, _, role, text in turns:
            said = text.strip(WHITE)
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
        roles = [t[2] for t in turns]
        edits, given, cost = cheapest(faults, roles)
        texts = iter(t[3] for t in turns)
        lines = [f"{role}:{'' if edit == 'I' else text}" for edit, role in zip(edits, given)
                 for text in [None if edit == "I" else next(texts)] if edit != "D"]
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        out.append((conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost,
                    hashlib.sha256("\n".join(lines).encode()).hexdigest(), edits))
    return sorted(out, key=str)


def conversations(n, longest, seed):
    draw = random.Random(seed)
    rows = []
    for conv_id in range(n):
        for turn in range(draw.randrange(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", "cut", f"t{turn}.", f"t{turn}.", f"t{turn}.", f"é {turn}? \n", " ", "", None])
            row = (conv_id if conv_id else None, draw.choice([turn, turn, turn, turn * 2, None]), role, text)
            rows += [row] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


def report(spark, rows):
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, edit string")
    return sorted((tuple(row) for row in repair_report(repaired_turns(turns)).collect()), key=str)


def test_repairs(spark):
    rows = conversations(300, 9, 1)
    assert report(spark, rows) == by_brute_force(rows)


def test_state_outlives_batches_and_spills(spark, monkeypatch):
    """A conversation of many batches, whose turns exceed what stays in memory, is repaired as a whole."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = conversations(1, 12, 2) + [(5, i, ("user", "assistant")[i % 2], f"{i} " + "word " * 60 + ".") for i in range(40_000)]
    rows[-3] = (5, 39_997, "user", "no end")
    found = {row[0]: row for row in report(spark, rows)}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[5][1:7] == (0, 0, 0, 1, 2, 3) and found[5][8] == "K" * 39_997 + "RKK"


def test_blocks_are_followed_back_across(monkeypatch):
    rows = [row[1:] for row in conversations(1, 40, 3)]

    def edits():
        conversation = turn_repair.Conversation(None)
        for turn, role, text in rows:
            conversation.add(turn, role or "", text or "", False)
        return list(conversation.repaired())

    whole = edits()
    monkeypatch.setattr(turn_repair, "BLOCK", 3)
    assert edits() == whole


def test_no_turns(spark):
    assert report(spark, []) == []
