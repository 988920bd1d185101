"""Repairs of conversations against a search through all edits. All turns are made up."""

import heapq
import random

import pytest

from eventsieve.llm import ordered
from eventsieve.llm.turn_repair import repair

WHITE = " \t\n\x0b\x0c\r"


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        cut = text.strip(WHITE)[-1:] not in (".", "!", "?")
        found.append("blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen else "truncated" if cut else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra's search over (rows done, last initial): cost, edits and the turns that they leave."""
    faults = faults_of(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, last, kept = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, edits, [*kept]
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        turn = {"u": "user", "a": "assistant"}
        for new in "ua":
            if new in allowed:
                heapq.heappush(queue, (cost + 3, edits + "I", i, new, (*kept, (turn[new], ""))))
        if i == len(rows):
            continue
        role, text = rows[i]
        heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last, kept))
        if faults[i] in ("blank", "duplicate"):
            continue
        extra = 3 * (faults[i] == "truncated")
        if role[:1] and role[:1] in allowed:
            heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role[:1], (*kept, (role, text))))
        for new in "ua":
            if new in allowed:
                heapq.heappush(queue, (cost + extra + 3, edits + "R", i + 1, new, (*kept, (turn[new], text))))


def report_of(rows):
    """``rows``: (turn, role, text) of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, said = [t for t, _, _ in rows if t is not None], [r[1:] for r in rows]
    faults = faults_of(said)
    initials = [r[:1] if r[:1] in ("s", "u", "a") else "o" for r, _ in said]
    cost, edits, kept = cheapest(said)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits), kept


def made_up(seed):
    """Conversations with all kinds of faults, missing values and repeated rows, one of them long."""
    random.seed(seed)
    texts = ["Yes.", "No!", "Why?", "Well", " ", "", None, "Ja. \n", "…", "a\nb.", ".", "x\x1f"]
    talks = {}
    for c in range(60):
        rows = []
        for t in range(2500 if c == 7 else random.randrange(1, 9)):
            role = random.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = random.choice(texts)
            if text and random.random() < 0.6:
                text = random.choice(["", f"{t} "]) + text
            rows.append((random.choice([t, t, t, t + 3, None]), role, text))
        talks[c if c else None] = rows + rows[:1] * (c % 2)
    return talks


@pytest.mark.parametrize("piece", [1, 9])
def test_cheapest_repairs(spark, monkeypatch, piece):
    monkeypatch.setattr(ordered, "PIECE_BITS", piece)
    talks = made_up(piece)
    rows = [(c, t, r, x, "extra") for c, turns in talks.items() for t, r, x in turns]
    random.shuffle(rows)
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string"))
    expected = {c: report_of(turns) for c, turns in talks.items()}
    report = {r[0]: tuple(r)[1:] for r in found.report.collect()}
    assert report == {c: e[0] for c, e in expected.items()}
    turns = {c: [] for c in talks}
    for r in found.turns.orderBy("at", "nth").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
    assert turns == {c: e[1] for c, e in expected.items()}


def test_no_conversations(spark):
    found = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.report.count() == 0 and found.turns.count() == 0
