"""Conversations here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from tagjoy.llm import conversations as cv

WHITE = " \t\n\x0b\x0c\r"


def brute_force(turns):
    """The cheapest repair by trying every edit, with whole edit texts compared on ties."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0], t[1], hashlib.md5(t[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.rstrip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    can = lambda ends, role: role[:1] == {"": "u", "s": "u", "u": "a", "a": "u"}[ends] or ends == "" and role[:1] == "s"

    # Of all ways to reach an ending, the cheapest is kept, and of these the one with the least edit text.
    paths = {("", 0, "", ())}
    for (_, role, text), fault in zip(turns, faults):
        new = set()
        for ends, cost, edits, lines in paths:
            for add in range(3):
                if add:
                    who = "assistant" if ends == "u" else "user"
                    ends, cost, edits, lines = who[0], cost + 3, edits + "I", (*lines, who + ":")
                new.add((ends, cost + 4, edits + "D", lines))
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    if can(ends, role):
                        new.add((role[0], cost + extra, edits + "K", (*lines, f"{role}:{text}")))
                    who = "assistant" if ends == "u" else "user"
                    new.add((who[0], cost + extra + 3, edits + "R", (*lines, f"{who}:{text}")))
        kept = {}
        for path in sorted(new, key=lambda p: (p[1], p[2])):
            kept.setdefault(path[0], path)
        paths = set(kept.values())
    ends = []
    for last, cost, edits, lines in paths:
        while last in ("s", "u"):
            who = "assistant" if last == "u" else "user"
            last, cost, edits, lines = who[0], cost + 3, edits + "I", (*lines, who + ":")
        ends.append((cost, edits, lines))
    cost, edits, lines = min(ends)
    numbers = {t[0] for t in turns if t[0] is not None}
    initials = [t[1][:1] for t in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def made_up(rng, size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", " "]
    texts = ["Yes.", "No", "Why? ", "Ünd so.\n", "", " \t", None, "a:b!", "..x"] + [f"Text {i}." for i in range(9)]
    return [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(size)]


def test_report_equals_trying_every_edit(spark, monkeypatch):
    rng = random.Random(4)
    chats = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 30])) for i in range(250)}
    chats[None] = made_up(rng, 6)
    chats[900] = [(i // 2, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)]
    rows = [(c, t, r, x, "clash", "clash") for c, turns in chats.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, c string")
    result = {r.conv_id: r.asDict() for r in cv.repair_report(frame.repartition(5)).collect()}
    assert result.keys() == chats.keys()
    for conv, turns in chats.items():
        expected = brute_force(turns)
        assert {k: result[conv][k] for k in expected} == expected, (conv, turns)
    assert cv.repair_report(frame.limit(0)).collect() == []


def test_every_short_conversation_is_repaired_within_the_grammar():
    letters = "suax"
    for size in range(5):
        for kinds in product(range(9), repeat=size):
            cost, edits = cv.cheapest_edits(bytes(kinds))
            roles = "".join(letters[k // 2] if e == "K" else e.lower() for k, part in zip(kinds, edits) for e in part if e != "D")
            assert re.fullmatch("(s?(ua)+)?", roles)
            spent = sum(4 if e == "D" else 3 if e in "uaUA" else 0 for e in "".join(edits))
            spent += sum(3 for k, part in zip(kinds, edits) if k % 2 and "D" not in part)
            assert spent == cost
