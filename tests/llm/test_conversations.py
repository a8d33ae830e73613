"""Conversation repair against plain searches, on small made-up conversations."""

import hashlib
import itertools
import random

from salesmart.llm import conversations


def _plain(initials, faults):
    """Every way to edit, as (cost, letters), by states of the pattern; strings compared as such."""
    steps = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]

    def inserted(best):
        best = list(best)
        for _ in range(4):
            for state, ways in enumerate(steps):
                for role, after in ways.items():
                    if role != "s" and best[after]:
                        cost, text = best[after]
                        best[state] = min(best[state] or (10**9, ""), (cost + 3, "I" + text))
        return best

    best = inserted([(0, ""), None, None, (0, "")])
    for initial, fault in reversed(list(zip(initials, faults, strict=True))):
        new = []
        for state, ways in enumerate(steps):
            found = [(best[state][0] + 4, "D" + best[state][1])]
            if fault not in "bd":
                late = 3 if fault == "t" else 0
                found += [(best[a][0] + 3 + late, "R" + best[a][1]) for r, a in ways.items() if r != "s"]
                found += [(best[a][0] + late, "K" + best[a][1]) for r, a in ways.items() if r == initial]
            new.append(min(found))
        best = inserted(new)
    return best[0]


def test_cheapest_edits_equal_a_plain_search(monkeypatch):
    draw = random.Random(3)
    cases = [("", "")]
    cases += [("".join(c), "-" * n) for n in range(1, 5) for c in itertools.product("suax", repeat=n)]
    cases += [("".join(draw.choices("suax", (1, 9, 9, 1), k=n)), "".join(draw.choices("-tbd", (9, 2, 1, 1), k=n))) for n in range(1, 90)]
    for block in (64, 5, 1):
        monkeypatch.setattr(conversations, "BLOCK", block)
        for case in cases:
            assert conversations.cheapest_edits(*case) == _plain(*case), (block, case)


def _report(rows):
    """The report of one conversation's (turn, role, text) rows, without Spark."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.sha256((r[2] or "").encode()).digest()))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    seen, faults = set(), ""
    for _, role, text in rows:
        visible = text.rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not visible else "d" if (role, text) in seen else "-" if visible[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(role[:1] or "-" for _, role, _ in rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = _plain(initials, faults)
    left, kept = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            users = sum(r[:1] != "s" for r, _ in kept)
            kept.append((role if edit == "K" else ("user", "assistant")[users % 2], text))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    )


def _made_up():
    """Invented chat turns, some blank, repeated, cut short, without role, turn or text."""
    draw = random.Random(5)
    found = {None: [(0, "user", "Hi."), (1, "assistant", "Yes.")], -1: [(None, None, None)]}
    for number in range(60):
        rows = []
        for turn in range(draw.choice((1, 3, 8, 150))):
            role = draw.choices(("system", ("user", "assistant")[turn % 2], "tool", None, ""), (1, 30, 1, 1, 1))[0]
            text = draw.choice(("Good.", "What?", "Well", "Ö.\x0b", " \t", "", None, f"No {turn}!", f"So {turn}"))
            rows += [(draw.choice((turn, turn, turn, turn + 1, None)), role, text)] * draw.choice((1, 1, 1, 2))
        found[number] = rows
    found[3].append((9, "user", "long " * 1_000_000 + "."))
    return found


def test_report_and_repaired_rows(spark):
    made_up = _made_up()
    rows = [(c, *row, "extra", 1) for c, turns in made_up.items() for row in turns]
    # "audit" and "conversation" clash with names of the result.
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string, conversation int")
    report = {r[0]: tuple(r)[1:] for r in conversations.repair_report(table.repartition(7)).collect()}
    assert report == {c: _report(turns) for c, turns in made_up.items()}
    plans = conversations.plan_repairs(table)
    repaired = sorted(conversations.repaired_rows(table, plans).where("conversation = 3").collect(), key=lambda r: r.place)
    text = "\n".join(f"{r.role}:{r.text}" for r in repaired)
    assert hashlib.sha256(text.encode()).hexdigest() == report[3][-1]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_report(table).collect() == []
