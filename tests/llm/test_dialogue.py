"""Conversation repair against a search of all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pandas as pd

from parcelkit.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost int"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Try every action for every turn with up to two insertions at each place."""
    seen, options = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        bad = not visible or (role, text) in seen
        seen.add((role, text))
        extra = 0 if bad or visible[-1] in ".!?" else 3
        here = [(4, "D", None)]
        if not bad:
            here += [(extra, "K", (role, text)), (extra + 3, "R", ("user", text)), (extra + 3, "R", ("assistant", text))]
        options.append(here)
    inserts = [()] + [tuple((3, "I", (r, "")) for r in roles) for n in (1, 2) for roles in itertools.product(("user", "assistant"), repeat=n)]
    found = []
    places = len(turns) + 1
    for actions in itertools.product(*options):
        for added in itertools.product(inserts, repeat=places):
            plan = [a for i in range(places) for a in (*added[i], *actions[i : i + 1])]
            kept = [line for _, _, line in plan if line]
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in kept)):
                found.append((sum(c for c, _, _ in plan), "".join(a for _, a, _ in plan), [f"{r}:{t}" for r, t in kept]))
    return min(found)


def test_repair_is_the_cheapest(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Yes.", "No!", "and then", " \n", "Why?  \n", "é."]
    talks = {i: [(rng.choice(roles[:3] if i % 4 else roles), rng.choice(texts)) for _ in range(i % 4)] for i in range(60)}
    rows = [(c, t, role, text, "x", 1) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    got = {r.conv_id: r for r in dialogue.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(got) == {c for c, talk in talks.items() if talk}
    for c, row in got.items():
        cost, audit, lines = cheapest(talks[c])
        assert (row.cost, row.audit) == (cost, audit), talks[c]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_gaps_and_missing_values(spark):
    rows = [
        (1, 5, "assistant", "Fine.", None, None), (1, 2, "user", "How are you?", None, None), (1, 2, "user", "How are you?", None, None),
        (1, None, None, None, None, None), (2, None, "user", "Hi.", None, None),
    ]
    got = {r.conv_id: r for r in dialogue.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (2, 1, 1, 0, 2)
    assert (got[1].audit, got[1].cost) == ("DKDK", 8)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "KI", 3)
    assert dialogue.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repaired_turns_are_sound_and_keep_their_texts(spark):
    rows = [(1, 0, "system", "Be kind.", "", 0), (1, 1, "assistant", "Hello.", "", 0), (1, 2, "user", "Bye.", "", 0)]
    turns = dialogue.judged_turns(spark.createDataFrame(rows, SCHEMA))
    got = [(r.action, r.role, r.text) for r in dialogue.repair(turns).orderBy("step").collect()]
    assert got == [
        ("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", ""),
    ]


def test_long_conversations_stream():
    n = 50_000
    batch = pd.DataFrame({"_conv": 7, "initial": ["a", "u"] * 500, "fault": None})
    edits = pd.concat(dialogue.find_edits(batch for _ in range(n // 1000)))
    assert "".join(edits.action) == "I" + "K" * n + "I"
    assert set(edits.cost) == {6}
