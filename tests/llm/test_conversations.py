"""Conversation repair compared with a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from armature.llm import conversations

SPACE = " \t\n\x0b\x0c\r"


def first_faults(rows):
    """Each (role, text) with its first fault."""
    found = []
    for i, (role, text) in enumerate(rows):
        left = text.rstrip(SPACE)
        fault = "blank" if not left else "duplicate" if (role, text) in rows[:i] else None if left[-1] in ".!?" else "truncated"
        found.append((role, text, fault))
    return found


def best_edits(rows):
    """Cost, letters and repaired turns, best of every way to edit the rows (up to two inserted turns between them)."""

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def go_on(cost, letter, turn, j, state, count):
            rest = best(j, state, count)
            if rest:
                options.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))

        if inserted < 2:
            role = "assistant" if last == "u" else "user"
            go_on(5, "I", [(role, "")], i, role[0], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            go_on(2, "D", [], i + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                wanted = "assistant" if last == "u" else "user"
                if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                    go_on(extra, "K", [(role, text)], i + 1, role[0], 0)
                go_on(1 + extra, "R", [(wanted, text)], i + 1, wanted[0], 0)
        return min(options, default=None)

    return best(0, "", 0)


def made_up(seed):
    """A short conversation with many ties and faults."""
    random.seed(seed)
    roles = ["user", "assistant", "system", "", "agent"] if seed % 3 else ["assistant", "user"]
    texts = ["Yes.", "No!", "cut", " ", "", "End. \n", *[f"Text {i}." for i in range(12)]]
    return [(random.choice(roles), random.choice(texts)) for _ in range(random.randrange(9))]


def test_edits_are_the_cheapest_and_least():
    for seed in range(1500):
        rows = first_faults(made_up(seed))
        search, edits = conversations.Repair(), []
        for role, text, fault in rows:
            edits += search.add({"role": role, "text": text, "fault": fault})
        edits += search.finish()
        cost, letters, turns = best_edits(tuple(rows))
        assert (sum(x.price for x in edits), "".join(x.letter for x in edits)) == (cost, letters), rows
        assert [(x.role, x.row["text"] if x.row else "") for x in edits if x.role is not None] == list(turns)


def test_long_conversations_are_given_out_early():
    search, waiting, given = conversations.Repair(), 0, 0
    for i in range(5000):
        given += len(search.add({"role": ["user", "assistant"][i % 2] if i % 7 else "user", "fault": None, "text": ""}))
        waiting = max(waiting, i + 1 - given)
    assert waiting < 20


def test_report_of_many_conversations(spark):
    given = {i: made_up(i) for i in range(300)}
    rows = [(i, 2 * k if k else None, role or None, text, "x") for i, x in given.items() for k, (role, text) in enumerate(x)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, fault string").repartition(5)
    everyone = spark.createDataFrame([(i,) for i in given], "conv_id int")
    found = {r.conv_id: r for r in conversations.repair_report(everyone, turns).collect()}
    assert found.keys() == given.keys()
    for i, own in given.items():
        faulty, r = first_faults(own), found[i]
        cost, letters, turns = best_edits(tuple(faulty))
        kinds = [x for *_, x in faulty]
        initials = [role[:1] for role, _ in own]
        assert (r.cost, r.audit) == (cost, letters)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == max(0, len(own) - 2)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


def test_no_turns_and_null_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (None, 2, None, None)], "conv_id long, turn long, role string, text string")
    (row,) = conversations.repair_report(turns, turns).collect()
    assert (row.conv_id, row.audit, row.cost, row.blank) == (None, "DD", 4, 1)
    assert conversations.repair_conversations(turns.where("false")).collect() == []
    (row,) = conversations.repair_report(turns, turns.where("false")).collect()
    assert (row.audit, row.cost, row.repaired_sha256) == ("", 0, hashlib.sha256(b"").hexdigest())
