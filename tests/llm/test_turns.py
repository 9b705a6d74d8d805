"""Conversation repair against an exhaustive search over edits, stretches of a long conversation included."""

from __future__ import annotations

import hashlib
import random
import re

from fraylog.llm import turns

SPACE = " \t\n\x0b\f\r"


def faults(rows):
    """Per turn, its sign of fault: x has to go, c is cut off."""
    seen, signs, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        bare = text.strip(SPACE)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        signs.append({"": "", "truncated": "c"}.get(fault, "x"))
    return signs, counts


def cheapest(rows, signs):
    """(cost, audit, mended turns) by trying every edit; of those with the same roles so far, the best one goes on."""

    def grammar(roles):  # a beginning of the wanted form
        return re.fullmatch("s?(ua)*u?", roles)

    ways = {"": {(0, "", ())}}
    for (role, text), sign in [*zip(rows, signs), ((None, None), "end")]:
        inserted = dict(ways)
        for _ in range(2):
            more = {}
            for roles, found in inserted.items():
                for new in ("user", "assistant"):
                    if grammar(roles + new[0]):
                        more.setdefault(roles + new[0], set()).update((c + 2, a + "I", m + ((new, ""),)) for c, a, m in found)
            for roles, found in more.items():
                inserted[roles] = inserted.get(roles, set()) | found
        if sign == "end":
            return min((c, a, m) for roles, found in inserted.items() if re.fullmatch("(s?(ua)+)?", roles) for c, a, m in found)
        ways = {}
        for roles, found in inserted.items():
            options = [(roles, 3, "D", ())]
            if sign != "x":
                cut = sign == "c"
                options += [(roles + role[:1], cut, "K", ((role, text),))] if role else []
                options += [(roles + new[0], 2 + cut, "R", ((new, text),)) for new in ("user", "assistant")]
            for after, cost, edit, turn in options:
                if grammar(after):
                    ways.setdefault(after, set()).update((c + cost, a + edit, m + turn) for c, a, m in found)
        ways = {roles: {min(found)} for roles, found in ways.items()}


def expected(rows):
    signs, counts = faults(rows)
    cost, audit, mended = cheapest(rows, signs)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    text = "\n".join(f"{r}:{t}" for r, t in mended)
    return (counts["blank"], counts["duplicate"], counts["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost,
            audit, hashlib.sha256(text.encode()).hexdigest())


def test_faulty_conversations(spark, monkeypatch):
    monkeypatch.setattr(turns, "STRETCH", 3)
    rng = random.Random(5)
    # made-up turns; texts repeat often, some are blank or cut off
    texts = ["Hello there.", "And then?", "cut off", "", " \n", "Well!  ", "x", "Good."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    talks = {i: [(rng.choice(roles), rng.choice(texts) + (f" {n}." if rng.random() < 0.6 else "")) for n in range(rng.randint(1, 7))]
             for i in range(150)}
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, report string").repartition(3)
    none = spark.createDataFrame([(i,) for i in [*talks, 999, 999]], "conv_id long")
    got = {r["conv_id"]: r for r in turns.repaired_digests(table, none).collect()}
    assert set(got) == {*talks, 999}
    assert tuple(got.pop(999))[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for i, talk in talks.items():
        assert tuple(got[i])[2:] == expected(talk), talk
    mended = {}
    for r in sorted(turns.repaired_turns(table).collect()):
        mended.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for i, talk in talks.items():
        assert tuple(mended.get(i, ())) == cheapest(talk, faults(talk)[0])[2]


def test_missing_values_copies_and_a_long_conversation(spark):
    # made-up turns: no number, no role, no text, no conversation; then one turn over and over, and a long talk
    rows = [("a", None, "user", "Hi."), ("a", 4, None, "Odd."), ("a", 7, "assistant", None), (None, 1, "user", "Lost."),
            *[("b", 2, "user", "Again.")] * 700,
            *[("c", i, "assistant" if i % 2 else "user", f"Line {i}.") for i in range(3000) if i != 1500]]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").repartition(4)
    got = {r["conv_id"]: r for r in turns.repaired_digests(table).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"]["gaps"], got["a"]["blank"], got["a"]["illegal"], got["a"]["cost"]) == (2, 1, 2, 5)
    assert got["a"]["audit"] == "KRD"
    assert (got["b"]["duplicate"], got["b"]["illegal"], got["b"]["cost"]) == (699, 699, 699 * 3 + 2)
    assert got["b"]["audit"] == "K" + "D" * 699 + "I"
    assert (got["c"]["gaps"], got["c"]["illegal"], got["c"]["cost"]) == (1, 1, 2)
    assert got["c"]["audit"] == "K" * 1500 + "I" + "K" * 1499
    assert turns.repaired_digests(table.filter("false")).count() == 0
