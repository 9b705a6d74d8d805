"""Squad analyses: an exact ridge solution, even sub-squads, and fights of any length that overlap."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraylog import jobs
from fraylog.plans import impact, overlaps

LOGS = "source_file string, file_modified timestamp, eiLogID string, timeStartStd string, durationMS long, success boolean, players array<struct<name:string,account:string>>"
NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_win_impact_is_the_exact_minimum(spark):
    rng = random.Random(1)
    logs, rosters = [], []
    for i in range(120):
        names = ["lead"] * (i % 3 > 0) + rng.sample([f"p{k}" for k in range(25)], rng.randint(1, 8))
        names += ["twin a", "twin b"] if i % 4 == 0 else []
        won = rng.random() < 0.4 + 0.3 * ("p1" in names)
        logs.append((f"f{i}", NOW, f"id{i}", None, None, won, [(n, None) for n in [*names, names[0], None]]))
        rosters.append((set(names), won))
    logs.append(("f0-old", NOW - dt.timedelta(days=1), "id0", None, None, True, [("gone", None)]))
    logs += [("x", NOW, "unknown outcome", None, None, None, [("gone", None)]), ("y", NOW, "empty", None, None, True, [])]
    got = {r["player_name"]: r for r in impact.player_win_impact(spark.createDataFrame(logs, LOGS)).collect()}
    names = sorted(set().union(*(r for r, _ in rosters)))
    x = np.array([[1.0, *(n in r for n in names)] for r, _ in rosters])
    y = np.array([float(w) for _, w in rosters])
    solution = np.linalg.solve(x.T @ x + 10 * np.diag([0, *[1] * len(names)]), x.T @ y)
    assert set(got) == set(names)
    for name, weight in zip(names, solution[1:]):
        assert got[name]["adjusted_win_rate"] == pytest.approx(y.mean() + weight, rel=1e-5)
        assert got[name]["encounters"] == sum(name in r for r, _ in rosters)
        assert got[name]["wins"] == sum(name in r and w for r, w in rosters)
    assert impact.player_win_impact(spark.createDataFrame([], LOGS)).count() == 0


def test_sub_squads_are_even(spark, sf_small):
    squads = defaultdict(list)
    for r in jobs.plan_sub_squads(spark, sf_small).collect():
        squads[r["commander"]].append(r)
    assert squads
    for members in squads.values():
        assert len({m["player_name"] for m in members}) == len(members)
        numbers = range(1, -(-len(members) // 5) + 1)
        for group in [members, *([m for m in members if m["primary_role"] == role] for role in {m["primary_role"] for m in members})]:
            sizes = Counter(m["sub_squad"] for m in group)
            assert set(sizes) <= set(numbers)
            assert max(sizes[n] for n in numbers) - min(sizes[n] for n in numbers) <= 1


def test_fights_of_any_length(spark):
    rng = random.Random(4)
    fights = {}
    for i in range(150):  # one account is in a third of all fights
        start = 1_700_000_000 + rng.randrange(40_000)
        length = rng.choice([1, 999, 1000, 60_000, 1 << 20, 5_000_000, 10 ** 9])
        fights[f"{i:03}"] = (start * 1000, length, {"lead"} if i % 3 == 0 else set(rng.sample("abcdefgh", 2)))
    rows = [(i, NOW, i, dt.datetime.fromtimestamp(s // 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S +00:00"), length, True,
             [(None, a) for a in [*accounts, None]]) for i, (s, length, accounts) in fights.items()]
    rows.append(("huge", NOW, "huge", "2030-01-01 00:00:00 +00:00", 2 ** 63 - 1, True, [(None, "lead")]))
    rows.append(("open", NOW, "open", rows[0][3], None, True, [(None, "lead")]))
    got = {tuple(r) for r in overlaps.overlapping_fights(spark.createDataFrame(rows, LOGS)).collect()}
    wanted = set()
    for a, (s, n, x) in fights.items():
        for b, (t, m, y) in fights.items():
            shared = min(s + n, t + m) - max(s, t)
            if a < b and x & y and shared > 0:
                wanted.add((a, b, len(x & y), shared))
    assert got == wanted
