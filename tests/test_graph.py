"""Co-play graph jobs against brute force on made-up memberships."""

from __future__ import annotations

import itertools
import random

import numpy as np

from fraylog.operators import graph


def _rows(spark):
    # made-up encounters: two dense groups, one bridge player, loners and repeated rows
    rng = random.Random(3)
    data = []
    for e in range(60):
        group = ["Ann", "Bo", "Cy", "Di"] if e % 2 else ["Eve", "Fay", "Gus"]
        members = [m for m in group if rng.random() < 0.8]
        if e % 7 == 0:
            members.append("Hal")
        if e < 6:
            members += ["Ann", "Eve"]
        members.append(f"loner{e}")
        data += [(f"e{e}", m) for m in members] + [(f"e{e}", members[0])]
    return spark.createDataFrame(data, "encounter_id string, player_name string"), data


def _brute_pairs(data):
    enc = {}
    for e, m in data:
        enc.setdefault(e, set()).add(m)
    shared = {}
    for names in enc.values():
        for a, b in itertools.combinations(sorted(names), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
    return {k: v for k, v in shared.items() if v >= 5}


def test_pairs_components_rank(spark):
    rows, data = _rows(spark)
    pairs = graph.player_pairs(rows)
    want = _brute_pairs(data)
    assert {(r.player_a, r.player_b): r.shared_encounters for r in pairs.collect()} == want
    # every roster split into buckets of two players: the same pairs, each counted once
    split = graph.player_pairs(rows, roster_block=2)
    assert {(r.player_a, r.player_b): r.shared_encounters for r in split.collect()} == want

    parent = {}
    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in want:
        parent[find(a)] = find(b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    got = {r.player_name: r.community for r in graph.connected_components(pairs).collect()}
    assert got == expected

    nodes = sorted(expected)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), s in want.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = s
    p = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    r = r / r.sum()
    got_rank = {x.player_name: x.rank for x in graph.weighted_pagerank(pairs).collect()}
    for name, i in idx.items():
        assert abs(got_rank[name] - r[i]) <= 1e-6 * r[i]


def test_components_of_a_long_chain_and_separate_parts(spark):
    # made-up graph for the test: a 40-node path numbered out of order, a triangle and a lone edge
    order = list(range(40))
    random.Random(5).shuffle(order)
    names = [f"n{i:03d}" for i in order]
    edges = [(min(a, b), max(a, b)) for a, b in zip(names, names[1:])]
    edges += [("t1", "t2"), ("t2", "t3"), ("t1", "t3"), ("x", "y")]
    pairs = spark.createDataFrame([(a, b, 5) for a, b in edges],
                                  "player_a string, player_b string, shared_encounters bigint")
    got = {r.player_name: r.community for r in graph.connected_components(pairs).collect()}
    assert {got[n] for n in names} == {min(names)}
    assert {got["t1"], got["t2"], got["t3"]} == {"t1"} and got["x"] == got["y"] == "x"
    assert len(got) == 45
