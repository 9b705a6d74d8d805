"""Order-dependent scans against brute force, with one hot player split over many partitions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from fraylog.plans import players


@pytest.fixture()
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _rows(spark):
    # made-up encounter rows: one hot player with most rows, some quiet ones, NULL dps, equal times
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = []
    for name, n in [("Hot Player", 900), ("a quiet one", 7), ("Zed", 40), (" spaced", 3)]:
        t = base
        for i in range(n):
            t = t + dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 90, 600]))
            dps = None if rng.random() < 0.1 else rng.randint(-50, 20000)
            data.append((f"log-{rng.randint(0, 300)}", name, t, dps))
    return spark.createDataFrame(data, "encounter_id string, player_name string, encounter_time timestamp, dps long")


def _half_up(s, c, places):
    if c == 0:
        return None
    t = s * 10 ** places
    q = (2 * abs(t) + c) // (2 * c)
    return (q if t >= 0 else -q) / 10 ** places


def test_moving_average_matches_brute_force(spark, many_partitions):
    rows = _rows(spark)
    got = players.player_dps_trend(rows).toPandas()
    pdf = rows.toPandas()
    pdf["k"] = pdf["dps"].isna().map(lambda x: 0 if x else 1)
    pdf = pdf.sort_values(["player_name", "encounter_time", "encounter_id", "k", "dps"]).reset_index(drop=True)
    want = []
    for _, g in pdf.groupby("player_name", sort=False):
        vals = list(g["dps"])
        for i, (_, r) in enumerate(g.iterrows()):
            window = [v for v in vals[max(0, i - 4): i + 1] if not pd.isna(v)]
            want.append((r["player_name"], r["encounter_id"], r["encounter_time"],
                         None if pd.isna(r["dps"]) else int(r["dps"]), _half_up(int(sum(window)), len(window), 1)))
    norm = lambda t: (t[0], t[1], pd.Timestamp(t[2]).tz_localize(None) if pd.Timestamp(t[2]).tzinfo else pd.Timestamp(t[2]),
                      None if t[3] is None or pd.isna(t[3]) else int(t[3]),
                      None if t[4] is None or pd.isna(t[4]) else t[4])
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(map(norm, got.itertuples(index=False, name=None)), key=key) == sorted(map(norm, want), key=key)


def test_sessions_match_brute_force(spark, many_partitions):
    rows = _rows(spark)
    got = players.player_sessions(rows).toPandas()
    pdf = rows.toPandas().sort_values(["player_name", "encounter_time"])
    want = []
    for name, g in pdf.groupby("player_name"):
        times = list(g["encounter_time"])
        start, prev, n = times[0], times[0], 0
        for t in times:
            if t - prev > pd.Timedelta(minutes=30):
                want.append((name, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((name, start, prev, n))
    norm = lambda t: (t[0], pd.Timestamp(t[1]).tz_localize(None) if pd.Timestamp(t[1]).tzinfo else pd.Timestamp(t[1]),
                      pd.Timestamp(t[2]).tz_localize(None) if pd.Timestamp(t[2]).tzinfo else pd.Timestamp(t[2]), int(t[3]))
    assert sorted(map(norm, got.itertuples(index=False, name=None))) == sorted(map(norm, want))


def test_class_switches_use_the_main_class_of_each_day(spark):
    import datetime as dt

    from fraylog.plans import players
    # made-up player rows for the test: day 2 ties Mesmer/Guardian (smallest name wins), day 3 has no class
    d = [dt.date(2024, 3, i) for i in range(1, 6)]
    rows = spark.createDataFrame(
        [("Ann", d[0], "Mesmer"), ("Ann", d[0], "Mesmer"), ("Ann", d[0], "Guardian"),
         ("Ann", d[1], "Mesmer"), ("Ann", d[1], "Guardian"),
         ("Ann", d[2], None),
         ("Ann", d[3], "Guardian"), ("Ann", d[4], "Mesmer"),
         ("Bo", d[0], "Thief"), ("Bo", None, "Warrior"), ("Bo", d[1], "Thief")],
        "player_name string, encounter_date date, profession string")
    got = sorted(tuple(r) for r in players.player_class_switches(rows).collect())
    assert got == [("Ann", d[1], d[0], "Mesmer", "Guardian"), ("Ann", d[4], d[3], "Guardian", "Mesmer")]
