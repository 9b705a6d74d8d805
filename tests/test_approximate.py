"""Approximate jobs checked against exact answers within their stated error laws."""

from __future__ import annotations

import math

import pandas as pd

from fraylog import jobs
from fraylog.operators.flatten import player_rows
from fraylog.sources.tables import read_raw_for_players


def _exact(spark, tables):
    return player_rows(read_raw_for_players(spark, tables), []).toPandas()


def test_distinct_players_within_five_percent(spark, sf_small):
    rows = _exact(spark, sf_small)
    exact = rows.dropna(subset=["encounter_date"]).groupby("encounter_date")["player_name"].nunique()
    got = jobs.approx_daily_distinct_players(spark, sf_small).toPandas().set_index("encounter_date")["approx_players"]
    assert set(got.index) == set(exact.index)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    rows = _exact(spark, odd_dir).dropna(subset=["dps"])
    got = jobs.approx_dps_quantiles_by_profession(spark, odd_dir).toPandas()
    assert len(got) == rows["profession"].nunique(dropna=False)
    for _, r in got.iterrows():
        grp = rows[rows["profession"].isna()] if pd.isna(r["profession"]) else rows[rows["profession"] == r["profession"]]
        values = sorted(grp["dps"].astype(int))
        n = len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions, (col, r[col])
            slack = max(1, 0.01 * n)
            assert any(abs(p - q * n) <= slack for p in positions) or \
                (min(positions) - slack <= q * n <= max(positions) + slack)


def test_heavy_hitters(spark, sf_small):
    rows = _exact(spark, sf_small)
    n = len(rows)
    counts = rows["player_name"].value_counts()
    got = jobs.approx_heavy_hitter_players(spark, sf_small).toPandas().set_index("player_name")["approx_rows"]
    for name, c in counts.items():
        if c >= 0.005 * n:
            assert name in got.index
        if c < 0.0025 * n:
            assert name not in got.index
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_audit_sample_whole_and_reproducible(spark, sf_small):
    rows = _exact(spark, sf_small)
    sizes = rows.groupby("encounter_id").size()
    first = jobs.sampled_encounter_audit(spark, sf_small).toPandas()
    again = jobs.sampled_encounter_audit(spark, sf_small).toPandas()
    assert sorted(first["encounter_id"]) == sorted(again["encounter_id"])
    total = len(sizes)
    assert abs(len(first) - 0.1 * total) <= 4 * math.sqrt(0.09 * total) + 1
    for _, r in first.iterrows():
        assert r["player_rows"] == sizes[r["encounter_id"]]
