"""Physical-plan properties that matter at scale, and the read order of stored tables."""

from __future__ import annotations

from fraylog import jobs
from fraylog.operators import flatten
from fraylog.plans import gold, pipeline
from fraylog.sources.tables import read_raw_for_players


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # run once so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_is_narrow_and_reads_only_needed_leaves(spark, sf_tiny):
    plan = _plan(flatten.player_encounters(read_raw_for_players(spark, sf_tiny)))
    assert "Exchange" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line)
    assert "PushedFilters: [IsNotNull(eiLogID), IsNotNull(players)]" in scan
    for unused in ("fightName", "recordedBy", "hasCommanderTag", "success", "parserVersion"):
        assert unused not in scan


def _read_fields(df) -> list[str]:
    """What each scan of the raw logs decodes."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [scans.apply(i).schema().simpleString() for i in range(scans.size())]


def test_player_jobs_decode_only_what_their_columns_are_made_from(spark, sf_tiny):
    expected = {
        jobs.daily_active_players: {"account", "name"},
        jobs.name_collision_report: {"account", "name"},
        jobs.recent_window_filter: {"name"},
        jobs.player_retention_weekly: {"name"},
        jobs.boon_coverage_by_squad: {"name", "group", "buffUptimes"},
        jobs.damage_shares: {"name", "dpsAll", "dpsTargets"},
        jobs.row_survivability: {"name", "defenses"},
        jobs.top_players_per_profession_daily: {"name", "profession", "dpsAll"},
    }
    for job, fields in expected.items():
        scans = _read_fields(job(spark, sf_tiny))
        assert scans
        for scan in scans:
            assert {f for f in flatten.FIELD_COLUMNS if f"{f}:" in scan} == fields, job.__name__


def test_top_k_jobs_limit_each_group_before_the_shuffle(spark, sf_tiny):
    for job in (jobs.top_players_per_profession_daily, jobs.top_boon_providers):
        lines = _plan(job(spark, sf_tiny)).splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line
                        and "encounter_date" in line and "player_name" not in line)
        below = "\n".join(lines[exchange:])
        assert "WindowGroupLimit" in below and "Partial" in below


def test_roll_ups_stay_in_the_jvm_and_hash_aggregate(spark, sf_tiny):
    rows = flatten.player_rows(read_raw_for_players(spark, sf_tiny), [])
    for build in (gold.player_stats_daily, gold.player_stats_summary, gold.profession_performance,
                  gold.squad_composition, gold.encounter_summary):
        plan = _plan(build(rows))
        assert "SortAggregate" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_planning_squads_shuffles_no_nested_entries(spark, sf_tiny):
    plan = jobs.plan_sub_squads(spark, sf_tiny)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join LeftSemi" in line or "Generate" in line and "posexplode" in line]
    assert "Join LeftSemi" in joins[0] and "posexplode" in joins[-1]  # players are taken apart before the join


def test_window_totals_are_spread_over_dates_after_the_last_shuffle(spark, sf_tiny):
    lines = _plan(jobs.rolling_player_summary_by_day(spark, sf_tiny)).splitlines()
    spread = next(i for i, line in enumerate(lines) if "Generate explode(sequence" in line)
    assert not any("Exchange hashpartitioning" in line for line in lines[:spread])


def test_read_views_sort_as_declared(spark, odd_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    pipeline.refresh_all(read_raw_for_players(spark, odd_dir), warehouse, "2024-05-30")
    squads = pipeline.read_view(spark, warehouse, "squad_composition").select(
        "encounter_date", "squad_group").collect()
    keys = [(r["encounter_date"], r["squad_group"]) for r in squads]
    # date descending with NULL dates last, then sub-squad ascending with NULL first
    expected = sorted(keys, key=lambda k: (k[0] is None, -(k[0].toordinal()) if k[0] else 0,
                                           k[1] is not None, k[1] if k[1] is not None else 0))
    assert keys == expected
    summary = [r["avg_dps"] for r in pipeline.read_view(spark, warehouse, "player_stats_summary").collect()]
    present = [v for v in summary if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in summary[len(present):])
