"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each ``.sql`` file lies beside the code of the job it checks and reads the
stored tables under their own names (``combat_logs``, ``uploads``, ...).
Files may also read derived relations that ``reference_query`` defines
first, all computed independently of Spark:

* ``parsed_logs``: raw logs with the parsed start date and instant,
* ``player_encounters``: the player rows after both drop expectations,
* ``player_stats_daily``: the daily player roll-up,
* ``player_stats_summary``: the recent-window summary as of 2024-05-30,
* ``reported_files``, ``newest_json_files``: per parser run, the reported and the newest JSON file,
* ``upload_outputs``: per upload, the resolved status and JSON path.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(folder: str, name: str) -> str:
    with open(os.path.join(_HERE, folder, name + ".sql")) as f:
        return f.read()


def player_rows_sql() -> str:
    """All player rows with measures and labels, before the drop expectations."""
    return _read("operators", "player_rows")


def kept_player_rows_sql() -> str:
    """Player rows after both drop expectations."""
    return (f"SELECT * FROM ({player_rows_sql()}) "
            "WHERE encounter_id IS NOT NULL AND player_name IS NOT NULL")


def with_inputs(sql: str) -> str:
    """Wrap a query so the derived relations it may read are defined first."""
    return (f"WITH parsed_logs AS ({_read('operators', 'parsed_logs')}),\n"
            f"player_encounters AS ({kept_player_rows_sql()}),\n"
            f"player_stats_daily AS ({_read('plans', 'player_stats_daily')}),\n"
            f"player_stats_summary AS ({_read('plans', 'player_stats_summary')}),\n"
            f"reported_files AS ({_read('sources', 'run_report_generated_file')}),\n"
            f"newest_json_files AS ({_read('sources', 'newest_output_json')}),\n"
            f"upload_outputs AS ({_read('sources', 'resolve_upload_output')})\n"
            f"SELECT * FROM ({sql}) reference_result")


# Per-row metric families: columns selected from the kept player rows by file and position.
ROW_FAMILIES = {
    "buff_lookup": ["stability_uptime", "stability_generation", "resistance_uptime",
                    "resistance_generation", "aegis_uptime", "aegis_generation", "quickness_uptime",
                    "quickness_generation", "might_uptime", "might_generation"],
    "target_damage": ["target_damage"],
    "cleanse_metrics": ["conditions_cleansed", "cleanses_per_minute", "damage_prevented"],
    "damage_shares": ["cleave_pct", "power_damage_pct", "condi_damage_pct"],
    "survival_cc_metrics": ["survival_ratio", "cc_seconds"],
    "role_classification": ["primary_role"],
    "build_type_classification": ["build_type"],
    "row_survivability": ["deaths", "survivability_tier"],
}

# Queries whose SQL is a file of its own: name -> folder of the file.
SQL_FILES = {
    "player_stats_daily": "plans", "daily_tiers": "plans", "player_stats_summary": "plans",
    "player_lifetime_stats": "plans", "profession_performance": "plans", "squad_role_counts": "plans",
    "squad_composition": "plans", "encounter_summary": "plans", "encounter_ratings": "plans",
    "recent_window_filter": "plans", "duplicate_log_report": "plans", "raw_data_quality_report": "plans",
    "late_arrival_report": "plans", "commander_activity": "plans", "map_activity": "plans",
    "encounter_duration_histogram": "plans", "buff_catalog_stats": "plans", "latest_ingested_log": "plans",
    "encounter_roster": "plans", "name_collision_report": "plans", "daily_active_players": "plans",
    "player_retention_weekly": "plans", "player_daily_dps_change": "plans",
    "top_players_per_profession_daily": "plans", "boon_coverage_by_squad": "plans",
    "profession_mix_pivot": "plans", "class_base_performance": "plans", "role_profession_cube": "plans",
    "dps_outliers": "plans", "support_impact": "plans", "top_boon_providers": "plans",
    "player_dps_trend": "plans", "player_sessions": "plans", "rolling_player_summary_by_day": "plans",
    "player_pairs": "operators", "stream_daily_log_counts": "plans", "stream_dedup_logs": "plans",
    "refresh_all_tables": "plans", "export_served_gold": "sources", "leaderboard_view": "sources",
    "quarantine_bad_log_files": "sources",
    "run_report_generated_file": "sources", "newest_output_json": "sources",
    "resolve_upload_output": "sources", "upload_outcome_daily": "sources", "upload_log_lineage": "sources",
    "player_class_switches": "plans", "commander_weekly_outcomes": "plans",
    "class_synergy": "plans", "encounter_damage_concentration": "plans",
    "boon_generation_by_subgroup_position": "plans", "overlapping_fights": "plans",
    "class_shift_by_game_build": "plans",
}


def _inline(name: str) -> str | None:
    from fraylog.operators.flatten import PLAYER_ENCOUNTER_COLUMNS
    rows = player_rows_sql()
    if name in ROW_FAMILIES:
        return f"SELECT source_file, player_index, {', '.join(ROW_FAMILIES[name])} FROM player_encounters"
    if name == "stream_encounter_summary_upsert":
        return _read("plans", "encounter_summary")
    if name in ("player_encounters", "stream_player_encounters"):
        return f"SELECT {', '.join(PLAYER_ENCOUNTER_COLUMNS)} FROM player_encounters"
    if name == "expectation_violation_counts":
        return (f"SELECT 'valid_encounter_id' AS rule, count(*) FILTER (WHERE encounter_id IS NULL) AS violations, "
                f"count(*) AS rows_checked FROM ({rows}) all_rows "
                f"UNION ALL SELECT 'valid_player', count(*) FILTER (WHERE player_name IS NULL), count(*) "
                f"FROM ({rows}) all_rows")
    if name == "source_lineage":
        return ("SELECT source_file, any_value(encounter_id) AS eiLogID, count(*) AS player_rows "
                "FROM player_encounters GROUP BY source_file")
    if name == "explode_players":
        return ("SELECT source_file, CAST(i AS INTEGER) AS player_index, eiLogID AS encounter_id, "
                "players[i + 1].account AS player_account, players[i + 1].name AS player_name, "
                "players[i + 1].profession AS profession, players[i + 1].\"group\" AS squad_group "
                "FROM (SELECT *, unnest(range(len(players))) AS i FROM combat_logs) x")
    if name == "encounter_time_parsing":
        return ("SELECT source_file, encounter_date, encounter_time, durationMS / 60000.0 AS encounter_duration_minutes "
                "FROM parsed_logs")
    if name == "first_stat_fields":
        return ("SELECT source_file, CAST(i AS INTEGER) AS player_index, d.conditionCleanses AS conditions_cleansed, "
                "d.conditionCleansesTime AS cleanses_time, d.downCount AS downs, d.deadCount AS deaths, "
                "d.damageTaken AS damage_taken, a.damage AS damage_dealt, a.powerDamage AS power_damage, "
                "a.condiDamage AS condi_damage, a.dps AS dps, a.actorBreakbarDamage AS breakbar_damage "
                "FROM (SELECT source_file, i, players[i + 1].defenses[1] AS d, players[i + 1].dpsAll[1] AS a "
                "FROM (SELECT *, unnest(range(len(players))) AS i FROM combat_logs) x "
                "WHERE eiLogID IS NOT NULL AND players[i + 1].name IS NOT NULL) y")
    return None


def reference_query(name: str) -> str | None:
    """Complete DuckDB query for a job, or None when no reference exists."""
    inline = _inline(name)
    if inline is not None:
        return with_inputs(inline)
    folder = SQL_FILES.get(name)
    if folder is None:
        return None
    return with_inputs(_read(folder, name))


def reference_names() -> list[str]:
    names = list(ROW_FAMILIES) + list(SQL_FILES)
    names += ["player_encounters", "expectation_violation_counts", "source_lineage", "explode_players",
              "encounter_time_parsing", "first_stat_fields", "stream_player_encounters",
              "stream_encounter_summary_upsert"]
    return names
