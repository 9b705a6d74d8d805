"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the stored tables (``combat_logs`` and the parser-run records)
and returns a DataFrame; nothing is collected to the driver.  The DataFrame
functions they wrap live in ``fraylog.operators`` and ``fraylog.plans`` and
can be applied to any DataFrame of the right shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.functions import nested, timeparse
from fraylog.operators import flatten, graph
from fraylog.operators.quality import PLAYER_ROW_EXPECTATIONS, violation_counts
from fraylog.operators.copies import counting_logs
from fraylog.plans import anonymity, approximate, gold, impact, learning, overlaps, pipeline, players, raw_reports, squads
from fraylog.session import new_work_dir, stored
from fraylog.sources import documents, parser_runs, served
from fraylog.sources.tables import read_raw_for_players, read_raw_logs, read_table
from fraylog.schema import trimmed


def _rows(spark: SparkSession, tables_dir: str, *columns: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The named columns of the cleaned player rows (default: all); the scan decodes only what they are made from."""
    columns = columns or tuple(flatten.PLAYER_ENCOUNTER_COLUMNS)
    fields = trimmed(flatten.player_fields(columns), [*carry, "eiLogID", "timeStartStd", "durationMS"])
    return flatten.player_rows(read_raw_logs(spark, tables_dir, fields), list(carry)).select(*carry, *columns)


def _row_keys(spark, tables_dir, *columns) -> DataFrame:
    return _rows(spark, tables_dir, "player_index", *columns, carry=("source_file",))


# ---- flattening -----------------------------------------------------------

def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or pipeline.default_warehouse(spark)


def player_encounters(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the player-encounter table: one cleaned row per player per encounter.

    Both drop expectations are enforced with their violations counted (the
    counts are recorded in the table's tags), every row is stamped with
    ``processed_at``, and the table is written partitioned by encounter date,
    replacing previous contents.  Returns the stored rows without the stamp.
    """
    wh = _warehouse(spark, warehouse)
    pipeline.write_player_encounters(read_raw_for_players(spark, tables_dir), wh)
    return pipeline.read_player_table(spark, wh).select(*flatten.PLAYER_ENCOUNTER_COLUMNS)


def explode_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat identity row per players element, nothing filtered."""
    raw = read_raw_logs(spark, tables_dir, trimmed(["account", "name", "profession", "group"],
                                                   ["source_file", "eiLogID"]))
    return flatten.player_identity(flatten.explode_players(raw, ["source_file", "eiLogID"]))


def _boon_columns(kind: str) -> list[str]:
    return [f"{name}_{kind}" for name, _ in flatten.TRACKED_BOONS]


def buff_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uptime and generation of the five tracked boons per player row."""
    cols = [f"{n}_{k}" for n, _ in flatten.TRACKED_BOONS for k in ("uptime", "generation")]
    return _row_keys(spark, tables_dir, *cols)


def first_stat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-fight defense and damage statistics (element 0 of each stat array) per player row."""
    raw = read_raw_logs(spark, tables_dir, trimmed(["name", "defenses", "dpsAll"], ["source_file", "eiLogID"]))
    kept = (flatten.explode_players(raw, ["source_file", "eiLogID"])
            .filter(F.col("eiLogID").isNotNull() & F.col("p.name").isNotNull()))
    d, a = nested.first(F.col("p.defenses")), nested.first(F.col("p.dpsAll"))
    return kept.select(
        "source_file", F.col("player_index").cast("int").alias("player_index"),
        d["conditionCleanses"].alias("conditions_cleansed"),
        d["conditionCleansesTime"].alias("cleanses_time"),
        d["downCount"].alias("downs"), d["deadCount"].alias("deaths"),
        d["damageTaken"].alias("damage_taken"),
        a["damage"].alias("damage_dealt"), a["powerDamage"].alias("power_damage"),
        a["condiDamage"].alias("condi_damage"), a["dps"].alias("dps"),
        a["actorBreakbarDamage"].alias("breakbar_damage"))


def target_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "target_damage")


def encounter_time_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written date, instant and duration in minutes of every raw log."""
    raw = read_raw_logs(spark, tables_dir, trimmed(None, ["source_file", "timeStartStd", "durationMS"]))
    return raw.select(
        "source_file",
        timeparse.start_date(F.col("timeStartStd")).alias("encounter_date"),
        timeparse.start_instant(F.col("timeStartStd")).alias("encounter_time"),
        timeparse.duration_minutes(F.col("durationMS")).alias("encounter_duration_minutes"))


def cleanse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "conditions_cleansed", "cleanses_per_minute", "damage_prevented")


def damage_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "cleave_pct", "power_damage_pct", "condi_damage_pct")


def survival_cc_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "survival_ratio", "cc_seconds")


def role_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "primary_role")


def build_type_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "build_type")


def row_survivability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_keys(spark, tables_dir, "deaths", "survivability_tier")


def expectation_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per player-row expectation, counted before rows are dropped."""
    raw = read_raw_logs(spark, tables_dir, trimmed(["name"], ["eiLogID"]))
    checked = flatten.explode_players(raw, ["eiLogID"]).select(
        F.col("eiLogID").alias("encounter_id"), F.col("p.name").alias("player_name"))
    return violation_counts(checked, PLAYER_ROW_EXPECTATIONS)


def source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept player rows per raw log file."""
    raw = read_raw_logs(spark, tables_dir, trimmed(["name"], ["source_file", "eiLogID"]))
    named = F.size(F.filter("players", lambda p: p["name"].isNotNull())).cast("bigint")
    counted = (raw.filter(F.col("eiLogID").isNotNull()).select("source_file", "eiLogID", named.alias("named"))
               .filter(F.col("named") > 0))
    # a log stored twice counts as one file
    return counted.groupBy("source_file", "eiLogID").agg(F.sum("named").alias("player_rows"))


# ---- roll-ups ---------------------------------------------------------------

def player_stats_daily(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the daily per-player table (replacing previous contents); returns it."""
    return pipeline.store(gold.player_stats_daily(_rows(spark, tables_dir)),
                          _warehouse(spark, warehouse), "player_stats_daily")


def player_stats_summary(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Build and store the recent-window player summary as of ``as_of`` (default today); returns it."""
    return pipeline.store(gold.player_stats_summary(_rows(spark, tables_dir), as_of),
                          _warehouse(spark, warehouse), "player_stats_summary",
                          {"as_of": str(as_of) if as_of else "today"})


def player_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.player_lifetime_stats(_rows(spark, tables_dir))


def profession_performance(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the daily per-class table (replacing previous contents); returns it."""
    return pipeline.store(gold.profession_performance(_rows(spark, tables_dir)),
                          _warehouse(spark, warehouse), "profession_performance")


def squad_composition(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the daily per-sub-squad table (replacing previous contents); returns it."""
    # stored, because counts and means are each taken from them
    rows = stored(_rows(spark, tables_dir, "encounter_date", "squad_group", "player_name", "primary_role",
                        "encounter_id", "dps", "damage_dealt", "deaths", "stability_uptime", "quickness_uptime",
                        "cleanses_per_minute"), "squad-rows")
    return pipeline.store(gold.squad_composition(rows),
                          _warehouse(spark, warehouse), "squad_composition")


def squad_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "squad_group", "player_name", "primary_role")
    return gold.squad_role_counts(rows)


def encounter_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the per-encounter table (replacing previous contents); returns it."""
    return pipeline.store(gold.encounter_summary(_rows(spark, tables_dir)),
                          _warehouse(spark, warehouse), "encounter_summary")


def daily_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_tiers(_rows(spark, tables_dir, "encounter_date", "player_name", "profession", "dps", "deaths"))


def encounter_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_id", "dps", "deaths", "stability_uptime", "quickness_uptime")
    return gold.encounter_ratings(rows)


def recent_window_filter(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Player rows per date inside the recent window ending at ``as_of`` (default today)."""
    return gold.recent_window_counts(_rows(spark, tables_dir, "encounter_date"), as_of)


# ---- raw-table reports ----------------------------------------------------------

def _raw(spark, tables_dir, player_fields=None, top=()):
    return read_raw_logs(spark, tables_dir, trimmed(player_fields, list(top)))


def duplicate_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.duplicate_log_report(_raw(spark, tables_dir, None, ["source_file", "file_modified", "eiLogID"]))


def raw_data_quality_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validate the raw table and publish the counts as a stored report table; returns it."""
    raw = _raw(spark, tables_dir, ["name", "buffUptimes", "defenses", "dpsAll"],
               ["eiLogID", "timeStartStd", "durationMS"])
    return pipeline.store(raw_reports.raw_data_quality_report(raw), _warehouse(spark, warehouse),
                          "raw_data_quality_report")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.late_arrival_report(_raw(spark, tables_dir, None, ["file_modified", "timeStartStd", "durationMS"]))


def commander_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.commander_activity(
        _raw(spark, tables_dir, ["name"], ["recordedBy", "eiLogID", "timeStartStd", "success"]))


def commander_weekly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commander and week: logs (once per log id), wins, win rate and squad make-up."""
    raw = _raw(spark, tables_dir, ["account", "name", "profession", "group", "buffUptimes", "defenses",
                                   "dpsAll", "dpsTargets"],
               ["source_file", "file_modified", "eiLogID", "recordedBy", "timeStartStd", "durationMS", "success"])
    return raw_reports.commander_weekly_outcomes(raw)


def map_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.map_activity(_raw(spark, tables_dir, ["name"], ["fightName", "durationMS", "success"]))


def encounter_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.encounter_duration_histogram(_raw(spark, tables_dir, None, ["durationMS"]))


def buff_catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.buff_catalog_stats(_raw(spark, tables_dir, ["name", "buffUptimes"], ["eiLogID"]))


def latest_ingested_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.latest_ingested_log(_raw(spark, tables_dir, None, ["source_file", "file_modified", "eiLogID"]))


def encounter_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_reports.encounter_roster(
        _raw(spark, tables_dir, ["name", "profession", "hasCommanderTag"], ["eiLogID"]))


# ---- player analytics -----------------------------------------------------------

def _specs(spark, tables_dir):
    return read_table(spark, tables_dir, "specializations")


def name_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.name_collision_report(_rows(spark, tables_dir, "player_name", "player_account"))


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "player_name", "player_account", "encounter_id")
    return players.daily_active_players(rows)


def player_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_retention_weekly(_rows(spark, tables_dir, "encounter_date", "player_name"))


def top_players_per_profession_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "player_name", "profession", "dps")
    return players.top_players_per_profession_daily(gold.daily_dps(rows))


def player_daily_dps_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "player_name", "profession", "dps")
    return players.player_daily_dps_change(gold.daily_dps(rows))


def player_class_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a player's main class changes from their previous active day."""
    return players.player_class_switches(_rows(spark, tables_dir, "encounter_date", "player_name", "profession"))


def boon_coverage_by_squad(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_id", "squad_group", *_boon_columns("uptime"))
    return players.boon_coverage_by_squad(rows)


def profession_mix_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "profession")
    return players.profession_mix_pivot(rows, _specs(spark, tables_dir))


def class_base_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "profession", "player_name", "dps")
    return players.class_base_performance(rows, _specs(spark, tables_dir))


def role_profession_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.role_profession_cube(_rows(spark, tables_dir, "profession", "primary_role"))


def dps_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.dps_outliers(_rows(spark, tables_dir, "encounter_id", "player_name", "profession", "dps"))


def support_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.support_impact(_rows(spark, tables_dir, "encounter_id", "player_name", "primary_role", "deaths"))


def top_boon_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "player_name", *_boon_columns("generation"))
    return players.top_boon_providers(rows)


# ---- parser runs and uploads ------------------------------------------------------

def run_report_generated_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parser_runs.run_report_generated_file(read_table(spark, tables_dir, "run_reports"))


def newest_output_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parser_runs.newest_output_json(read_table(spark, tables_dir, "output_files"))


def _resolved(spark, tables_dir):
    return parser_runs.resolve_upload_output(read_table(spark, tables_dir, "uploads"),
                                             read_table(spark, tables_dir, "run_reports"),
                                             read_table(spark, tables_dir, "output_files"))


def resolve_upload_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(spark, tables_dir)


def upload_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parser_runs.upload_outcome_daily(read_table(spark, tables_dir, "uploads"), _resolved(spark, tables_dir))


def upload_log_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, ["name"], ["source_file", "eiLogID"])
    return parser_runs.upload_log_lineage(_resolved(spark, tables_dir), raw)


def player_dps_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_dps_trend(_rows(spark, tables_dir, "player_name", "encounter_id", "encounter_time", "dps"))


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_sessions(_rows(spark, tables_dir, "player_name", "encounter_time"))


def rolling_player_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir, "encounter_date", "encounter_id", "player_name", "profession", "dps", "damage_dealt")
    return players.rolling_player_summary_by_day(rows)


# ---- co-play graph ------------------------------------------------------------------

def player_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.player_pairs(_rows(spark, tables_dir, "encounter_id", "player_name"))


def player_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(graph.player_pairs(_rows(spark, tables_dir, "encounter_id", "player_name")))


def coplay_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.weighted_pagerank(graph.player_pairs(_rows(spark, tables_dir, "encounter_id", "player_name")))


# ---- approximate views and samples -----------------------------------------------------

def approx_daily_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_daily_distinct_players(_rows(spark, tables_dir, "encounter_date", "player_name"))


def approx_dps_quantiles_by_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_dps_quantiles_by_profession(_rows(spark, tables_dir, "profession", "dps"))


def approx_heavy_hitter_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_heavy_hitter_players(_rows(spark, tables_dir, "player_name"))


def sampled_encounter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.sampled_encounter_audit(_rows(spark, tables_dir, "encounter_id"))


# ---- landed documents ---------------------------------------------------------------------

def quarantine_bad_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not one JSON object, with the reason."""
    return documents.quarantine(read_table(spark, tables_dir, "log_documents"))


def raw_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf field paths and types of the additive union of all landed documents."""
    return documents.schema_union(read_table(spark, tables_dir, "log_documents"))


# ---- batch flow, served documents ------------------------------------------------------------

def refresh_all_tables(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Build the player-encounter table and the five roll-ups; row count per table.

    Each table replaces its previous contents.
    """
    return pipeline.refresh_all(read_raw_for_players(spark, tables_dir), _warehouse(spark, warehouse), as_of)


def export_served_gold(spark: SparkSession, tables_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Build the tables and export the three served JSON array documents; elements per document.

    Tables and documents lie below ``folder`` (default: the warehouse) under fixed names and replace the earlier ones.
    """
    base = _warehouse(spark, folder)
    pipeline.refresh_all(read_raw_for_players(spark, tables_dir), base, as_of)
    return served.export_served(spark, base, f"{base}/served_documents")


def leaderboard_view(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """People-facing leaderboard from the recent-window summary, in served order."""
    return served.leaderboard(gold.player_stats_summary(_rows(spark, tables_dir), as_of))


# ---- models ----------------------------------------------------------------------------------

def fight_outcome_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Win probability of each later fight from a model trained on earlier fights.

    The model is stored at ``model_path`` (default: ``fight_outcome_model`` in the warehouse), replacing the last one.
    """
    raw = _raw(spark, tables_dir, ["account", "name", "profession", "group", "buffUptimes", "defenses",
                                   "dpsAll", "dpsTargets"],
               ["source_file", "file_modified", "eiLogID", "timeStartStd", "durationMS", "success"])
    return learning.fight_outcome_model(raw, model_path or f"{_warehouse(spark, None)}/fight_outcome_model")


def player_build_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build archetypes: k-means clusters of per-player, per-class average role metrics."""
    return learning.player_build_clusters(
        _rows(spark, tables_dir, "player_name", "profession", *learning.BUILD_METRICS))


# ---- squads ---------------------------------------------------------------------------------

COPY_FIELDS = ["source_file", "file_modified", "eiLogID"]


def player_win_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, encounters, wins and the win rate corrected for squadmates."""
    return impact.player_win_impact(read_raw_logs(spark, tables_dir, trimmed(["name"], [*COPY_FIELDS, "success"])))


def class_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per two classes, win rates of sub-squads with both and with only one of them."""
    fields = trimmed(["name", "group", "profession"], [*COPY_FIELDS, "success"])
    return squads.class_synergy(read_raw_logs(spark, tables_dir, fields))


def encounter_damage_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encounter, the share of damage dealt by its top five players."""
    return squads.damage_concentration(_rows(spark, tables_dir, "encounter_id", "player_name", "damage_dealt"))


def boon_generation_by_subgroup_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encounter, sub-squad and boon, the member who generates most of it."""
    return squads.boon_providers(_rows(spark, tables_dir, "encounter_id", "squad_group", "player_name", *_boon_columns("generation")))


def plan_sub_squads(spark: SparkSession, tables_dir: str, size: int = squads.SUB_SQUAD_SIZE) -> DataFrame:
    """Per commander and member of their latest squad, the member's usual role and a proposed sub-squad."""
    logs = read_raw_logs(spark, tables_dir, trimmed(["name"], [*COPY_FIELDS, "recordedBy", "timeStartStd"]))
    # only names and roles meet the counting logs; the nested entries they are made from are not shuffled
    roles = counting_logs(logs, _rows(spark, tables_dir, "player_name", "primary_role", carry=("source_file",)))
    return squads.plan_sub_squads(logs, roles.select("player_name", "primary_role"), size)


def overlapping_fights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of encounters that overlap in time and share accounts."""
    fields = trimmed(["account"], [*COPY_FIELDS, "timeStartStd", "durationMS"])
    return overlaps.overlapping_fights(read_raw_logs(spark, tables_dir, fields))


def class_shift_by_game_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and game build, whether the same players deal more or less damage than in the build before."""
    fields = trimmed(["name", "profession", "dpsAll"], [*COPY_FIELDS, "gameBuild"])
    return players.class_shift_by_game_build(read_raw_logs(spark, tables_dir, fields))


def publish_anonymous_logs(spark: SparkSession, tables_dir: str, secret: str, folder: str | None = None) -> DataFrame:
    """Write the raw logs under pseudonyms to ``folder`` (default: a new one in the shared work folder) and return
    what each pseudonym did in them."""
    folder = folder or new_work_dir(spark, "published") + "/combat_logs"
    anonymity.anonymous_logs(read_raw_logs(spark, tables_dir), secret).write.mode("overwrite").parquet(folder)
    return anonymity.pseudonym_report(spark.read.parquet(folder))
