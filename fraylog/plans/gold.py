"""The five roll-up tables read by dashboards, defined as data.

Every table reads the player-encounter rows.  Means are exact half-up
roundings; ratios and labels are computed from the already rounded means.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylog.functions.numeric import rounded_ratio
from fraylog.functions.rules import (BUILD_TYPE, DAILY_SURVIVABILITY, ENCOUNTER_DIFFICULTY, GROUP_COORDINATION,
                                     PERFORMANCE_TIER, PRIMARY_ROLE, SQUAD_BALANCE)
from fraylog.operators.rollup import Rollup, distinct, greatest, greatest_label, mean, total

# Number of days before the as-of date that the recent window reaches back.
RECENT_WINDOW_DAYS = 30

PLAYER_STATS_DAILY = Rollup(
    name="player_stats_daily",
    description="Daily per-player, per-class damage, survival, support and crowd-control roll-up with tiers",
    keys=("encounter_date", "player_name", "profession"),
    aggregates=lambda: (
        greatest("squad_group"), greatest_label("primary_role", PRIMARY_ROLE.labels()),
        greatest_label("build_type", BUILD_TYPE.labels()),
        distinct("encounter_id", "total_encounters"),
        mean("dps", 0, "avg_dps"),
        total("damage_dealt"),
        mean("damage_dealt", 0, "avg_damage_per_encounter"),
        mean("power_damage_pct", 1), mean("condi_damage_pct", 1), mean("cleave_pct", 1),
        mean("deaths", 2, "avg_deaths_per_encounter"),
        total("deaths"),
        mean("downs", 2, "avg_downs_per_encounter"),
        mean("survival_ratio", 2),
        mean("damage_taken", 0),
        total("damage_taken"),
        mean("damage_prevented", 0),
        mean("stability_uptime", 1), mean("resistance_uptime", 1), mean("aegis_uptime", 1),
        mean("quickness_uptime", 1), mean("might_uptime", 1),
        mean("stability_generation", 1), mean("resistance_generation", 1),
        mean("quickness_generation", 1), mean("might_generation", 1),
        mean("cleanses_per_minute", 1),
        total("conditions_cleansed"),
        mean("conditions_cleansed", 1),
        mean("cc_seconds", 2, "avg_cc_seconds_per_encounter"),
        total("cc_seconds", places=1),
    ),
    derived=lambda: (
        rounded_ratio(F.col("avg_damage_per_encounter"), F.col("avg_damage_taken"), 2).alias("damage_efficiency"),
        PERFORMANCE_TIER.column(),
        DAILY_SURVIVABILITY.column(),
    ),
)

PROFESSION_PERFORMANCE = Rollup(
    name="profession_performance",
    description="Daily per-class roll-up of players, encounters, damage mix, deaths, boons, cleansing and CC",
    keys=("encounter_date", "profession"),
    aggregates=lambda: (
        distinct("player_name", "unique_players"),
        distinct("encounter_id", "total_encounters"),
        mean("dps", 0, "avg_dps"),
        mean("damage_dealt", 0, "avg_damage_dealt"),
        mean("power_damage_pct", 1, "avg_power_pct"),
        mean("condi_damage_pct", 1, "avg_condi_pct"),
        mean("deaths", 2, "avg_deaths"),
        mean("survival_ratio", 2),
        mean("stability_uptime", 1), mean("might_uptime", 1),
        mean("cleanses_per_minute", 1),
        mean("cc_seconds", 2),
    ),
)

ENCOUNTER_KEYS = ("encounter_id", "encounter_date", "encounter_time", "encounter_duration_minutes")

ENCOUNTER_SUMMARY = Rollup(
    name="encounter_summary",
    description="Per-encounter players, classes, damage, deaths, boons and cleansing with ratings",
    keys=ENCOUNTER_KEYS,
    aggregates=lambda: (
        F.count(F.lit(1)).alias("total_players"),
        distinct("profession", "unique_professions"),
        mean("dps", 0, "avg_dps"),
        total("damage_dealt", "total_group_damage"),
        mean("deaths", 2, "avg_deaths"),
        total("deaths"),
        mean("stability_uptime", 1), mean("quickness_uptime", 1),
        mean("cleanses_per_minute", 1),
    ),
    derived=lambda: (ENCOUNTER_DIFFICULTY.column(), GROUP_COORDINATION.column()),
)

def _summary_aggregates():
    return (
        greatest("squad_group"), greatest_label("primary_role", PRIMARY_ROLE.labels()),
        greatest_label("build_type", BUILD_TYPE.labels()),
        F.min("encounter_date").alias("first_encounter_date"),
        F.max("encounter_date").alias("last_encounter_date"),
        distinct("encounter_id", "total_encounters"),
        mean("dps", 0, "avg_dps"),
        total("damage_dealt"),
        mean("deaths", 2, "avg_deaths_per_encounter"),
        mean("survival_ratio", 2),
        mean("stability_uptime", 1), mean("quickness_uptime", 1),
        mean("cleanses_per_minute", 1),
        mean("cc_seconds", 2),
    )


SUMMARY_COLUMNS = [
    "player_name", "profession", "squad_group", "primary_role", "build_type",
    "first_encounter_date", "last_encounter_date", "days_active", "total_encounters",
    "avg_dps", "total_damage_dealt", "avg_deaths_per_encounter", "avg_survival_ratio",
    "avg_stability_uptime", "avg_quickness_uptime", "avg_cleanses_per_minute", "avg_cc_seconds",
]

PLAYER_SUMMARY = Rollup(
    name="player_stats_summary",
    description="Per player and class summary over the recent window ending at the as-of date",
    keys=("player_name", "profession"),
    aggregates=_summary_aggregates,
    derived=lambda: (F.datediff("last_encounter_date", "first_encounter_date").alias("days_active"),),
)

DAILY_COLUMNS = [
    "encounter_date", "player_name", "profession", "squad_group", "primary_role", "build_type",
    "total_encounters", "avg_dps", "total_damage_dealt", "avg_damage_per_encounter",
    "avg_power_damage_pct", "avg_condi_damage_pct", "avg_cleave_pct", "avg_deaths_per_encounter",
    "total_deaths", "avg_downs_per_encounter", "avg_survival_ratio", "avg_damage_taken",
    "total_damage_taken", "avg_damage_prevented", "avg_stability_uptime", "avg_resistance_uptime",
    "avg_aegis_uptime", "avg_quickness_uptime", "avg_might_uptime", "avg_stability_generation",
    "avg_resistance_generation", "avg_quickness_generation", "avg_might_generation",
    "avg_cleanses_per_minute", "total_conditions_cleansed", "avg_conditions_cleansed",
    "avg_cc_seconds_per_encounter", "total_cc_seconds", "damage_efficiency",
    "performance_tier", "survivability_tier",
]


def player_stats_daily(rows: DataFrame) -> DataFrame:
    return PLAYER_STATS_DAILY.apply(rows).select(*DAILY_COLUMNS)


def recent_rows(rows: DataFrame, as_of) -> DataFrame:
    """Rows dated on or after ``as_of`` minus 30 days (31 dates through as_of, and later)."""
    start = F.date_sub(F.lit(as_of).cast("date") if as_of is not None else F.current_date(),
                       RECENT_WINDOW_DAYS)
    return rows.filter(F.col("encounter_date") >= start)


def player_stats_summary(rows: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Recent-window summary; ``as_of`` defaults to today's date."""
    return PLAYER_SUMMARY.apply(recent_rows(rows, as_of)).select(*SUMMARY_COLUMNS)


def player_lifetime_stats(rows: DataFrame) -> DataFrame:
    """The summary over all rows, without a date window."""
    return PLAYER_SUMMARY.apply(rows).select(*SUMMARY_COLUMNS)


def profession_performance(rows: DataFrame) -> DataFrame:
    return PROFESSION_PERFORMANCE.apply(rows)


def squad_role_counts(rows: DataFrame) -> DataFrame:
    """Distinct supports, pure damage dealers and cleansers per day and sub-squad.

    Pre-aggregated per (day, sub-squad, player) into role flags, so the five
    distinct counts of the squad table become plain counts of flags instead of
    five copies of every row.
    """
    keys = ["encounter_date", "squad_group"]
    role = F.col("primary_role")
    per_player = (rows.filter(F.col("player_name").isNotNull())
                  .groupBy(*keys, "player_name").agg(
                      F.max(F.coalesce(role.contains("Support"), F.lit(False))).alias("_support"),
                      F.max(F.coalesce(role == "DPS", F.lit(False))).alias("_dps"),
                      F.max(F.coalesce(role.contains("Cleanser"), F.lit(False))).alias("_cleanser")))
    counts = per_player.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("squad_size"),
        F.count_if("_support").alias("support_count"),
        F.count_if("_dps").alias("dps_count"),
        F.count_if("_cleanser").alias("cleanser_count"))
    ratio = rounded_ratio(F.col("support_count"), F.col("squad_size"), 2)
    return counts.select(*keys, "squad_size", "support_count", "dps_count", "cleanser_count",
                         ratio.alias("support_ratio")).select("*", SQUAD_BALANCE.column())


SQUAD_COLUMNS = [
    "encounter_date", "squad_group", "squad_size", "total_encounters", "support_count", "dps_count",
    "cleanser_count", "avg_dps", "total_squad_damage", "avg_deaths", "avg_stability_uptime",
    "avg_quickness_uptime", "avg_cleanses_per_minute", "support_ratio", "squad_balance",
]


def squad_composition(rows: DataFrame) -> DataFrame:
    """Per day and sub-squad: composition counts joined to the row-level means.

    Both sides are already aggregated to one row per (day, sub-squad); the
    null-safe join matches NULL sub-squads too.
    """
    keys = ["encounter_date", "squad_group"]
    measures = rows.groupBy(*keys).agg(
        distinct("encounter_id", "total_encounters"),
        mean("dps", 0, "avg_dps"),
        total("damage_dealt", "total_squad_damage"),
        mean("deaths", 2, "avg_deaths"),
        mean("stability_uptime", 1), mean("quickness_uptime", 1),
        mean("cleanses_per_minute", 1))
    counts = squad_role_counts(rows)
    cond = [counts[k].eqNullSafe(measures[k]) for k in keys]
    joined = measures.join(counts, cond, "left")
    return joined.select(*[measures[k] for k in keys],
                         *[c for c in SQUAD_COLUMNS if c not in keys])


def encounter_summary(rows: DataFrame) -> DataFrame:
    return ENCOUNTER_SUMMARY.apply(rows)


def daily_dps(rows: DataFrame) -> DataFrame:
    """Rounded mean DPS of each player-day and class, as in the daily table."""
    return rows.groupBy(*PLAYER_STATS_DAILY.keys).agg(mean("dps", 0, "avg_dps"))


def daily_tiers(rows: DataFrame) -> DataFrame:
    """Tiers of each player-day and class, as in the daily table."""
    means = rows.groupBy(*PLAYER_STATS_DAILY.keys).agg(
        mean("dps", 0, "avg_dps"), mean("deaths", 2, "avg_deaths_per_encounter"))
    return means.select("*", PERFORMANCE_TIER.column(), DAILY_SURVIVABILITY.column())


def encounter_ratings(rows: DataFrame) -> DataFrame:
    """Difficulty and coordination per encounter id (one row per id)."""
    agg = rows.groupBy("encounter_id").agg(
        mean("dps", 0, "avg_dps"), mean("deaths", 2, "avg_deaths"),
        mean("stability_uptime", 1), mean("quickness_uptime", 1))
    return agg.select("*", ENCOUNTER_DIFFICULTY.column(), GROUP_COORDINATION.column())


def recent_window_counts(rows: DataFrame, as_of) -> DataFrame:
    """Kept player rows per date inside the recent window."""
    return recent_rows(rows, as_of).groupBy("encounter_date").agg(F.count(F.lit(1)).alias("player_rows"))
