"""Raw logs -> one row per player per encounter, with metrics and labels.

The whole flattening is narrow (no shuffle): explode the players array, bind
the nested structs each metric reads once, compute the measures, then the
rule labels.  Each stage is one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.functions import nested, timeparse
from fraylog.functions.numeric import round_half_up, safe_ratio
from fraylog.functions.rules import BUILD_TYPE, PRIMARY_ROLE, ROW_SURVIVABILITY
from fraylog.operators.quality import PLAYER_ROW_EXPECTATIONS, enforce
from fraylog.schema import PLAYER

# Boons tracked per player: output name prefix and the parser's buff id.
TRACKED_BOONS = (
    ("stability", 1122),
    ("resistance", 26980),
    ("aegis", 743),
    ("quickness", 1187),
    ("might", 740),
)

# Columns of the player-encounter table, in order.
PLAYER_ENCOUNTER_COLUMNS = [
    "encounter_id", "encounter_date", "encounter_time", "encounter_duration_minutes",
    "player_account", "player_name", "profession", "squad_group",
    "stability_uptime", "stability_generation", "resistance_uptime", "resistance_generation",
    "aegis_uptime", "aegis_generation", "quickness_uptime", "quickness_generation",
    "might_uptime", "might_generation", "conditions_cleansed", "cleanses_per_minute",
    "damage_prevented", "damage_dealt", "power_damage", "condi_damage", "dps",
    "target_damage", "downs", "deaths", "damage_taken", "breakbar_damage", "cc_seconds",
    "cleave_pct", "power_damage_pct", "condi_damage_pct", "survival_ratio",
    "primary_role", "build_type", "survivability_tier",
]

# Parser field of a player -> the table columns made from it.
FIELD_COLUMNS = {
    "account": {"player_account"},
    "name": {"player_name"},
    "profession": {"profession"},
    "group": {"squad_group"},
    "buffUptimes": {f"{name}_{kind}" for name, _ in TRACKED_BOONS for kind in ("uptime", "generation")}
    | {"primary_role"},
    "defenses": {"conditions_cleansed", "cleanses_per_minute", "damage_prevented", "downs", "deaths", "damage_taken",
                 "survival_ratio", "primary_role", "survivability_tier"},
    "dpsAll": {"damage_dealt", "power_damage", "condi_damage", "dps", "breakbar_damage", "cc_seconds", "cleave_pct",
               "power_damage_pct", "condi_damage_pct", "survival_ratio", "primary_role", "build_type"},
    "dpsTargets": {"target_damage", "cleave_pct", "primary_role"},
}


def player_fields(columns: list[str]) -> list[str]:
    """Parser fields of a player that ``columns`` are made from; the name is always one, as rows without it go."""
    return [field for field, made in FIELD_COLUMNS.items() if field == "name" or not made.isdisjoint(columns)]


def explode_players(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per players element; NULL or empty arrays give no row.

    ``player_index`` is the 0-based position; ``p`` the element (NULL for a
    NULL element).  Log-level columns named in ``carry`` ride along.
    """
    carry = carry or []
    return raw.select(*carry, F.posexplode("players").alias("player_index", "p"))


def player_identity(exploded: DataFrame) -> DataFrame:
    """Identity columns of each exploded element, exactly as stored."""
    return exploded.select(
        "source_file", F.col("player_index").cast("int").alias("player_index"),
        F.col("eiLogID").alias("encounter_id"),
        F.col("p.account").alias("player_account"),
        F.col("p.name").alias("player_name"),
        F.col("p.profession").alias("profession"),
        F.col("p.group").alias("squad_group"),
    )


def _log_level(raw: DataFrame, carry: list[str]) -> DataFrame:
    """Stage 0, once per log (before the explode): parse start text and duration."""
    parsed = raw.select(*carry, "eiLogID", "durationMS", "players",
                        timeparse.normalised_start(F.col("timeStartStd")).alias("_iso"))
    instant = timeparse.instant_of(F.col("_iso"))
    timed = parsed.select(*carry, "eiLogID", "durationMS", "players", "_iso", instant.alias("encounter_time"))
    return timed.select(
        *carry, "eiLogID", "players", "encounter_time",
        timeparse.date_of(F.col("_iso"), F.col("encounter_time")).alias("encounter_date"),
        timeparse.duration_minutes(F.col("durationMS")).alias("encounter_duration_minutes"),
        (F.col("durationMS") / F.lit(1000.0)).alias("_seconds"))


def _bound(exploded: DataFrame, carry: list[str]) -> DataFrame:
    """Stage 1: bind each nested struct once (one filter per boon id); fields that were not read are NULL."""
    read = exploded.schema["p"].dataType.names

    def field(name: str) -> Column:
        return F.col(f"p.{name}") if name in read else F.lit(None).cast(PLAYER[name].dataType)

    boon_structs = [
        nested.first(nested.first_with_key(field("buffUptimes"), "id", buff_id)["buffData"]).alias(f"_b_{name}")
        for name, buff_id in TRACKED_BOONS
    ]
    return exploded.select(
        *carry,
        F.col("player_index").cast("int").alias("player_index"),
        F.col("eiLogID").alias("encounter_id"),
        "encounter_date", "encounter_time", "encounter_duration_minutes", "_seconds",
        field("account").alias("player_account"),
        field("name").alias("player_name"),
        field("profession").alias("profession"),
        field("group").alias("squad_group"),
        *boon_structs,
        nested.first(field("defenses")).alias("_d"),
        nested.first(field("dpsAll")).alias("_a"),
        nested.first_of_first(field("dpsTargets"))["damage"].alias("target_damage"),
    )


def _measures(bound: DataFrame, carry: list[str]) -> DataFrame:
    """Stage 2: every measure of the player row."""
    boons: list[Column] = []
    for name, _ in TRACKED_BOONS:
        s = F.col(f"_b_{name}")
        boons.append(round_half_up(F.coalesce(s["uptime"], F.lit(0.0)), 2).alias(f"{name}_uptime"))
        boons.append(round_half_up(F.coalesce(s["presence"], F.lit(0.0)), 2).alias(f"{name}_generation"))
    d, a = F.col("_d"), F.col("_a")
    dealt = a["damage"]
    return bound.select(
        *carry, "player_index", "encounter_id", "encounter_date", "encounter_time",
        "encounter_duration_minutes", "player_account", "player_name", "profession", "squad_group",
        *boons,
        d["conditionCleanses"].alias("conditions_cleansed"),
        round_half_up(safe_ratio(d["conditionCleanses"], F.col("_seconds")) * F.lit(60), 2).alias("cleanses_per_minute"),
        round_half_up(d["conditionCleansesTime"] / F.lit(1000.0) * F.lit(500), 0).alias("damage_prevented"),
        dealt.alias("damage_dealt"),
        a["powerDamage"].alias("power_damage"),
        a["condiDamage"].alias("condi_damage"),
        a["dps"].alias("dps"),
        F.col("target_damage"),
        d["downCount"].alias("downs"),
        d["deadCount"].alias("deaths"),
        d["damageTaken"].alias("damage_taken"),
        a["actorBreakbarDamage"].alias("breakbar_damage"),
        round_half_up(a["actorBreakbarDamage"] / F.lit(150.0), 2).alias("cc_seconds"),
        round_half_up(safe_ratio(dealt - F.col("target_damage"), dealt) * F.lit(100), 1).alias("cleave_pct"),
        round_half_up(safe_ratio(a["powerDamage"], dealt) * F.lit(100), 1).alias("power_damage_pct"),
        round_half_up(safe_ratio(a["condiDamage"], dealt) * F.lit(100), 1).alias("condi_damage_pct"),
        round_half_up(safe_ratio(dealt, d["damageTaken"]), 2).alias("survival_ratio"),
    )


def player_metrics(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """All player rows with measures and labels, before expectations.

    ``raw`` needs eiLogID, timeStartStd, durationMS, players and the columns
    in ``carry`` (default: source_file).  Output: ``carry`` + player_index +
    the table columns.
    """
    carry = list(carry if carry is not None else ["source_file"])
    logs = _log_level(raw, carry)
    exploded = explode_players(logs, carry + ["eiLogID", "encounter_date", "encounter_time",
                                              "encounter_duration_minutes", "_seconds"])
    measured = _measures(_bound(exploded, carry), carry)
    return measured.select(
        "*", PRIMARY_ROLE.column(), BUILD_TYPE.column(), ROW_SURVIVABILITY.column())


def player_rows(raw: DataFrame, carry: list[str] | None = None, observation=None) -> DataFrame:
    """Cleaned player rows: ``player_metrics`` with the table's expectations enforced."""
    return enforce(player_metrics(raw, carry), PLAYER_ROW_EXPECTATIONS, observation)


def player_encounters(raw: DataFrame, observation=None) -> DataFrame:
    """The player-encounter table's columns (no lineage, no processing stamp)."""
    return player_rows(raw, [], observation).select(*PLAYER_ENCOUNTER_COLUMNS)
