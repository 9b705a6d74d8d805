"""Declared schemas of the raw log table.

The raw table keeps every field a parser writes; jobs read it through one of
the trimmed schemas below so the parquet scan only decodes the nested leaves a
job needs (Spark does not prune nested fields reliably through explode and
lambda functions, an explicit read schema always does).
"""

from __future__ import annotations

from pyspark.sql import types as T

BUFF_DATA = T.ArrayType(T.StructType([
    T.StructField("uptime", T.DoubleType()),
    T.StructField("presence", T.DoubleType()),
]))

BUFF_UPTIMES = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("buffData", BUFF_DATA),
]))

DEFENSES = T.ArrayType(T.StructType([
    T.StructField("conditionCleanses", T.LongType()),
    T.StructField("conditionCleansesTime", T.DoubleType()),
    T.StructField("downCount", T.LongType()),
    T.StructField("deadCount", T.LongType()),
    T.StructField("damageTaken", T.LongType()),
]))

DPS_ALL = T.ArrayType(T.StructType([
    T.StructField("damage", T.LongType()),
    T.StructField("powerDamage", T.LongType()),
    T.StructField("condiDamage", T.LongType()),
    T.StructField("dps", T.LongType()),
    T.StructField("actorBreakbarDamage", T.DoubleType()),
]))

DPS_TARGETS = T.ArrayType(T.ArrayType(T.StructType([T.StructField("damage", T.LongType())])))

PLAYER = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("profession", T.StringType()),
    T.StructField("group", T.LongType()),
    T.StructField("hasCommanderTag", T.BooleanType()),
    T.StructField("buffUptimes", BUFF_UPTIMES),
    T.StructField("defenses", DEFENSES),
    T.StructField("dpsAll", DPS_ALL),
    T.StructField("dpsTargets", DPS_TARGETS),
])

# Full raw log table: file columns first, then the document's fields.
RAW_LOG = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("eiLogID", T.StringType()),
    T.StructField("fightName", T.StringType()),
    T.StructField("recordedBy", T.StringType()),
    T.StructField("timeStartStd", T.StringType()),
    T.StructField("timeEndStd", T.StringType()),
    T.StructField("durationMS", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("parserVersion", T.StringType()),
    T.StructField("gameBuild", T.LongType()),
    T.StructField("players", T.ArrayType(PLAYER)),
])

# Document fields only (what one landed JSON file holds).
LOG_DOCUMENT = T.StructType([f for f in RAW_LOG.fields
                             if f.name not in ("source_file", "file_modified", "ingestion_time")])


def trimmed(player_fields: list[str] | None, top_fields: list[str]) -> T.StructType:
    """Raw schema restricted to some top-level and some player fields."""
    fields = [f for f in RAW_LOG.fields if f.name in top_fields]
    if player_fields is not None:
        player = T.StructType([f for f in PLAYER.fields if f.name in player_fields])
        fields.append(T.StructField("players", T.ArrayType(player)))
    return T.StructType(fields)


# What the player-encounter flattening reads.
PLAYER_ROW_INPUT = trimmed(
    ["account", "name", "profession", "group", "buffUptimes", "defenses", "dpsAll", "dpsTargets"],
    ["source_file", "file_modified", "ingestion_time", "eiLogID", "timeStartStd", "durationMS"],
)
