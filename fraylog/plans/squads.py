"""What squads are made of: synergy of classes, reliance on a few players, boon providers, and proposed sub-squads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraylog.functions import timeparse
from fraylog.operators.copies import latest_copies
from fraylog.operators.flatten import TRACKED_BOONS

TOP_PLAYERS = 5
SUB_SQUAD_SIZE = 5


def class_synergy(raw: DataFrame) -> DataFrame:
    """For each two classes found in one sub-squad: how often fights are won with both, and with only one of them.

    Sub-squads with exactly one of two classes are those with the first plus
    those with the second less twice those with both, so absent pairs are
    never listed.
    """
    member = F.struct(F.col("p.group").alias("group"), F.lower(F.trim("p.profession")).alias("profession"))
    logs = latest_copies(raw, success=F.col("success"), players=F.transform(
        "players", lambda p: F.struct(p["name"].alias("name"), p["group"].alias("group"), p["profession"].alias("profession"))))
    members = (logs.filter("success is not null").select("eiLogID", F.col("success").cast("long").alias("won"), F.explode("players").alias("p"))
               .filter("p.name is not null and p.group is not null").select("eiLogID", "won", member.alias("m")))
    squads = (members.groupBy("eiLogID", "won", "m.group")
              .agg(F.sort_array(F.collect_set("m.profession")).alias("classes")).select("won", "classes"))
    counts = [F.count(F.lit(1)).alias("n"), F.sum("won").alias("wins")]
    single = squads.select("won", F.explode("classes").alias("c")).groupBy("c").agg(*counts)
    pairs = F.flatten(F.transform("classes", lambda a, i: F.transform(
        F.slice("classes", i + 2, F.size("classes")), lambda b: F.struct(a.alias("class_a"), b.alias("class_b")))))
    both = squads.select("won", F.explode(pairs).alias("pair")).groupBy("pair.class_a", "pair.class_b").agg(*counts)
    a, b = (single.select(F.col("c").alias(f"class_{x}"), F.col("n").alias(f"n_{x}"), F.col("wins").alias(f"wins_{x}")) for x in "ab")
    apart, won_apart = (F.col(f"{c}_a") + F.col(f"{c}_b") - 2 * F.col(c) for c in ("n", "wins"))
    return both.join(a, "class_a").join(b, "class_b").select(
        "class_a", "class_b", F.col("n").alias("together"), (F.col("wins") / F.col("n")).alias("win_rate_together"),
        apart.alias("apart"), F.try_divide(won_apart, apart).alias("win_rate_apart"))


def damage_concentration(rows: DataFrame, top: int = TOP_PLAYERS) -> DataFrame:
    """Per encounter, the share of the group's damage that its ``top`` players deal.

    The ranking drops all but the leading players of each encounter before
    anything is shuffled for it, however large the squad.
    """
    players = rows.groupBy("encounter_id", "player_name").agg(F.sum("damage_dealt").alias("damage"))
    totals = players.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("players"), F.sum("damage").alias("group_damage"))
    place = F.row_number().over(Window.partitionBy("encounter_id").orderBy(F.desc("dealt")))
    leading = (players.select("encounter_id", F.coalesce("damage", F.lit(0)).alias("dealt")).withColumn("place", place)
               .filter(F.col("place") <= top).groupBy("encounter_id").agg(F.sum("dealt").alias("leading")))
    return totals.join(leading, "encounter_id").select(
        "encounter_id", "players", "group_damage", F.try_divide("leading", "group_damage").alias("top_five_share"))


def boon_providers(rows: DataFrame) -> DataFrame:
    """Per encounter, sub-squad and tracked boon: who generates most of it, and what share of the whole."""
    made = F.array(*[F.struct(F.lit(name).alias("boon"), F.col(f"{name}_generation").alias("generation")) for name, _ in TRACKED_BOONS])
    keys = ["encounter_id", "squad_group", "boon"]
    members = (rows.select("encounter_id", "squad_group", "player_name", F.explode(made).alias("b"))
               .groupBy("encounter_id", "squad_group", F.col("b.boon").alias("boon"), "player_name")
               .agg(F.round(F.sum("b.generation"), 2).alias("generation")))
    first = F.min(F.struct((-F.col("generation")).alias("less"), F.col("player_name").alias("name")))
    found = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"), F.sum("generation").alias("whole"), first.alias("first"))
    return found.select(*keys, "members", F.when(F.col("whole") > 0, F.col("first.name")).alias("top_member"),
                        F.when(F.col("whole") > 0, -F.col("first.less") / F.col("whole")).alias("top_share"))


def plan_sub_squads(raw: DataFrame, roles: DataFrame, size: int = SUB_SQUAD_SIZE) -> DataFrame:
    """Sub-squads for each commander's latest squad, with every role spread evenly.

    ``roles`` has one row per players element of a counting log: player_name
    and primary_role.  A player's role is the one they had most often.
    """
    usual = (roles.groupBy("player_name", "primary_role").count().groupBy("player_name")
             .agg(F.min(F.struct((-F.col("count")).alias("less"), F.col("primary_role").alias("role"))).alias("r"))
             .select("player_name", F.col("r.role").alias("primary_role")))
    names = F.array_distinct(F.filter(F.transform("players", lambda p: p["name"]), F.isnotnull))
    logs = latest_copies(raw, commander=F.col("recordedBy"), at=timeparse.start_instant(F.col("timeStartStd")), names=names)
    squads = (logs.filter("commander is not null and at is not null and size(names) > 0").groupBy("commander")
              .agg(F.max_by("names", F.struct("at", "eiLogID")).alias("names")))
    members = (squads.select("commander", F.ceil(F.size("names") / F.lit(size)).cast("int").alias("squads"), F.explode("names").alias("player_name"))
               .join(usual, "player_name"))
    # members dealt in turn, role after role, differ by one at most in number and in each role
    turn = F.row_number().over(Window.partitionBy("commander").orderBy("primary_role", "player_name")) - 1
    return members.select("commander", "player_name", "primary_role", (turn % F.col("squads") + 1).cast("int").alias("sub_squad"))
