"""Reports over the raw log table itself (one row per ingested log file)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.functions import timeparse
from fraylog.functions.numeric import rounded_ratio

# Parser-owned files that can land next to logs but are not logs.
NOT_LOG_SUFFIXES = (".deps.json", ".runtimeconfig.json")


def is_log_file(path: Column) -> Column:
    """Path ends in .json but is not one of the parser's own JSON files (case-sensitive)."""
    cond = path.endswith(".json")
    for suffix in NOT_LOG_SUFFIXES:
        cond = cond & ~path.endswith(suffix)
    return F.coalesce(cond, F.lit(False))


def is_empty(arr: Column) -> Column:
    """Array is NULL or has no element (independent of the legacy size-of-NULL setting)."""
    return arr.isNull() | (F.size(arr) == 0)


def player_count(players: Column) -> Column:
    """Number of players elements; NULL when players is NULL."""
    return F.when(players.isNotNull(), F.size(players))


def win_rate(success: Column) -> Column:
    """Aggregate: wins over logs with a known outcome, half-up to 4 places."""
    return rounded_ratio(F.count_if(success), F.count(success), 4)


def duplicate_log_report(raw: DataFrame) -> DataFrame:
    """Log ids carried by two or more files, with first/last arrival and the first file."""
    first = F.min_by(F.col("source_file"), F.struct("file_modified", "source_file"))
    return (raw.filter(F.col("eiLogID").isNotNull())
            .groupBy("eiLogID").agg(
                F.count(F.lit(1)).alias("file_count"),
                F.min("file_modified").alias("first_seen"),
                F.max("file_modified").alias("last_seen"),
                first.alias("first_file"))
            .filter(F.col("file_count") >= 2))


def _check(name: str, scope: str, offending: Column, checked: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), F.lit(scope).alias("scope"),
                    offending.cast("long").alias("offending"), checked.cast("long").alias("checked"))


def raw_data_quality_report(raw: DataFrame) -> DataFrame:
    """Counts of logs and player entries failing each named check (all ten, zeros included).

    Log checks come from one aggregation per log id (which also tells repeated
    ids), player checks from one aggregation over the exploded elements; the
    two single-row results are unioned.
    """
    start_ok = timeparse.start_instant(F.col("timeStartStd")).isNotNull()
    per_id = raw.groupBy("eiLogID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~start_ok).alias("unparseable_start"),
        F.count_if(F.coalesce(F.col("durationMS") <= 0, F.lit(True))).alias("bad_duration"),
        F.count_if(is_empty(F.col("players"))).alias("no_players"))
    n, named = F.col("n"), F.col("eiLogID").isNotNull()
    log_totals = per_id.agg(
        F.sum(n).alias("logs"),
        F.sum(F.when(~named, n).otherwise(0)).alias("null_log_id"),
        F.sum(F.when(named & (n >= 2), n).otherwise(0)).alias("repeated_log_id"),
        F.sum("unparseable_start").alias("unparseable_start"),
        F.sum("bad_duration").alias("bad_duration"),
        F.sum("no_players").alias("no_players"))
    log_checks = log_totals.select(F.inline(F.array(*[
        _check(name, "log", F.coalesce(F.col(name), F.lit(0)), F.coalesce(F.col("logs"), F.lit(0)))
        for name in ("null_log_id", "repeated_log_id", "unparseable_start", "bad_duration", "no_players")])))

    p = F.col("p")
    ids = F.filter(F.transform(p["buffUptimes"], lambda b: b["id"]), lambda i: i.isNotNull())
    untrimmed = p["name"] != F.regexp_replace(p["name"], r"(?U)^\s+|\s+$", "")
    player_totals = raw.select(F.explode("players").alias("p")).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(p["name"].isNull()).alias("null_player_name"),
        F.count_if(F.coalesce(untrimmed, F.lit(False))).alias("untrimmed_name"),
        F.count_if(is_empty(p["defenses"])).alias("missing_defenses"),
        F.count_if(is_empty(p["dpsAll"])).alias("missing_dps_all"),
        F.count_if(F.coalesce(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(False))).alias("repeated_buff_id"))
    player_checks = player_totals.select(F.inline(F.array(*[
        _check(name, "player", F.col(name), F.col("elements"))
        for name in ("null_player_name", "untrimmed_name", "missing_defenses", "missing_dps_all",
                     "repeated_buff_id")])))
    return log_checks.unionByName(player_checks)


def fight_end(raw: DataFrame) -> Column:
    """Instant the fight ended: start instant plus the duration."""
    start = timeparse.start_instant(F.col("timeStartStd"))
    return F.timestamp_micros(F.unix_micros(start) + F.col("durationMS") * F.lit(1000))


DAY_MICROS = 24 * 3600 * 1_000_000


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per fight date: logs, logs arriving over a day after the fight ended, and the worst delay."""
    dated = raw.select(
        timeparse.start_date(F.col("timeStartStd")).alias("encounter_date"),
        (F.unix_micros("file_modified") - F.unix_micros(fight_end(raw))).alias("delay_us"))
    dated = dated.filter(F.col("encounter_date").isNotNull() & F.col("delay_us").isNotNull())
    return dated.groupBy("encounter_date").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("delay_us") > DAY_MICROS).alias("late_logs"),
        rounded_ratio(F.max("delay_us"), F.lit(3600 * 1_000_000), 2).alias("max_delay_hours"))


def commander_activity(raw: DataFrame) -> DataFrame:
    """Per recording commander: logs, distinct encounters, active dates, squad size, win rate."""
    date = timeparse.start_date(F.col("timeStartStd"))
    size = player_count(F.col("players"))
    return raw.groupBy(F.col("recordedBy").alias("recorded_by")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("eiLogID").alias("distinct_encounters"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        rounded_ratio(F.sum(size), F.count(size), 2).alias("avg_players"),
        win_rate(F.col("success")).alias("win_rate"))


def commander_weekly_outcomes(raw: DataFrame) -> DataFrame:
    """Per recording commander and week: logs, wins, win rate and the make-up of the squads led.

    A log delivered again under another file counts once: per log id the
    earliest file (by modification time, then name) is kept.  Squad figures
    pool the kept player rows of the week's logs: average squad size, share
    of support players and mean stability uptime.  Player rows are reduced to
    one row per file before anything is joined, so only narrow per-log rows
    are shuffled.  Weeks start on Monday; logs without a parsed date are left
    out.
    """
    from fraylog.operators import flatten
    players = flatten.player_rows(raw.select("source_file", "eiLogID", "timeStartStd", "durationMS", "players"),
                                  ["source_file"])
    per_file = players.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("squad"),
        F.count_if(F.col("primary_role").contains("Support")).alias("supports"),
        F.sum(F.round(F.col("stability_uptime") * F.lit(100)).cast("long")).alias("stability_centi"),
        F.count("stability_uptime").alias("stability_rows"))
    logs = raw.filter(F.col("eiLogID").isNotNull()).select(
        "source_file", "eiLogID", "recordedBy", "success", "file_modified",
        timeparse.start_date(F.col("timeStartStd")).alias("encounter_date"))
    first_copy = F.min_by(F.struct("source_file", "recordedBy", "success", "encounter_date"),
                          F.struct("file_modified", "source_file"))
    kept = (logs.groupBy("eiLogID").agg(first_copy.alias("log")).select("log.*")
            .filter(F.col("encounter_date").isNotNull()))
    joined = kept.join(per_file, "source_file", "left")
    week = F.date_trunc("week", F.col("encounter_date")).cast("date")
    totals = joined.groupBy(F.col("recordedBy").alias("recorded_by"), week.alias("week")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("success")).alias("wins"),
        F.count("success").alias("known"),
        F.sum(F.coalesce("squad", F.lit(0))).alias("player_rows"),
        F.sum(F.coalesce("supports", F.lit(0))).alias("supports"),
        F.sum("stability_centi").alias("stability_centi"),
        F.sum("stability_rows").alias("stability_rows"))
    return totals.select(
        "recorded_by", "week", "logs", "wins",
        rounded_ratio(F.col("wins"), F.col("known"), 4).alias("win_rate"),
        rounded_ratio(F.col("player_rows"), F.col("logs"), 2).alias("avg_squad_size"),
        rounded_ratio(F.col("supports"), F.col("player_rows"), 4).alias("support_share"),
        rounded_ratio(F.col("stability_centi"), F.col("stability_rows") * F.lit(100), 1).alias("avg_stability_uptime"))


def map_activity(raw: DataFrame) -> DataFrame:
    """Per battle map: logs, player entries, average fight length and win rate."""
    positive = F.when(F.col("durationMS") > 0, F.col("durationMS"))
    return raw.groupBy(F.col("fightName").alias("fight_name")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.sum(F.coalesce(player_count(F.col("players")), F.lit(0))).cast("long").alias("player_entries"),
        rounded_ratio(F.sum(positive), F.count(positive) * F.lit(60000), 2).alias("avg_duration_minutes"),
        win_rate(F.col("success")).alias("win_rate"))


# Fights of this many minutes or longer share the open top bucket.
HISTOGRAM_TOP_MINUTE = 30


def encounter_duration_histogram(raw: DataFrame) -> DataFrame:
    """Logs per whole-minute fight length, with an open top bucket."""
    minutes = F.floor(F.col("durationMS") / F.lit(60000))
    bucket = F.least(minutes, F.lit(HISTOGRAM_TOP_MINUTE)).cast("int")
    return (raw.filter(F.col("durationMS").isNotNull())
            .groupBy(bucket.alias("minute_bucket")).agg(F.count(F.lit(1)).alias("logs")))


def latest_ingested_log(raw: DataFrame) -> DataFrame:
    """The most recently arrived log file (ties to the greatest path); no row when none."""
    latest = F.max_by(F.struct("source_file", "file_modified", "eiLogID"),
                      F.struct("file_modified", "source_file"))
    return (raw.filter(is_log_file(F.col("source_file")))
            .agg(latest.alias("r"))
            .filter(F.col("r").isNotNull())
            .select("r.source_file", "r.file_modified", "r.eiLogID"))


def encounter_roster(raw: DataFrame) -> DataFrame:
    """Per encounter id: sorted distinct players, classes and commanders (pooled across copies)."""
    p = F.col("p")
    members = (raw.filter(F.col("eiLogID").isNotNull())
               .select("eiLogID", F.explode("players").alias("p"))
               .filter(p["name"].isNotNull())
               .select(F.col("eiLogID").alias("encounter_id"), p["name"].alias("name"),
                       p["profession"].alias("profession"),
                       F.when(p["hasCommanderTag"], p["name"]).alias("commander")))
    return members.groupBy("encounter_id").agg(
        F.array_sort(F.collect_set("name")).alias("players"),
        F.array_sort(F.collect_set("profession")).alias("professions"),
        F.array_sort(F.collect_set("commander")).alias("commanders"))


def buff_catalog_stats(raw: DataFrame) -> DataFrame:
    """Per buff id: player rows carrying it and mean uptime/presence of its first entry.

    Repeated ids inside one player's list are resolved inside the row (first
    element wins), so no shuffle is needed before the final aggregation.
    """
    p = F.col("p")
    kept = (raw.filter(F.col("eiLogID").isNotNull())
            .select(F.explode("players").alias("p")).filter(p["name"].isNotNull()))
    buffs = p["buffUptimes"]
    ids = F.array_distinct(F.filter(F.transform(buffs, lambda b: b["id"]), lambda i: i.isNotNull()))
    firsts = F.transform(ids, lambda i: F.get(F.filter(buffs, lambda b: b["id"] == i), 0))
    entries = kept.select(F.explode(firsts).alias("b")).select(
        F.col("b.id").alias("buff_id"), F.get(F.col("b.buffData"), 0).alias("e"))
    # exact means: sums of decimals with six places cannot overflow or drift with order
    up = F.col("e.uptime").cast("decimal(24,6)")
    pres = F.col("e.presence").cast("decimal(24,6)")
    return entries.groupBy("buff_id").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.round(F.avg(up), 2).cast("double").alias("avg_uptime"),
        F.round(F.avg(pres), 2).cast("double").alias("avg_presence"))
