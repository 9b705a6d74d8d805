"""Analytics over the player-encounter rows: activity, rankings, trends, mixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylog.functions.numeric import mean_half_up, rounded_ratio
from fraylog.operators.copies import latest_copies
from fraylog.operators.flatten import TRACKED_BOONS
from fraylog.operators.joins import broadcast_if_small
from fraylog.operators.rollup import mean
from fraylog.session import stored


def name_collision_report(rows: DataFrame) -> DataFrame:
    """Display names used by two or more accounts, with the sorted accounts."""
    pairs = rows.filter(F.col("player_account").isNotNull()).select("player_name", "player_account").distinct()
    return (pairs.groupBy("player_name").agg(
                F.count(F.lit(1)).alias("account_count"),
                F.array_sort(F.collect_list("player_account")).alias("accounts"))
            .filter(F.col("account_count") >= 2))


def daily_active_players(rows: DataFrame) -> DataFrame:
    """Per date: distinct players, accounts and encounters, and rows."""
    return (rows.filter(F.col("encounter_date").isNotNull())
            .groupBy("encounter_date").agg(
                F.count_distinct("player_name").alias("active_players"),
                F.count_distinct("player_account").alias("active_accounts"),
                F.count_distinct("encounter_id").alias("encounters"),
                F.count(F.lit(1)).alias("player_rows")))


def week_start(date: Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", date).cast("date")


def player_retention_weekly(rows: DataFrame) -> DataFrame:
    """Weekly cohorts by first week seen, and how many are active in each later week."""
    active = (rows.filter(F.col("encounter_date").isNotNull())
              .select("player_name", week_start(F.col("encounter_date")).alias("week")).distinct())
    cohorts = active.groupBy("player_name").agg(F.min("week").alias("cohort_week"))
    joined = active.join(cohorts, "player_name")
    weeks_since = (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    return joined.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("players"))


def top_players_per_profession_daily(daily: DataFrame, top: int = 3) -> DataFrame:
    """Daily top players of each class by rounded average DPS; ties share a rank.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so a large class-day only ships its leading rows.
    """
    w = Window.partitionBy("encounter_date", "profession").orderBy(F.desc("avg_dps"))
    ranked = (daily.filter(F.col("avg_dps").isNotNull())
              .select("encounter_date", "profession", "player_name", "avg_dps",
                      F.rank().over(w).alias("rank")))
    return ranked.filter(F.col("rank") <= top)


def player_daily_dps_change(daily: DataFrame) -> DataFrame:
    """Change of daily average DPS from the previous active day of the same player and class."""
    w = Window.partitionBy("player_name", "profession").orderBy("encounter_date")
    dated = daily.filter(F.col("encounter_date").isNotNull())
    return dated.select(
        "player_name", "profession", "encounter_date", "avg_dps",
        F.lag("encounter_date").over(w).alias("prev_encounter_date"),
        (F.col("avg_dps") - F.lag("avg_dps").over(w)).alias("dps_change"))


def player_class_switches(rows: DataFrame) -> DataFrame:
    """Days on which a player's main class differs from the main class of their previous active day.

    A player-day's main class is the class with most of the player's rows
    that day, ties to the smallest name by code point; rows without a date or
    a class are left out.  The ordered scan is partitioned by player over
    player-days (at most one row per calendar day), so a heavy player adds
    days, not rows.
    """
    per_class = (rows.filter(F.col("encounter_date").isNotNull() & F.col("profession").isNotNull())
                 .groupBy("player_name", "encounter_date", "profession").agg(F.count(F.lit(1)).alias("n")))
    main = per_class.groupBy("player_name", "encounter_date").agg(
        F.min_by("profession", F.struct((-F.col("n")).alias("fewer_rows"), F.col("profession"))).alias("profession"))
    w = Window.partitionBy("player_name").orderBy("encounter_date")
    seq = main.select("player_name", "encounter_date", "profession",
                      F.lag("encounter_date").over(w).alias("previous_date"),
                      F.lag("profession").over(w).alias("previous_profession"))
    return (seq.filter(F.col("previous_profession").isNotNull()
                       & (F.col("previous_profession") != F.col("profession")))
            .select("player_name", "encounter_date", "previous_date", "previous_profession", "profession"))


def boon_coverage_by_squad(rows: DataFrame) -> DataFrame:
    """Per encounter and sub-squad: members and mean uptime of each tracked boon."""
    return rows.groupBy("encounter_id", "squad_group").agg(
        F.count(F.lit(1)).alias("members"),
        *[mean(f"{name}_uptime", 1) for name, _ in TRACKED_BOONS])


def _with_base_profession(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows with base_profession and elite of the specialization named like their profession."""
    dim = broadcast_if_small(specs.select(F.col("spec_name"), F.col("profession").alias("base_profession"),
                                          "elite"))
    return rows.join(dim, rows["profession"] == dim["spec_name"], "left").drop("spec_name")


def base_professions(specs: DataFrame) -> list[str]:
    """Base professions of the class list, in the order of their first specialization id.

    The class list is a small fixed dimension; its distinct professions (a
    handful of names) decide the columns of the pivot.
    """
    ordered = specs.groupBy("profession").agg(F.min("spec_id").alias("first_id")).orderBy("first_id")
    return [r["profession"] for r in ordered.collect()]


def profession_mix_pivot(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Daily player rows per base profession, one column per profession plus unknown."""
    names = base_professions(specs)
    based = _with_base_profession(rows.filter(F.col("encounter_date").isNotNull()), specs)
    base = F.col("base_profession")
    counts = [F.count_if(base == F.lit(n)).alias(n.lower()) for n in names]
    return based.groupBy("encounter_date").agg(*counts, F.count_if(base.isNull()).alias("unknown"))


def class_base_performance(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Daily performance per base profession with the elite specialization share."""
    based = _with_base_profession(rows, specs)
    return based.groupBy("encounter_date", "base_profession").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.count_distinct("player_name").alias("unique_players"),
        mean("dps", 0, "avg_dps"),
        F.when(F.col("base_profession").isNotNull(),
               rounded_ratio(F.count_if(F.col("elite")), F.count(F.lit(1)), 4)).alias("elite_share"))


def role_profession_cube(rows: DataFrame) -> DataFrame:
    """Row counts by class and role with both subtotals and the grand total."""
    return rows.cube("profession", "primary_role").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("rows")).select("profession", "primary_role", "grouping_level", "rows")


# Distance from the class mean, in standard deviations, that marks an outlier.
OUTLIER_SIGMAS = 3.0


def dps_outliers(rows: DataFrame) -> DataFrame:
    """Rows whose DPS is three or more sample standard deviations from their class mean.

    The per-class statistics, one row per class, are stored first: the planner
    then sees how small they are and does not shuffle every row by its class.
    """
    valued = rows.filter(F.col("dps").isNotNull())
    stats = (valued.groupBy("profession").agg(
                F.avg("dps").alias("mu"), F.stddev_samp("dps").alias("sd"), F.count(F.lit(1)).alias("n"))
             .filter((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumnRenamed("profession", "class_key"))
    stats = stored(stats, "class-statistics")
    joined = valued.join(stats, valued["profession"].eqNullSafe(stats["class_key"]))
    z = (F.col("dps") - F.col("mu")) / F.col("sd")
    return (joined.filter(F.abs(z) >= OUTLIER_SIGMAS)
            .select("encounter_id", "player_name", "profession", "dps", F.round(z, 2).alias("z")))


def support_impact(rows: DataFrame) -> DataFrame:
    """Encounters and mean deaths by the number of support players in the encounter."""
    support_name = F.when(F.col("primary_role").contains("Support"), F.col("player_name"))
    per_encounter = rows.groupBy("encounter_id").agg(
        F.count_distinct(support_name).alias("support_players"),
        F.avg("deaths").alias("mean_deaths"))
    return per_encounter.groupBy("support_players").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.round(F.avg("mean_deaths"), 2).alias("avg_deaths"))


def top_boon_providers(rows: DataFrame, top: int = 5) -> DataFrame:
    """Daily top providers of each tracked boon by rounded average generation."""
    boons = F.array(*[F.struct(F.lit(name).alias("boon"), F.col(f"{name}_generation").alias("generation"))
                      for name, _ in TRACKED_BOONS])
    per_boon = (rows.filter(F.col("encounter_date").isNotNull())
                .select("encounter_date", "player_name", F.inline(boons)))
    averaged = (per_boon.groupBy("encounter_date", "boon", "player_name")
                .agg(mean_half_up(F.col("generation"), 2, 2).alias("avg_generation"))
                .filter(F.col("avg_generation") > 0))
    w = Window.partitionBy("encounter_date", "boon").orderBy(F.desc("avg_generation"))
    ranked = averaged.select("encounter_date", "boon", "player_name", "avg_generation",
                             F.rank().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= top)


# ---- order-dependent player views ------------------------------------------------------

# Rows in the DPS moving average: the row itself and the ones before it.
TREND_WINDOW_ROWS = 5
# Longest pause (minutes) that still continues a play session.
SESSION_GAP_MINUTES = 30


def player_dps_trend(rows: DataFrame) -> DataFrame:
    """Per player, mean DPS over each encounter and the four before it (rounded to 1 place)."""
    from fraylog.operators import sequence
    timed = (rows.filter(F.col("encounter_time").isNotNull())
             .select("player_name", "encounter_id", F.unix_micros("encounter_time").alias("t_us"), "dps"))
    ordered = sequence.sorted_partitions(
        timed, [F.col("player_name"), F.col("t_us"), F.col("encounter_id"), F.col("dps").asc_nulls_first()])
    schema = "player_name string, encounter_id string, t_us long, dps long, _mean double"
    step = sequence.moving_mean_step("player_name", "dps", TREND_WINDOW_ROWS, 1, ["encounter_id", "t_us"])
    scanned = sequence.scan_with_context(ordered, ["player_name", "encounter_id", "t_us", "dps"],
                                         TREND_WINDOW_ROWS - 1, schema, step)
    return scanned.select("player_name", "encounter_id", F.timestamp_micros("t_us").alias("encounter_time"),
                          "dps", F.col("_mean").alias("dps_moving_avg"))


def player_sessions(rows: DataFrame) -> DataFrame:
    """Play sessions per player: encounters separated by pauses of at most 30 minutes."""
    from fraylog.operators import sequence
    timed = (rows.filter(F.col("encounter_time").isNotNull())
             .select("player_name", F.unix_micros("encounter_time").alias("t_us")))
    ordered = sequence.sorted_partitions(timed, [F.col("player_name"), F.col("t_us")])
    segments = sequence.session_segments(ordered, "player_name", "t_us", SESSION_GAP_MINUTES * 60 * 1_000_000)
    sessions = segments.groupBy("player_name", "start_us").agg(
        F.max("end_us").alias("end_us"), F.sum("rows").alias("encounters"))
    return sessions.select("player_name", F.timestamp_micros("start_us").alias("session_start"),
                           F.timestamp_micros("end_us").alias("session_end"), "encounters")


def rolling_player_summary_by_day(rows: DataFrame, window_days: int = 30) -> DataFrame:
    """For every date with rows, each player's encounters, mean DPS and damage over the preceding window.

    A row enters the running totals of its player and class on its date and
    leaves them when the window has passed.  An encounter seen again before
    that leaves when its next row enters, so it counts once.  Totals stand
    still between two changes and are only then spread over the dates, so
    nothing is shuffled or aggregated per as-of date.
    """
    keys = ["player_name", "profession"]
    # stored, because dates and changes are each taken from it
    dated = stored(rows.filter(F.col("encounter_date").isNotNull()).select(
        "encounter_date", "encounter_id", *keys, "dps", "damage_dealt"), "player-days")
    as_of_dates = dated.select(F.col("encounter_date").alias("as_of")).distinct()

    sums = {"n_rows": F.lit(1), "s_dps": F.coalesce("dps", F.lit(0)), "c_dps": F.col("dps").isNotNull().cast("int"),
            "s_damage": F.coalesce("damage_dealt", F.lit(0)), "c_damage": F.col("damage_dealt").isNotNull().cast("int")}
    daily = dated.groupBy(*keys, "encounter_date").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    past = F.date_add("encounter_date", window_days + 1)
    totals = daily.select(*keys, F.explode(F.array(*[
        F.struct(day.alias("day"), *[(F.col(name) * sign).alias(name) for name in sums], F.lit(0).cast("long").alias("n_enc"))
        for day, sign in ((F.col("encounter_date"), 1), (past, -1))])).alias("c")).select(*keys, "c.*")

    again = F.lead("encounter_date").over(Window.partitionBy(*keys, "encounter_id").orderBy("encounter_date"))
    seen = dated.filter(F.col("encounter_id").isNotNull()).select(*keys, "encounter_date", F.least(past, again).alias("until"))
    encounters = (seen.select(*keys, F.explode(F.array(
        F.struct(F.col("encounter_date").alias("day"), F.lit(1).alias("n_enc")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("n_enc")))).alias("c"))
        .groupBy(*keys, "c.day").agg(F.sum("c.n_enc").alias("n_enc"))
        .select(*keys, "day", *[F.lit(0).cast("long").alias(name) for name in sums], "n_enc"))

    changes = totals.unionByName(encounters).groupBy(*keys, "day").agg(*[F.sum(name).alias(name) for name in (*sums, "n_enc")])
    by_day = Window.partitionBy(*keys).orderBy("day")
    running = changes.select(*keys, "day", F.lead("day").over(by_day).alias("next_day"),
                             *[F.sum(name).over(by_day).alias(name) for name in (*sums, "n_enc")])
    # the last change of a player takes the last row out, so there is a next day wherever rows are left
    spread = running.filter("n_rows > 0").select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("as_of"), *keys, F.col("n_enc").alias("total_encounters"),
        rounded_ratio(F.col("s_dps"), F.col("c_dps"), 0).alias("avg_dps"),
        F.when(F.col("c_damage") > 0, F.col("s_damage")).alias("total_damage_dealt"))
    return spread.join(broadcast_if_small(as_of_dates), "as_of", "left_semi")


def class_shift_by_game_build(raw: DataFrame) -> DataFrame:
    """Per class and game build, how the same players' mean DPS changed from the build before.

    Every player who played the class in both builds weighs the same.
    """
    entries = F.transform("players", lambda p: F.struct(
        p["name"].alias("name"), F.lower(F.trim(p["profession"])).alias("profession"), F.get(p["dpsAll"], 0)["dps"].alias("dps")))
    logs = latest_copies(raw, build=F.col("gameBuild"), entries=entries).filter("build is not null")
    builds = logs.select("build").distinct()
    # a few builds a year, so their order is a small table
    before = broadcast_if_small(builds.select("build", F.lag("build").over(Window.orderBy("build")).alias("previous_build")))
    means = (logs.select("build", F.inline("entries")).filter("name is not null and profession is not null and dps is not null")
             .groupBy("profession", "build", "name").agg(F.avg("dps").alias("dps")))
    old = means.select("profession", F.col("build").alias("previous_build"), "name", F.col("dps").alias("old_dps"))
    both = means.join(before, "build").join(old, ["profession", "previous_build", "name"])
    return both.groupBy("profession", F.col("build").alias("game_build"), "previous_build").agg(
        F.count(F.lit(1)).alias("players"), F.avg("old_dps").alias("dps_before"), F.avg("dps").alias("dps_after"),
        F.count_if(F.col("dps") > F.col("old_dps")).alias("improved"))
