"""Fights that overlap in time although an account took part in both, probably one fight recorded twice.

An interval join per account.  Fights are laid on time grids whose cells are
powers of two, each on the finest grid whose cells are as long as the fight,
so that every fight lies in two cells at most however long it is.  It meets
the fights of its own grid and of every coarser one in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.functions import timeparse
from fraylog.operators.copies import latest_copies
from fraylog.session import stored

# Longest fight that is told apart; keeps start plus length within a 64-bit number.
LONGEST_MS = 1 << 60


def _cell(at: Column, grid: Column) -> Column:
    return F.call_function("shiftright", at, grid)


def _cells(grid: Column) -> Column:
    """Numbers of the one or two cells that a fight covers on a grid at least as coarse as its own."""
    return F.array_distinct(F.array(_cell(F.col("start"), grid), _cell(F.col("last"), grid)))


def overlapping_fights(raw: DataFrame) -> DataFrame:
    """One row per two encounters that share time and at least one account: how many accounts and milliseconds."""
    accounts = F.array_distinct(F.filter(F.transform("players", lambda p: p["account"]), F.isnotnull))
    start = F.unix_millis(timeparse.start_instant(F.col("timeStartStd")))
    length = F.when(F.col("durationMS") > LONGEST_MS, F.lit(LONGEST_MS)).otherwise(F.col("durationMS"))
    fights = (latest_copies(raw, start=start, length=length, accounts=accounts)
              .filter("start is not null and length > 0")
              .select("eiLogID", "start", (F.col("start") + F.col("length") - 1).alias("last"),
                      F.ceil(F.log2("length")).cast("int").alias("grid"), F.explode("accounts").alias("account")))
    fights = stored(fights, "fights")
    grids = [r["grid"] for r in fights.select("grid").distinct().collect()]  # 61 at most
    own = fights.withColumn("cell", F.explode(_cells(F.col("grid"))))
    others = F.filter(F.array(*[F.lit(g) for g in grids] or [F.lit(None).cast("int")]), lambda g: g >= F.col("grid"))
    probes = (fights.withColumn("on", F.explode(others)).withColumn("cell", F.explode(_cells(F.col("on")))).select(
        "account", F.col("on").alias("grid"), "cell", *[F.col(c).alias(f"o_{c}") for c in ("eiLogID", "start", "last", "grid")]))
    begin, end = F.greatest("start", "o_start"), F.least("last", "o_last")
    pairs = own.join(probes, ["account", "grid", "cell"]).filter(
        # on one grid both fights meet both ways; in two common cells they count where the shared time begins
        ((F.col("o_grid") < F.col("grid")) | (F.col("o_eiLogID") < F.col("eiLogID"))) & (F.col("o_eiLogID") != F.col("eiLogID"))
        & (begin <= end) & (_cell(begin, F.col("grid")) == F.col("cell")))
    return pairs.groupBy(F.least("eiLogID", "o_eiLogID").alias("encounter_a"), F.greatest("eiLogID", "o_eiLogID").alias("encounter_b")).agg(
        F.count(F.lit(1)).alias("shared_accounts"), F.first(end - begin + 1).alias("overlap_ms"))
