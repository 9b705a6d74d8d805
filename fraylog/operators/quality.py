"""Named row expectations: count violations, then drop failing rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A named condition every kept row must satisfy (SQL text)."""
    name: str
    condition: str

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


# Rules of the player-encounter table.
PLAYER_ROW_EXPECTATIONS = (
    Expectation("valid_encounter_id", "encounter_id IS NOT NULL"),
    Expectation("valid_player", "player_name IS NOT NULL"),
)


def violation_counts(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per expectation: rule, violations, rows_checked (one pass over ``df``)."""
    aggs = [F.count_if(~e.holds()).alias(f"v{i}") for i, e in enumerate(expectations)]
    totals = df.agg(F.count(F.lit(1)).alias("rows_checked"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(e.name).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, e in enumerate(expectations)
    ]))
    return totals.select(stacked.alias("r"), "rows_checked").select(
        "r.rule", "r.violations", "rows_checked")


def enforce(df: DataFrame, expectations: Sequence[Expectation],
            observation: Observation | None = None) -> DataFrame:
    """Drop rows failing any expectation.

    With an ``Observation`` the per-rule violation counts (and rows checked)
    are collected as a side effect of whatever action runs the result; each
    rule is counted separately, so a row failing two rules counts twice.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_checked"),
                        *[F.count_if(~e.holds()).alias(e.name) for e in expectations])
    keep = None
    for e in expectations:
        keep = e.holds() if keep is None else keep & e.holds()
    return df.filter(keep)
