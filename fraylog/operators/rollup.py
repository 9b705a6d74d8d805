"""Declarative group-by roll-ups: keys, aggregates, then derived columns.

A roll-up is one hash aggregation (partial aggregation before the shuffle,
final after it) followed by one projection for the columns computed from the
rounded aggregates (ratios and rule labels read the rounded values).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.functions.numeric import mean_half_up, sum_half_up

# Decimal places each player-table measure carries (its row-level rounding).
MEASURE_SCALE = {
    "dps": 0, "damage_dealt": 0, "power_damage": 0, "condi_damage": 0, "target_damage": 0,
    "deaths": 0, "downs": 0, "damage_taken": 0, "damage_prevented": 0, "conditions_cleansed": 0,
    "power_damage_pct": 1, "condi_damage_pct": 1, "cleave_pct": 1,
    "survival_ratio": 2, "cleanses_per_minute": 2, "cc_seconds": 2,
    "stability_uptime": 2, "stability_generation": 2, "resistance_uptime": 2,
    "resistance_generation": 2, "aegis_uptime": 2, "aegis_generation": 2,
    "quickness_uptime": 2, "quickness_generation": 2, "might_uptime": 2, "might_generation": 2,
}


def mean(column: str, places: int, alias: str | None = None) -> Column:
    """Mean over non-NULL values, rounded half-up to ``places`` (exact)."""
    return mean_half_up(F.col(column), MEASURE_SCALE[column], places).alias(alias or f"avg_{column}")


def total(column: str, alias: str | None = None, places: int | None = None) -> Column:
    """Sum, NULL when all values are NULL; optionally rounded half-up."""
    if places is None:
        return F.sum(column).alias(alias or f"total_{column}")
    return sum_half_up(F.col(column), MEASURE_SCALE[column], places).alias(alias or f"total_{column}")


def greatest(column: str) -> Column:
    """Greatest value of the group (strings by code point)."""
    return F.max(column).alias(column)


def greatest_label(column: str, labels: Sequence[str]) -> Column:
    """Greatest value of a label column whose values all come from ``labels``.

    The maximum is taken over each label's position in code-point order and
    decoded afterwards, so the aggregation buffer is a fixed-width integer and
    Spark can use hash aggregation; a plain ``max`` of strings forces a sort
    of every group.  NULLs are skipped as ``max`` skips them.
    """
    ordered = F.array(*[F.lit(v) for v in sorted(labels)])
    position = F.array_position(ordered, F.col(column))
    return F.get(ordered, (F.max(position) - F.lit(1)).cast("int")).alias(column)


def distinct(column: str, alias: str) -> Column:
    """Exact count of distinct non-NULL values."""
    return F.count_distinct(column).alias(alias)


@dataclass(frozen=True)
class Rollup:
    """A roll-up table: group keys, aggregate columns, derived columns.

    ``aggregates`` and ``derived`` are functions returning the columns, so a
    spec can be declared at import time, before any session exists.
    """
    name: str
    description: str
    keys: Sequence[str]
    aggregates: Callable[[], Sequence[Column]]
    derived: Callable[[], Sequence[Column]] = field(default=lambda: ())

    def apply(self, rows: DataFrame) -> DataFrame:
        agg = rows.groupBy(*self.keys).agg(*self.aggregates())
        derived = list(self.derived())
        if not derived:
            return agg
        return agg.select("*", *derived)
