"""Ordered rule tables (first matching rule wins) compiled to CASE columns.

A rule is a list of (column, operator, threshold) tests that must all hold.
A NULL operand makes its test fail, so the row falls through to the next rule
and finally to the default label.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}

Test = tuple[str, str, float]


@dataclass(frozen=True)
class RuleTable:
    output: str
    rules: Sequence[tuple[Sequence[Test], str]]
    default: str

    def labels(self) -> list[str]:
        """Every label the table can give, sorted by code point (the order ``max`` uses)."""
        return sorted({label for _, label in self.rules} | {self.default})

    def column(self, columns: dict[str, Column] | None = None) -> Column:
        """CASE expression; ``columns`` may map input names to expressions."""
        columns = columns or {}
        expr = None
        for tests, label in self.rules:
            cond = None
            for name, op, value in tests:
                c = columns.get(name, F.col(name))
                t = F.coalesce(_OPS[op](c, F.lit(value)), F.lit(False))
                cond = t if cond is None else cond & t
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr.otherwise(F.lit(self.default)).alias(self.output)


# Per player row: the first support threshold reached names the role.
PRIMARY_ROLE = RuleTable("primary_role", [
    ([("stability_generation", ">", 10)], "Stability Support"),
    ([("resistance_generation", ">", 10)], "Condi Support"),
    ([("quickness_generation", ">", 20)], "Quickness Support"),
    ([("might_generation", ">", 15)], "Might Support"),
    ([("cleanses_per_minute", ">=", 15)], "Elite Cleanser"),
    ([("cleave_pct", ">", 50)], "Cleave DPS"),
    ([("cc_seconds", ">=", 8)], "CC Specialist"),
], "DPS")

# Per player row: damage mix.
BUILD_TYPE = RuleTable("build_type", [
    ([("condi_damage_pct", ">", 70)], "Condi"),
    ([("power_damage_pct", ">", 70)], "Power"),
], "Hybrid")

# Per player row: deaths in the encounter.
ROW_SURVIVABILITY = RuleTable("survivability_tier", [
    ([("deaths", "<", 0.5)], "Elite Survivor"),
    ([("deaths", "<", 1.0)], "Strong Survivor"),
    ([("deaths", "<", 2.0)], "Average"),
], "High Risk")

# Per player-day: rounded average DPS and deaths.
PERFORMANCE_TIER = RuleTable("performance_tier", [
    ([("avg_dps", ">=", 15000), ("avg_deaths_per_encounter", "<", 0.5)], "Elite"),
    ([("avg_dps", ">=", 12000), ("avg_deaths_per_encounter", "<", 1.0)], "Advanced"),
    ([("avg_dps", ">=", 8000), ("avg_deaths_per_encounter", "<", 1.5)], "Intermediate"),
], "Beginner")

DAILY_SURVIVABILITY = RuleTable("survivability_tier", [
    ([("avg_deaths_per_encounter", "<", 0.5)], "Excellent"),
    ([("avg_deaths_per_encounter", "<", 1.0)], "Good"),
    ([("avg_deaths_per_encounter", "<", 1.5)], "Fair"),
], "Needs Improvement")

# Per day and sub-squad: rounded share of support players.
SQUAD_BALANCE = RuleTable("squad_balance", [
    ([("support_ratio", ">=", 0.3), ("support_ratio", "<=", 0.5)], "Balanced"),
    ([("support_ratio", "<", 0.3)], "DPS Heavy"),
], "Support Heavy")

# Per encounter: rounded average deaths and DPS.
ENCOUNTER_DIFFICULTY = RuleTable("encounter_difficulty", [
    ([("avg_deaths", "<", 0.5), ("avg_dps", ">", 12000)], "Easy"),
    ([("avg_deaths", "<", 1.0), ("avg_dps", ">", 10000)], "Medium"),
    ([("avg_deaths", "<", 2.0)], "Hard"),
], "Very Hard")

# Per encounter: rounded stability and quickness uptime.
GROUP_COORDINATION = RuleTable("group_coordination", [
    ([("avg_stability_uptime", ">", 60), ("avg_quickness_uptime", ">", 80)], "Excellent"),
    ([("avg_stability_uptime", ">", 40), ("avg_quickness_uptime", ">", 60)], "Good"),
], "Needs Work")
