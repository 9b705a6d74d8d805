"""fraylog: analytics over group-combat logs, built on Spark DataFrames.

Raw parser logs (one nested JSON document per fight) are flattened into one
row per player per encounter, scored with damage, survival, support and
crowd-control metrics plus rule-based labels, and rolled up into daily,
recent-window, class, squad and per-encounter tables.  Everything is a plain
DataFrame transformation, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["session", "schema", "jobs"]
