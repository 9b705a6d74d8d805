"""Approximate dashboards over very large player-row volumes, and reproducible audit samples.

All of these aggregate in one pass with mergeable sketches (HyperLogLog,
quantile summaries, frequent items), so partitions are summarised before the
shuffle and only small sketches travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile-summary accuracy: rank error is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Heavy hitters: names with at least this share of rows must be found ...
HEAVY_SHARE = 0.005
# ... names below this share must not be reported; the cut-off sits between the two.
LIGHT_SHARE = 0.0025
# Counters kept by the frequent-items sketch (its count error is a few rows per 10^5).
TRACKED_ITEMS = 100_000


def approx_daily_distinct_players(rows: DataFrame) -> DataFrame:
    """Estimated distinct player names per date."""
    return (rows.filter(F.col("encounter_date").isNotNull())
            .groupBy("encounter_date")
            .agg(F.approx_count_distinct("player_name", DISTINCT_RSD).cast("double").alias("approx_players")))


def approx_dps_quantiles_by_profession(rows: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile DPS per class."""
    q = F.percentile_approx("dps", list(QUANTILES), QUANTILE_ACCURACY)
    return (rows.filter(F.col("dps").isNotNull())
            .groupBy("profession").agg(q.alias("q"))
            .select("profession", *[F.col("q")[i].cast("double").alias(f"p{int(p * 100)}")
                                    for i, p in enumerate(QUANTILES)]))


def approx_heavy_hitter_players(rows: DataFrame) -> DataFrame:
    """Player names holding a large share of player rows, with estimated row counts."""
    cutoff = (HEAVY_SHARE + LIGHT_SHARE) / 2
    top_k = int(1 / LIGHT_SHARE)  # at most this many names can exceed the lower share
    sketch = F.call_function("approx_top_k", F.col("player_name"), F.lit(top_k), F.lit(TRACKED_ITEMS))
    summary = rows.filter(F.col("player_name").isNotNull()).agg(
        sketch.alias("top"), F.count(F.lit(1)).alias("n"))
    items = summary.select("n", F.inline("top"))
    return items.filter(F.col("count") >= F.col("n") * F.lit(cutoff)).select(
        F.col("item").alias("player_name"), F.col("count").cast("double").alias("approx_rows"))


# Share of encounters drawn for audit, and the default seed.
AUDIT_FRACTION = 0.1
AUDIT_SEED = 20240301


def sampled_encounter_audit(rows: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible sample of whole encounters with their full player-row counts.

    Each encounter id is kept when a seeded 64-bit hash of it falls below the
    fraction, so the decision is independent per encounter, identical across
    runs and partitionings, and made before any shuffle.
    """
    unit = F.xxhash64(F.lit(seed), F.col("encounter_id")).bitwiseAND(F.lit(0x1FFFFFFFFFFFFF)) / F.lit(float(1 << 53))
    kept = rows.filter(F.col("encounter_id").isNotNull() & (unit < F.lit(fraction)))
    return kept.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("player_rows"))
