"""Half-up rounding of quotients, against exact fractions."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from math import floor

from pyspark.sql import functions as F

from fraylog.functions.numeric import mean_half_up, round_half_up, rounded_ratio


def _half_up(value: Fraction, places: int) -> float:
    whole = floor(abs(value) * 10 ** places + Fraction(1, 2))
    return (-whole if value < 0 else whole) / 10 ** places


def test_ratios_are_exact_at_ties_and_for_huge_numbers(spark):
    rng = random.Random(7)
    pairs = [(n, d) for n in (-5, -1, 0, 1, 3, 5, 15, 25, 2675) for d in (-8, 2, 8, 40, 200, 1000)]
    pairs += [(rng.randrange(-10 ** size, 10 ** size), rng.randrange(1, 10 ** (size // 2))) for size in range(2, 18) for _ in range(50)]
    pairs += [(k * d + d // 2 + off, d) for k in (7, 10 ** 6) for d in (2 * 10 ** 6, 999_999) for off in (-1, 0, 1)]
    df = spark.createDataFrame(pairs + [(1, 0), (None, 2)], "n long, d long")
    for places in (0, 2):
        for r in df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), places).alias("q")).collect():
            assert r.q == (_half_up(Fraction(r.n, r.d), places) if r.d and r.n is not None else None), r


def test_means_of_decimals_round_ties_up(spark):
    df = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", None), ("d", 1.15)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_half_up(F.col("v"), 2, 2).alias("m")).collect()}
    assert got == {"a": 0.02, "b": -0.02, "c": None, "d": 1.15}


def test_many_quotients_leave_generated_code_small_enough_to_be_compiled(spark, capsys):
    quotients = [rounded_ratio(F.col("id") + i, F.col("id") + i + 1, 2).alias(f"q{i}") for i in range(30)]
    spark.range(5).select(*quotients).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000  # the JVM only interprets longer methods


def test_doubles_round_as_their_decimal_text_does(spark):
    rng = random.Random(5)
    values = [None, 0.0, -0.0, -0.001, 0.285, 1.005, 2.675, -2.675, 0.5, 1.5, 2.5, 0.49999999999999994, 999999999.995, 1e9 + 0.005,
              1e15 + 0.5, 1e300, 5e-324, float("nan"), float("inf"), float("-inf")]
    values += [rng.randrange(-10 ** 9, 10 ** 9) / 1000 for _ in range(20000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 13) for _ in range(20000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for places in (0, 1, 2):
        # compared as text, which tells 0.0 from -0.0
        rounded = rows.select("v", round_half_up(F.col("v"), places).cast("string").alias("ours"),
                              F.round("v", places).cast("string").alias("exact"))
        assert rounded.filter(~F.col("ours").eqNullSafe(F.col("exact"))).collect() == []
