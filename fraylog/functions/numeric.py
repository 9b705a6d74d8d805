"""Exact, partition-independent rounding of means and sums.

Measures in the player table carry a known number of decimals (whole numbers,
one or two places).  Scaling them to whole numbers and summing longs is exact,
so a rounded mean does not depend on the order in which partitions are added
up, and a true tie (x.xx5) always rounds half-up.  The final half-up division
is done in doubles where those are exact enough, else in decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A quotient of whole numbers up to this one cannot come out as a tie, or on its other side, by a double's rounding.
EXACT_QUOTIENT = 1e15


def _scaled_long(col: Column, scale: int) -> Column:
    # never near a tie, as the value has no more than ``scale`` decimals; rint is far cheaper than round
    return F.rint(col * F.lit(10 ** scale)).cast("long") if scale else F.round(col).cast("long")


def _half_up_quotient(num: Column, den: Column, num_factor: int = 1, den_factor: int = 1) -> Column:
    """round_half_up(num * num_factor / (den * den_factor)) for whole num and den other than 0, as double.

    Decimals take many times as long as doubles, so only numbers beyond
    ``EXACT_QUOTIENT`` are divided as decimals.  That division stands in a
    lambda function to keep it out of the code generated for all other rows: a
    roll-up has dozens of quotients, and the JVM never compiles a method of that size.
    """
    n, d = num.cast("double") * F.lit(float(num_factor)), den.cast("double") * F.lit(float(den_factor))
    short = n.between(-EXACT_QUOTIENT, EXACT_QUOTIENT) & d.between(-EXACT_QUOTIENT, EXACT_QUOTIENT)

    def divided(pair: Column) -> Column:
        long_n, long_d, two = (c.cast("decimal(38,0)") * F.lit(f).cast("decimal(38,0)")
                               for c, f in ((pair["num"], num_factor), (pair["den"], den_factor), (F.lit(2), 1)))
        # integral division of decimals is exact (no rounding of the quotient)
        q = F.call_function("div", F.abs(long_n) * two + F.abs(long_d), F.abs(long_d) * two)
        return ((F.signum(long_n) * F.signum(long_d)).cast("long") * q).cast("double")

    exact = F.get(F.transform(F.array(F.struct(num.alias("num"), den.alias("den"))), divided), 0)
    # such a quotient is far enough from a tie that adding a half cannot carry it over; 0.0 turns -0.0 into 0.0
    return F.when(short, F.signum(n / d) * F.floor(F.abs(n / d) + F.lit(0.5)) + F.lit(0.0)).otherwise(exact)


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """round_half_up(num / den, places) for whole-number num and den; NULL if den is 0/NULL."""
    q = F.when(den != 0, _half_up_quotient(num, den, 10 ** places))
    return q / F.lit(float(10 ** places)) if places else q


def mean_half_up(col: Column, scale: int, places: int) -> Column:
    """Aggregate: mean of non-NULL values (each with ``scale`` decimals) rounded half-up to ``places``.

    NULL when every value is NULL.
    """
    total, count = F.sum(_scaled_long(col, scale)), F.count(col)
    q = F.when(count > 0, _half_up_quotient(total, count, 10 ** places, 10 ** scale))
    return q / F.lit(float(10 ** places)) if places else q


def sum_half_up(col: Column, scale: int, places: int) -> Column:
    """Aggregate: sum of values with ``scale`` decimals, rounded half-up to ``places``; NULL if all NULL."""
    s = F.sum(_scaled_long(col, scale))
    if places >= scale:
        return s.cast("double") / F.lit(float(10 ** scale))
    q = _half_up_quotient(s, F.lit(10 ** (scale - places)))
    return q / F.lit(float(10 ** places)) if places else q


def round_half_up(col: Column, places: int) -> Column:
    """``F.round`` of a double, in a fraction of its time.

    ``F.round`` turns every value into decimal text and back.  Only near a tie
    does the text decide, so all other values are rounded as doubles.  The slow
    way stands in a lambda function, which keeps it out of the generated code.
    """
    scaled = col * F.lit(float(10 ** places))
    whole = F.rint(scaled)
    # below a billion, scaling is off by far less than a millionth
    clear = (F.abs(scaled) < 1e9) & (F.abs(F.abs(scaled - whole) - F.lit(0.5)) > 1e-6)
    by_text = F.get(F.transform(F.array(col), lambda value: F.round(value, places)), 0)
    return F.when(clear, whole / F.lit(float(10 ** places)) + F.lit(0.0)).otherwise(by_text)  # 0.0 turns -0.0 into 0.0


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is 0 (never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
