"""NULL-safe access into the nested arrays of a log.

``F.get`` returns NULL for an index past the end, where ``arr[i]`` raises under
ANSI mode; a player missing a boon or a stat array is ordinary data, so every
lookup here answers NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first(arr: Column) -> Column:
    """Element 0 of an array, NULL when the array is NULL or empty."""
    return F.get(arr, 0)


def first_with_key(arr: Column, key_field: str, key) -> Column:
    """First element (in array order) whose ``key_field`` equals ``key``.

    Later elements with the same key are ignored, so duplicated entries never
    raise the way a map conversion would.
    """
    return F.get(F.filter(arr, lambda e: e[key_field] == F.lit(key)), 0)


def first_of_first(arr_of_arrays: Column) -> Column:
    """Element 0 of element 0 of a two-level array."""
    return F.get(F.get(arr_of_arrays, 0), 0)
