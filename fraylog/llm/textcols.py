"""Column expressions shared by the text operators: words, ASCII lower case, stored work tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.session import new_work_dir

# Separators of space-delimited words, and of words made of letters, digits and non-ASCII characters.
SPACES = r"[\x20\x09-\x0D]+"
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is (``lower`` would also change accented letters)."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces between separators; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back."""
    path = new_work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_lean(df: DataFrame, purpose: str) -> DataFrame:
    """``stored``, and the disk that its shuffles took is free again at once, not when Spark next collects garbage."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return stored(df, purpose)
    finally:
        spark.conf.set(setting, before)


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, whatever later steps do with them.

    The optimizer copies a plain projected expression into every filter and
    function argument that uses it, lambda bodies included, where it would run
    once per array element.  A one-element generator is not copied.
    """
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    kept = [df[f"`{c}`"] for c in df.columns if c not in columns]
    return df.select(*kept, F.inline_outer(F.array(made)))
