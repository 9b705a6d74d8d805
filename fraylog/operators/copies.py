"""One log per log id: the copy that counts when a log was delivered several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_copies(raw: DataFrame, **columns: Column) -> DataFrame:
    """eiLogID and ``columns`` of each non-NULL log id's latest file (ties: the greatest path).

    The columns are computed before the shuffle, so only what is asked for moves.
    """
    logs = raw.filter("eiLogID is not null").select(
        "eiLogID", F.struct("file_modified", "source_file").alias("priority"),
        F.struct(*[column.alias(name) for name, column in columns.items()]).alias("log"))
    return logs.groupBy("eiLogID").agg(F.max_by("log", "priority").alias("log")).select("eiLogID", "log.*")


def counting_logs(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``rows``, by their source_file, whose log in ``raw`` counts: one file per non-NULL log id."""
    return rows.join(latest_copies(raw, path=F.col("source_file")).select(F.col("path").alias("source_file")),
                    "source_file", "left_semi")
