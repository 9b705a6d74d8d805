"""Logs that arrive again: the latest copy of a log id replaces the earlier ones in every table.

An index holds one row per log id and batch: which copy the batch brought, and
on which encounter date its player rows lie.  A new batch is compared with the
index entries of its own log ids alone.  Rows of replaced copies are taken out
of just the partitions that hold them.  The index is written last, so a batch
that failed midway can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.functions import timeparse
from fraylog.plans import pipeline
from fraylog.session import stored
from fraylog.streaming.storage import overwrite_partitions, path_exists

INDEX = "log_copies"
INDEX_SCHEMA = "eiLogID string, file_modified timestamp, source_file string, encounter_date date, batch_id string"


def _priority(prefix: str = "") -> Column:
    """Which copy counts: the latest, ties to the greatest path."""
    return F.struct(F.col(f"{prefix}file_modified"), F.col(f"{prefix}source_file"))


def _index(spark: SparkSession, warehouse: str) -> DataFrame:
    path = f"{warehouse}/{INDEX}"
    return spark.read.schema(INDEX_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], INDEX_SCHEMA)


def _take_out(spark: SparkSession, warehouse: str, replaced: DataFrame) -> None:
    """Delete the player rows of replaced copies (eiLogID, encounter_date, batch_id)."""
    touched = [tuple(r) for r in replaced.select("encounter_date", "batch_id").distinct().collect()]  # a few per calendar day
    gone = replaced.select(F.col("eiLogID").alias("encounter_id"), "batch_id").distinct()
    pipeline.rewrite_player_rows(spark, warehouse, touched,
                                 lambda rows: rows.join(gone, ["encounter_id", "batch_id"], "left_anti"))


def replace_logs(new_raw: DataFrame, warehouse: str, batch_id: str, as_of=None) -> list:
    """Take in a batch of logs of which only the latest copy of each log id counts, whichever batch brought it.

    Afterwards the player table and all roll-ups equal a rebuild from the
    counting copies.  A batch can run again, and copies that lose change
    nothing.  Logs without an id have no player rows.  Returns the encounter
    dates whose tables were rebuilt.
    """
    spark = new_raw.sparkSession
    # equal rows may come twice, so every row gets a number, kept by storing it
    batch = stored(new_raw.filter("eiLogID is not null").withColumn("copy", F.monotonically_increasing_id()), "arrived-logs")
    copies = (batch.groupBy("eiLogID").agg(F.max(F.struct("file_modified", "source_file", "copy", "timeStartStd")).alias("c"))
              .select("eiLogID", "c.*"))
    index = _index(spark, warehouse).filter(F.col("batch_id") != batch_id).join(copies.select("eiLogID"), "eiLogID", "left_semi")
    before = index.groupBy("eiLogID").agg(F.max_by(F.struct(*[F.col(c).alias(f"old_{c}") for c in index.columns[1:]]),
                                                   _priority()).alias("o")).select("eiLogID", "o.*")
    counting = stored(copies.join(before, "eiLogID", "left")
                      .filter(F.col("old_source_file").isNull() | (_priority() > _priority("old_")))
                      .withColumn("encounter_date", timeparse.start_date(F.col("timeStartStd"))), "counting-logs")
    replaced = counting.filter(F.col("old_source_file").isNotNull()).select(
        "eiLogID", F.col("old_encounter_date").alias("encounter_date"), F.col("old_batch_id").alias("batch_id"))
    old_dates = pipeline.encounter_dates(replaced)
    # most copies count, so the few others are left out: their list can be broadcast, and whole logs are not shuffled
    losing = stored(batch.select("copy").join(counting.select("copy"), "copy", "left_anti"), "losing-copies")
    dates = pipeline.add_logs(batch.join(losing, "copy", "left_anti"), warehouse, batch_id)
    _take_out(spark, warehouse, replaced)
    touched = list({*dates, *old_dates})
    pipeline.refresh_dates(spark, warehouse, touched)
    pipeline.refresh_summary(spark, warehouse, as_of)
    entries = counting.select("eiLogID", "file_modified", "source_file", "encounter_date", F.lit(batch_id).alias("batch_id"))
    overwrite_partitions(entries, f"{warehouse}/{INDEX}", ["batch_id"])
    return touched
