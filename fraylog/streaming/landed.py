"""From landed log files to every dashboard table, in one resumable job.

Each micro-batch of new files goes all the way before it counts as done: into
the raw log table, from there into the player table, and from that into the
roll-ups of the encounter dates it touches.  All steps store their rows under
the batch's number, so a batch that failed midway runs again without doubling
anything, and a run without new files changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.operators.quality import PLAYER_ROW_EXPECTATIONS, violation_counts
from fraylog.operators import flatten
from fraylog.plans import pipeline
from fraylog.schema import PLAYER_ROW_INPUT
from fraylog.streaming import ingest
from fraylog.streaming.storage import overwrite_partitions, path_exists


@dataclass(frozen=True)
class Folders:
    """Where the job keeps its tables and its progress, all below one root."""
    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("raw", "quarantine", "warehouse", "checkpoint", "schema", "dropped"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


def build_tables(spark: SparkSession, landing_dir: str, root: str, as_of=None,
                 max_files_per_trigger: int | None = None, path_root: str | None = None) -> Folders:
    """Take in every file landed since the last run and bring all tables below ``root`` up to date.

    The tables exist after the first run even if no file was valid.  Returns
    their folders: the raw logs, the files set aside with their reasons, the
    player rows dropped per expectation, and the warehouse of the player table
    and its roll-ups.
    """
    folders = Folders(root.rstrip("/"))

    def derive(number: int) -> None:
        new = spark.read.schema(PLAYER_ROW_INPUT).parquet(f"{folders.raw}/batch_id={number}")
        dropped = violation_counts(flatten.player_metrics(new, []), PLAYER_ROW_EXPECTATIONS)
        overwrite_partitions(dropped.withColumn("batch_id", F.lit(number)), folders.dropped, ["batch_id"])
        pipeline.refresh_touched_dates(new, folders.warehouse, f"landed-{number}", as_of)

    if not path_exists(spark, pipeline.table_path(folders.warehouse, pipeline.SUMMARY.name)):
        pipeline.refresh_all(spark.createDataFrame([], PLAYER_ROW_INPUT), folders.warehouse, as_of)
    ingest.run_ingest(spark, landing_dir, folders.raw, folders.quarantine, folders.checkpoint, folders.schema,
                      max_files_per_trigger, path_root, derive)
    return folders


def dropped_rows(spark: SparkSession, folders: Folders) -> DataFrame:
    """Player rows checked and dropped per expectation, over all files taken in."""
    return (spark.read.parquet(folders.dropped).groupBy("rule")
            .agg(F.sum("violations").alias("violations"), F.sum("rows_checked").alias("rows_checked")))
