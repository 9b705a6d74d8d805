"""Streams over the raw log table: player rows, live daily counts, de-duplication, encounter upserts.

Each flow reads the raw table folder as a file stream (new files in arrival
order), keeps its progress and state in a checkpoint folder, and can be
stopped and restarted any number of times; ``availableNow`` runs process
everything present and stop.
"""

from __future__ import annotations

from threading import Event
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.listener import StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraylog.functions import timeparse
from fraylog.operators import flatten
from fraylog.operators.quality import PLAYER_ROW_EXPECTATIONS, enforce
from fraylog.plans import gold, pipeline
from fraylog.plans.raw_reports import DAY_MICROS, fight_end
from fraylog.schema import PLAYER_ROW_INPUT, RAW_LOG, trimmed
from fraylog.streaming.storage import overwrite_partitions, path_exists


def raw_log_stream(spark: SparkSession, raw_dir: str, schema: T.StructType = RAW_LOG,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log table folder as a stream of newly arrived parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_dir)


def _run(writer, checkpoint_dir: str):
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---- stateless player rows ---------------------------------------------------------------

EXPECTATION_METRICS = "player_row_expectations"


class MetricTotals(StreamingQueryListener):
    """Sums a stream's observed metrics over all its micro-batches, however many there are."""

    def __init__(self, name: str):
        self.name, self.totals, self.ended = name, {}, {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), Event())

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self.name)
        totals = self.totals.setdefault(str(event.progress.runId), {})
        for k, v in (metrics.asDict() if metrics else {}).items():
            totals[k] = totals.get(k, 0) + (v or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), Event()).set()

    def of(self, run_id: str) -> dict:
        """A finished run's totals; events arrive in order, so its end follows its last micro-batch."""
        self.ended.setdefault(run_id, Event()).wait()
        return self.totals.get(run_id, {})


def run_player_encounter_stream(spark: SparkSession, raw_dir: str, table_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None) -> dict:
    """Append the player rows of newly arrived logs to the player-encounter table.

    Returns the expectation counters (rows checked and violations per rule)
    summed over this run's micro-batches.
    """
    raw = raw_log_stream(spark, raw_dir, PLAYER_ROW_INPUT, max_files_per_trigger)
    rows = flatten.player_metrics(raw, [])
    checked = rows.observe(EXPECTATION_METRICS, F.count(F.lit(1)).alias("rows_checked"),
                           *[F.count_if(~e.holds()).alias(e.name) for e in PLAYER_ROW_EXPECTATIONS])
    kept = enforce(checked, PLAYER_ROW_EXPECTATIONS).select(
        *flatten.PLAYER_ENCOUNTER_COLUMNS, F.current_timestamp().alias("processed_at"))
    writer = (kept.writeStream.format("parquet").option("path", table_dir)
              .partitionBy("encounter_date").outputMode("append"))
    totals = MetricTotals(EXPECTATION_METRICS)
    spark.streams.addListener(totals)
    try:
        return totals.of(str(_run(writer, checkpoint_dir).runId))
    finally:
        spark.streams.removeListener(totals)


def read_player_encounters(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*flatten.PLAYER_ENCOUNTER_COLUMNS)


# ---- live daily log counts --------------------------------------------------------------

def _dated_logs(raw: DataFrame) -> DataFrame:
    end = fight_end(raw)
    late = F.coalesce(F.unix_micros("file_modified") - F.unix_micros(end) > F.lit(DAY_MICROS), F.lit(False))
    return raw.select(timeparse.start_date(F.col("timeStartStd")).alias("encounter_date"), "eiLogID",
                      late.alias("late"))


def run_daily_log_counts(spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep per-date log counts current; late logs update the counts of their old fight date.

    Two stateful aggregations (no watermark, so no row is ever too late):
    total and late logs per date, and distinct log ids per date after a
    stateful de-duplication.  Each micro-batch rewrites only the date
    partitions whose counts changed.
    """
    schema = trimmed(None, ["file_modified", "eiLogID", "timeStartStd", "durationMS"])
    logs = _dated_logs(raw_log_stream(spark, raw_dir, schema, max_files_per_trigger))
    totals = logs.groupBy("encounter_date").agg(F.count(F.lit(1)).alias("logs"),
                                                F.count_if("late").alias("late_logs"))
    ids = (logs.filter(F.col("eiLogID").isNotNull()).dropDuplicates(["encounter_date", "eiLogID"])
           .groupBy("encounter_date").agg(F.count(F.lit(1)).alias("distinct_encounters")))
    for name, agg in (("totals", totals), ("distinct", ids)):
        sink = f"{out_dir}/{name}"
        writer = (agg.writeStream.outputMode("update")
                  .foreachBatch(lambda df, _i, sink=sink: overwrite_partitions(df, sink, ["encounter_date"])))
        _run(writer, f"{checkpoint_dir}/{name}")


def read_daily_log_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = spark.read.parquet(f"{out_dir}/totals")
    if not path_exists(spark, f"{out_dir}/distinct"):
        return totals.select("encounter_date", "logs", F.lit(0).cast("long").alias("distinct_encounters"),
                             "late_logs")
    ids = spark.read.parquet(f"{out_dir}/distinct").withColumnRenamed("encounter_date", "d")
    joined = totals.join(ids, totals["encounter_date"].eqNullSafe(ids["d"]), "left")
    return joined.select("encounter_date", "logs",
                         F.coalesce("distinct_encounters", F.lit(0)).cast("long").alias("distinct_encounters"),
                         "late_logs")


# ---- de-duplication of re-delivered logs ------------------------------------------------------

KEPT_SCHEMA = T.StructType([
    T.StructField("eiLogID", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("modified_us", T.LongType()),
])
SEEN_STATE = T.StructType([T.StructField("modified_us", T.LongType()),
                           T.StructField("source_file", T.StringType())])


def _keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the first file of a log id once; remember it in the checkpointed state.

    The earliest (modification time, file name) is tracked batch by batch, so
    memory stays at one Arrow batch however many copies of the id arrive.
    """
    if state.exists:
        return
    best = None
    for b in batches:
        if not len(b):
            continue
        first = b.sort_values(["modified_us", "source_file"]).iloc[0]
        candidate = (int(first["modified_us"]), first["source_file"])
        if best is None or candidate < best:
            best = candidate
    if best is None:
        return
    state.update(best)
    yield pd.DataFrame([{"eiLogID": key[0], "source_file": best[1], "modified_us": best[0]}])


def run_dedup_logs(spark: SparkSession, raw_dir: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append the first file of every log id to a de-duplicated table; later copies are dropped."""
    schema = trimmed(None, ["source_file", "file_modified", "eiLogID"])
    raw = raw_log_stream(spark, raw_dir, schema, max_files_per_trigger)
    keyed = raw.filter(F.col("eiLogID").isNotNull()).select(
        "eiLogID", "source_file", F.unix_micros("file_modified").alias("modified_us"))
    kept = keyed.groupBy("eiLogID").applyInPandasWithState(
        _keep_first, KEPT_SCHEMA, SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = kept.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    _run(writer, checkpoint_dir)


def read_dedup_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(
        "eiLogID", "source_file", F.timestamp_micros("modified_us").alias("file_modified"))


# ---- encounter summary kept current by upserts ---------------------------------------------------

def _upsert_encounters(batch: DataFrame, batch_id: int, rows_dir: str, summary_dir: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        # all player rows seen so far, stored per (date, batch) so a replayed batch replaces itself
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), rows_dir, ["encounter_date", "batch_id"])
        # touched dates: at most one row per calendar day; filtering on them prunes the scan to those partitions
        dates = [r["encounter_date"] for r in batch.select("encounter_date").distinct().collect()]
        stored_schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        affected = spark.read.schema(stored_schema).parquet(rows_dir).drop("batch_id").filter(pipeline.on_dates(dates))
        overwrite_partitions(gold.encounter_summary(affected), summary_dir, ["encounter_date"])
    finally:
        batch.unpersist()


def run_encounter_summary_upsert(spark: SparkSession, raw_dir: str, rows_dir: str, summary_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """After every micro-batch, recompute the encounters of the fight dates it touched from all
    player rows seen so far and replace those dates in the stored summary (merge by key)."""
    raw = raw_log_stream(spark, raw_dir, PLAYER_ROW_INPUT, max_files_per_trigger)
    rows = flatten.player_rows(raw, [])
    writer = rows.writeStream.foreachBatch(lambda df, i: _upsert_encounters(df, i, rows_dir, summary_dir))
    _run(writer, checkpoint_dir)


# ---- dated roll-ups kept current ------------------------------------------------------------------

def run_dated_rollups(spark: SparkSession, raw_dir: str, warehouse: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """After every micro-batch, the four dated roll-ups in ``warehouse`` equal a rebuild over all logs taken so far.

    A micro-batch adds its player rows under its own number and rebuilds only
    the encounter dates it touches, so one that runs again changes nothing.
    """
    def refresh(batch: DataFrame, number: int) -> None:
        dates = pipeline.add_logs(batch, warehouse, f"stream-{number}")
        pipeline.refresh_dates(batch.sparkSession, warehouse, dates)

    raw = raw_log_stream(spark, raw_dir, PLAYER_ROW_INPUT, max_files_per_trigger)
    _run(raw.writeStream.foreachBatch(refresh), checkpoint_dir)


def read_encounter_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    cols = ["encounter_id", "encounter_date", "encounter_time", "encounter_duration_minutes", "total_players",
            "unique_professions", "avg_dps", "total_group_damage", "avg_deaths", "total_deaths",
            "avg_stability_uptime", "avg_quickness_uptime", "avg_cleanses_per_minute",
            "encounter_difficulty", "group_coordination"]
    return spark.read.parquet(summary_dir).select(*cols)
