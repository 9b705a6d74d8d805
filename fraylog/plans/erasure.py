"""Erasing one player on request, from the stored raw logs and from every table built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.functions import timeparse
from fraylog.plans import pipeline
from fraylog.schema import trimmed
from fraylog.session import stored
from fraylog.sources import served
from fraylog.streaming.storage import rewrite_partitions


def _own(account: Column, of: str) -> Column:
    return F.coalesce(account == of, F.lit(False))


def _by_name(account: Column, name: Column, names: list[str]) -> Column:
    """An entry without an account that carries one of the player's names."""
    return account.isNull() & F.coalesce(name.isin(names), F.lit(False))


def _log_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw logs with no more of them than tells whom they name, and when they began."""
    return spark.read.schema(trimmed(["account", "name"], ["source_file", "recordedBy", "timeStartStd"])).parquet(raw_dir)


def _rewrite_logs(spark: SparkSession, raw_dir: str, account: str, gone) -> None:
    """Rewrite the ingest batches in which ``gone`` holds for a players entry or ``account`` recorded a log."""
    recorded = _own(F.col("recordedBy"), account)
    changed = F.coalesce(F.exists("players", gone), F.lit(False)) | recorded
    batches = [r["batch_id"] for r in _log_names(spark, raw_dir).filter(changed).select("batch_id").distinct().collect()]
    if not batches:
        return
    raw = spark.read.option("mergeSchema", "true").parquet(raw_dir)
    mended = {"players": F.filter("players", lambda p: ~gone(p)), "recordedBy": F.when(~recorded, F.col("recordedBy"))}
    if "_rescued_data" in raw.columns:  # holds the text of the whole document
        mended["_rescued_data"] = F.when(~changed, F.col("_rescued_data"))
    # every column is made from the old ones at once
    left = raw.filter(F.col("batch_id").isin(batches)).select(*[mended.get(c, F.col(f"`{c}`")).alias(c) for c in raw.columns])
    rewrite_partitions(left, raw_dir, ["batch_id"])


def erase_account(spark: SparkSession, raw_dir: str, warehouse: str, account: str, as_of=None,
                  served_dir: str | None = None) -> DataFrame:
    """Remove a player's entries everywhere; one row per raw log that changed.

    An entry is the player's if it has ``account``, or no account but a name
    that some entry of the account carries.  The account is also cleared as
    recorder.  Only ingest batches and table partitions that hold the player
    are rewritten.  The raw logs come last, and in them the entries without an
    account first: whatever is left after a failure still tells what to erase,
    so the job can simply run again.
    """
    raw = _log_names(spark, raw_dir)
    entries = raw.select(F.explode("players").alias("p"))
    # all display names that one account has used
    names = [r["name"] for r in entries.filter(_own(F.col("p.account"), account) & F.col("p.name").isNotNull())
             .select("p.name").distinct().collect()]

    def gone(p: Column) -> Column:
        return _own(p["account"], account) | _by_name(p["account"], p["name"], names)

    size = F.coalesce(F.array_size("players"), F.lit(0))
    left = F.coalesce(F.array_size(F.filter("players", lambda p: ~gone(p))), F.lit(0))
    report = stored(raw.select("source_file", (size - left).alias("entries_removed"), left.alias("players_left"),
                               _own(F.col("recordedBy"), account).alias("recorder_removed"))
                    .filter("entries_removed > 0 or recorder_removed"), "erased")

    rows = spark.read.schema(pipeline.table_schema(spark, pipeline.PLAYER_ENCOUNTERS).add("batch_id", "string")).parquet(
        pipeline.table_path(warehouse, pipeline.PLAYER_ENCOUNTERS.name))
    own_row = (_own(F.col("player_account"), account) | _by_name(F.col("player_account"), F.col("player_name"), names))
    touched = [tuple(r) for r in rows.filter(own_row).select("encounter_date", "batch_id").distinct().collect()]
    pipeline.rewrite_player_rows(spark, warehouse, touched, lambda found: found.filter(~own_row))
    # also dates whose rows an earlier, failed run took out: those of every log that still names the player
    dates = [r["d"] for r in raw.join(report, "source_file", "left_semi").select(
        timeparse.start_date(F.col("timeStartStd")).alias("d")).distinct().collect()]
    if dates:
        pipeline.refresh_dates(spark, warehouse, list({*dates, *(d for d, _ in touched)}))
        pipeline.refresh_summary(spark, warehouse, as_of)
        if served_dir:
            served.export_served(spark, warehouse, served_dir)
    _rewrite_logs(spark, raw_dir, account, lambda p: _by_name(p["account"], p["name"], names))
    _rewrite_logs(spark, raw_dir, account, lambda p: _own(p["account"], account))
    return report
