"""The batch flow: raw logs -> player-encounter table -> five roll-up tables.

``refresh_all`` builds everything in dependency order, writing the
player-encounter table once (partitioned by encounter date) and reading it
back for all roll-ups.  ``refresh_touched_dates`` adds newly arrived logs under
their batch id and recomputes only the date partitions they touch; the recent-window
summary (whose window moves) is recomputed whole.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fraylog.operators import flatten
from fraylog.operators.quality import PLAYER_ROW_EXPECTATIONS
from fraylog.plans import gold
from fraylog.schema import PLAYER_ROW_INPUT
from fraylog.session import checkpoint_root
from fraylog.streaming.storage import by_partition_values, empty_partition, overwrite_partitions, rewrite_partitions, save_text


@dataclass(frozen=True)
class TableSpec:
    """A stored table of the flow: name, layer tag, description, partitioning and read order.

    Stored tables carry no row order; ``read_order`` lists (column, "asc" or
    "desc") pairs that ``read_view`` applies when people read the table.
    Descending keys put NULLs last, ascending keys put them first.
    """
    name: str
    layer: str
    description: str
    partition_by: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame] | None = None
    read_order: tuple[tuple[str, str], ...] = ()


PLAYER_ENCOUNTERS = TableSpec(
    "player_encounters", "silver",
    "One row per player per encounter: damage, survival, support and crowd-control metrics with roles",
    ("encounter_date",))

ROLLUP_TABLES = (
    TableSpec("player_stats_daily", "gold", gold.PLAYER_STATS_DAILY.description, ("encounter_date",),
              gold.player_stats_daily, (("encounter_date", "desc"), ("avg_dps", "desc"))),
    TableSpec("profession_performance", "gold", gold.PROFESSION_PERFORMANCE.description, ("encounter_date",),
              gold.profession_performance, (("encounter_date", "desc"), ("avg_dps", "desc"))),
    TableSpec("squad_composition", "gold", "Daily per-sub-squad composition, balance, damage and boon uptime",
              ("encounter_date",), gold.squad_composition, (("encounter_date", "desc"), ("squad_group", "asc"))),
    TableSpec("encounter_summary", "gold", gold.ENCOUNTER_SUMMARY.description, ("encounter_date",),
              gold.encounter_summary, (("encounter_date", "desc"), ("encounter_time", "desc"))),
)

SUMMARY = TableSpec("player_stats_summary", "gold", gold.PLAYER_SUMMARY.description, (),
                    read_order=(("avg_dps", "desc"),))

QUALITY_REPORT = TableSpec("raw_data_quality_report", "quality",
                           "Logs and player entries of the raw table failing each named data-quality check", ())

# Every stored table of the flow, by name.
TABLES = {spec.name: spec for spec in (PLAYER_ENCOUNTERS, *ROLLUP_TABLES, SUMMARY, QUALITY_REPORT)}

# Session setting naming the folder of the stored tables.
WAREHOUSE_SETTING = "spark.fraylog.warehouse.dir"


def default_warehouse(spark: SparkSession) -> str:
    """Folder of the stored tables: the ``spark.fraylog.warehouse.dir`` setting when set, else
    ``warehouse`` below the shared checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    return (configured or f"{checkpoint_root(spark)}/warehouse").rstrip("/")


def store(df: DataFrame, warehouse: str, name: str, extra_tags: dict | None = None) -> DataFrame:
    """Write ``df`` as the named table (replacing its previous contents), tag it, and return the
    stored table with ``df``'s columns in ``df``'s order."""
    spec = TABLES[name]
    _write(df, table_path(warehouse, name), spec)
    _tag(df.sparkSession, warehouse, spec, extra_tags)
    return read_table(df.sparkSession, warehouse, name).select(*df.columns)


def sort_columns(spec: TableSpec) -> list:
    """The table's read order as sort expressions."""
    return [F.desc_nulls_last(c) if d == "desc" else F.asc_nulls_first(c) for c, d in spec.read_order]


def read_view(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table sorted in its read order (a global sort: range exchange, then sorted partitions)."""
    return read_table(spark, warehouse, name).orderBy(*sort_columns(TABLES[name]))


def _write(df: DataFrame, path: str, spec: TableSpec) -> None:
    writer = by_partition_values(df, list(spec.partition_by)).write.mode("overwrite")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(path)


def _tag(spark: SparkSession, warehouse: str, spec: TableSpec, extra: dict | None = None) -> None:
    """Record the table's layer and description next to it."""
    meta = {"table": spec.name, "layer": spec.layer, "description": spec.description,
            "partition_by": list(spec.partition_by), **(extra or {})}
    save_text(spark, f"{warehouse}/_meta/{spec.name}", json.dumps(meta, sort_keys=True))


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/{name}"


# Batch id of the player rows that a full build stores.
FULL_BUILD = "full"


def player_table_rows(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    return flatten.player_rows(raw, [], observation).select(
        *flatten.PLAYER_ENCOUNTER_COLUMNS, F.current_timestamp().alias("processed_at"))


def read_player_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored player rows; the schema is declared because a table without rows holds no file to tell it."""
    schema = table_schema(spark, PLAYER_ENCOUNTERS).add("batch_id", "string")
    return spark.read.schema(schema).parquet(table_path(warehouse, PLAYER_ENCOUNTERS.name)).drop("batch_id")


def table_schema(spark: SparkSession, spec: TableSpec) -> StructType:
    """Columns and types of the player table or a dated roll-up, as their plans over no rows have them."""
    rows = player_table_rows(spark.createDataFrame([], PLAYER_ROW_INPUT))
    schema = (spec.build(rows) if spec.build else rows).schema
    return StructType([StructField(f.name, f.dataType) for f in schema])


def _store_player_rows(rows: DataFrame, warehouse: str, batch_id: str, overwrite: str) -> None:
    """Write player rows by date and batch; ``overwrite`` says which partitions go: "static" all, "dynamic" its own."""
    (by_partition_values(rows.withColumn("batch_id", F.lit(batch_id)), list(PLAYER_ENCOUNTERS.partition_by))
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy(*PLAYER_ENCOUNTERS.partition_by, "batch_id").parquet(table_path(warehouse, PLAYER_ENCOUNTERS.name)))


def _observed(observation: Observation, raw: DataFrame) -> dict:
    """The expectation counters; a plan over no logs may be dropped whole and then observes nothing."""
    return {} if raw.isEmpty() else observation.get


def _tag_player_table(spark: SparkSession, warehouse: str, counts: dict) -> None:
    _tag(spark, warehouse, PLAYER_ENCOUNTERS,
         {"expectations": {e.name: counts.get(e.name, 0) for e in PLAYER_ROW_EXPECTATIONS},
          "rows_checked": counts.get("rows_checked", 0)})


def write_player_encounters(raw: DataFrame, warehouse: str) -> dict:
    """Flatten ``raw`` into the player-encounter table; returns the expectation counters."""
    spark = raw.sparkSession
    observation = Observation("player_row_expectations")
    _store_player_rows(player_table_rows(raw, observation), warehouse, FULL_BUILD, "static")
    counts = _observed(observation, raw)
    _tag_player_table(spark, warehouse, counts)
    return counts


def refresh_all(raw: DataFrame, warehouse: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Build all six tables (replacing previous contents); one row per table with its row count."""
    spark = raw.sparkSession
    write_player_encounters(raw, warehouse)
    rows = read_player_table(spark, warehouse)
    for spec in ROLLUP_TABLES:
        _write(spec.build(rows), table_path(warehouse, spec.name), spec)
        _tag(spark, warehouse, spec)
    _write(gold.player_stats_summary(rows, as_of), table_path(warehouse, SUMMARY.name), SUMMARY)
    _tag(spark, warehouse, SUMMARY, {"as_of": str(as_of) if as_of else "today"})
    return table_row_counts(spark, warehouse)


def table_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count of each stored table (parquet footers answer these counts)."""
    counts = [(spec.name, read_table(spark, warehouse, spec.name).count())
              for spec in (PLAYER_ENCOUNTERS, *ROLLUP_TABLES, SUMMARY)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def on_dates(dates: list) -> Column:
    """Rows of the given encounter dates (NULL included when listed), as a partition filter."""
    known = [d for d in dates if d is not None]
    cond = F.col("encounter_date").isin(known) if known else F.lit(False)
    return cond | F.col("encounter_date").isNull() if len(known) < len(dates) else cond


def encounter_dates(rows: DataFrame) -> list:
    """The rows' distinct encounter dates, NULL included: at most one per calendar day."""
    return [r["encounter_date"] for r in rows.select("encounter_date").distinct().collect()]


def add_logs(new_raw: DataFrame, warehouse: str, batch_id: str) -> list:
    """Store the player rows of new logs under ``batch_id`` and return their encounter dates.

    Adding a batch again replaces its rows instead of doubling them; its
    expectation counts are kept in the table's tags.
    """
    if batch_id == FULL_BUILD:
        raise ValueError(f"{FULL_BUILD!r} names the rows of the full build")
    spark, observation = new_raw.sparkSession, Observation("player_row_expectations")
    _store_player_rows(player_table_rows(new_raw, observation), warehouse, batch_id, "dynamic")
    _tag_player_table(spark, warehouse, _observed(observation, new_raw))
    # the dates are folder names of the stored rows, so no row is kept in memory or read again for them
    schema = table_schema(spark, PLAYER_ENCOUNTERS).add("batch_id", "string")
    return encounter_dates(spark.read.schema(schema).parquet(table_path(warehouse, PLAYER_ENCOUNTERS.name))
                           .filter(F.col("batch_id") == batch_id))


def rewrite_player_rows(spark: SparkSession, warehouse: str, partitions: list[tuple],
                        keep: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the stored player rows of some (encounter date, batch id) partitions by what ``keep`` leaves of them."""
    if not partitions:
        return
    path, keys = table_path(warehouse, PLAYER_ENCOUNTERS.name), [*PLAYER_ENCOUNTERS.partition_by, "batch_id"]
    schema = table_schema(spark, PLAYER_ENCOUNTERS).add("batch_id", "string")
    # the two filters skip all other partitions' files, the join then picks the exact pairs
    rows = spark.read.schema(schema).parquet(path).filter(
        on_dates([d for d, _ in partitions]) & F.col("batch_id").isin(sorted({b for _, b in partitions})))
    own = F.broadcast(spark.createDataFrame(partitions, "own_date date, own_batch string"))
    own_rows = rows.join(own, rows["encounter_date"].eqNullSafe(own["own_date"]) & (rows["batch_id"] == own["own_batch"]), "left_semi")
    left = keep(own_rows).select(*schema.names)
    filled = {tuple(r) for r in left.select(*keys).distinct().collect()}
    rewrite_partitions(left, path, keys)
    for date, batch in set(partitions) - filled:
        empty_partition(spark, path, schema, encounter_date=date, batch_id=batch)


def refresh_dates(spark: SparkSession, warehouse: str, dates: list) -> None:
    """Rebuild the dated roll-ups of ``dates`` from the stored player rows; other dates are not read or written."""
    affected = read_player_table(spark, warehouse).filter(on_dates(dates))
    left = encounter_dates(affected)
    for spec in ROLLUP_TABLES:
        overwrite_partitions(spec.build(affected), table_path(warehouse, spec.name), list(spec.partition_by))
        for date in set(dates) - set(left):
            empty_partition(spark, table_path(warehouse, spec.name), table_schema(spark, spec), encounter_date=date)


def refresh_summary(spark: SparkSession, warehouse: str, as_of=None) -> None:
    """Rebuild the recent-window summary whole, because its window moves with the as-of date."""
    _write(gold.player_stats_summary(read_player_table(spark, warehouse), as_of), table_path(warehouse, SUMMARY.name), SUMMARY)


def refresh_touched_dates(new_raw: DataFrame, warehouse: str, batch_id: str, as_of=None) -> DataFrame:
    """Add a batch of new logs, recompute only the touched dates of the dated roll-ups, and rebuild the
    recent-window summary.  Returns the touched dates."""
    spark = new_raw.sparkSession
    dates = add_logs(new_raw, warehouse, batch_id)
    refresh_dates(spark, warehouse, dates)
    refresh_summary(spark, warehouse, as_of)
    return spark.createDataFrame([(d,) for d in dates], "encounter_date date")


def dated_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per encounter date, its rows in each dated roll-up and the damage dealt."""
    names = dict(zip(("player_days", "class_days", "squad_days", "encounters"), ROLLUP_TABLES))
    parts = []
    for own, spec in names.items():
        damage = F.col("total_damage_dealt") if own == "player_days" else F.lit(None).cast("long")
        parts.append(read_table(spark, warehouse, spec.name).select(
            "encounter_date", *[F.lit(int(name == own)).alias(name) for name in names], damage.alias("damage_dealt")))
    rows = functools.reduce(DataFrame.unionByName, parts)
    return rows.groupBy("encounter_date").agg(*[F.sum(name).alias(name) for name in (*names, "damage_dealt")])


def touched_report(spark: SparkSession, warehouse: str, touched: DataFrame) -> DataFrame:
    """Per encounter date of the daily table: player-days, damage and whether new logs touched it."""
    daily = read_table(spark, warehouse, "player_stats_daily")
    per_date = daily.groupBy("encounter_date").agg(
        F.count(F.lit(1)).alias("player_days"), F.sum("total_damage_dealt").alias("damage_dealt"))
    t = touched.select(F.col("encounter_date").alias("t"), F.lit(True).alias("touched"))
    joined = per_date.join(t, per_date["encounter_date"].eqNullSafe(t["t"]), "left")
    return joined.select("encounter_date", "player_days", "damage_dealt",
                         F.coalesce("touched", F.lit(False)).alias("touched"))


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    if name == PLAYER_ENCOUNTERS.name:
        return read_player_table(spark, warehouse)
    reader = spark.read
    if TABLES[name].partition_by:
        reader = reader.schema(table_schema(spark, TABLES[name]))
    return reader.parquet(table_path(warehouse, name))
