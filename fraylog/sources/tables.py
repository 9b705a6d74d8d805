"""Batch readers of the stored input tables (parquet, one folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraylog.schema import PLAYER_ROW_INPUT, RAW_LOG
from fraylog.session import table_path

RAW_LOG_TABLE = "combat_logs"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` only those (possibly nested) fields are decoded."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_logs(spark: SparkSession, tables_dir: str, schema: StructType = RAW_LOG) -> DataFrame:
    """The raw log table (one row per ingested log file)."""
    return read_table(spark, tables_dir, RAW_LOG_TABLE, schema)


def read_raw_for_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log table trimmed to what the player-row flattening reads."""
    return read_raw_logs(spark, tables_dir, PLAYER_ROW_INPUT)
