"""Jobs that store their table: layout, stamps, tags, and replacement of previous contents."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fraylog import jobs
from fraylog.plans import pipeline
from fraylog.streaming.storage import load_text


def test_player_table_is_partitioned_stamped_and_tagged(spark, odd_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    returned = jobs.player_encounters(spark, odd_dir, warehouse)
    folder = os.path.join(warehouse, "player_encounters")
    parts = [d for d in os.listdir(folder) if d.startswith("encounter_date=")]
    assert len(parts) > 1
    stored = spark.read.parquet(folder)
    assert stored.filter(F.col("processed_at").isNull()).count() == 0
    assert stored.count() == returned.count()
    tags = json.loads(load_text(spark, f"{warehouse}/_meta/player_encounters"))
    assert tags["layer"] == "silver" and tags["partition_by"] == ["encounter_date"]
    raw = spark.read.parquet(os.path.join(odd_dir, "combat_logs.parquet"))
    entries = raw.select(F.explode("players").alias("p"), "eiLogID")
    assert tags["expectations"]["valid_encounter_id"] == entries.filter(F.col("eiLogID").isNull()).count()
    assert tags["expectations"]["valid_player"] == entries.filter(F.col("p.name").isNull()).count()
    assert tags["rows_checked"] == entries.count()


def test_stored_roll_up_replaces_previous_contents(spark, odd_dir, sf_tiny, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = jobs.player_stats_daily(spark, odd_dir, warehouse).count()
    second = jobs.player_stats_daily(spark, sf_tiny, warehouse)
    stored = pipeline.read_table(spark, warehouse, "player_stats_daily")
    assert first > 0
    assert stored.count() == second.count()
    assert stored.exceptAll(second.select(*stored.columns)).count() == 0
    tags = json.loads(load_text(spark, f"{warehouse}/_meta/player_stats_daily"))
    assert tags["layer"] == "gold" and tags["description"]


def test_quality_report_is_published(spark, odd_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    report = jobs.raw_data_quality_report(spark, odd_dir, warehouse)
    assert pipeline.read_table(spark, warehouse, "raw_data_quality_report").count() == report.count() > 0
