"""Batches that run twice, tables without rows, strict report lines, and landed documents of any size."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fraylog.operators import flatten
from fraylog.plans import dimension, pipeline
from fraylog.sources.tables import read_raw_for_players
from fraylog.streaming import flows
from fraylog.streaming.storage import load_text

AS_OF = "2024-05-30"


def _halves(spark, folder):
    raw = read_raw_for_players(spark, folder)
    early = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    return raw.filter(early), raw.filter(~early)


def test_a_batch_of_touched_dates_can_run_again(spark, sf_tiny, tmp_path):
    old, new = _halves(spark, sf_tiny)
    warehouse, whole = str(tmp_path / "batches"), str(tmp_path / "whole")
    pipeline.refresh_all(old, warehouse, AS_OF)
    pipeline.refresh_touched_dates(new, warehouse, "second", AS_OF)
    pipeline.refresh_touched_dates(new, warehouse, "second", AS_OF)
    pipeline.refresh_all(read_raw_for_players(spark, sf_tiny), whole, AS_OF)
    for name in ("player_stats_daily", "encounter_summary"):
        got, expected = (pipeline.read_table(spark, w, name) for w in (warehouse, whole))
        assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    tags = json.loads(load_text(spark, f"{warehouse}/_meta/player_encounters"))
    assert tags["rows_checked"] == new.select(F.explode("players")).count()


def test_a_batch_of_the_player_dimension_can_run_again(spark, sf_tiny, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    for number, raw in enumerate(_halves(spark, sf_tiny), start=1):
        rows = flatten.player_rows(raw, [])
        dimension.upsert_batch(rows, once, number)
        dimension.upsert_batch(rows, twice, number)
        dimension.upsert_batch(rows, twice, number)
    assert dimension.dimension_view(spark, twice).exceptAll(dimension.dimension_view(spark, once)).count() == 0


def test_tables_without_rows_keep_their_columns(spark, sf_tiny, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    counts = pipeline.refresh_all(read_raw_for_players(spark, sf_tiny).filter("false"), warehouse, AS_OF).collect()
    assert len(counts) == 6 and all(r["row_count"] == 0 for r in counts)
    daily = pipeline.read_table(spark, warehouse, "player_stats_daily")
    assert dict(daily.dtypes)["encounter_date"] == "date" and daily.count() == 0
    stored = pipeline.store(daily, warehouse, "player_stats_daily")
    assert stored.dtypes == daily.dtypes


def test_stream_counters_cover_every_micro_batch(spark, sf_tiny, tmp_path):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    raw = read_raw_for_players(spark, sf_tiny)
    raw.repartition(5).write.parquet(str(tmp_path / "raw"))
    totals = flows.run_player_encounter_stream(spark, str(tmp_path / "raw"), str(tmp_path / "rows"),
                                               str(tmp_path / "progress"), max_files_per_trigger=1)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert totals["rows_checked"] == raw.select(F.explode("players")).count()
