"""Tables kept up to date batch by batch: each time they equal a rebuild from the logs that count."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fraylog.plans import erasure, pipeline, redelivery
from fraylog.schema import LOG_DOCUMENT, PLAYER_ROW_INPUT
from fraylog.session import stored
from fraylog.sources.tables import read_raw_for_players, read_raw_logs
from fraylog.streaming import flows, landed

AS_OF = "2024-05-30"
DATED = [spec.name for spec in pipeline.ROLLUP_TABLES]
ALL = ["player_encounters", *DATED, "player_stats_summary"]


def differences(spark, warehouse, logs, names, folder) -> list:
    """Tables that are not those of a rebuild from ``logs``, kept in ``folder``."""
    if not os.path.exists(folder):
        pipeline.refresh_all(logs, folder, AS_OF)
    wrong = []
    for name in names:
        got, expected = (pipeline.read_table(spark, w, name).drop("processed_at") for w in (warehouse, folder))
        if got.exceptAll(expected.select(*got.columns)).count() or got.count() != expected.count():
            wrong.append(name)
    return wrong


@pytest.fixture(scope="module")
def few_logs(spark, sf_tiny):
    """A few dozen logs with ids, of which some share an encounter date."""
    raw = read_raw_for_players(spark, sf_tiny).filter("eiLogID is not null").orderBy("source_file").limit(40)
    rows = raw.dropDuplicates(["eiLogID"]).collect()
    return spark.createDataFrame(rows, PLAYER_ROW_INPUT).repartition(2)


def test_added_rows_are_not_kept_in_memory(spark, few_logs, tmp_path, monkeypatch):
    pipeline.refresh_all(few_logs.limit(0), str(tmp_path), AS_OF)
    expected = {r[0] for r in pipeline.player_table_rows(few_logs).select("encounter_date").distinct().collect()}

    def kept(*_):
        raise AssertionError("rows were cached")

    monkeypatch.setattr(type(few_logs), "persist", kept)
    assert set(pipeline.add_logs(few_logs, str(tmp_path), "one")) == expected
    assert pipeline.add_logs(few_logs.limit(0), str(tmp_path), "none") == []


def test_whole_logs_meet_only_the_list_of_copies_left_out(spark, few_logs, tmp_path, monkeypatch):
    class Added(Exception):
        pass

    def add_logs(logs, *_):
        raise Added(logs._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(pipeline, "add_logs", add_logs)
    with pytest.raises(Added, match="LeftAnti"):
        redelivery.replace_logs(few_logs, str(tmp_path), "first", AS_OF)


def test_dated_rollups_after_every_micro_batch(spark, few_logs, tmp_path):
    raw, warehouse, progress = (str(tmp_path / n) for n in ("raw", "tables", "progress"))
    taken = None
    for part in range(2):
        chunk = few_logs.filter(F.pmod(F.crc32("source_file"), F.lit(2)) == part)
        chunk.write.mode("append").parquet(raw)
        taken = taken.unionByName(chunk) if taken else chunk
        flows.run_dated_rollups(spark, raw, warehouse, progress)
        assert differences(spark, warehouse, taken, DATED, str(tmp_path / f"rebuilt-{part}")) == []
    # forget that the last micro-batch was done, as if the job had died just before noting it
    last = max((f for f in os.listdir(f"{progress}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{progress}/commits/{name}")
    flows.run_dated_rollups(spark, raw, warehouse, progress)
    assert differences(spark, warehouse, taken, DATED, str(tmp_path / "rebuilt-1")) == []


def test_tables_from_landed_files(spark, few_logs, sf_tiny, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "root")
    landing.mkdir()
    (landing / "broken.json").write_text('{"eiLogID": ')  # deliberately cut off
    folders = landed.build_tables(spark, str(landing), root, AS_OF)
    for name in ALL:
        assert pipeline.read_table(spark, folders.warehouse, name).count() == 0
    logs = read_raw_logs(spark, sf_tiny).join(few_logs.select("source_file"), "source_file", "left_semi")
    texts = logs.select("source_file", F.to_json(F.struct(*LOG_DOCUMENT.names)).alias("text")).collect()
    for half in (texts[::2], texts[1::2], []):
        for row in half:
            (landing / row.source_file.replace("/", "_")[-100:]).write_text(row.text)
        landed.build_tables(spark, str(landing), root, AS_OF)
    assert differences(spark, folders.warehouse, logs.select(*PLAYER_ROW_INPUT.names), ALL, str(tmp_path / "rebuilt")) == []
    checked = {r.rows_checked for r in landed.dropped_rows(spark, folders).collect()}
    assert checked == {logs.select(F.explode("players")).count()}


def test_an_erased_player_is_gone_from_every_table(spark, few_logs, tmp_path, monkeypatch):
    raw, warehouse, documents = (str(tmp_path / n) for n in ("raw", "tables", "served"))
    common = few_logs.select(F.explode("players").alias("p")).filter("p.account is not null and p.name is not null")
    account = common.groupBy("p.account").count().orderBy(F.desc("count"), "account").first()["account"]
    name = common.filter(F.col("p.account") == account).select("p.name").first()["name"]
    logs = few_logs.withColumns({"recordedBy": F.when(F.crc32("source_file") % 2 == 0, account), "_rescued_data": F.lit(account)})
    # made up: the same name without an account, and under another account
    named = F.transform("players", lambda p, i: F.when(i == 0, p.withField("account", F.lit(None)).withField("name", F.lit(name)))
                        .when(i == 1, p.withField("account", F.lit("Someone.1234")).withField("name", F.lit(name))).otherwise(p))
    logs = logs.withColumn("players", named)
    logs.withColumn("batch_id", (F.crc32("eiLogID") % 3).cast("int")).write.partitionBy("batch_id").parquet(raw)
    pipeline.refresh_all(logs, warehouse, AS_OF)
    copied = []
    monkeypatch.setattr(erasure, "stored", lambda df, purpose: copied.append(purpose) or stored(df, purpose))
    report = erasure.erase_account(spark, raw, warehouse, account, AS_OF, documents).collect()
    assert copied == ["erased"]  # the report alone: no log is copied first
    left = spark.read.parquet(raw)
    assert left.count() == logs.count() and sum(r.entries_removed for r in report) > 0
    entries = left.select(F.explode("players").alias("p"))
    assert entries.filter((F.col("p.account") == account) | (F.col("p.account").isNull() & (F.col("p.name") == name))).isEmpty()
    assert entries.filter("p.account = 'Someone.1234'").count() == logs.filter("size(players) > 1").count()
    changed = [r.source_file for r in report]
    assert left.filter(F.col("source_file").isin(changed) & F.col("_rescued_data").isNotNull()).isEmpty()
    assert left.filter(F.col("recordedBy") == account).isEmpty()
    before = logs.select(F.explode("players")).count()
    assert entries.count() == before - sum(r.entries_removed for r in report)
    assert differences(spark, warehouse, left.select(*PLAYER_ROW_INPUT.names), ALL, str(tmp_path / "rebuilt")) == []
    assert json.loads((tmp_path / "served" / "summary.json").read_text()) is not None
    for who in (account, "Nobody.0000"):
        assert erasure.erase_account(spark, raw, warehouse, who, AS_OF).count() == 0
