"""Served documents: exact JSON arrays, whatever the part files, and tolerant loading at any size."""

from __future__ import annotations

import json
import threading

from pyspark.sql import functions as F

from fraylog.sources import served


def test_export_joins_ordered_parts_into_one_array_and_loads_back(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else f'n"ä{i}\n,') for i in range(500)]  # made-up names with quotes and breaks
    df = spark.createDataFrame(rows, "n long, name string").repartition(9)
    folder = str(tmp_path / "documents")
    assert served.export_document(df, [F.desc("n")], folder, "list") == 500
    with open(f"{folder}/list.json", encoding="utf-8") as f:
        assert [(e["n"], e["name"]) for e in json.load(f)] == rows[::-1]
    loaded = served.load_document(spark, folder, "list", df.schema)
    assert sorted(map(tuple, loaded.collect())) == rows


def test_a_later_export_replaces_the_document_and_may_be_empty(spark, tmp_path):
    df = spark.range(5)
    folder = str(tmp_path / "documents")
    served.export_document(df, [F.col("id")], folder, "list")
    assert served.export_document(df.filter("id > 9"), [F.col("id")], folder, "list") == 0
    with open(f"{folder}/list.json", encoding="utf-8") as f:
        assert json.load(f) == []
    assert served.load_document(spark, folder, "list", df.schema).count() == 0


def test_documents_load_whole_and_damaged_ones_as_empty(spark, tmp_path):
    schema = "n int, pad string"
    element = json.dumps({"n": 1, "pad": "x" * 1000})
    count = 20_000
    bodies = {"large": "[" + ",".join([element] * count) + "]", "cut": f"[{element},{element[:20]}",
              "object": element, "trailing": f"[{element}] x"}
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
    counts = {name: served.load_document(spark, str(tmp_path), name, schema).count() for name in [*bodies, "missing"]}
    assert counts == {"large": count, "cut": 0, "object": 0, "trailing": 0, "missing": 0}


def test_documents_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    tables = served.served_tables()
    for table, _ in tables.values():
        spark.range(1).write.parquet(str(tmp_path / table))
    all_begun = threading.Barrier(len(tables), timeout=60)  # fails unless every document is begun before one ends
    monkeypatch.setattr(served, "export_document", lambda *_: all_begun.wait() * 0 + 1)
    counts = served.export_served(spark, str(tmp_path), str(tmp_path / "documents")).collect()
    assert [tuple(r) for r in counts] == [(name, 1) for name in tables]
