"""Served documents: roll-up tables exported as JSON arrays for the web page, and loaded back.

Rows are sorted in parallel; one task then writes them as one document, which
is renamed into place.  No row passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylog.sources.documents import rejection_reason
from fraylog.streaming.storage import path_exists


def served_tables() -> dict[str, tuple[str, list[Column]]]:
    """Served name -> (stored table, array order)."""
    return {
        "summary": ("player_stats_summary", [F.desc_nulls_last("avg_dps")]),
        "professions": ("profession_performance",
                        [F.desc_nulls_last("encounter_date"), F.desc_nulls_last("avg_dps")]),
        "encounters": ("encounter_summary",
                       [F.desc_nulls_last("encounter_date"), F.desc_nulls_last("encounter_time")]),
    }


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
                "ignoreNullFields": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _as_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one JSON array: the elements, with brackets around them and commas between."""
    before = "["
    for batch in batches:
        lines = []
        for element in batch.column(0).to_pylist():
            lines.append(before + element)
            before = ","
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if before == "[" else "]"])], ["value"])


def _put_in_place(spark: SparkSession, written: str, target: str) -> None:
    """Rename the one part file of ``written`` to ``target``, in place of an earlier document."""
    source, fs = _fs(spark, written)
    part = next(s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-"))
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    replace = gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(part.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(part, fs.makeQualified(hadoop.Path(target)), replace)


def export_document(df: DataFrame, order: list[Column], folder: str, name: str) -> int:
    """Write ``df`` in ``order`` as one JSON array document ``folder/name.json``; returns its element count.

    The document is one file, so one task writes it: it takes the sorted
    partitions one after another and holds no more than one of them.
    """
    spark = df.sparkSession
    element = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
    written = f"{folder}/_parts/{name}"
    (df.orderBy(*order).select(element.alias("element")).coalesce(1).mapInArrow(_as_array, "value string")
     .write.mode("overwrite").text(written))
    _put_in_place(spark, written, f"{folder}/{name}.json")
    return df.count()


def export_served(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Export the served tables; one row per document with its element count.

    All documents are written at the same time, because each keeps only one task busy.
    """
    def exported(served_name: str) -> tuple[str, int]:
        table, order = served_tables()[served_name]
        return served_name, export_document(spark.read.parquet(f"{warehouse}/{table}"), order, folder, served_name)

    with ThreadPoolExecutor() as pool:
        counts = list(pool.map(exported, served_tables()))
    return spark.createDataFrame(counts, "served_name string, row_count bigint")


def load_document(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of a served document read with ``schema``; empty when missing or not one valid JSON array."""
    path = f"{folder}/{name}.json"
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    text = spark.read.text(path, wholetext=True)
    value = F.col("value")
    ok = text.select(((rejection_reason(value) == "not_object") & value.rlike(r"^[ \t\r\n]*\[")).alias("ok")).first()
    if ok is None or not ok["ok"]:
        return empty
    return spark.read.schema(schema).option("multiLine", True).options(**JSON_OPTIONS).json(path)


def load_served(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    return {name: load_document(spark, folder, name, schemas[name]) for name in served_tables()}


def served_counts(loaded: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(loaded.values())).sparkSession
    return spark.createDataFrame([(k, v.count()) for k, v in loaded.items()], "served_name string, row_count bigint")


def leaderboard(summary: DataFrame) -> DataFrame:
    """People-facing leaderboard: placeholders for missing names/classes, whole-number DPS, served order."""
    def shown(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("N/A")).otherwise(F.col(c))
    dps = F.col("avg_dps")
    whole = F.when(dps.isNull() | F.isnan(dps) | (dps == 0), F.lit(0)).otherwise(F.floor(dps + F.lit(0.5)))
    return (summary.orderBy(F.desc_nulls_last("avg_dps"))
            .select(shown("player_name").alias("player"), shown("profession").alias("profession"),
                    whole.cast("long").alias("avg_dps")))
