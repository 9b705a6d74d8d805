"""Uploads whose parsed log has not reached the raw log table in time.

Two streams keep what the report needs: uploads with the file that should
carry their log, and when each file name arrived in the raw table.  Either may
run ahead, stop and start again; both note their rows under the number of the
micro-batch, so a retried one doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylog.schema import trimmed
from fraylog.sources.parser_runs import base_name, resolve_upload_output
from fraylog.streaming.storage import overwrite_partitions, path_exists

UPLOAD = (T.StructType().add("upload_id", T.LongType()).add("run_id", T.LongType()).add("uploaded_at", T.TimestampType())
          .add("exit_code", T.IntegerType()))
EXPECTED = "upload_id long, uploaded_at timestamp, json_path string, batch_id long"
ARRIVED = "base string, arrived_at timestamp, batch_id long"
PATIENCE = "interval 24 hours"


def _note(stream: DataFrame, rows_of, path: str, checkpoint_dir: str) -> None:
    def note(batch: DataFrame, number: int) -> None:
        overwrite_partitions(rows_of(batch).withColumn("batch_id", F.lit(number)), path, ["batch_id"])

    (stream.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
     .awaitTermination())


def watch_uploads(spark: SparkSession, uploads_dir: str, reports: DataFrame, listing: DataFrame, root: str) -> None:
    """Note the log file that each new, successfully parsed upload should bring."""
    def expected(batch: DataFrame) -> DataFrame:
        resolved = resolve_upload_output(batch, reports, listing).filter("status = 'ok'").select("upload_id", "json_path")
        return batch.select("upload_id", "uploaded_at").join(resolved, "upload_id")

    _note(spark.readStream.schema(UPLOAD).parquet(uploads_dir), expected, f"{root}/expected", f"{root}/uploads-progress")


def watch_logs(spark: SparkSession, raw_dir: str, root: str) -> None:
    """Note when each new file of the raw log table arrived."""
    logs = spark.readStream.schema(trimmed(None, ["source_file", "file_modified"])).parquet(raw_dir)
    _note(logs, lambda batch: batch.groupBy(base_name(F.col("source_file")).alias("base")).agg(F.min("file_modified").alias("arrived_at")),
          f"{root}/arrived", f"{root}/logs-progress")


def overdue_uploads(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Uploads whose log had not arrived 24 hours later, with the time it came after all.

    With ``now`` only uploads whose time is up by then are judged.
    """
    def noted(name: str, schema: str) -> DataFrame:
        path = f"{root}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    deadline = F.col("uploaded_at") + F.expr(PATIENCE)
    uploads = noted("expected", EXPECTED).filter(deadline < F.lit(now).cast("timestamp") if now is not None else F.lit(True))
    arrived = noted("arrived", ARRIVED).groupBy("base").agg(F.min("arrived_at").alias("arrived_at"))
    return (uploads.join(arrived, base_name(F.col("json_path")) == F.col("base"), "left")
            .filter(F.col("arrived_at").isNull() | (F.col("arrived_at") > deadline))
            .select("upload_id", "uploaded_at", "json_path", "arrived_at"))
