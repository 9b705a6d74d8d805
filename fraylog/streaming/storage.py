"""Small storage helpers shared by the streaming sinks (any Hadoop file system)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The parquet table at ``path``; an empty DataFrame of ``schema`` when nothing is stored yet."""
    if path_exists(spark, path):
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.createDataFrame([], schema)


def by_partition_values(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` rebalanced on its table partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds (tasks
    x values small files).  The rebalance hint lets adaptive execution keep
    each value in few tasks, split a value too large for one task, and merge
    small ones, so files come out near the advisory partition size.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` (an idempotent, in-place update)."""
    (by_partition_values(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def rewrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace partitions by rows made from those that they hold now.

    A task reads the files of few partitions, so the rows need no shuffle.  The
    old files stay until all new ones are written, so they may be read meanwhile.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def empty_partition(spark: SparkSession, path: str, schema: T.StructType, **values) -> None:
    """Replace one partition of a stored table by no rows, which a dynamic overwrite cannot do."""
    folder = "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in values.items())
    rest = T.StructType([f for f in schema if f.name not in values])
    spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{folder}")


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Store one line of text as a small dataset (used for persisted schemas)."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return rows[0]["value"] if rows else None
