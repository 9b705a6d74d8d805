"""Player dimension keyed by account, merged batch by batch.

Stored state (versioned folders, so a batch never reads the files it is
replacing): the dimension itself, and the distinct (account, encounter) pairs
seen so far, which keep the encounter count exact when a log re-appears in a
later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.streaming.storage import path_exists

DIMENSION_COLUMNS = ["account", "latest_name", "first_seen", "last_seen", "encounters", "professions"]


def batch_profile(rows: DataFrame) -> DataFrame:
    """Per account in a batch of player rows: the values the dimension merges."""
    acc = rows.filter(F.col("player_account").isNotNull())
    return acc.groupBy(F.col("player_account").alias("account")).agg(
        F.max_by(F.struct("encounter_time", "player_name"),
                 F.struct(F.col("encounter_time").isNotNull(), F.col("encounter_time"), F.col("player_name")))
        .alias("latest"),
        F.min("encounter_date").alias("first_seen"), F.max("encounter_date").alias("last_seen"),
        F.array_sort(F.collect_set("profession")).alias("professions"))


def _version_dirs(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_dimension(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest stored dimension, or the newest of a batch below ``before``."""
    versions = [v for v in _version_dirs(spark, f"{root}/dimension") if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/dimension/v={versions[-1]}")


def upsert_batch(rows: DataFrame, root: str, batch_no: int) -> None:
    """Merge one batch of player rows into the stored dimension (insert new accounts, update others).

    Batches are numbered in order.  Running the last one again replaces what its first run stored.
    """
    spark = rows.sparkSession
    pairs_dir = f"{root}/pairs"
    pairs = (rows.filter(F.col("player_account").isNotNull() & F.col("encounter_id").isNotNull())
             .select(F.col("player_account").alias("account"), "encounter_id").distinct())
    if path_exists(spark, pairs_dir):
        seen = spark.read.parquet(pairs_dir).filter(F.col("batch") < batch_no).select("account", "encounter_id")
        fresh = pairs.join(seen, ["account", "encounter_id"], "left_anti")
    else:
        fresh = pairs
    fresh = fresh.persist()
    fresh.withColumn("batch", F.lit(batch_no)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(pairs_dir)
    new_counts = fresh.groupBy("account").agg(F.count(F.lit(1)).alias("new_encounters"))
    profile = batch_profile(rows).join(new_counts, "account", "left")

    current = read_dimension(spark, root, before=batch_no)
    if current is None:
        merged = profile.select(
            "account", F.col("latest.player_name").alias("latest_name"),
            F.col("latest.encounter_time").alias("latest_time"), "first_seen", "last_seen",
            F.coalesce("new_encounters", F.lit(0)).cast("long").alias("encounters"), "professions")
    else:
        old = current.alias("o")
        new = profile.alias("n")
        joined = old.join(new, F.col("o.account") == F.col("n.account"), "full_outer")
        take_new = (F.col("n.account").isNotNull()
                    & (F.col("o.account").isNull()
                       | (F.struct(F.col("n.latest.encounter_time").isNotNull(), F.col("n.latest.encounter_time"),
                                   F.col("n.latest.player_name"))
                          > F.struct(F.col("o.latest_time").isNotNull(), F.col("o.latest_time"),
                                     F.col("o.latest_name")))))
        merged = joined.select(
            F.coalesce("o.account", "n.account").alias("account"),
            F.when(take_new, F.col("n.latest.player_name")).otherwise(F.col("o.latest_name")).alias("latest_name"),
            F.when(take_new, F.col("n.latest.encounter_time")).otherwise(F.col("o.latest_time")).alias("latest_time"),
            F.least("o.first_seen", "n.first_seen").alias("first_seen"),
            F.greatest("o.last_seen", "n.last_seen").alias("last_seen"),
            (F.coalesce("o.encounters", F.lit(0)) + F.coalesce("n.new_encounters", F.lit(0))).cast("long")
            .alias("encounters"),
            F.array_sort(F.array_union(F.coalesce("o.professions", F.array().cast("array<string>")),
                                       F.coalesce("n.professions", F.array().cast("array<string>"))))
            .alias("professions"))
    merged.write.mode("overwrite").parquet(f"{root}/dimension/v={batch_no}")
    fresh.unpersist()


def dimension_view(spark: SparkSession, root: str) -> DataFrame:
    return read_dimension(spark, root).select(*DIMENSION_COLUMNS)
