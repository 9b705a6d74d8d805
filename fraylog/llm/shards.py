"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no
ring table to keep.  The key draws a fixed sequence of random numbers; each
draw makes it jump to a higher shard number, and the last jump below the
shard count is its shard.  Appending a shard moves only the keys whose next
jump lands on the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylog.llm.textcols import stored


def jump_path(key: Column, n_shards: int) -> Column:
    """struct(shard, next): the key's shard among ``n_shards``, and the shard number it jumps to next.

    From shard b the jump goes to floor((b + 1) / r) with r uniform in (0, 1],
    which exceeds b; so ``n_shards`` steps always suffice.
    """
    start = F.struct(F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))

    def step(at: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + F.lit(1)) / F.lit(float(1 << 31))
        jumped = F.struct(at["next"].alias("shard"),
                          F.floor((at["next"] + F.lit(1)) / draw).cast("bigint").alias("next"))
        return F.when(at["next"] < n_shards, jumped).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), start, step)


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 length plus 16 bytes of record overhead (a
    NULL text counts 0 bytes and has the checksum of the empty text).
    ``grown_shard`` is the shard if one more were appended.  ``slot`` numbers
    the rows of a shard from 0 without gaps.  Rows with equal or NULL keys
    share a shard, as the hash demands, but get slots of their own.

    Slots are counted in two steps so that no task ranks a whole shard: rows
    are ranked within (shard, writing task), and each such group starts where
    the groups before it end.  The rows are stored first, which pins the
    writing task of each.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), jump_path(F.col(id_col), n_shards).alias("jump"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.select(
        "doc_id", "size", "text_crc32", F.col("jump.shard").cast("int").alias("shard"),
        F.when(F.col("jump.next") == n_shards, n_shards).otherwise(F.col("jump.shard")).cast("int")
        .alias("grown_shard"), "part", "row"), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("row")
    ranked = rows.withColumn("rank", F.row_number().over(within) - F.lit(1))
    return ranked.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).cast("bigint").alias("slot"),
        "grown_shard")
