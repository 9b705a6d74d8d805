"""Order-dependent scans over a globally sorted DataFrame, without hot partitions.

A window partitioned by player sends every row of one player to one task; a
player present in a third of all logs would make that task hold a third of
the data.  Here rows are range-partitioned on the whole sort key instead, so
one player's rows spread over as many partitions as their volume needs.  The
sorted rows are checkpointed once to the shared checkpoint folder (this fixes
the partition layout, cuts lineage, and survives executor loss), a first pass
collects a few rows from the end of each partition (bounded by the number of
partitions, not by the data), and a second pass scans each partition with the
context it needs from the partitions before it.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylog.session import checkpoint_root


def sorted_partitions(df: DataFrame, sort_cols: list) -> DataFrame:
    """Range-partitioned, sorted, reliably checkpointed copy of ``df``."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return ordered.checkpoint(eager=True)


def _frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        if len(b):
            yield b


def partition_tails(ordered: DataFrame, columns: list[str], rows: int) -> dict[int, pd.DataFrame]:
    """Last ``rows`` rows of every non-empty partition, keyed by partition index."""
    fields = [ordered.schema[c] for c in columns]
    schema = T.StructType([T.StructField("_pid", T.IntegerType())] + fields)

    def tails(batches):
        last = None
        for b in _frames(batches):
            last = pd.concat([last, b[columns]]).tail(rows) if last is not None else b[columns].tail(rows)
        if last is not None:
            out = last.copy()
            out.insert(0, "_pid", TaskContext.get().partitionId())
            yield out

    collected = ordered.select(*columns).mapInPandas(tails, schema).toPandas()
    return {int(pid): g.drop(columns="_pid").reset_index(drop=True) for pid, g in collected.groupby("_pid")}


def preceding_context(tails: dict[int, pd.DataFrame], rows: int, num_partitions: int) -> dict[int, pd.DataFrame]:
    """For each partition, the last ``rows`` rows of all partitions before it."""
    context, carried = {}, None
    for pid in range(num_partitions):
        if carried is not None:
            context[pid] = carried
        if pid in tails:
            carried = tails[pid] if carried is None else pd.concat([carried, tails[pid]]).tail(rows)
            carried = carried.reset_index(drop=True)
    return context


def scan_with_context(ordered: DataFrame, columns: list[str], rows: int, schema: T.StructType,
                      step: Callable[[pd.DataFrame, int], pd.DataFrame]) -> DataFrame:
    """Apply ``step`` to each partition's rows with the preceding ``rows`` rows prepended.

    ``step(frame, n_context)`` receives the context rows first (their count is
    ``n_context``) and returns output rows for the rest only.  Batches of one
    partition are processed in order, each carrying the tail of the previous
    batch as context, so memory stays at one Arrow batch.
    """
    spark = ordered.sparkSession
    context = preceding_context(partition_tails(ordered, columns, rows), rows,
                                ordered.rdd.getNumPartitions())
    shared = spark.sparkContext.broadcast(context)

    def run(batches):
        carried = shared.value.get(TaskContext.get().partitionId())
        for b in _frames(batches):
            b = b[columns]
            n = 0 if carried is None else len(carried)
            frame = b if carried is None else pd.concat([carried, b], ignore_index=True)
            yield step(frame.reset_index(drop=True), n)
            carried = frame.tail(rows).reset_index(drop=True)

    return ordered.select(*columns).mapInPandas(run, schema)


def half_up_ratio(total: np.ndarray, count: np.ndarray, places: int) -> np.ndarray:
    """round_half_up(total / count, places) for integer totals; NaN where count is 0."""
    scale = 10 ** places
    t = total.astype(np.int64) * scale
    c = count.astype(np.int64)
    safe = np.where(c > 0, c, 1)
    q = (2 * np.abs(t) + safe) // (2 * safe)
    out = np.sign(t) * q / scale
    return np.where(c > 0, out, np.nan)


def moving_mean_step(key: str, value: str, width: int, places: int, extra: list[str]):
    """Step computing the mean of non-NULL ``value`` over each row and the ``width - 1`` before it
    with the same ``key``, rounded half-up."""

    def step(frame: pd.DataFrame, n_context: int) -> pd.DataFrame:
        keys = frame[key].to_numpy(dtype=object)
        vals = frame[value]
        present = vals.notna().to_numpy()
        v = np.where(present, vals.fillna(0).to_numpy(dtype=np.float64), 0).astype(np.int64)
        total = np.zeros(len(frame), dtype=np.int64)
        count = np.zeros(len(frame), dtype=np.int64)
        for k in range(width):
            if k == 0:
                same = np.ones(len(frame), dtype=bool)
                sv, sp = v, present
            else:
                same = np.zeros(len(frame), dtype=bool)
                same[k:] = keys[k:] == keys[:-k]
                sv = np.zeros_like(v)
                sv[k:] = v[:-k]
                sp = np.zeros_like(present)
                sp[k:] = present[:-k]
            use = same & sp
            total += np.where(use, sv, 0)
            count += use
        out = frame.iloc[n_context:][[key, *extra]].copy()
        out[value] = vals.iloc[n_context:].astype("Int64")
        out["_mean"] = half_up_ratio(total, count, places)[n_context:]
        return out

    return step


def session_segments(ordered: DataFrame, key: str, time_us: str, gap_us: int) -> DataFrame:
    """Sessions of each ``key``: a new one starts where the time gap to the previous row exceeds ``gap_us``.

    Returns one row per (key, session start) segment of each partition with
    its last time and row count; segments of a session cut by a partition
    boundary share their start and are merged by the caller's aggregation.
    """
    spark = ordered.sparkSession
    columns = [key, time_us]
    summary_schema = T.StructType([
        T.StructField("_pid", T.IntegerType()),
        T.StructField("first_key", ordered.schema[key].dataType),
        T.StructField("first_time", T.LongType()),
        T.StructField("last_key", ordered.schema[key].dataType),
        T.StructField("last_time", T.LongType()),
        T.StructField("local_start", T.LongType()),
    ])

    def starts(keys, times, prev_key, prev_time):
        pk = np.empty(len(keys), dtype=object)
        pt = np.zeros(len(keys), dtype=np.int64)
        pk[1:], pt[1:] = keys[:-1], times[:-1]
        pk[0] = prev_key
        pt[0] = prev_time if prev_time is not None else 0
        new = (pk != keys) | (times - pt > gap_us)
        if prev_key is None:
            new[0] = True
        return new

    def summarise(batches):
        first = last = None
        local_start = None
        for b in _frames(batches):
            keys = b[key].to_numpy(dtype=object)
            times = b[time_us].to_numpy(dtype=np.int64)
            if first is None:
                first = (keys[0], int(times[0]))
                is_start = starts(keys, times, keys[0], int(times[0]))
                is_start[0] = False  # decided later, from the partitions before
            else:
                is_start = starts(keys, times, last[0], last[1])
            if is_start.any():
                local_start = int(times[np.nonzero(is_start)[0][-1]])
            last = (keys[-1], int(times[-1]))
        if first is not None:
            yield pd.DataFrame([{"_pid": TaskContext.get().partitionId(), "first_key": first[0],
                                 "first_time": first[1], "last_key": last[0], "last_time": last[1],
                                 "local_start": local_start}])

    summaries = ordered.select(*columns).mapInPandas(summarise, summary_schema).toPandas()
    by_pid = {int(r["_pid"]): r for _, r in summaries.iterrows()}
    context = {}
    prev, carry = None, None
    for pid in range(ordered.rdd.getNumPartitions()):
        if pid not in by_pid:
            continue
        r = by_pid[pid]
        context[pid] = (prev, carry)
        first_is_start = prev is None or prev[0] != r["first_key"] or r["first_time"] - prev[1] > gap_us
        if not pd.isna(r["local_start"]):
            carry = int(r["local_start"])
        elif first_is_start:
            carry = int(r["first_time"])
        prev = (r["last_key"], int(r["last_time"]))
    shared = spark.sparkContext.broadcast(context)
    out_schema = T.StructType([T.StructField(key, ordered.schema[key].dataType),
                               T.StructField("start_us", T.LongType()),
                               T.StructField("end_us", T.LongType()),
                               T.StructField("rows", T.LongType())])

    def segments(batches):
        prev, carry = shared.value.get(TaskContext.get().partitionId(), (None, None))
        for b in _frames(batches):
            keys = b[key].to_numpy(dtype=object)
            times = b[time_us].to_numpy(dtype=np.int64)
            is_start = starts(keys, times, None if prev is None else prev[0], None if prev is None else prev[1])
            start = pd.Series(times).where(is_start).ffill()
            if carry is not None:
                start = start.fillna(carry)
            seg = pd.DataFrame({key: keys, "start_us": start.astype(np.int64), "t": times})
            agg = seg.groupby([key, "start_us"], sort=False).agg(end_us=("t", "max"), rows=("t", "size"))
            yield agg.reset_index()
            prev = (keys[-1], int(times[-1]))
            carry = int(start.iloc[-1])

    return ordered.select(*columns).mapInPandas(segments, out_schema)
