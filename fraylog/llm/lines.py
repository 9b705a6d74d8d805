"""Removal of lines that many documents share.

How many documents hold each line is kept in sorted runs, as a log-structured
store does: every batch of documents adds one run, and when a level has
``fan_in`` runs they are merged into one of the next level.  Lines already
known to be frequent are anti-joined away from a new batch, so the runs grow
only with lines that are still undecided.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from fraylog.llm.textcols import stored

MIN_DOCS = 10
BATCHES = 4
FAN_IN = 2


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of the line without outer white space and A-Z lower-cased; None for a blank line."""
    bare = line.strip().lower()
    return xxhash.xxh3_128_digest(bare) if bare else None


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_line_keys(texts: pa.Array) -> pa.Array:
    return pa.array([list({line_key(line) for line in (t or b"").split(b"\n")} - {None})
                     for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))


@F.arrow_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("text", StringType()))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    found = []
    for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
        lines, keys = (text or b"").split(b"\n"), set(keys or ())
        kept = [line for line in lines if line_key(line) not in keys] if keys else lines
        found.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
    counts = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
    return pa.StructArray.from_arrays([*counts, pa.array([f[2] for f in found], pa.binary()).cast(pa.string())],
                                      ["n_lines", "n_dropped", "text"])


@dataclass
class LineRuns:
    """Runs of (key, n_docs), sorted by key, in levels of growing size."""
    min_docs: int = MIN_DOCS
    fan_in: int = FAN_IN
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, batch: DataFrame) -> None:
        """Take in a batch's (key, n_docs), without the keys that a run shows to be frequent."""
        for run in self._runs():
            batch = batch.join(run.filter(F.col("n_docs") >= self.min_docs), "key", "left_anti")
        self.levels[0].append(stored(batch.sortWithinPartitions("key"), "line-run"))
        for at, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                break
            if at + 1 == len(self.levels):
                self.levels.append([])
            self.levels[at + 1].append(stored(self._merged(level).sortWithinPartitions("key"), "line-run"))
            self.levels[at] = []

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents."""
        return self._merged(self._runs()).filter(F.col("n_docs") >= self.min_docs).select("key")


def drop_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
                        batches: int = BATCHES, carry: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_lines, n_dropped and ``text`` without the lines of ``min_docs`` documents.

    Lines are equal if they are so without outer white space and with A-Z
    lower-cased.  Every copy goes, the first too; blank lines stay.  A NULL or
    empty text is one empty line.  Each input row counts as a document, even
    if ids repeat or are missing.  ``batches`` is how many parts the documents
    are taken in by.  With ``carry`` the input row comes along as ``row``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keys = stored(rows.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"),
                              F.explode_outer(distinct_line_keys("text")).alias("key"))
                  .filter(F.col("key").isNotNull()), "line-keys")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(keys.filter(F.col("batch") == batch).groupBy("key").agg(F.count(F.lit(1)).alias("n_docs")))
    dropped = (keys.join(runs.frequent(), "key", "left_semi")
               .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys")))
    if carry:
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    joined = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return (joined.withColumn("left", without_lines("text", "keys"))
            .select("doc_id", "left.*", *(["row"] if carry else [])))
