"""Removal of passages that repeat in later documents, found with suffix trees over groups of like suffixes.

A suffix is a document read from one of its words on.  Two documents share a
passage of ``window`` words exactly where two suffixes start alike for that
long, which is where a suffix tree has an inner node at least that deep.  One
tree over a whole corpus fits no machine, so suffixes are grouped by a phrase
that like beginnings have in common:

* Of the phrases within a suffix's first ``window`` words, the one with the
  smallest hash stands for the suffix.  Neighbouring suffixes mostly have the
  same one and travel together, as one run of words.
* Runs whose phrase only one document holds can share nothing and stop there.
* A phrase with more than ``group_runs`` runs is lengthened to the suffix's
  whole first ``window`` words, so no group outgrows a task's memory.

Equal runs are counted as one before they meet, so many copies of a document
cost a group no more than one copy.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraylog.llm.textcols import stored_lean

WINDOW = 13
PHRASE = 5
# Runs of suffixes that one phrase may gather before it is lengthened.
GROUP_RUNS = 1000
# Bytes of runs whose tree is built at once.
TREE_BYTES = 8 << 20
# An odd factor that spreads the bits of a phrase hash.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

RUN = T.StructType().add("phrase", T.LongType()).add("first", T.IntegerType()).add("starts", T.IntegerType())


def suffix_runs(words: list[bytes], window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with the same phrase: its hash, the first suffix and their number."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - phrase + 1
    phrases = hashes[:n]
    for i in range(1, phrase):
        phrases = (phrases ^ (phrases >> np.uint64(29))) * SPREAD + hashes[i:n + i]
    phrases = (phrases ^ (phrases >> np.uint64(31))) * SPREAD
    ahead = np.lib.stride_tricks.sliding_window_view(phrases, window - phrase + 1)
    chosen = ahead.argmin(axis=1) + np.arange(len(ahead))
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return phrases[chosen[first]].view(np.int64), first, np.diff(np.append(first, len(chosen)))


def _runs_column(text_col: str, window: int, phrase: int):
    @F.arrow_udf(T.ArrayType(RUN))
    def runs(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").split()
            if len(words) >= window:
                found.append(suffix_runs(words, window, phrase))
            ends.append(ends[-1] + (len(found[-1][0]) if len(words) >= window else 0))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        made = pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), *(pa.array(c.astype(np.int32)) for c in columns[1:])],
            ["phrase", "first", "starts"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), made)

    return runs(text_col)


def _cut_column(window: int):
    piece = (T.StructType().add("group", T.LongType()).add("text_hash", T.LongType()).add("first", T.IntegerType())
             .add("words", T.StringType()))

    @F.arrow_udf(T.ArrayType(piece))
    def pieces(texts: pa.Array, runs: pa.Array) -> pa.Array:
        """The words of each wanted run; of a frequent phrase, the hash of every suffix's beginning is its group."""
        groups, hashes, firsts, found, ends = [], [], [], [], [0]
        for text, wanted in zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist()):
            words = text.split()
            for run in wanted:
                at, to = run["first"], run["first"] + run["starts"]
                for start, end in ((i, i + 1) for i in range(at, to)) if run["frequent"] else ((at, to),):
                    cut = b" ".join(words[start:end + window - 1])
                    high, low = struct.unpack("<qq", xxhash.xxh3_128_digest(cut))
                    groups.append(high if run["frequent"] else run["phrase"])
                    hashes.append(low)
                    firsts.append(start)
                    found.append(None if run["frequent"] else cut)
            ends.append(len(found))
        made = pa.StructArray.from_arrays(
            [pa.array(groups, pa.int64()), pa.array(hashes, pa.int64()), pa.array(firsts, pa.int32()),
             pa.array(found, pa.binary()).cast(pa.string())], ["group", "text_hash", "first", "words"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), made)

    return pieces("text", "runs")


def _small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes <= TREE_BYTES or batch.num_rows < 2:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _small_batches(batch.slice(0, half))
        yield from _small_batches(batch.slice(half))


def earliest_holders(groups: np.ndarray, texts: list[bytes], holders: pa.Array, window: int) -> pa.ListArray:
    """Per text and suffix of ``window`` words or more, the least holder among all texts of its group that share
    the suffix's first ``window`` words.

    The suffixes are sorted as a suffix tree has its leaves; neighbours that
    agree for ``window`` words lie below one deep inner node.
    """
    words = [t.split() for t in texts]
    number: dict[bytes, int] = {}
    flat = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(words)), np.int32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    leaves = sizes - window + 1
    ends = np.concatenate(([0], np.cumsum(leaves)))
    owner = np.repeat(np.arange(len(texts)), leaves)
    starts = np.arange(len(owner)) + (np.cumsum(sizes) - sizes - ends[:-1])[owner]
    letters = flat[starts[:, None] + np.arange(window)]
    order = np.lexsort((*letters.T[::-1], groups[owner]))
    letters, group = letters[order], groups[owner][order]
    apart = (letters[1:] != letters[:-1]).any(axis=1) | (group[1:] != group[:-1])
    node = np.concatenate(([0], np.cumsum(apart)))
    rank = pc.rank(holders, tiebreaker="first").to_numpy().astype(np.int64)
    by_rank = np.empty(len(rank) + 1, np.int64)
    by_rank[rank] = np.arange(len(rank))
    least = np.full(node[-1] + 1, len(rank), np.int64)
    np.minimum.at(least, node, rank[owner][order])
    found = np.empty(len(owner), np.int64)
    found[order] = by_rank[least[node]]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), holders.take(pa.array(found)))


def _subtrees(window: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_small_batches, batches)):
            runs = batch.column("runs")
            group, inner = pc.list_parent_indices(runs).to_numpy(), runs.flatten()
            texts = inner.field("words").cast(pa.binary()).to_pylist()
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("group").take(pa.array(group)), inner.field("text_hash"),
                     earliest_holders(group, texts, inner.field("least"), window)], ["group", "text_hash", "earliest"])

    return build


def repeated_starts(rows: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                    group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, mark, starts) of rows with ``doc_id``, ``mark`` and ``text``: where words begin that a smaller doc_id
    has too, ``window`` of them in a row."""
    runs = stored_lean(rows.filter(F.col("doc_id").isNotNull())
                  .select("doc_id", "mark", F.explode(_runs_column("text", window, phrase)).alias("run"))
                  .select("doc_id", "mark", "run.*"), "suffix-runs")
    shared = (runs.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                         F.count(F.lit(1)).alias("n"))
              .filter("a <> b").select("phrase", (F.col("n") > group_runs).alias("frequent")))
    # a table by itself, so that the join can split a frequent phrase over tasks
    shared = stored_lean(shared, "shared-phrases")
    wanted = stored_lean(runs.join(shared, "phrase").groupBy("doc_id", "mark")
                         .agg(F.collect_set(F.struct("phrase", "first", "starts", "frequent")).alias("runs")), "shared-runs")
    pieces = stored_lean(rows.join(wanted, ["doc_id", "mark"])
                         .select("doc_id", "mark", F.explode(_cut_column(window)).alias("piece"))
                         .select("doc_id", "mark", "piece.*"), "suffix-pieces")
    # a whole beginning is the same text throughout its group, which needs no tree
    whole = (pieces.filter("words is null").groupBy("group", "text_hash").agg(F.array(F.min("doc_id")).alias("earliest")))
    groups = (pieces.filter("words is not null").groupBy("group", "text_hash", "words").agg(F.min("doc_id").alias("least"))
              .groupBy("group").agg(F.collect_list(F.struct("text_hash", "words", "least")).alias("runs")))
    id_type = rows.schema["doc_id"].dataType
    trees = groups.mapInArrow(_subtrees(window), T.StructType().add("group", "long").add("text_hash", "long")
                              .add("earliest", T.ArrayType(id_type)))
    holders = stored_lean(trees.unionByName(whole), "earliest-holders")
    later = F.array_compact(F.transform("earliest", lambda e, i: F.when(e < F.col("doc_id"), F.col("first") + i)))
    found = (pieces.drop("words").join(holders, ["group", "text_hash"]).select("doc_id", "mark", later.alias("starts"))
             .filter(F.size("starts") > 0)
             .groupBy("doc_id", "mark").agg(F.flatten(F.collect_set("starts")).alias("starts")))
    return stored_lean(found, "repeated-starts")


def _left_column(window: int):
    made = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("text", T.StringType())

    @F.arrow_udf(made)
    def left(texts: pa.Array, starts: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, at in zip(texts.cast(pa.binary()).to_pylist(), starts):
            words = (text or b"").split()
            counts.append(len(words))
            if at.is_valid:
                begins = at.values.to_numpy()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, begins, 1)
                np.add.at(depth, begins + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])

    return left("text", "starts")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                           phrase: int = PHRASE, group_runs: int = GROUP_RUNS) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed and ``text``, the words left, joined by one space.

    A word goes if it lies in ``window`` words in a row that also stand in a
    document with a smaller id; so the first document keeps them.  Words are
    split at ASCII white space and compared exactly.  NULL, empty and shorter
    texts lose nothing.  Rows with equal ids count as one document.  A row
    without an id keeps all its words and takes none from others.
    """
    # texts are told apart by a hash beside the id, as ids may repeat
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    found = repeated_starts(rows, window, phrase, group_runs)
    return (rows.join(found, ["doc_id", "mark"], "left").withColumn("left", _left_column(window))
            .select("doc_id", "left.*"))
