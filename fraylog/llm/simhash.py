"""Near-duplicate grouping by SimHash, compared exactly in tiles.

Fingerprints within ``radius`` bits link their documents.  Two fingerprints
that close also have close population counts in each 16-bit quarter, so the
distinct fingerprints are laid out in tiles of equal quarter counts, and only
tiles whose counts differ by ``radius`` or less in total are compared: whole
tiles at a time, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylog.llm.textcols import stored
from fraylog.operators.graph import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints in a tile, about; a larger population splits into more tiles.
TILE = 4096
# Shingles or fingerprint pairs handled in one numpy step.
STEP = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, A-Z lower-cased; 0 without words.  Signed, as Spark stores it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for (a, b), _ in zip(spans, range(min(STEP, n - at)))),
                             np.uint64, min(STEP, n - at))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text_col: str, shingle_words: int = SHINGLE_WORDS):
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprints(text_col)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: every node with the smallest one it reaches."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        before = label.copy()
        for end in (x, y):
            np.minimum.at(label, before[end], low)
            np.minimum.at(label, end, low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]


def _close_pairs(own: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = max(1, STEP // max(1, len(others)))
    for at in range(0, len(own), rows):
        part = own[at:at + rows]
        # bit counts of signed numbers would be those of their absolute values
        near = np.flatnonzero(np.bitwise_count((part[:, None] ^ others[None, :]).view(np.uint64)) <= radius)
        if len(near):
            a, b = part[near // len(others)], others[near % len(others)]
            yield a[a != b], b[a != b]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprint`` values reachable in steps of ``radius`` bits.

    Not every close pair is listed: each task reduces the pairs it finds to a
    spanning set, so a large group of near copies yields rows in proportion to
    its members.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    counts = sum((F.shiftleft(c, 5 * q) for q, c in enumerate(quarters[1:], 1)), quarters[0]).alias("counts")
    rows = prints.select("fingerprint", counts)
    # at most 17^4 different counts exist, so this table is small for any corpus
    sizes = rows.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / F.lit(tile)).alias("blocks"))
    tiles = (rows.join(F.broadcast(sizes), "counts")
             .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block"))
             .agg(F.collect_list("fingerprint").alias("own")))
    # shifts of the four counts by at most the radius in total; of each opposite pair one is enough
    shifts = sorted(sum(d << 5 * q for q, d in enumerate(step))
                    for step in product(range(-radius, radius + 1), repeat=4)
                    if sum(map(abs, step)) <= radius and step[::-1] >= (0, 0, 0, 0))
    around = (tiles.select("counts", "own", F.col("block").alias("other_block"),
                           F.explode(F.array(*map(F.lit, shifts))).alias("shift"))
              .withColumn("counts", F.col("counts") + F.col("shift"))
              .groupBy("counts", "other_block").agg(F.flatten(F.collect_list("own")).alias("others")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [(np.empty(0, np.int64),) * 2], 0
        for batch in batches:
            for own, others in zip(batch.column("own"), batch.column("others")):
                for pair in _close_pairs(own.values.to_numpy(), others.values.to_numpy(), radius):
                    found.append(pair)
                    size += len(pair[0])
                    if size > 8 * STEP:
                        found = [spanning_links(*map(np.concatenate, zip(*found)))]
                        size = len(found[0][0]) // 2
        a, b = spanning_links(*map(np.concatenate, zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return tiles.join(around, "counts").select("own", "others").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, root) for every distinct ``fingerprint``: the smallest one that steps of ``radius`` bits reach."""
    classes = stored(prints.select("fingerprint").distinct(), "fingerprints")
    links = stored(fingerprint_links(classes, radius), "fingerprint-links")
    linked = connected_components(links.select(F.col("a").alias("player_a"), F.col("b").alias("player_b"))).select(
        F.col("player_name").alias("fingerprint"), F.col("community").alias("root"))
    return classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per input row: doc_id, fingerprint and component_id, the smallest id among its near duplicates.

    NULL and wordless texts have fingerprint 0 and are grouped like others.
    A missing id gets its group like any row, but never names it, unless the
    group has no other; then component_id is NULL.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint_column(text_col, shingle_words).alias("fingerprint")), "simhash")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = near_duplicate_groups(prints, radius).join(least, "fingerprint")
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(groups.join(names, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The input rows, unchanged, but one per group of near duplicates: that of the smallest id.

    Of rows with equal ids one stays; a row without an id stays only if its group has no other.
    """
    columns = [docs[f"`{c}`"] for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"),
                       fingerprint_column(text_col, shingle_words).alias("fingerprint"))
    rows = stored(rows, "simhash-rows")
    # within a fingerprint first, so that a group of copies is reduced before it moves
    firsts = rows.groupBy("fingerprint").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"),
                                             F.min("id").alias("id"))
    joined = firsts.join(near_duplicate_groups(rows, radius), "fingerprint")
    return (joined.groupBy("root").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"))
            .select("row.*"))
