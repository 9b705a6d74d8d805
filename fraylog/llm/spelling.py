"""Spelling variants: words one edit apart, and the usual form that each rare spelling stands for.

Two words are one edit apart if their common beginning and common end together
reach the longer word's length minus one.  One of the two then covers at least
half the word, so only words that agree in that half are laid side by side, as
dense tables of code points.  A half that very many words share is cut into
tiles, and every two tiles meet once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylog.llm.textcols import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a word its usual form is, at least.
FORM_FACTOR = 5
# Code points in a tile of words, about.
TILE_CELLS = 1 << 16
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all runs of letters with ``min_length`` code points or more, A-Z lower-cased."""
    pattern = re.compile(LETTERS + "{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:  # lower() of bytes changes A-Z alone
                    counts.update(pattern.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def _common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading cells each two rows have in common."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def near_in_tiles(words: list[str], n: np.ndarray, group: np.ndarray, tile: np.ndarray, longest: int,
                  at_start: np.ndarray, same_tile: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with others one edit away in their group: their places, how many others, and the most frequent one's place.

    ``group`` is sorted.  Of each two words the longer has ``longest`` code
    points.  A pair counts where its half says: in a group of like beginnings
    if the beginnings agree that far, else in one of like ends.
    """
    def table(padded: Iterator[str]) -> np.ndarray:
        return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(len(words), longest)

    left, right = table(w.ljust(longest, "\0") for w in words), table(w.rjust(longest, "\0") for w in words)[:, ::-1]
    full = left[:, -1] != 0
    pairs = [(np.empty(0, np.int64),) * 2]
    for step in range(1, int(np.bincount(group).max())):
        a = np.flatnonzero((group[step:] == group[:-step]) & (full[step:] | full[:-step])
                           & (same_tile[step:] | (tile[step:] != tile[:-step])))
        b = a + step
        start = _common_ends(left[a], left[b])
        near = ((start + _common_ends(right[a], right[b]) >= longest - 1)
                & ((start >= longest // 2) == at_start[a]))
        pairs.append((a[near], b[near]))
    a, b = map(np.concatenate, zip(*pairs))
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, rank[b])
    found = np.unique(a)
    return found, np.bincount(a, minlength=len(words))[found], order[best[found]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for longest in pc.unique(batch.column("longest")).to_pylist():
            part = batch.filter(pc.equal(batch.column("longest"), longest))
            group, rows = pc.list_parent_indices(part.column("words")).to_numpy(), part.column("words").flatten()
            n, words = rows.field("n").to_numpy(), rows.field("word").to_pylist()
            found, near, best = near_in_tiles(
                words, n, group, rows.field("tile").to_numpy(), longest,
                part.column("at_start").to_numpy(zero_copy_only=False)[group],
                part.column("same_tile").to_numpy(zero_copy_only=False)[group])
            yield pa.RecordBatch.from_arrays(
                [rows.field("word").take(pa.array(found)), pa.array(near, pa.int64()),
                 rows.field("word").take(pa.array(best)), pa.array(n[best], pa.int64())],
                ["word", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """(word, n_near, form, form_n) of the words of ``vocabulary`` (word, n) that others are one edit away from:
    how many, and the most frequent of them (ties: the smallest)."""
    # a word meets words of its own length and one less, and, as the shorter one, words of one more
    length = F.char_length("word")
    halves = F.array(*[F.struct((length + more).alias("longest"), F.lit(at_start).alias("at_start"),
                                F.xxhash64(half("word", F.floor((length + more) / 2).cast("int"))).alias("half"))
                       for more in (0, 1) for at_start, half in ((True, F.left), (False, F.right))])
    key = ["longest", "at_start", "half"]
    rows = vocabulary.select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.*")
    tiles = F.ceil(F.count(F.lit(1)) * F.col("longest") / F.lit(tile_cells)).cast("int")
    large = rows.groupBy(*key).agg(tiles.alias("tiles")).filter("tiles > 1")
    rows = (rows.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
            .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")))
    met = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                      lambda other: F.struct(F.least(other, "tile").alias("a"), F.greatest(other, "tile").alias("b")))
    groups = (rows.withColumn("met", F.explode(met)).groupBy(*key, "met")
              .agg(F.collect_list(F.struct("word", "n", "tile")).alias("words")).filter(F.size("words") > 1))
    found = groups.select("longest", "at_start", (F.col("met.a") == F.col("met.b")).alias("same_tile"), "words").mapInArrow(
        _compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:  # every turn doubles the steps taken; counts grow along the way, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")),
                       "word-roots")
        roots = ahead.select("word", "root")
        if ahead.filter("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    form_factor: int = FORM_FACTOR) -> DataFrame:
    """One row per frequent word of the texts: word, n, n_near, form, form_n and root.

    Words are runs of Latin letters, A-Z lower-cased, with at least
    ``min_length`` code points and ``min_count`` occurrences.  ``n_near``
    counts the words one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of them if it is ``form_factor`` times as
    frequent as the word, else NULL; ``root`` follows the forms to the last.
    NULL and empty texts have no words; repeated rows count each time.
    """
    vocabulary = stored(word_counts(docs, text_col, min_length, min_count), "words")
    usual = F.col("form_n") >= form_factor * F.col("n")
    rows = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "word-forms")
    return rows.join(last_forms(rows.filter("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
