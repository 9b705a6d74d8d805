"""Byte-pair encoding and decoding with a word automaton.

The vocabulary's whole words are compiled into a minimal acyclic automaton:
words share their beginnings and their ends, and the number of words passed
on the way to a word's end is its place in a table of ids.  The automaton is
one array file, shipped to the executors once and memory-mapped by all their
workers.  Words it does not hold are merged pair by pair, which is exact.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import tempfile
import uuid
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text splits into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Symbol that closes a word in the automaton, after the 256 byte values.
END = 256
# Encoded words that a worker remembers at most before it starts anew.
REMEMBERED = 400_000
# Texts whose new words are looked up together.
TOGETHER = 256
# Words longer than this are merged with a queue of pairs.
SHORT_WORD = 48


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 byte values in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def word_automaton(words: dict[bytes, int]) -> np.ndarray:
    """Edges (state * 512 + symbol, target, skipped words, -1) sorted by the first, then the words' ids in order.

    Built from the sorted words: once a word's states can change no more,
    those that accept the same endings are made one.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = [1]
    edges: list[tuple[int, int, int]] = []

    def settle(children: list) -> int:
        key = tuple(children)
        if key not in known:
            known[key] = len(sizes)
            passed = 0
            for symbol, target in children:
                edges.append((len(sizes) * 512 + symbol, target, passed))
                passed += sizes[target]
            sizes.append(passed)
        return known[key]

    path: list[list] = [[]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(path.pop())
            path[-1][-1] = (path[-1][-1][0], state)

    ordered = sorted(words)
    for word in ordered:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for symbol in word[shared:]:
            path[-1].append((symbol, 0))
            path.append([])
        path[-1].append((END, 0))
        last = word
    close(0)
    edges.append((0, settle(path[0]), 0))
    table = np.array(sorted(edges), np.int64)
    ids = np.array([words[w] for w in ordered], np.int64)
    return np.concatenate(([len(table)], table.T.ravel(), ids))


class Encoder:
    """Encodes and decodes like the byte-level BPE file it is made from."""

    def __init__(self, vocabulary_path: str, automaton: np.ndarray | None = None):
        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_characters()
        self.ids = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        vocab = spec["model"]["vocab"]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [m for _, _, m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = dict(zip(self.ids.values(), self.ids)) | {i: s.encode() for s, i in self.special.items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.automaton = automaton
        self.remembered: dict[str, bytes] = {}

    def whole_words(self) -> dict[bytes, int]:
        """Vocabulary entries that merging would also turn into their own single id."""
        return {word: i for word, i in self.ids.items() if self.merge(word) == [i]}

    @cached_property
    def _parts(self):
        n = int(self.automaton[0])
        return [self.automaton[1 + i * n:1 + (i + 1) * n] for i in range(3)] + [self.automaton[1 + 3 * n:]]

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Each word's id by the automaton, all words advancing one symbol at a time; -1 if it is not there."""
        keys, targets, skips, ids = self._parts
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        result = np.full(len(words), -1)
        live = np.arange(len(words))
        state, place = np.full(len(words), targets[0]), np.zeros(len(words), np.int64)
        depth = 0
        while len(live):
            ends = lengths[live] == depth
            at = np.minimum(starts[live] + depth, max(0, len(symbols) - 1))
            wanted = state * 512 + np.where(ends, np.int64(END), symbols[at] if len(symbols) else END)
            edge = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            there = keys[edge] == wanted
            place = place + skips[edge]
            done = there & ends
            result[live[done]] = ids[place[done]]
            on = there & ~ends
            live, state, place = live[on], targets[edge[on]], place[on]
            depth += 1
        return result

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word by merging its best-ranked neighbours, leftmost first, until none can be merged."""
        parts = [self.single[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank, never = self.ranks.get, len(self.merged)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] = self.merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts

    def _merge_long(self, parts: list) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(parts) and (rank := self.ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(queue, (rank, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            if before[i] >= 0:
                offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _learn(self, words: set[str]) -> None:
        listed = [(w, w.encode("utf-8", "surrogatepass")) for w in words]
        for (word, data), found in zip(listed, self.look_up([d for _, d in listed]).tolist()):
            ids = [found] if found >= 0 else self.merge(data)
            self.remembered[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        special = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        result = []
        for at in range(0, len(texts), TOGETHER):
            # a special token is a word of its own, whatever surrounds it
            words_of = [[w for part in split.split(text) for w in ([part] if part in special else WORDS.findall(part))]
                        if split and any(s in text for s in special) else WORDS.findall(text)
                        for text in texts[at:at + TOGETHER]]
            words = set().union(*words_of)
            if len(self.remembered) + len(words) > REMEMBERED:
                self.remembered.clear()
            self._learn(words.difference(self.remembered, special))
            self.remembered |= special
            result += [b"".join(map(self.remembered.__getitem__, w)) for w in words_of]
        return result

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _worker_encoder(vocabulary: str, automaton: str) -> Encoder:
    """This worker's encoder over the files Spark has shipped; the automaton stays on disk, mapped."""
    return Encoder(SparkFiles.get(vocabulary), np.load(SparkFiles.get(automaton), mmap_mode="r"))


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, ``ids`` and ``decoded``, the text the ids stand for.

    ``ids`` holds little-endian unsigned 32-bit integers.  Special tokens
    written out in a text become their own ids.  NULL counts as empty: no ids.
    """
    sc = docs.sparkSession.sparkContext
    folder, name = tempfile.mkdtemp(prefix="bpe-"), uuid.uuid4().hex
    with open(vocabulary_path, "rb") as source, open(f"{folder}/{name}.json", "wb") as copy:
        copy.write(source.read())
    np.save(f"{folder}/{name}.npy", word_automaton(Encoder(vocabulary_path).whole_words()))
    for ending in ("json", "npy"):
        sc.addFile(f"{folder}/{name}.{ending}")

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _worker_encoder(f"{name}.json", f"{name}.npy")
        packed = encoder.encode_batch([t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays(
            [pa.array(packed, pa.binary()), pa.array(map(encoder.decode, packed), pa.string())], ["ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), encoded(text_col).alias("made"))
    return rows.select("doc_id", (F.octet_length("made.ids") / 4).cast("bigint").alias("n_tokens"), "made.*")
