"""Licence detection with a positional index of rare licence words.

Every licence phrase is filed under its rarest words, with their places in the
phrase.  A document's licence words are looked up from the rarest on; each
says where a phrase would have to start.  Starts that the phrase's other rare
words confirm are verified: the phrase's key words must all stand there,
and most words of one of its longer wordings in their order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Phrase:
    """``key`` words must all match; of one of the longer ``texts``, which start with them, a share ``least`` suffices.

    A word of ``unless`` right after the key makes it the name of another licence.
    """
    label: str
    key: str
    texts: tuple[str, ...] = ()
    least: float = 0.8
    unless: str = ""


# Names of licences as people write them, then sentences of the licence texts and notices.
PHRASES = (
    Phrase("gpl", "gnu general public license"),
    Phrase("apache", "apache license"),
    Phrase("cc-by", "cc by"),
    Phrase("mit", "mit license"),
    Phrase("apache", "licensed under the apache license"),
    Phrase("bsd", "redistribution and use in source and binary forms",
           ("redistribution and use in source and binary forms with or without modification are permitted",)),
    Phrase("cc-by", "creative commons attribution",
           ("creative commons attribution 4 0 international license",
            "creative commons attribution 3 0 unported license",
            "creative commons attribution 2 0 generic license",
            "creative commons attribution 4 0",
            "creative commons attribution 2 5",
            "creative commons attribution license"),
           unless="sharealike share noncommercial non noderivatives noderivs no"),
    Phrase("gpl", "free software you can redistribute it",
           ("free software you can redistribute it and or modify it under the terms of the gnu general public license",)),
    Phrase("mit", "permission is hereby granted free of charge",
           ("permission is hereby granted free of charge to any person obtaining a copy of this software",)),
    Phrase("mpl", "mozilla public license"),
)
NAMED = PHRASES[:4]
# Rare words per phrase that must confirm a start.
RARE_WORDS = 3
# Words that may be inserted into a longer wording.
SHIFT = 2
# Every byte that is no part of a word becomes a space, A-Z become a-z; non-ASCII characters are word characters.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


def _in_order(wanted: list[bytes], words: list[bytes]) -> int:
    """How many of the wanted words stand in ``words`` in their order, at most."""
    best = [0] * (len(words) + 1)
    for w in wanted:
        before = 0
        for i, word in enumerate(words, 1):
            before, best[i] = best[i], before + 1 if word == w else max(best[i], best[i - 1])
    return best[-1]


def word_rarity(docs: DataFrame, text_col: str = "text", phrases: tuple[Phrase, ...] = PHRASES) -> dict[bytes, float]:
    """Inverse document frequency of every licence word, counted over all of ``docs``."""
    vocabulary = frozenset(w for p in phrases for w in words_of(p.key.encode()))

    @F.arrow_udf("array<binary>")
    def licence_words(texts: pa.Array) -> pa.Array:
        return pa.array([list(vocabulary.intersection(words_of(t))) for t in texts.cast(pa.binary()).to_pylist()],
                        pa.list_(pa.binary()))

    rows = (docs.select(F.explode_outer(licence_words(text_col)).alias("word"), F.lit(1).alias("one"))
            .groupBy("word").agg(F.count("one").alias("n")).collect())
    found = {bytes(r["word"]): r["n"] for r in rows if r["word"] is not None}
    total = sum(found.values()) + 1
    return {w: math.log(total / (found.get(w, 0) + 1)) for w in vocabulary}


class RareWordIndex:
    """Postings word -> (phrase number, place in the phrase) of each phrase's rarest words."""

    def __init__(self, phrases: tuple[Phrase, ...], rarity: dict[bytes, float]):
        self.phrases, self.rarity = phrases, rarity
        self.keys = [words_of(p.key.encode()) for p in phrases]
        self.tails = [[words_of(t.encode())[len(key):] for t in p.texts or (p.key,)] for p, key in zip(phrases, self.keys)]
        self.unless = [frozenset(words_of(p.unless.encode())) for p in phrases]
        self.postings = defaultdict(list)
        self.anchors = []
        for n, words in enumerate(self.keys):
            # anchors come from the key words, which every match holds
            places = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:RARE_WORDS]
            self.anchors.append(places)
            self.postings[words[places[0]]].append((n, places[0]))

    def _share(self, n: int, rest: list[bytes]) -> float:
        """Largest share of a wording's words found, where ``rest`` follows the key."""
        if self.unless[n].intersection(rest[:1]):
            return 0.0
        size = len(self.keys[n])
        return max((size + _in_order(tail, rest[:len(tail) + SHIFT])) / (size + len(tail)) for tail in self.tails[n])

    def matches(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(phrase number, start, share of its words found there) of every phrase that stands in ``words``."""
        looked_up = self.postings.keys() & set(words)
        if not looked_up:
            return []
        places = defaultdict(list)
        for i, word in enumerate(words):
            if word in looked_up:
                places[word].append(i)
        found = []
        for word in sorted(looked_up, key=lambda w: (-self.rarity[w], w)):
            for n, place in self.postings[word]:
                key, size = self.keys[n], len(self.keys[n])
                longest = max(map(len, self.tails[n])) + SHIFT
                for start in (i - place for i in places[word]):
                    if start < 0 or start + size > len(words) or any(
                            words[start + a] != key[a] for a in self.anchors[n]) or words[start:start + size] != key:
                        continue
                    share = self._share(n, words[start + size:start + size + longest])
                    if share >= self.phrases[n].least:
                        found.append((n, start, share))
        return found


def find_licences(docs: DataFrame, rarity: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text",
                  phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """One row per input row: doc_id, n_words and ``found``, an array of struct(phrase, label, start, share).

    ``phrase`` numbers the phrase, ``start`` its first word in the document.
    NULL and wordless texts have none.
    """
    index = RareWordIndex(phrases, rarity)
    kind = pa.list_(pa.struct([("phrase", pa.int32()), ("label", pa.string()), ("start", pa.int64()),
                               ("share", pa.float64())]))

    @F.arrow_udf("struct<n_words:long,found:array<struct<phrase:int,label:string,start:long,share:double>>>")
    def licences(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = words_of(text)
            counts.append(len(words))
            found.append([{"phrase": n, "label": phrases[n].label, "start": start, "share": share}
                          for n, start, share in index.matches(words)])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, kind)], ["n_words", "found"])

    return docs.select(F.col(id_col).alias("doc_id"), licences(text_col).alias("made")).select("doc_id", "made.*")
