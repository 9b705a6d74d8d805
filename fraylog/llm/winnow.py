"""Benchmark decontamination by winnowing.

A text's fingerprints are hashes of its k-word phrases, thinned out: of every
``window - k + 1`` neighbouring hashes the smallest stays.  Two texts sharing
``window`` words in a row thus share a fingerprint at the same place of the
shared span.  Documents and benchmark items are joined on fingerprints, and
every hit is extended word by word to see whether the shared span really
reaches ``window`` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.llm.textcols import NON_WORD, ascii_lower, computed, split_words

WINDOW = 13
PHRASE = 8
# Last bits of a phrase hash that are given to its place among its neighbours.
PLACE_BITS = 5


def _at(array: str, i: Column, offsets: range) -> list[Column]:
    return [F.get(array, i + F.lit(o)) for o in offsets]


def _cleared(value: Column) -> Column:
    """The hash without its last bits, which order equal hashes by place."""
    return value.bitwiseAND(F.lit(-1 << PLACE_BITS))


def fingerprints(rows: DataFrame, window: int = WINDOW, phrase: int = PHRASE, ties: bool = True) -> DataFrame:
    """Adds ``marks`` to rows with ``words``: struct(at, hash) of every phrase hash that is a window's smallest.

    Repetitive texts have many equal hashes.  With ``ties`` all of a window's
    smallest are marked, else one, chosen so that neighbouring windows share it.
    Of two texts to compare, one must have its ties marked.
    """
    span = window - phrase + 1
    if span > 1 << PLACE_BITS:
        raise ValueError(f"window may exceed phrase by {(1 << PLACE_BITS) - 1} at most")

    def hashed(w: Column, i: Column) -> Column:
        value = _cleared(F.xxhash64(w, *_at("words", i, range(1, phrase))))
        return value if ties else value + i % F.lit(span)

    rows = computed(rows, hashes=F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - F.lit(phrase - 1), F.lit(0))), hashed))
    rows = computed(rows, minima=F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - F.lit(span - 1), F.lit(0))),
        lambda h, i: F.least(h, *_at("hashes", i, range(1, span)))))
    chosen = F.array_compact(F.transform(
        "hashes", lambda h, i: F.when(h == F.greatest(*_at("minima", i, range(1 - span, 1))), i)))
    return computed(rows, marks=F.transform(
        chosen, lambda i: F.struct(i.alias("at"), _cleared(F.get("hashes", i)).alias("hash")))).drop("hashes", "minima")


def _phrases(rows: DataFrame, length: int) -> DataFrame:
    """Adds ``marks`` with every phrase of ``length`` words, none left out."""
    return computed(rows, marks=F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - F.lit(length - 1), F.lit(0))),
        lambda w, i: F.struct(i.alias("at"), F.xxhash64(w, *_at("words", i, range(1, length))).alias("hash"))))


def _exploded(marked: DataFrame, *columns: str) -> DataFrame:
    return (marked.select(*columns, F.explode_outer("marks").alias("mark")).filter(F.col("mark").isNotNull())
            .select(*columns, "mark.at", "mark.hash"))


def _covers(wide: Column, narrow: Column) -> Column:
    """Whether the words at both sides of a phrase are those of another place of it, or are missing at the item's ends."""
    sides = [F.zip_with(wide[side], narrow[side], lambda w, n: n.isNull() | w.eqNullSafe(n)) for side in ("left", "right")]
    return F.forall(F.concat(*sides), lambda same: same)


def _hits(docs: DataFrame, items: DataFrame, window: int, phrase: int) -> DataFrame:
    """(id, hit) for every fingerprint a document shares with an item, with the item's words around it."""
    reach = window - phrase
    sides = F.struct(F.array(*_at("words", F.col("at"), range(-1, -reach - 1, -1))).alias("left"),
                     F.array(*_at("words", F.col("at"), range(phrase, window))).alias("right"))
    around = (_exploded(fingerprints(items, window, phrase), "words", "items").groupBy("hash", "items")
              .agg(F.collect_set(sides).alias("sides"))
              .select("hash", F.lit(phrase).alias("width"), F.lit(window).alias("least"), "items",
                      F.inline(F.filter("sides", lambda s: ~F.exists("sides", lambda t: (t != s) & _covers(t, s))))))
    hits = _exploded(fingerprints(docs, window, phrase, ties=False), "doc_id").join(around, "hash")
    # items shorter than the window must occur whole; each length among them is looked up by itself
    short = items.filter(F.size("words") < window)
    no_words = F.array().cast("array<string>")
    for length in sorted(r[0] for r in short.select(F.size("words")).distinct().collect()):
        whole = _exploded(_phrases(short.filter(F.size("words") == length), length), "items").select(
            "hash", F.lit(length).alias("width"), F.lit(length).alias("least"), "items",
            no_words.alias("left"), no_words.alias("right"))
        hits = hits.unionByName(_exploded(_phrases(docs, length), "doc_id").join(whole, "hash"))
    return hits.select("doc_id", F.struct("at", "hash", "width", "least", "left", "right", "items").alias("hit"))


def _matching(own: str, at: Column, step: int, theirs: Column, reach: int) -> Column:
    """How many words from ``at`` on, going by ``step``, equal the other text's, without a break."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(reach - 1)), F.lit(0), lambda n, j: n + F.when(
        (n == j) & (F.get(own, at + F.lit(step) * j) == F.get(theirs, j)), 1).otherwise(0))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  phrase: int = PHRASE, carry: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_words, n_hit, and ``items``, the ids of the benchmark items it repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    ``n_hit`` counts the words inside any span of ``window`` words taken from an
    item; an item with fewer words counts when it occurs whole.  NULL and empty
    texts have no words and no hits; such items never occur.  Repeated items are
    looked up once and all reported.  With ``carry`` the input row comes along
    as the struct ``row``.
    """
    if not 0 < phrase < window:
        raise ValueError("phrase must be shorter than window")
    item_words = split_words(ascii_lower(F.col(item_text_col)), NON_WORD)
    items = (computed(benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col)), words=item_words)
             .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("item").alias("items")))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    worded = computed(rows, words=split_words(ascii_lower(F.col("text")), NON_WORD)).drop("text")
    hits = (_hits(worded, items, window, phrase).groupBy(F.col("doc_id").alias("id"))
            .agg(F.collect_list("hit").alias("hits")))
    if carry:
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    rows = rows.join(hits, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    # A-Z are no separators here, so words can be counted without lower-casing the texts that have no hit
    rows = computed(rows, words=split_words(
        F.when(F.col("hits").isNotNull(), ascii_lower(F.col("text"))).otherwise(F.col("text")), NON_WORD))
    reach = window - phrase

    def extend(hit: Column) -> Column:
        first = hit["at"] - _matching("words", hit["at"] - 1, -1, hit["left"], reach)
        after = hit["at"] + hit["width"]
        last = after + _matching("words", after, 1, hit["right"], reach)
        same = _cleared(F.xxhash64(F.slice("words", hit["at"] + 1, hit["width"]))) == _cleared(hit["hash"])
        return F.struct(first.alias("first"), last.alias("last"), hit["items"].alias("items"),
                        (same & (last - first >= hit["least"])).alias("holds"))

    rows = computed(rows, n_words=F.size("words").cast("bigint"), spans=F.filter(
        F.transform("hits", extend), lambda s: s["holds"]))
    union = F.aggregate(
        F.sort_array(F.transform("spans", lambda s: F.struct(s["first"], s["last"]))),
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("bigint").alias("n")),
        lambda u, s: F.struct(F.greatest(u["to"], s["last"]).alias("to"),
                              (u["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(u["to"], s["first"]))).alias("n")),
        lambda u: u["n"])
    found = F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"])))
    rows = computed(rows, n_hit=F.coalesce(union, F.lit(0).cast("bigint")), items=F.coalesce(found, F.array()))
    return rows.select("doc_id", "n_words", "n_hit", "items", *(["row"] if carry else []))
