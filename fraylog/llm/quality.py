"""Document quality: rule counts, and a hashed n-gram likelihood test against trusted text.

Every document is reduced to hashed n-grams.  Their counts over trusted
documents and over the whole corpus give two multinomials; a document's score
is the mean log ratio of the two over its n-grams.  Text like that of the
trusted documents scores near zero or above, whatever its length; text full of
n-grams that trusted documents avoid scores far below.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.llm.textcols import SPACES, computed, split_words

# A token: letters and digits in one run, or punctuation in one run.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
BUCKETS = 10_000
# Trusted documents counted at most: those with the smallest hashes of their ids.
TRUSTED_LIMIT = 20_000
# Least mean log ratio of a kept document.
MIN_SCORE = -0.2
MIN_WORDS = 50


def _with_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Adds ``ngrams``: bucket numbers of the text's tokens and of each token with its successor."""
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKENS), F.lit(0))

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    return computed(computed(docs, tokens=tokens), ngrams=F.concat(
        F.transform("tokens", lambda t: bucket(t)),
        F.transform("tokens", lambda t, i: bucket(t, F.get("tokens", i + 1))))).drop("tokens")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               buckets: int = BUCKETS, trusted_limit: int = TRUSTED_LIMIT) -> list[float]:
    """Per bucket, log of its share in trusted documents over its share in all of ``docs``, add-one smoothed.

    ``trusted`` holds ids of trusted documents in ``id_col``.  The corpus
    counts cover every document; only ``buckets`` rows reach the driver.
    Without any trusted document every ratio is 0.
    """
    picked = (trusted.select(F.col(id_col).alias("doc_id")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_limit).withColumn("is_trusted", F.lit(1)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(picked), "doc_id", "left")
    counts = (_with_ngrams(marked, buckets).select("is_trusted", F.explode_outer("ngrams").alias("bucket"))
              .filter(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("is_trusted").alias("n_trusted")).collect())
    total, total_trusted = sum(r["n"] for r in counts), sum(r["n_trusted"] for r in counts)
    ratios = [math.log((total + buckets) / (total_trusted + buckets)) if total_trusted else 0.0] * buckets
    for r in counts if total_trusted else []:
        ratios[r["bucket"]] += math.log((r["n_trusted"] + 1) / (r["n"] + 1))
    return ratios


def _rule_counts(rows: DataFrame) -> DataFrame:
    """Adds word, symbol, repeated-line and repeated-phrase counts of ``text``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = computed(rows, words=split_words(F.col("text"), SPACES), lines=lines)
    rows = computed(rows, hashes=F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    # copies of a window stand side by side once sorted by (hash, position)
    rows = computed(rows, windows=F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"])
                        | (w["hash"] == F.get("windows", i + 1)["hash"]))
    rows = computed(rows, starts=F.coalesce(
        F.sort_array(F.transform(repeated, lambda w: w["at"])), F.array().cast("array<int>")))
    # a repeated window adds the words up to the next one's start, three at most
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(3), F.get("starts", i + 1) - at)),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return rows.select(
        "*", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words")).drop(
            "words", "lines", "hashes", "windows", "starts")


def quality_columns(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text",
                    min_score: float = MIN_SCORE, carry: bool = False) -> DataFrame:
    """One row per input row: id, rule counts, ``score`` and the verdict ``kept``.

    ``base_failed`` marks documents under 50 words, or with more than half of
    their words in repeated three-word phrases.  Others are kept when their
    mean log ratio reaches ``min_score``.  NULL and empty texts have no words,
    score 0 and are not kept.  With ``carry`` the input row comes along as the
    struct ``row``, so that a filter needs no join.
    """
    keep_row = [F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")] if carry else []
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep_row)
    weights = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    scored = _with_ngrams(_rule_counts(rows), len(ratios))
    scored = computed(scored, score=F.coalesce(F.try_divide(
        F.aggregate("ngrams", F.lit(0.0), lambda total, b: total + F.get(weights, b)), F.size("ngrams")), F.lit(0.0)))
    failed = (F.col("n_words") < MIN_WORDS) | (F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(min_score)))
            .drop("ngrams", "text"))
