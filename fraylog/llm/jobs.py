"""Text jobs: each applies one operator to a whole stored table.

Every job is a function ``(spark, tables_dir) -> DataFrame`` over a folder
holding ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.llm import (bpe, licenses, lines, passages, quality, secrets, shards, simhash, unigram, winnow, wrappers)
from fraylog.session import table_path

N_SHARDS = 40
# A document is contaminated when at least one word in this many lies in benchmark text.
CONTAMINATED_SHARE = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    labels = _table(spark, tables_dir, "labels")
    return labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its rule counts, likelihood score and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    ratios = quality.log_ratios(docs, trusted_documents(spark, tables_dir))
    return quality.quality_columns(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its shard among 40, its slot there, and its shard among 41."""
    return shards.assign_shards(_table(spark, tables_dir, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each basic kind it holds and where all secrets lie."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select("doc_id", _count("spans", "assign"), _count("spans", "access"), _count("spans", "hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark items, which items, and whether that contaminates it."""
    found = winnow.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.lit(CONTAMINATED_SHARE) * F.col("n_hit") >= F.col("n_words"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses to the lines that many documents share."""
    found = lines.drop_frequent_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, the text of its article."""
    found = wrappers.extract_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its number of byte-pair tokens and digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = bpe.encode_documents(_table(spark, tables_dir, "documents"), path)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licences it names or quotes and where."""
    docs = _table(spark, tables_dir, "documents")
    found = licenses.find_licences(docs, licenses.word_rarity(docs))
    named = F.filter("found", lambda m: m["phrase"] < len(licenses.NAMED))

    def labels(matches) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(named, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash and the smallest id among its near duplicates."""
    found = simhash.group_documents(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def unigram_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its number of words and of unigram tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.token_counts(_table(spark, tables_dir, "documents"), unigram.piece_scores(path))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it has and loses to passages that stand in an earlier document."""
    found = passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
