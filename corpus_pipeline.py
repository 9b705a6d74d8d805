"""Corpus preparation: from raw documents to token ids, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents its
predecessor kept and returns the documents it keeps, with all their columns;
the last returns their token ids.  ``run`` stores every stage's result as
Parquet and hands the stored table to the next, so a failed run loses one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylog.llm import bpe, jobs, lines, quality, simhash, winnow
from fraylog.llm.textcols import stored
from fraylog.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short, repetitive and untypical documents."""
    ratios = quality.log_ratios(docs, jobs.trusted_documents(spark, tables_dir))
    return quality.quality_columns(docs, ratios, carry=True).filter("kept").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the lines that many documents share."""
    found = lines.drop_frequent_lines(docs, carry=True)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return winnow.find_overlaps(docs, benchmark, carry=True).filter(~jobs.contaminated()).select("row.*")


def tokenization(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of ``tables_dir`` through all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
