"""Quality rules, sharding, secret scan and benchmark overlap against brute force."""

from __future__ import annotations

import random

import brute_force as plain
from pyspark.sql import functions as F

from fraylog.llm import quality, secrets, shards, winnow

BASE = ("assign", "access", "hex")


def test_shards_are_even_and_take_missing_and_repeated_keys(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    odd = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    rows = shards.assign_shards(keys.unionByName(odd), 10).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert len(rows) == 10 and all(r["n"] == r["slots"] == r["last"] + 1 for r in rows)
    assert all(1_800 < r["n"] < 2_200 for r in rows)


def test_trigram_queries():
    assert secrets.trigram_query(r"[0-9a-f]{16,}") == []
    assert secrets.trigram_query(r"AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    clause, = secrets.trigram_query(secrets.RULES[0].pattern)
    assert frozenset({"tok", "oke", "ken"}) in clause and frozenset({"api", "pik", "ike", "key"}) in clause


def test_benchmark_overlaps_of_repetitive_texts(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice(("a", "a", "a", "b")) for _ in range(rng.randrange(90))) for i in range(300)}
    texts |= {300 + n: "x " + " ".join("abcdefg"[i % n] for i in range(200)) for n in range(1, 8)}
    texts[400] = "the " * 200_000
    items = [(f"item {n}", " ".join(rng.choice(("a", "a", "a", "b")) for _ in range(n))) for n in range(9, 40)]
    items += [(f"round {n}", " ".join("abcdefg"[i % n] for i in range(12 + 2 * n))) for n in range(1, 8)] + [("the", "the " * 50)]
    got = winnow.find_overlaps(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4),
                               spark.createDataFrame(items, "item_id string, text string")).collect()
    expected = plain.overlaps(texts, items)
    assert len(got) == len(texts)
    for r in got:
        assert (r["n_words"], r["n_hit"], len(r["items"]), plain.sha(",".join(sorted(r["items"])))) == expected[r["doc_id"]][:4]


def test_a_long_list_of_secrets(spark):
    # made-up digests, more than are placed in one go
    text = "\n".join(f"é {i:040x} password={'p' * 12}{i}" for i in range(1500))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secrets.find_secrets(table).first()["spans"]
    listed = ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["rank"] < 3)
    assert plain.base_secrets(text)[3] == plain.sha(listed)


def test_one_repeat_in_a_very_long_text(spark):
    words = [f"w{i}" for i in range(400_000)]
    words[300_000:300_003] = words[:3]
    counts = quality.quality_columns(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), [0.0] * 10)
    assert counts.first()["n_repeat_words"] == 6
