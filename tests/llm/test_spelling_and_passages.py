"""Spelling variants and repeated passages against brute force over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import brute_force as plain
import pytest

from fraylog.llm import passages, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def spellings(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", plain.ascii_lower(t or "")) if len(w) > 5)
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.mark.parametrize("tile_cells", [40, spelling.TILE_CELLS])
def test_spelling_variants(spark, monkeypatch, tile_cells):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (tile_cells,))
    rng = random.Random(2)
    letters = "abcé"
    texts = [None, "", "x" * 3000 + " " + "x" * 2999 + " ", "Lantern lanterÀ lantern"] * 5
    words = ["".join(rng.choice(letters) for _ in range(rng.choice((6, 6, 7, 8)))) for _ in range(150)]
    for power, word in enumerate(["harbour", "harbur", "harbr", "harboura"]):
        words += [word] * 5 ** (3 - power % 4)
    words += [w[:i] + w[i + 1:] for w in words[:80] for i in (0, len(w) // 2, len(w) - 1)]
    for _ in range(40):
        texts.append(" ".join(rng.choice(words).capitalize() for _ in range(400)) + ",")
    # long chains: each spelling five times as frequent as the one before
    for power, word in enumerate(["zzzzzz", "zzzzzy", "zzzzyy", "zzzyyy", "zzyyyy"]):
        texts.append((word + " ") * 5 ** (power + 1))
    table = spark.createDataFrame([(t, None) for t in texts], "text string, word string").repartition(3)
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.group_spellings(table).collect()}
    assert got == spellings(texts)
    assert got["zzzzzz"][4] == "zzyyyy"


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def without_repeats(rows, window=13):
    first, out = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(first.get(key, i), i)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = {s + j for s in range(len(words) - window + 1) if first[tuple(words[s:s + window])] < i for j in range(window)}
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def test_passages_of_rows_with_equal_missing_and_text_ids(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [("b", passage + " end"), ("b", "start " + passage), ("b", passage + " end"), (None, passage), ("a", "short"),
            ("c", "x " + passage + " y"), ("c", passage[:79])]
    table = spark.createDataFrame(rows, "id string, text string").repartition(2)
    got = sorted((r["doc_id"] or "", r["n_words"], r["n_removed"]) for r in passages.drop_repeated_passages(table, "id").collect())
    assert got == [("", 20, 0), ("a", 1, 0), ("b", 21, 0), ("b", 21, 0), ("b", 21, 0), ("c", 13, 0), ("c", 22, 20)]
    assert passages.drop_repeated_passages(table.filter("false"), "id").count() == 0
