"""SimHash groups, line removal, byte-pair and unigram tokens, licences and page text against plain statements."""

from __future__ import annotations

import functools
import os
import random
import re
from collections import Counter

import brute_force as plain
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fraylog.llm import bpe, licenses, lines, simhash, unigram, wrappers


def simhash_of(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", plain.ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, radius: int) -> dict:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_close_fingerprints_are_linked_across_tiles(spark):
    rng = random.Random(3)
    prints = {}
    for start in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 6))):
            prints[len(prints)] = value
            for _ in range(rng.randint(0, 5)):
                value ^= 1 << rng.randrange(64)
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints.values()], "fingerprint long")
    links = simhash.fingerprint_links(table.distinct(), radius=4, tile=8).collect()
    by_print = {p: i for i, p in reversed(prints.items())}
    root = components({i: p for p, i in by_print.items()}, 4)
    joined = components_of_links([(by_print[a % 2**64], by_print[b % 2**64]) for a, b in links], by_print.values())
    assert joined == root


def components_of_links(links, nodes) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_frequent_lines_go(spark):
    texts = [f"Own line {i}\n  Shared LINE\t\nshared line\n\nnine" if i < 9 else f"own {i}\nSHARED line " for i in range(12)]
    texts += [None, "", "shared line", "x\n" * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_of = Counter(k for t in texts for k in {plain.ascii_lower(x).strip(" \t\n\r\x0b\x0c") for x in (t or "").split("\n")})
    for r in lines.drop_frequent_lines(rows).collect():
        own = (texts[r["doc_id"]] or "").split("\n")
        keys = [plain.ascii_lower(x).strip(" \t\n\r\x0b\x0c") for x in own]
        kept = [x for x, k in zip(own, keys) if not k or docs_of[k] < 10]
        assert (r["n_lines"], r["n_dropped"], r["text"]) == (len(own), len(own) - len(kept), "\n".join(kept))


def test_runs_are_merged_and_settled_lines_leave_the_batches(spark):
    runs = lines.LineRuns(min_docs=3, fan_in=2)
    for n in (3, 1, 1, 5):
        runs.add(spark.createDataFrame([(b"often", n), (b"twice" if n == 1 else b"%d" % n, 1)], "key binary, n_docs long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    counts = {bytes(r["key"]): r["n_docs"] for r in runs.levels[2][0].collect()}
    assert counts == {b"often": 3, b"twice": 2, b"3": 1, b"5": 1}
    assert [bytes(r["key"]) for r in runs.frequent().collect()] == [b"often"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_every_character_and_long_words_encode_alike(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = bpe.Encoder(path)
    encoder.automaton = bpe.word_automaton(encoder.whole_words())
    points = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = ["".join(points[i:i + 64]) for i in range(0, len(points), 64)] + [f"a{c} {c}b {c}{c}" for c in points[:0x300]]
    texts += ["a" * 999, "ab" * 500 + "é" * 70, "=" * 200 + " " * 90 + "x"]
    for text, packed in zip(texts, encoder.encode_batch(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_automaton_holds_exactly_its_words():
    words = {b"": 9, b"tap": 3, b"taps": 5, b"top": 7, b"tops": 1, b"stops": 0}
    encoder = object.__new__(bpe.Encoder)
    encoder.automaton = bpe.word_automaton(words)
    asked = [*words, b"ta", b"tapss", b"x", b"stop"]
    assert encoder.look_up(asked).tolist() == [words.get(w, -1) for w in asked]
    # "tap" and "top" share their endings, so there are fewer edges than letters
    assert int(encoder.automaton[0]) < sum(len(w) + 1 for w in words)


def best_split(word: str, scores: dict):
    unknown = 2 * min(scores.values())
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        char = word[end - 1]
        size = len(char.encode())
        options = [(best[i][0] + scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in scores]
        if char not in scores:
            options.append((best[end - 1][0] + size * unknown, best[end - 1][1] - size))
        best.append(max(options))
    return -best[-1][1]


def test_licence_text_is_found_despite_small_changes(spark):
    notice = ("Permission is hereby granted, free of charge, to any person acquiring a copy of this software")
    rows = spark.createDataFrame([(1, notice), (2, "permission is granted")], "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in licenses.find_licences(rows, licenses.word_rarity(rows)).collect()}
    assert [m["label"] for m in found[1]] == ["mit"] and found[2] == []


@pytest.mark.parametrize("label, notice", [
    ("cc-by", "Creative Commons Attribution 3.0 Unported License"),
    ("cc-by", "Creative Commons Attribution 4.0 License"),
    ("cc-by", "the Creative Commons Attribution 2.5 Generic License."),
    ("cc-by", "under a Creative Commons Attribution 3.0 United States License"),
    ("cc-by", "Creative Commons Attribution License"),
    ("mit", "Permission is hereby granted, free of charge, also to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, either with or without modification, are permitted"),
    (None, "Creative Commons Attribution-ShareAlike 4.0 International License"),
    (None, "Creative Commons Attribution-NonCommercial 4.0 International License"),
    (None, "creative commons attribution of photographs"),
])
def test_wordings_of_licence_notices(label, notice):
    index = licenses.RareWordIndex(licenses.PHRASES, dict.fromkeys(
        (w for p in licenses.PHRASES for w in licenses.words_of(p.key.encode())), 1.0))
    found = {licenses.PHRASES[n].label for n, _, _ in index.matches(licenses.words_of(notice.encode()))}
    assert found == ({label} if label else set())


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><li>Menu</nav>
<div class="ad">Buy</div>{open}<h1>Title {i} &amp; more</h1><p><b>First&nbsp;para {i}<br> goes  on<p>Second {i}</p>
<p>Subscribe to our letter</p>{close}<section id="comments"><p>Nice</p></section><footer>&copy; x</footer></body></html>"""


def test_page_text(spark):
    # invented pages of two hosts, one without an article element
    rows = [(i, f"https://h{i % 2}.example/p{i}", PAGE.format(i=i, open="<article>" if i % 2 else "<div>",
                                                             close="</article>" if i % 2 else "</div>")) for i in range(30)]
    rows += [(90, None, None), (91, "nohost", ""), (92, "https://h1.example/", "just text < 5"), (93, "https://h1.example/", "<p>a")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r["page_id"]: r["text"] for r in wrappers.extract_text(table).collect()}
    assert len(got) == len(rows)
    for i in range(30):
        assert got[i].split("\n")[:3] == [f"Title {i} & more", f"First para {i} goes on", f"Second {i}"]
        assert "Nice" not in got[i] and "Menu" not in got[i] and "Buy" not in got[i]
    assert (got[90], got[91], got[92], got[93]) == ("", "", "just text < 5", "a")


def texts_of(spark, pages: list[str], host: str = "h.example") -> list[str]:
    """Text of each page, all on one host."""
    table = spark.createDataFrame([(i, f"https://{host}/{i}", html) for i, html in enumerate(pages)],
                                  "page_id long, url string, html string").repartition(3)
    return [r["text"] for r in sorted(wrappers.extract_text(table).collect())]


def parts_of(html: str) -> list:
    return wrappers.page_parts(list(wrappers.blocks(html)))


def expression(parts: list) -> str:
    """The wrapper as a regular expression over the tokens that ``tokens`` writes; any part may be missing."""
    made = ""
    for part in parts:
        if part.key == wrappers.GROUP:
            made += "(?:" + "".join(expression([p]) for p in part.parts) + ")*"
        elif part.key == wrappers.TEXT:
            made += r"(?:t\d+;)?" if part.same is None else f"(?:t{part.same};)?"
        else:
            made += f"(?:<{part.key};{expression(part.parts)}>)?"
    return made


def tokens(parts: list) -> str:
    return "".join(f"t{p.same};" if p.key == wrappers.TEXT else f"<{p.key};{tokens(p.parts)}>" for p in parts)


def test_alignment_finds_slots_optional_parts_and_repeated_groups():
    a = parts_of("<main><h1>A</h1><p>x</p><p>y</p><h2>Same</h2><div>Note</div></main>")
    b = parts_of("<main><h1>B</h1><p>z</p><h2>Same</h2></main>")
    (main,) = wrappers.align(a, b)
    title, group, same, note = main.parts
    assert title.parts[0].key == wrappers.TEXT and title.parts[0].same is None
    assert group.key == wrappers.GROUP and [p.same for p in group.parts] == [None]
    assert same == a[0].parts[3]._replace(low=same.low, high=same.high) and same.low < same.high
    assert note.same == a[0].parts[4].same and note.low == note.high  # seen with one article only


def test_wrappers_describe_every_page_they_were_made_from():
    rng = random.Random(3)

    def page(depth: int = 0) -> str:
        made = ""
        for _ in range(rng.randrange(5 if depth else 7)):
            tag = rng.choice(("div", "section", "h2", "p"))
            inner = page(depth + 1) if depth < 2 and tag in ("div", "section") else rng.choice("abcdefgh")
            made += f"<{tag}>{inner}</{tag}>"
        return made

    for _ in range(150):
        pages = [parts_of(page()) for _ in range(rng.randrange(2, 7))]
        halves = [functools.reduce(wrappers.align, half) for half in (pages[:2], pages[2:]) if half]
        for wrapper in (functools.reduce(wrappers.align, pages), functools.reduce(wrappers.align, halves)):
            for parts in pages:
                assert re.fullmatch(expression(wrapper), tokens(parts))


@pytest.mark.parametrize("n_pages", [2, 4, 5, 8])
def test_long_notices_beside_short_articles_are_dropped(spark, n_pages):
    # invented pages: the notice and the teasers are longer than any article, and no name tells them
    page = ("<body><h1>Title {0}</h1><p>Short {0}.</p><div class='legal'><p>" + "All rights reserved. " * 20 +
            "</p></div><div class='more'><ul><li>Read on<li>Other stories</ul></div></body>")
    assert texts_of(spark, [page.format(f"n{i}") for i in range(n_pages)]) == [f"Title n{i}\nShort n{i}." for i in range(n_pages)]


def test_deep_and_long_pages_are_aligned():
    deep = "<div>" * 20_000 + "{}" + "</div>" * 20_000
    wide = "<ul>" + "<li>same</li>" * 20_000 + "<li>{}</li>" * 20_000 + "</ul>"
    for page in (deep, wide):
        first, second = (parts_of(page.replace("{}", text)) for text in "ab")
        template = wrappers.template_of(wrappers.align(first, second))
        assert sum(not fixed for fixed in wrappers.fixed_texts(template, first)) == page.count("{}")


def test_copied_pages_keep_their_article(spark):
    copy = "<body><ul><li>Home</li><li>News</li></ul><article><h1>Copied</h1><p>The only paragraph.</p></article></body>"
    other = "<body><ul><li>Home</li><li>News</li></ul><article><h1>Other</h1><p>Another text.</p></article></body>"
    got = texts_of(spark, [copy] * 30 + [other])
    assert got == ["Copied\nThe only paragraph."] * 30 + ["Other\nAnother text."]


def test_places_align_although_ids_differ_per_page():
    page = '<article id="post-{0}" class="post-{0} entry"><p>Text {0}</p><div id="x{0}">Same</div></article>'
    (article,) = wrappers.align(*(parts_of(page.format(i)) for i in (17, 18)))
    assert [part.same is None for part in article.parts] == [True, False]


@pytest.mark.parametrize("around", ['<form id="aspnetForm">{}</form>', '<div class="layout has-sidebar">{}</div>',
                                    '<article class="post comments-open">{}</article>'])
def test_names_of_containers_around_the_article_do_not_drop_it(around):
    article = "<h1>Title</h1><p>The first paragraph of the article.</p><p>The second one.</p>"
    beside = '<div class="sidebar"><p>Other pages</p></div><section id="comments"><p>{}</p></section>'.format("Nice. " * 30)
    expected = "Title\nThe first paragraph of the article.\nThe second one."
    assert wrappers.main_text(around.format(article + beside), []) == expected
    assert wrappers.main_text(around.format(article) + beside, []) == expected
    assert wrappers.main_text(around.format("<p>No title here.</p>"), []) == "No title here."


def test_constant_lists_are_dropped_and_slots_kept_whatever_their_names(spark):
    # invented pages without an article element around the text; teasers are articles here
    page = ("<div class='box'><ul><li>Home</li><li>News</li><li>About us</li></ul></div><div class='text'><h1>Title {0}</h1>"
            "<p>{0} is what this page tells about.</p><p>And {0} again.</p></div><article>See {0}</article>")
    got = texts_of(spark, [page.format(i) for i in range(8)])
    assert got == [f"Title {i}\n{i} is what this page tells about.\nAnd {i} again.\nSee {i}" for i in range(8)]


@pytest.mark.parametrize("n_pages", [4, 5, 12])
def test_fixed_headings_and_titles_of_articles_stay(spark, n_pages):
    # made-up pages of one host: same headings in every article, its title in a header, a fixed menu beside it
    page = ("<div class=top><ul><li>Home<li>News</ul></div><article><header class='entry-header'><h1>Title {0}</h1></header>"
            "<h2>Summary</h2><p>First {0}.</p><h2>References</h2><p>Last {0}.</p></article><footer>All rights reserved</footer>")
    rows = [(i, "http://host/", page.format(f"no{'x' * i}")) for i in range(n_pages)]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        name = "no" + "x" * r["page_id"]
        assert r["text"] == f"Title {name}\nSummary\nFirst {name}.\nReferences\nLast {name}."
