"""Main text of web pages, by wrappers inferred for each host.

Pages of one host are written by one template.  A wrapper starts as the tokens
of one page and is aligned with page after page: equal parts stay fixed, texts
that differ become slots, elements that only some pages have become optional,
and elements that recur in varying number become repeated groups.  Every task
aligns the pages it reads; the wrappers of all tasks are then aligned with each
other, so a host of any size is spread over many tasks.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Markup that holds no text to read, a tag, or a run of text.
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][\w-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
# Tags that shape text within a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Containers that are never the article, and words in a class, id or role that say so unless the article lies within.
ASIDE_TAGS = frozenset("nav header footer aside button select menu dialog iframe".split())
ASIDE_NAMES = re.compile(r"(?:^|[\s_\"'=-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|"
                         r"contentinfo|cookies?|disqus|footer|header|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|"
                         r"related|replies|search|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_\"'-])", re.I)
HEADER = re.compile("header", re.I)
MAIN_TAGS = frozenset(("article", "main"))
# Tags that contain nothing, or everything.
NO_CONTAINER = frozenset("area base body br col embed head hr html img input link meta source track wbr".split())
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Containers nested deeper than this count as part of the one at this depth when pages are aligned.
DEPTH = 60
# Hosts whose wrappers a task holds at a time; those of further hosts start anew and are aligned later.
HOSTS_HELD = 2000
# Tasks whose wrappers are aligned with each other before those of the whole host are.
TASKS_TOGETHER = 64
# Parts that the pages of each host are dealt to when they meet its template.
PARTS = 64


class Container(NamedTuple):
    tag: str
    names: str  # its class, id and role
    place: int  # checksum of the path down to it


def _checksum(text: str, start: int = 0) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"), start)


def blocks(html: str) -> Iterator[tuple[tuple[Container, ...], str]]:
    """(open containers, outermost first; text on one line) of every text block."""
    open_tags: list[Container] = []
    text: list[str] = []

    def flush():
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        return [(tuple(open_tags), line)] if line else []

    for m in TOKENS.finditer(html):
        name = (m[3] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        yield from flush()
        if name in NO_CONTAINER:
            continue
        if m[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth].tag == name:
                    del open_tags[depth:]
                    break
        elif not m[4].endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1].tag == name:
                open_tags.pop()  # these close themselves before the next of their kind
            named = [(kind.lower(), value.strip("\"'")) for kind, value in NAMES.findall(m[4])] if m[4] else []
            above = open_tags[-1].place if open_tags else 0
            open_tags.append(Container(name, " ".join(value for _, value in named),
                                       _checksum(f"/{name} {_lasting(named)}", above)))
    yield from flush()


def _lasting(named: list[tuple[str, str]]) -> str:
    """What names a container on all pages of a host: not its id, nor class words with numbers, such as post-123."""
    return " ".join(word for kind, value in named if kind != "id" for word in value.split()
                    if not any(c.isdigit() for c in word))


def without_asides(found: list[tuple[tuple[Container, ...], str]]) -> list[tuple[tuple[Container, ...], str]]:
    """The blocks outside menus, comments, forms and the like.

    A form or a container with such a name may also lie around the article.  It
    then holds the page's title, if there is one, and most of the text.
    """
    # the article's own header holds its title
    inner = {c for containers, _ in found for c in _within_main(containers)}
    found = [block for block in found if not any(c.tag in ASIDE_TAGS and (c.tag != "header" or c not in inner) for c in block[0])]
    named = {c for c in {c for containers, _ in found for c in containers}
             if c.tag == "form" or c.names and ASIDE_NAMES.search(HEADER.sub("", c.names) if c in inner else c.names)}
    if not named:
        return found
    tags = {c.tag for containers, _ in found for c in containers}
    title = next((tag for tag in ("h1", "h2") if tag in tags), None)
    around = {c for containers, _ in found for c in named.intersection(containers[:-1])
              if title is None or any(inner.tag == title for inner in containers)}
    found = [block for block in found if around.issuperset(named.intersection(block[0]))]
    size: Counter = Counter()
    for containers, text in found:
        for c in around.intersection(containers):
            size[c] += len(text)
    total = sum(len(text) for _, text in found)
    beside = {c for c in around if 2 * size[c] <= total}
    return [block for block in found if not beside.intersection(block[0])]


def _within_main(containers: tuple[Container, ...]) -> tuple[Container, ...]:
    """The containers inside the outermost article or main element."""
    return next((containers[i + 1:] for i, c in enumerate(containers) if c.tag in MAIN_TAGS), ())


def _in_main(containers: tuple[Container, ...]) -> bool:
    return any(c.tag in MAIN_TAGS or c.names and "main" in c.names.split() for c in containers)


class Part(NamedTuple):
    """One part of a wrapper, or of a page, which is a wrapper without slots and groups."""

    key: int  # place of the element; TEXT or GROUP
    same: int | None  # checksum of all it holds, if that is fixed
    low: int  # smallest and largest checksum of the articles it was seen with
    high: int
    parts: list  # what it holds; of a group, the elements that recur in any order, each of them once


TEXT, GROUP = 0, -1


def page_parts(found: list[tuple[tuple[Container, ...], str]]) -> list[Part]:
    """The page's text blocks as a tree of elements."""
    article = _checksum("\n".join(text for _, text in found))
    levels: list[list[Part]] = [[]]
    path: tuple[Container, ...] = ()

    def close(depth: int) -> None:
        while len(levels) > depth + 1:
            parts = levels.pop()
            levels[-1].append(_element(path[len(levels) - 1].place, article, parts))

    for containers, text in found:
        containers = containers[:DEPTH]
        shared = 0
        while shared < min(len(path), len(containers)) and path[shared] is containers[shared]:
            shared += 1
        close(shared)
        path = containers
        levels.extend([] for _ in range(len(containers) - shared))
        levels[-1].append(Part(TEXT, _checksum(text), article, article, []))
    close(0)
    return levels[0]


def _element(place: int, article: int, parts: list[Part]) -> Part:
    return Part(place, _checksum(",".join(str(p.same) for p in parts), place), article, article, parts)


def align(ours: list[Part], theirs: list[Part]) -> list[Part]:
    """One list of parts that describes both: equal parts are matched first, what lies between them is reconciled."""
    start, end = 0, 0
    shorter = min(len(ours), len(theirs))
    while start < shorter and _equal(ours[start], theirs[start]):
        start += 1
    while end < shorter - start and _equal(ours[-1 - end], theirs[-1 - end]):
        end += 1
    made = [_joined(a, b) for a, b in zip(ours[:start], theirs[:start])]
    last = [_joined(a, b) for a, b in zip(ours[len(ours) - end:], theirs[len(theirs) - end:])]
    ours, theirs = ours[start:len(ours) - end], theirs[start:len(theirs) - end]
    i = j = 0
    for a, b in _anchors(ours, theirs):
        made += _reconciled(ours[i:a], theirs[j:b])
        made.append(_joined(ours[a], theirs[b]))
        i, j = a + 1, b + 1
    return made + _reconciled(ours[i:], theirs[j:]) + last


def _equal(a: Part, b: Part) -> bool:
    return a.same is not None and a.same == b.same and a.key == b.key


def _anchors(ours: list[Part], theirs: list[Part]) -> list[tuple[int, int]]:
    """Positions of equal parts that stand once in both lists, as many as keep their order."""
    counts = [Counter((p.key, p.same) for p in parts if p.same is not None) for parts in (ours, theirs)]
    at = {(p.key, p.same): j for j, p in enumerate(theirs)}
    pairs = [(i, at[p.key, p.same]) for i, p in enumerate(ours) if all(c[p.key, p.same] == 1 for c in counts)]
    # longest increasing run of positions: ends[n] is the smallest position that closes a run of n + 1
    ends: list[int] = []
    closing: list[int] = []
    before: list[int | None] = []
    for n, (_, j) in enumerate(pairs):
        length = bisect_left(ends, j)
        before.append(closing[length - 1] if length else None)
        ends[length:length + 1], closing[length:length + 1] = [j], [n]
    run, n = [], closing[-1] if closing else None
    while n is not None:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


def _joined(a: Part, b: Part) -> Part:
    """One part for two of the same key: a text that differs becomes a slot."""
    low, high = min(a.low, b.low), max(a.high, b.high)
    if _equal(a, b):
        return Part(a.key, a.same, low, high, a.parts)
    return Part(a.key, None, low, high, align(_opened(a), _opened(b)))


def _opened(part: Part) -> list[Part]:
    """What a part holds.  The parts of a fixed one were seen wherever it was."""
    return part.parts if part.same is None else [p._replace(low=part.low, high=part.high) for p in part.parts]


def _keys(part: Part) -> set[int]:
    return {p.key for p in part.parts} if part.key == GROUP else {part.key}


def _group(parts: list[Part]) -> Part:
    """The parts as one repeated group; two parts of one key are one part that recurs."""
    members: dict[int, Part] = {}
    for part in parts:
        for p in part.parts if part.key == GROUP else [part]:
            members[p.key] = _joined(members[p.key], p) if p.key in members else p
    return Part(GROUP, None, min(p.low for p in parts), max(p.high for p in parts), list(members.values()))


def _folded(parts: list[Part]) -> list[Part]:
    """The parts with every stretch in which a key recurs made a repeated group, so that each key stands once."""
    last = {key: i for i, part in enumerate(parts) for key in _keys(part)}
    made, i = [], 0
    while i < len(parts):
        end, j = i, i
        while j <= end:
            end = max(end, *(last[key] for key in _keys(parts[j])))
            j += 1
        made.append(parts[i] if j == i + 1 else _group(parts[i:j]))
        i = j
    return made


def _reconciled(ours: list[Part], theirs: list[Part]) -> list[Part]:
    """Parts without equals on the other side: joined by key, optional where one side lacks them, grouped if they recur."""
    if not ours or not theirs:
        return ours or theirs
    made, at = _folded(ours), 0
    for part in _folded(theirs):
        keys = _keys(part)
        found = [i for i, p in enumerate(made) if not keys.isdisjoint(_keys(p))]
        if not found:
            made.insert(at, part)
            at += 1
            continue
        # a part that stands earlier on the other side is grouped with all in between
        first, end = found[0], max(found[-1] + 1, at)
        met = made[first:end]
        single = len(met) == 1 and met[0].key == part.key != GROUP
        made[first:end] = [_joined(met[0], part) if single else _group([*met, part])]
        at = first + 1
    return made


def template_of(wrapper: list[Part]) -> list:
    """What tells a page's fixed texts: [key, checksum] of parts seen with different articles, [key, parts] of open ones."""
    made = []
    for part in wrapper:
        if part.key == GROUP:
            made += template_of(part.parts)
        elif part.same is None:
            inner = template_of(part.parts)
            if inner:
                made.append([part.key, inner])
        elif part.low != part.high:
            made.append([part.key, part.same])
    return made


def fixed_texts(template: list, parts: list[Part]) -> Iterator[bool]:
    """For each text of the page's parts, in order, whether the template writes it."""
    fixed = {(key, inner) for key, inner in template if not isinstance(inner, list)}
    inside: dict[int, list] = {}
    for key, inner in template:
        if isinstance(inner, list):
            inside.setdefault(key, []).extend(inner)
    for part in parts:
        if (part.key, part.same) in fixed:
            yield from _each_text(part, True)
        elif part.key in inside:
            yield from fixed_texts(inside[part.key], part.parts)
        else:
            yield from _each_text(part, False)


def _each_text(part: Part, value: bool) -> Iterator[bool]:
    if part.key == TEXT:
        yield value
    for p in part.parts:
        yield from _each_text(p, value)


def _loaded(parts: list) -> list[Part]:
    return [Part(*values, _loaded(inner)) for *values, inner in parts]


def host_of(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))


WRAPPERS = "host long, task long, wrapper string"


def _aligned(rows: Iterator[tuple[int, int, list[Part]]], held: int) -> Iterator[pa.RecordBatch]:
    """One wrapper for the rows of each (host, task), as long as no more than ``held`` are open."""
    wrappers: dict[tuple[int, int], list[Part]] = {}

    def flushed() -> pa.RecordBatch:
        hosts, tasks = zip(*wrappers) if wrappers else ((), ())
        texts = [json.dumps(w) for w in wrappers.values()]
        wrappers.clear()
        return pa.RecordBatch.from_arrays([pa.array(hosts, pa.int64()), pa.array(tasks, pa.int64()),
                                           pa.array(texts, pa.string())], ["host", "task", "wrapper"])

    for host, task, parts in rows:
        if (host, task) in wrappers:
            wrappers[host, task] = align(wrappers[host, task], parts)
            continue
        if len(wrappers) == held:
            yield flushed()
        wrappers[host, task] = parts
    yield flushed()


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, task, wrapper): one row per host, by its hash, with its wrapper as JSON."""

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        return _aligned(((host, task, page_parts(without_asides(list(blocks(html or "")))))
                         for batch in batches for host, html in zip(*(c.to_pylist() for c in batch.columns))), HOSTS_HELD)

    def of_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted, so one wrapper is open at a time
        return _aligned(((host, task, _loaded(json.loads(wrapper))) for batch in batches
                         for host, task, wrapper in zip(*(c.to_pylist() for c in batch.columns))), 1)

    made = pages.select(F.xxhash64(host_of(url_col)).alias("host"), F.col(html_col).alias("html")).mapInArrow(of_pages, WRAPPERS)
    for together in (F.floor(F.col("task") / TASKS_TOGETHER), F.lit(0).cast("bigint")):
        # sorted by wrapper too: the result is then the same whichever task delivers first
        made = (made.select("host", together.alias("into"), "task", "wrapper").repartition("host", "into")
                .sortWithinPartitions("host", "into", "task", "wrapper")
                .select("host", F.col("into").alias("task"), "wrapper").mapInArrow(of_wrappers, WRAPPERS))
    return made


def host_templates(wrappers: DataFrame) -> DataFrame:
    """(of_host, template): what each host's template writes, as JSON."""

    @F.arrow_udf("string")
    def templates(found: pa.Array) -> pa.Array:
        return pa.array([json.dumps(template_of(_loaded(json.loads(w)))) for w in found.to_pylist()], pa.string())

    return wrappers.select(F.col("host").alias("of_host"), templates("wrapper").alias("template"))


def main_text(html: str, template: list) -> str:
    """Blocks of the article, one per line.

    The article is the part of the page that fills the wrapper's slots.
    Where article or main elements hold most of what does, they are it.
    Text that the template writes stays if it stands among the slots, such as
    the same heading in every article, or is an element of the same kind.  A
    page that fills no slot is kept whole.
    """
    found = without_asides(list(blocks(html)))
    filled = [not fixed for fixed in fixed_texts(template, page_parts(found))]
    if not any(filled):
        filled = [True] * len(found)
    main = [_in_main(containers) for containers, _ in found]
    size = sum(len(text) for (_, text), slot in zip(found, filled) if slot)
    if size and 2 * sum(len(text) for (_, text), slot, inside in zip(found, filled, main) if slot and inside) >= size:
        return "\n".join(text for (_, text), inside in zip(found, main) if inside)
    places = [i for i, slot in enumerate(filled) if slot]
    slots = {containers for (containers, _), slot in zip(found, filled) if slot}
    around = {containers[:-1] for containers in slots}
    return "\n".join(text for i, (containers, text) in enumerate(found)
                     if filled[i] or containers in slots or places[0] < i < places[-1] and containers[:-1] in around)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: page_id, url and ``text``, the page's article; empty where there is none.

    NULL and empty pages have no text.  Pages without a host share a wrapper.
    """
    templates = host_templates(infer_wrappers(pages, url_col, html_col))

    @F.arrow_udf("string")
    def extracted(html: pa.Array, template: pa.Array) -> pa.Array:
        read = lru_cache(16)(json.loads)  # neighbouring pages mostly share a host
        return pa.array([main_text(h or "", read(known or "[]")) for h, known in zip(html.to_pylist(), template.to_pylist())],
                        pa.string())

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.xxhash64(host_of(url_col)).alias("host"),
                        F.pmod(F.xxhash64(id_col, url_col), F.lit(PARTS)).alias("part"))
    dealt = templates.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (rows.join(dealt, (F.col("host") == F.col("of_host")) & (F.col("part") == F.col("of_part")), "left")
            .select("page_id", "url", extracted("html", "template").alias("text")))
