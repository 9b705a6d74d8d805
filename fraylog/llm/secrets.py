"""Secret scanning with a trigram index in front of the regular expressions.

A regular expression that must contain some literal text can only match a
document holding the trigrams of that text.  The trigrams each rule demands
are read off its pattern as a Boolean query; an inverted index of those
trigrams names the candidate documents, and only there does the rule run.
Rules without a mandatory trigram run on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylog.llm.textcols import computed


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches, left to right; those whose ``group`` is shorter than ``min_length`` are dropped."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Rules in the order that ranks spans with the same start.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
# Literal alternatives followed per pattern position before the position counts as free text.
MAX_ALTERNATIVES = 64
# Matches that are placed one after another in one go.
BLOCK = 512


def _alternatives(nodes) -> set[str] | None:
    """All strings a pattern part can match, lower-cased, or None if they are too many."""
    found = {""}
    for op, arg in nodes:
        name = str(op)
        if name == "LITERAL":
            own = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            own = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            own = _alternatives(arg[-1])
        elif name == "BRANCH":
            parts = [_alternatives(part) for part in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            own = _alternatives(arg[2])
            own = own and own | {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that any match must hold: every clause needs all trigrams of at least one of its sets."""
    clauses, run = [], []

    def close() -> None:
        texts = _alternatives(run) or {""}
        if min(map(len, texts)) >= 3:
            sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
        run.clear()

    for node in regex_syntax.parse(pattern):
        if _alternatives([*run, node]) is None:
            close()
        if _alternatives([node]) is not None:
            run.append(node)
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for every listed trigram found in a document, upper and lower case alike."""
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("lowered", t))
    return (computed(docs.select("doc_id", F.lower("text").alias("lowered")), present=present)
            .select("doc_id", F.explode_outer("present").alias("trigram")).filter(F.col("trigram").isNotNull()))


def candidates(postings: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """One row per document that satisfies any query: doc_id and the names of the queries."""
    def met(query) -> Column:
        holds = F.lit(True)
        for clause in query:
            any_set = F.lit(False)
            for trigrams in clause:
                any_set = any_set | (F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "held")) == 0)
            holds = holds & any_set
        return holds

    per_doc = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    rules = F.array_compact(F.array(*[F.when(met(q), F.lit(name)) for name, q in queries.items()]))
    return computed(per_doc, rules=rules).filter(F.size("rules") > 0).select(F.col("doc_id").alias("id"), "rules")


def _matches(rule: Rule) -> Column:
    """The rule's matches in ``text`` as struct(gap, n, value): code points before it, in it, and in its value."""
    between = F.transform(F.split("text", rule.pattern), F.char_length)
    found = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.char_length)
    valued = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    # the last gap has no match behind it
    return F.filter(F.arrays_zip(between.alias("gap"), found.alias("n"), valued.alias("value")), lambda m: m["n"].isNotNull())


def _block(matches: str, number: Column) -> Column:
    return F.slice(matches, number * F.lit(BLOCK) + 1, F.lit(BLOCK))


def _block_starts(matches: str) -> Column:
    """Where in the text each block of matches begins.

    Adding to an array copies it, so the places of very many matches are
    summed up block by block.
    """
    sizes = F.transform(
        F.filter(F.sequence(F.lit(0), F.floor(F.size(matches) / F.lit(BLOCK)).cast("int")), lambda i: i * F.lit(BLOCK) < F.size(matches)),
        lambda i: F.aggregate(_block(matches, i), F.lit(0), lambda total, m: total + m["gap"] + m["n"]))
    return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), lambda s, n: F.struct(
        (s["at"] + n).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])


def _spans(rule: Rule, rank: int, matches: str, starts: str) -> Column:
    """Array of struct(start, rank, end, kind) of the matches that are long enough, in code points."""
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + m["n"]).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct((start + m["n"]).alias("at"), F.when(
            m["value"] >= rule.min_length, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            .alias("spans"))

    return F.flatten(F.transform(starts, lambda at, i: F.aggregate(
        _block(matches, i), F.struct(at.alias("at"), empty.alias("spans")), add, lambda s: s["spans"])))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and ``spans``, the secrets found, as struct(start, rank, end, kind).

    Spans count code points, end exclusive, and are sorted by start, then by
    the rule's rank.  NULL and empty texts have none.  Rows sharing an id, or
    without one, share their candidates and are verified one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    if queries:
        found = candidates(trigram_postings(rows, trigrams), queries)
        rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    else:
        rows = rows.withColumn("rules", F.lit(None).cast("array<string>"))
    per_rule = {f"matches_{rank}": F.when(
        F.lit(r.kind not in queries) | F.coalesce(F.array_contains("rules", r.kind), F.lit(False)), _matches(r))
        for rank, r in enumerate(rules)}
    rows = computed(rows, **per_rule)
    # a rule whose trigrams are missing has no matches, and none to place
    rows = computed(rows, **{f"starts_{rank}": F.when(F.size(f"matches_{rank}") > 0, _block_starts(f"matches_{rank}"))
                             for rank in range(len(rules))})
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [F.coalesce(_spans(r, rank, f"matches_{rank}", f"starts_{rank}"), none) for rank, r in enumerate(rules)]
    return computed(rows, spans=F.sort_array(F.concat(*spans))).select("doc_id", "spans")
