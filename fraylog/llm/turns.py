"""Repair of conversations whose turns are missing, blank, repeated, cut off or in the wrong role.

A conversation should read ``(system? (user assistant)+)?``.  The cheapest
edits to that form depend only on its signature: one letter per turn for role
and fault.  Signatures that end alike share the nodes of one automaton, built
from the end.  For each node and each state of the grammar, the least cost of
the turns still to come and the first of the cheapest edit lists are worked out
once, for all conversations with that ending.

A long conversation is cut into stretches, each solved for every state it may
begin and end in, so no task has to hold it whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fraylog.llm.textcols import stored

SPACES = " \t\n\x0b\f\r"
# Turns in a stretch.
STRETCH = 256
# Costs: put another role on a turn, leave a turn out, add an empty turn, keep a cut-off text.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after the system's turn, after the user's, after the assistant's.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# Inserted turns that complete a conversation ending in a state.
COMPLETION = ("", "II", "I", "")
REPORT = T.StructType([T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [T.StructField("audit", T.StringType())])
# Best (cost, edits) from a state to a state over some turns.
Ways = dict[tuple[int, int], tuple[int, str]]


def _edits(state: int, sign: str) -> list[tuple[int, int, str]]:
    """(next state, cost, edits) of every way to deal with one turn, with up to two turns inserted before it."""
    found, cost, edits = [], 0, ""
    for _ in range(3):
        found.append((state, cost + DELETE, edits + "D"))
        needed = 3 if state == 2 else 2
        if sign != "x":
            kept = cost + CUT_OFF * sign.isupper()
            if (state, sign.lower()) in NEXT:
                found.append((NEXT[state, sign.lower()], kept, edits + "K"))
            found.append((needed, kept + REROLE, edits + "R"))
        state, cost, edits = needed, cost + INSERT, edits + "I"
    return found


# Signs: s, u, a or another role (o), capital if cut off; x has to go.
EDITS = {sign: [(a, *way) for a in STATES for way in _edits(a, sign)] for sign in "suaoSUAOx"}
NOTHING: Ways = {(s, s): (0, "") for s in STATES}


def joined_ways(first: list[tuple[int, int, int, str]], rest: Ways) -> Ways:
    """The best ways through two parts in a row; ties go to the edits that sort first."""
    best: Ways = {}
    for a, b, cost, edits in first:
        for c in STATES:
            if (b, c) in rest:
                way = (cost + rest[b, c][0], edits + rest[b, c][1])
                if (a, c) not in best or way < best[a, c]:
                    best[a, c] = way
    return best


def solve_signatures(signatures: Iterator[str]) -> Iterator[tuple[str, Ways]]:
    """Each signature's ways; those in order of their reversed texts share the nodes of common endings."""
    last, nodes = "", [NOTHING]
    for signature in signatures:
        backwards, shared = signature[::-1], 0
        for a, b in zip(last, backwards):
            if a != b:
                break
            shared += 1
        del nodes[shared + 1:]
        for sign in backwards[shared:]:
            nodes.append(joined_ways(EDITS[sign], nodes[-1]))
        last = backwards
        yield signature, nodes[-1]


def complete(parts: list[Ways]) -> tuple[int, str]:
    """Least cost and edits of a conversation made of these parts."""
    while len(parts) > 1:
        parts = [joined_ways([(a, b, *way) for (a, b), way in p.items()], q[0]) if q else p
                 for p, *q in (parts[i:i + 2] for i in range(0, len(parts), 2))]
    return min((cost + INSERT * len(COMPLETION[b]), edits + COMPLETION[b])
               for (a, b), (cost, edits) in (parts or [NOTHING])[0].items() if a == 0)


# ---- turns as signs --------------------------------------------------------------------------------

def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                                      F.xxhash64(role, text).alias("content"))


def _signs(turns: DataFrame) -> DataFrame:
    """One row per different turn of a conversation: its sign, with one more for each copy, and its faults."""
    bare = F.rtrim("text", F.lit(SPACES))
    rows = (turns.select("conv_id", "turn", "content", F.left("role", F.lit(1)).alias("initial"), (bare == "").alias("blank"),
                         (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("cut"))
            .groupBy("conv_id", "turn", "content", "initial", "blank", "cut").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.struct(F.isnotnull("turn").alias("numbered"), F.col("turn").alias("turn")))
    rows = rows.join(rows.groupBy("conv_id", "content").agg(first.alias("first")), ["conv_id", "content"])
    new = ~F.col("blank") & F.col("turn").eqNullSafe(F.col("first.turn"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    sign = F.when(~new, "x").when(F.col("cut"), F.upper(role)).otherwise(role)
    return rows.select(
        "conv_id", "turn", "content", "initial", F.concat(sign, F.repeat(F.lit("x"), F.col("n").cast("int") - 1)).alias("signs"),
        F.when(F.col("blank"), F.col("n")).otherwise(0).alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("n") - new.cast("int")).alias("duplicate"),
        (new & F.col("cut")).cast("long").alias("truncated"))


PART = ("at long, signature string, first_turn {0}, last_turn {0}, n_turns long, first string, last string, "
        "blank long, duplicate long, truncated long, illegal long")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Sorted turns joined to stretches; ``at`` grows in the order of the whole table."""
    made = []
    at = TaskContext.get().partitionId() << 40
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv, own in groupby(rows, key=itemgetter(0)):
        while part := list(islice(own, STRETCH)):
            turns = [r[1] for r in part if r[1] is not None]
            initials = [r[2] for r in part]
            signs = "".join(r[3] for r in part)
            illegal = (sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                       + len(signs) - len(part))  # a copy has the role of the turn before it
            sums = [sum(r[i] for r in part) for i in (4, 5, 6)]
            made.append((conv, at, signs[:STRETCH], turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)),
                         initials[0], initials[-1], *sums, illegal))
            at += 1
            for i in range(STRETCH, len(signs), STRETCH):
                made.append((conv, at, signs[i:i + STRETCH], None, None, 0, None, None, 0, 0, 0, 0))
                at += 1
            if len(made) > 10_000:
                yield made
                made = []
    yield made


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and ``report``, its faults and the cheapest edits that mend it.

    ``turns`` has conv_id, turn (a whole number), role and text.  ``conversations`` may
    name more conversations by their conv_id; those without turns get zeros.
    """
    return _plans(_turns(turns), conversations)


def _plans(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    id_type, turn_type = (rows.schema[c].dataType for c in ("conv_id", "turn"))
    signs = stored(_signs(rows), "turn-signs")
    schema = T.StructType([T.StructField("conv_id", id_type)]
                          + T.StructType.fromDDL(PART.format(turn_type.simpleString())).fields)
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def stretches(batches):
        for made in _stretches(batches):
            columns = list(zip(*made)) or [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

    order = ["conv_id", "turn", "content"]
    parts = stored(signs.repartitionByRange(*order).sortWithinPartitions(*order).drop("content")
                   .mapInArrow(stretches, schema), "turn-stretches")

    def solve(batches):
        for batch in batches:
            found = list(solve_signatures(iter(batch.column(0).to_pylist())))
            ways = [[{"a": a, "b": b, "cost": c, "edits": e} for (a, b), (c, e) in w.items()] for _, w in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ways, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()),
                                                                    ("edits", pa.string())])))], ["signature", "ways"])

    backwards = F.reverse("signature")
    solved = (parts.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
              .mapInArrow(solve, "signature string, ways array<struct<a:int,b:int,cost:long,edits:string>>"))
    whole = (parts.join(solved, "signature").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("at", *[c for c in parts.columns if c not in ("conv_id", "at", "signature")],
                                                       "ways"))).alias("parts")))
    plans = whole.select("conv_id", F.arrow_udf(_reports, REPORT)("parts").alias("report"))
    if conversations is None:
        return plans
    none = F.struct(*[F.lit("" if f.name == "audit" else 0).cast(f.dataType).alias(f.name) for f in REPORT])
    return (conversations.select("conv_id").filter("conv_id is not null").distinct().join(plans, "conv_id", "left")
            .withColumn("report", F.coalesce("report", none)))


def _reports(conversations: pa.Array) -> pa.Array:
    reports = []
    for parts in conversations.to_pylist():
        cost, audit = complete([{(w["a"], w["b"]): (w["cost"], w["edits"]) for w in p["ways"]} for p in parts])
        report = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
        own = [p for p in parts if p["first"] is not None]
        report["illegal"] += sum(p["last"] + q["first"] not in ("su", "ua", "au") for p, q in zip(own, own[1:]))
        numbered = [p for p in parts if p["n_turns"]]
        gaps = 0
        if numbered:
            again = sum(p["last_turn"] == q["first_turn"] for p, q in zip(numbered, numbered[1:]))
            gaps = (numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1
                    - sum(p["n_turns"] for p in numbered) + again)
        reports.append(report | {"gaps": gaps, "cost": cost, "audit": audit})
    return pa.array(reports, pa.struct([(f.name, pa.string() if f.name == "audit" else pa.int64()) for f in REPORT]))


# ---- applying the edits ------------------------------------------------------------------------------

def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The conversation's (role, text) after its edits."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            last = role[:1]
            yield role, text


def _with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns in order, all in one partition."""
    plan = plans.select("conv_id", "report")
    both = plan.unionByName(rows, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("report"), "turn", "content")
            .select("conv_id", "report", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv, own in groupby(rows, key=itemgetter(0)):
        report = next(own)[1]
        yield conv, report, edited(report["audit"], ((role, text) for _, _, role, text in own))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, position, role and text of every turn.

    Missing roles and texts count as one space, and turns without a number
    come first.  Turns of one number follow in a fixed order of their contents;
    those without a conversation are left out.
    """
    rows = _turns(turns)
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("position long, role string, text string").fields])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def mend(batches):
        yield from _in_batches(((conv, i, role, text) for conv, _, mended in _repaired(batches)
                                for i, (role, text) in enumerate(mended)), arrow)

    return _with_plans(rows, _plans(rows, None)).mapInArrow(mend, schema)


def repaired_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, the cheapest edits, and the SHA-256 of its mended
    ``role:text`` lines.  Missing values and ties are treated as in ``repaired_turns``."""
    rows = _turns(turns)
    schema = T.StructType([turns.schema["conv_id"], *REPORT.fields, T.StructField("repaired_sha256", T.StringType())])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def digest(batches):
        def digests():
            for conv, report, mended in _repaired(batches):
                hashed, between = hashlib.sha256(), ""
                for role, text in mended:
                    hashed.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv, *report.values(), hashed.hexdigest()

        yield from _in_batches(digests(), arrow)

    return _with_plans(rows, _plans(rows, conversations)).mapInArrow(digest, schema)
