"""Co-play graph: player pairs, connected components and weighted PageRank.

Iterative algorithms run as a driver loop over DataFrame joins and
aggregations.  Each round's state is written as a parquet table in a fresh
folder below the shared checkpoint folder and read back: this bounds the
lineage, lets a lost executor recompute only the current round, and gives the
planner the table's real size (a checkpointed DataFrame keeps the size
estimate of the plan it came from, and join estimates would compound from
round to round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylog.session import new_work_dir

# Shared encounters needed before two players count as playing together.
MIN_SHARED_ENCOUNTERS = 5
# Largest roster paired up as one block; bigger rosters are split into player buckets of about this size.
ROSTER_BLOCK = 1000
# PageRank damping factor and stopping rule.
DAMPING = 0.85
MAX_ROUNDS = 200
TOLERANCE = 1e-10  # largest relative change of any rank over one check interval
ROUNDS_PER_CHECK = 8


def player_pairs(rows: DataFrame, min_shared: int = MIN_SHARED_ENCOUNTERS,
                 roster_block: int = ROSTER_BLOCK) -> DataFrame:
    """Unordered pairs of distinct names sharing at least ``min_shared`` distinct encounters.

    Memberships are de-duplicated first (copies of a log add nothing), and
    players with fewer than ``min_shared`` encounters are dropped before
    pairing because they cannot be in any qualifying pair.  Pairs are made per
    encounter; a roster larger than ``roster_block`` is split into player
    buckets of about that size, and each pair is made once, in the block of
    its two players' buckets, so no single task pairs up a whole oversized
    roster.  Pair counts are combined map-side before the final shuffle.
    """
    work = new_work_dir(rows.sparkSession, "rosters")
    # stored, because every branch below starts from the memberships and would flatten the logs again
    members = _stored(rows.filter(F.col("encounter_id").isNotNull() & F.col("player_name").isNotNull())
                      .select("encounter_id", "player_name").distinct(), work, "members")
    eligible = (members.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_shared).select("player_name"))
    members = _stored(members.join(eligible, "player_name", "left_semi"), work, "eligible")
    rosters = members.groupBy("encounter_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(roster_block)).cast("int").alias("buckets"))
    bucketed = members.join(rosters, "encounter_id").select(
        "encounter_id", "player_name", "buckets",
        F.pmod(F.xxhash64("player_name"), F.col("buckets")).cast("int").alias("bucket"))
    partner = F.explode(F.sequence(F.lit(0), F.col("buckets") - F.lit(1)))
    a = bucketed.select("encounter_id", F.col("player_name").alias("player_a"),
                        F.col("bucket").alias("bucket_a"), partner.alias("bucket_b"))
    b = bucketed.select("encounter_id", F.col("player_name").alias("player_b"),
                        F.col("bucket").alias("bucket_b"), partner.alias("bucket_a"))
    together = (a.join(b, ["encounter_id", "bucket_a", "bucket_b"])
                .filter(F.col("player_a") < F.col("player_b")))
    return (together.groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("shared_encounters"))
            .filter(F.col("shared_encounters") >= min_shared))


def _both_directions(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [F.col(weight).alias("w")] if weight else []
    fwd = pairs.select(F.col("player_a").alias("src"), F.col("player_b").alias("dst"), *cols)
    back = pairs.select(F.col("player_b").alias("src"), F.col("player_a").alias("dst"), *cols)
    return fwd.unionByName(back)


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in this run's own folder and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Each node with the smallest name of its connected component.

    Every round, each node takes the smallest label among itself and its
    neighbours, then jumps to its label's own label (pointer jumping).  Labels
    only ever move to smaller names of the same component, and the state is
    stable exactly when every component carries its smallest name; the jump
    lets long chains settle in about logarithmically many rounds instead of
    one round per hop.
    """
    work = new_work_dir(pairs.sparkSession, "components")
    edges = _stored(_both_directions(pairs), work, "edges")
    labels = _stored(edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")),
                     work, "labels-0")
    round_no = 0
    while True:
        round_no += 1
        offered = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        propagated = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        hop = propagated.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        jumped = propagated.join(hop, propagated["label"] == hop["via"], "left").select(
            "node", F.least("label", F.coalesce("via_label", "label")).alias("label"))
        updated = _stored(jumped.join(labels.withColumnRenamed("label", "before"), "node")
                          .select("node", "label", (F.col("label") < F.col("before")).alias("changed")),
                          work, f"labels-{round_no}")
        if updated.filter(F.col("changed")).limit(1).count() == 0:
            return updated.select(F.col("node").alias("player_name"), F.col("label").alias("community"))
        labels = updated.drop("changed")


def weighted_pagerank(pairs: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Stationary rank of r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u), normalised to sum 1."""
    work = new_work_dir(pairs.sparkSession, "pagerank")
    edges = _both_directions(pairs, "shared_encounters")
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = _stored(edges.join(out_weight, "src")
                          .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), work, "transitions")
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    ranks = _stored(nodes.withColumn("rank", F.lit(1.0 / n)), work, "ranks-0")
    settled = ranks
    for round_no in range(1, MAX_ROUNDS + 1):
        flow = (transitions.join(ranks, transitions["src"] == ranks["node"])
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        ranks = ranks.join(flow, ranks["node"] == flow["dst"], "left").select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        if round_no % ROUNDS_PER_CHECK == 0:
            # store the state every few rounds; stop once it no longer moves
            ranks = _stored(ranks, work, f"ranks-{round_no}")
            moved = (ranks.join(settled.withColumnRenamed("rank", "before"), "node")
                     .agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0])
            settled = ranks
            if moved is None or moved < TOLERANCE:
                break
    else:
        raise RuntimeError(f"ranks still move after {MAX_ROUNDS} rounds")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("node").alias("player_name"), (F.col("rank") / F.lit(total)).alias("rank"))
