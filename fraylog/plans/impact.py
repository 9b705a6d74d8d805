"""How much each player adds to the chance of winning, corrected for the squadmates they fight beside.

Every encounter's outcome is a base value plus one impact for each player in
its roster; the impacts come from a ridge regression.  The roster matrix is
only ever held as its (encounter, player) entries, and the equations are
solved by preconditioned conjugate gradients: each step multiplies the matrix
with a vector by two joins and two grouped sums.  A few sums per step reach
the Spark driver, never a vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylog.operators.copies import latest_copies
from fraylog.session import stored

PENALTY = 10.0
# Steps end when the remaining error, weighted by the preconditioner, is below this.
TOLERANCE = 1e-12
MAX_STEPS = 500


def rosters(raw: DataFrame) -> DataFrame:
    """(eiLogID, player_name, won), one row per distinct player of each encounter with a known outcome."""
    names = F.array_distinct(F.filter(F.transform("players", lambda p: p["name"]), F.isnotnull))
    return (latest_copies(raw, success=F.col("success"), names=names).filter("success is not null")
            .select("eiLogID", F.explode("names").alias("player_name"), F.col("success").cast("double").alias("won")))


def player_win_impact(raw: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per player: encounters, wins, and the win rate with an average squad around them.

    ``adjusted_win_rate`` is the mean outcome plus the player's impact.
    """
    entries = stored(rosters(raw), "rosters")
    fights = entries.groupBy("eiLogID").agg(F.first("won").alias("won"))
    total, mean = fights.agg(F.count(F.lit(1)), F.avg("won")).first()
    players = entries.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("wins"))
    if not total:
        return players.select("player_name", F.col("n").alias("encounters"), F.col("wins").cast("long").alias("wins"),
                              F.lit(None).cast("double").alias("adjusted_win_rate"))
    # the base value drops out when outcomes and rosters are taken less their means
    scale = F.col("n") - F.col("n") * F.col("n") / F.lit(float(total)) + F.lit(penalty)
    start = players.select("player_name", "n", "wins", scale.alias("scale"), F.lit(0.0).alias("w"),
                           (F.col("wins") - F.col("n") * F.lit(mean)).alias("r"))
    state = start.withColumn("p", F.col("r") / F.col("scale"))
    for _ in range(MAX_STEPS):
        state = stored(state, "impact-step")
        error, mean_sum = state.agg(F.sum(F.col("r") * F.col("r") / F.col("scale")), F.sum(F.col("n") * F.col("p"))).first()
        if error < tolerance:
            break
        sums = entries.join(state.select("player_name", "p"), "player_name").groupBy("eiLogID").agg(F.sum("p").alias("s"))
        back = entries.join(sums, "eiLogID").groupBy("player_name").agg(F.sum("s").alias("s"))
        product = F.col("s") - F.col("n") * F.lit(mean_sum / total) + F.lit(penalty) * F.col("p")
        state = stored(state.join(back, "player_name").withColumn("q", product).drop("s"), "impact-step")
        step = error / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"w": F.col("w") + F.lit(step) * F.col("p"), "r": F.col("r") - F.lit(step) * F.col("q")})
        ahead = state.agg(F.sum(F.col("r") * F.col("r") / F.col("scale"))).first()[0]
        state = state.withColumn("p", F.col("r") / F.col("scale") + F.lit(ahead / error) * F.col("p")).drop("q")
    return state.select("player_name", F.col("n").alias("encounters"), F.col("wins").cast("long").alias("wins"),
                        (F.lit(mean) + F.col("w")).alias("adjusted_win_rate"))
