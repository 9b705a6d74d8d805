"""Raw logs for publication, each player's names and accounts replaced by one lasting pseudonym.

A pseudonym is a keyed hash (HMAC with SHA-256) of the account, so the same
secret gives the same one for ever, and nobody without it can work one out or
try names against it.  The hash is computed by Spark's own functions; the
secret is a parameter and is not stored with the logs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64  # of SHA-256


def pseudonym(kind: str, text: Column, secret: str) -> Column:
    """Keyed hash of a text; ``kind`` keeps accounts and names apart.  NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), text).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def anonymous_logs(raw: DataFrame, secret: str) -> DataFrame:
    """The raw logs with every account, name and recorder replaced; all else stays, NULLs included.

    An entry without an account is a separate player known by its name.
    Columns that hold whole documents as text are left out.
    """
    def hidden(p: Column) -> Column:
        own = F.coalesce(pseudonym("account", p["account"], secret), pseudonym("name", p["name"], secret))
        return (p.withField("name", F.when(p["name"].isNotNull(), own))
                .withField("account", F.when(p["account"].isNotNull(), own)))

    return raw.drop("_rescued_data", "_new_values").withColumns({
        "players": F.transform("players", hidden), "recordedBy": pseudonym("account", F.col("recordedBy"), secret)})


def pseudonym_report(published: DataFrame) -> DataFrame:
    """Per pseudonym in published logs: players entries, logs recorded and damage dealt."""
    entry = published.select(F.explode("players").alias("p")).select(
        F.coalesce("p.account", "p.name").alias("pseudonym"), F.lit(1).alias("entries"), F.lit(0).alias("logs_recorded"),
        F.get("p.dpsAll", F.lit(0))["damage"].alias("damage"))
    recorded = published.select(F.col("recordedBy").alias("pseudonym"), F.lit(0).alias("entries"), F.lit(1).alias("logs_recorded"),
                                F.lit(None).cast("long").alias("damage"))
    return (entry.unionByName(recorded).filter("pseudonym is not null").groupBy("pseudonym")
            .agg(F.sum("entries").alias("entries"), F.sum("logs_recorded").alias("logs_recorded"), F.sum("damage").alias("damage_dealt")))
