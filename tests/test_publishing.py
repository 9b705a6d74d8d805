"""Pseudonyms against Python's own keyed hash, and exact values of fields that newer parser versions add."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

from pyspark.sql import functions as F

from fraylog import jobs
from fraylog.plans import anonymity
from fraylog.sources.tables import read_raw_logs


def test_published_logs(spark, odd_dir, tmp_path):
    secret = "a made-up secret, longer than one block of the hash function, to be hashed itself first"

    def own(account, name=None):
        text = f"account:{account}" if account is not None else f"name:{name}"
        return None if account is None and name is None else hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()

    report = {r["pseudonym"]: tuple(r)[1:] for r in jobs.publish_anonymous_logs(spark, odd_dir, secret, str(tmp_path / "logs")).collect()}
    entries, recorded, damage = Counter(), Counter(), {}
    for log in read_raw_logs(spark, odd_dir).select("players", "recordedBy").collect():
        recorded[own(log.recordedBy)] += 1
        for p in log.players or []:
            who = own(p.account, p.name)
            entries[who] += 1
            if p.dpsAll and p.dpsAll[0].damage is not None:
                damage[who] = damage.get(who, 0) + p.dpsAll[0].damage
    known = {*entries, *recorded} - {None}
    assert report == {who: (entries[who], recorded[who], damage.get(who)) for who in known}
    published, raw = spark.read.parquet(str(tmp_path / "logs")), read_raw_logs(spark, odd_dir)
    assert published.schema.names == raw.schema.names and published.count() == raw.count()

    def measures(logs):
        return logs.drop("recordedBy").withColumn("players", F.transform("players", lambda p: p.dropFields("name", "account")))

    assert measures(published).exceptAll(measures(raw)).isEmpty()
    assert anonymity.pseudonym_report(published.filter("false")).count() == 0
