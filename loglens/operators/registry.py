"""Bulk registration of topic names into the topic registry.

Requested names are cleaned like topics (HTML-escaped, then trimmed); empty results are
rejected. A cleaned name that some registry row carries exactly resolves to the smallest such
id; any other name gets a new id, 24 lower-case hex digits taken from a SHA-256 of the name,
so re-running a registration yields the same ids. Ids that collide with the registry or with
each other are re-derived with a salt until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import blank, clean_label

MAX_SALT_ROUNDS = 8


def _candidate_id(name: F.Column, salt: F.Column) -> F.Column:
    salted = F.when(salt == 0, name).otherwise(F.concat(name, F.lit("#"), salt.cast("string")))
    return F.substring(F.sha2(salted, 256), 1, 24)


def resolve_names(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """(name, topic_id, existed, requests) for every distinct cleaned requested name."""
    cleaned = requests.select(clean_label(F.col("name")).alias("name")).where(~blank(F.col("name")))
    asked = cleaned.groupBy("name").agg(F.count(F.lit(1)).alias("requests"))
    known = registry.groupBy("name").agg(F.min("topic_id").alias("known_id"))
    resolved = asked.join(known, "name", "left")
    existing = resolved.where(F.col("known_id").isNotNull()).select(
        "name", F.col("known_id").alias("topic_id"), F.lit(True).alias("existed"), "requests"
    )
    new = resolved.where(F.col("known_id").isNull()).select("name", "requests")
    return existing.unionByName(assign_new_ids(new, registry))


def assign_new_ids(new_names: DataFrame, registry: DataFrame) -> DataFrame:
    """Give every new name an id distinct from the registry's ids and from each other."""
    taken = registry.select(F.col("topic_id").alias("topic_id")).distinct()
    pending = new_names.withColumn("salt", F.lit(0)).checkpoint(eager=True)
    done = None
    for _ in range(MAX_SALT_ROUNDS):
        pending = pending.withColumn("topic_id", _candidate_id(F.col("name"), F.col("salt")))
        clash_registry = pending.join(taken, "topic_id", "left_semi").select("name")
        shared = pending.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        clash_shared = pending.join(shared, "topic_id", "left_semi").select("name")
        clashes = clash_registry.unionByName(clash_shared).distinct().checkpoint(eager=True)
        ok = pending.join(clashes, "name", "left_anti")
        done = ok if done is None else done.unionByName(ok)
        if clashes.isEmpty():
            break
        taken = taken.unionByName(ok.select("topic_id"))
        pending = pending.join(clashes, "name", "left_semi").withColumn("salt", F.col("salt") + 1)
    else:
        raise RuntimeError("could not derive distinct topic ids")
    return done.select("name", "topic_id", F.lit(False).alias("existed"), "requests")


def new_registry_rows(resolved: DataFrame) -> DataFrame:
    """Registry rows to append: one per name that did not exist."""
    return resolved.where(~F.col("existed")).select("topic_id", "name")
