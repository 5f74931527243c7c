"""Mix sources of documents to target sizes by thresholds on a document hash.

Every document has a fixed 64-bit hash. A source's words are summed by hash bucket, and the
bucket in which the running sum crosses the source's budget is summed again by finer buckets.
The result is one threshold per source: documents below it are taken. Nothing is sorted, a
larger budget takes a superset of a smaller one, and reruns agree. Budgets above a source's size
take every document once and then some of them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import read_table, settle, word_count
from loglens.operators.ordering import number_rows

# Buckets of each of the two histogram levels (bits of the hash).
BUCKET_BITS = 12
SALTS = 64

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2


def sized(docs: DataFrame) -> DataFrame:
    """Narrow rows of the mix: document, source, size in words, hash and its two bucket numbers."""
    code = F.xxhash64("doc_id", "text")
    mask = (1 << BUCKET_BITS) - 1
    return docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        code.alias("code"),
        F.shiftrightunsigned(code, 64 - BUCKET_BITS).alias("bucket"),
        F.shiftrightunsigned(code, 64 - 2 * BUCKET_BITS).bitwiseAND(F.lit(mask)).alias("fine"),
    )


def targets_by_weight(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Share ``total_share`` of all words among the sources by weight, capped per source.

    ``sizes`` has (source, source_size). Sources in code point order, null last, take the weights
    in turn. No target exceeds ``most_copies`` times its source's size; what is above that goes to
    the other sources by weight, until none is above.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], out="place")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")
    )
    ranked = settle(
        ranked.select(
            "source", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).alias("most")
        )
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        # Sources whose share at this rate is above their cap get the cap; the rate for the
        # others can only rise, so this ends after at most one step per source.
        at_cap = F.col("weight") * rate >= F.col("most")
        row = ranked.agg(
            F.count_if(at_cap).alias("n"),
            F.sum(F.when(at_cap, F.col("most")).otherwise(0)).alias("given"),
            F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["n"] == full or not row["open"]:
            break
        full, rate = row["n"], (total * total_share - row["given"]) / row["open"]
    return ranked.select(
        "source",
        "source_size",
        F.least(F.col("weight") * F.lit(float(rate)), F.col("most").cast("double")).alias("target"),
    )


def _crossing(sums: DataFrame, bucket: str, budget: str) -> DataFrame:
    """Per source, the bucket in which the running sum reaches the budget, and the sum before it."""
    upto = Window.partitionBy("source").orderBy(bucket)
    reached = sums.withColumn("upto", F.sum("words").over(upto)).withColumn(
        "before", F.col("upto") - F.col("words")
    )
    return reached.where((F.col("before") < F.col(budget)) & (F.col("upto") >= F.col(budget)))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, with null as a source of its own."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def _documents_by_source(docs: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join documents with one row per source; a source with very many documents is dealt out by bucket."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    right = per_source.withColumnRenamed("source", "_source").select("*", salts)
    same = docs["source"].eqNullSafe(right["_source"]) & (docs["bucket"] % SALTS == right["_salt"])
    return docs.join(right, same).drop("_source", "_salt")


def mix(docs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored. ``targets`` has (source,
    target in words); by default the targets come from :func:`targets_by_weight`. Returns one row
    per document: doc_id, source, size, source_size, target, copies and taken (copies * size).

    A source misses its target by at most about half the last document taken. Null or empty texts
    have size 0. Equal rows share their hash, so they are taken alike. An empty table gives an
    empty result; a source without a target is not taken.
    """
    return decisions(docs, targets).drop("code")


def decisions(docs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`mix` with ``code``, the document hash that decides within a source."""
    narrow = settle(sized(docs))
    coarse = narrow.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    coarse = settle(coarse)
    sizes = coarse.groupBy("source").agg(F.sum("words").alias("source_size"))
    if targets is None:
        goals = targets_by_weight(sizes)
    else:
        goals = _by_source(sizes, targets.select("source", "target"), "left").fillna(0.0, ["target"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("whole", whole.cast("bigint"))
    goals = settle(goals.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    edge = _crossing(_by_source(coarse, goals.select("source", "rest")), "bucket", "rest").select(
        "source", F.col("bucket").alias("edge"), (F.col("rest") - F.col("before")).alias("left_over")
    )
    edge = settle(edge)
    inside = _documents_by_source(narrow, edge).where(F.col("bucket") == F.col("edge"))
    inside = inside.groupBy("source", "edge", "left_over", "fine").agg(F.sum("size").alias("words"))
    # The crossing fine bucket itself is taken when that ends nearer to the target.
    nearer = F.when(F.col("left_over") - F.col("before") > F.col("words") / 2, 1).otherwise(0)
    cuts = _crossing(inside, "fine", "left_over").select("source", "edge", (F.col("fine") + nearer).alias("cut"))

    plan = _by_source(goals, cuts, "left")
    chosen = _documents_by_source(narrow, plan)
    below = (F.col("bucket") < F.col("edge")) | (
        (F.col("bucket") == F.col("edge")) & (F.col("fine") < F.col("cut"))
    )
    copies = F.col("whole") + F.when(below, 1).otherwise(0)
    return chosen.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "code",
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it.

    The decision is joined back by source and document hash, which it depends on alone. So every row
    keeps its own, also where ids are missing or repeated.
    """
    copies = decisions(docs).groupBy("source", "code").agg(F.min("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("own"))
    same = (F.col("own") == F.col("code")) & F.col("row.source").eqNullSafe(F.col("source"))
    joined = rows.join(copies, same).where("copies > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
