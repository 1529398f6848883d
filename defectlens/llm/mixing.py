"""Mixes of sources by target weights, by Sainte-Laguë apportionment.

Words are handed out in equal blocks. Each block goes to the source with the highest
quotient target / (2 * blocks so far + 1); the shards of a source share its blocks in the
same way, by their size. Within a shard, a seeded order of the documents says whose words
fill its quota. Everything is a DataFrame expression, and no group is larger than a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.storage import written

WORD = "[^\\x20\\x09-\\x0D]+"
#: Words in a block.
BLOCK = 16
#: Documents in a shard, about.
SHARD = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    The sources, by code point with null last, take the weights in turn and split ``share``
    times all words by them. A target stops at ``most`` times the size of its source, and
    the others split the excess by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int")).cast("double"))
    # Words per unit of weight at which a source is full. Those below the common rate are.
    weighed = weighed.withColumn("full", most * F.col("source_size") / F.col("weight"))
    below = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(below), F.lit(0))
    rated = weighed.withColumn("rate", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))))
    first = F.min(F.when(F.col("rate") <= F.col("full") * (1 + 1e-12), F.struct("full", "rate"))).over(every)["rate"]
    target = F.least(most * F.col("source_size"), F.coalesce(first, F.lit(float("inf"))) * F.col("weight"))
    return rated.select(*sources.columns, target.cast("double").alias("target"))


def apportioned(parties: DataFrame, votes: str, seats: Column, by: list[str]) -> DataFrame:
    """Adds ``seats`` to each party: the highest quotients votes / 1, / 3, / 5 ... of each group
    win a seat. ``seats`` is the number of seats of the party's group.

    The last quotient that wins is known to within half a seat per party, so only the few
    seats of each party that this leaves open are compared.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    parties = parties.withColumn("_id", F.struct(*[c for c in parties.columns if c != votes]))
    counted = parties.withColumn("_all", F.sum(votes).over(group)).withColumn("_n", F.count("*").over(group)).withColumn("_seats", seats)
    part = F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0)
    counted = counted.withColumn("_sure", F.greatest(F.lit(0), F.floor(part * (F.col("_seats") - F.col("_n") / 2) - 0.5)).cast("long"))
    most = F.greatest(F.col("_sure"), F.ceil(part * (F.col("_seats") + F.col("_n") / 2) + 1.5).cast("long"))
    counted = counted.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    asked = counted.withColumn("_k", F.explode(F.sequence(F.col("_sure"), most)))
    best = group.orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), F.xxhash64("_id"), "_k")
    won = asked.withColumn("_won", ((F.row_number().over(best) <= F.col("_open")) & (F.col(votes) > 0)).cast("long"))
    kept = [c for c in parties.columns if c != "_id"]
    return won.groupBy("_id", votes, "_sure").agg(F.sum("_won").alias("_more")).select(*[F.col(c) if c == votes else F.col(f"_id.{c}").alias(c) for c in kept], (F.col("_sure") + F.col("_more")).alias("seats"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``size`` is the number of words of the whole text (0 if null), ``source_size`` that of
    all texts of its source, ``target`` the words wanted from the source and ``taken`` those
    that the mix takes from this document, repeats counted, at most ``most`` times its
    size. Null is a source of its own. Equal seeds give equal mixes; an empty table gives
    an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    # Without a null, sources can be joined by plain equality.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = written(documents.select(F.col("doc_id"), key.alias("key"), size.alias("size")))
    sums = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sums = sums.withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)))
    targets = source_targets(sums, weights, share, most).drop("source")
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK).cast("long")
    quotas = written(apportioned(targets, "target", blocks, []).withColumnRenamed("seats", "blocks"))

    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / SHARD))
    dealt = sized.join(quotas, "key").withColumn("shard", shard)
    shards = dealt.groupBy("key", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportioned(shards, "shard_size", F.col("blocks"), ["key"]).select("key", "shard", "shard_size", F.least(F.col("seats") * BLOCK, most * F.col("shard_size")).alias("quota"))
    order = Window.partitionBy("key", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - passes * F.col("shard_size") - before
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return dealt.join(shards, ["key", "shard"]).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
