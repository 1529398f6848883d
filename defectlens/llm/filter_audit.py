"""What each of several document filters removes, in every order of applying them.

The filters that a document fails decide which sets of filters it survives. With five
filters there are 32 sets, so a document becomes a 32-bit word: bit S is set if it survives
set S. Counting the ones at each bit position over all documents gives the survivors of
every set, and these tell what any filter removes at any step of any order.

Positions are counted by carry-save adders: three words become one of sums and one of
carries, which count double. Each task does this for the documents of a part and label
class, so only 32 counts per class leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import written

#: More filters have more sets than a word has bits.
MOST_FILTERS = 5
WORD = "[\\x20\\x09-\\x0D]+"


def survival_words(failed: np.ndarray) -> np.ndarray:
    """For bit sets of failed filters, the words of the sets of filters that survive."""
    sets = np.arange(1 << MOST_FILTERS)
    words = [int(np.sum(1 << sets[(sets & one) == 0])) for one in sets]
    return np.array(words, np.uint32)[failed]


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have a one at each position, by carry-save addition."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def repeated_text(documents: DataFrame) -> DataFrame:
    """Adds ``repeated``: whether a document with a smaller ``doc_id`` has the same text.

    ``documents`` has doc_id, digest (of the text) and other columns. Without a doc_id, a
    document comes after all that have one. Digests are first reduced to their smallest id,
    which then meets only the document that has it: no group of copies comes together.
    """
    last = F.lit((1 << 63) - 1)
    place = F.coalesce(F.col("doc_id"), last)
    first = documents.groupBy("digest").agg(F.min(place).alias("_place")).withColumn("_first", F.lit(True))
    joined = documents.withColumn("_place", place).join(first, ["_place", "digest"], "left")
    return joined.select(*documents.columns, F.col("_first").isNull().alias("repeated"))


def audit_flags(documents: DataFrame) -> DataFrame:
    """Which quality filters each document fails: doc_id, part, A to E.

    A: under 200 words. B: under half of the words are different. C: over 3% of the
    characters are A-Z. D: has one of ``#$%&*|``. E: repeats the text of a smaller doc_id.
    Words are parted by ASCII white space. A null text is an empty one; ``part`` is the
    language, empty where it is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", WORD), "")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    counted = texts.select(
        "doc_id",
        "part",
        F.sha2("text", 256).alias("digest"),
        (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    return repeated_text(written(counted)).withColumnRenamed("repeated", "E").drop("digest")


def subset_survivors(flags: DataFrame, filters: str, labels: dict[str, Column]) -> DataFrame:
    """One row per ``part``: for all documents and for those of each label, the number that
    survives each set of filters, as arrays indexed by the set's bits.

    ``flags`` has part, a boolean column per letter of ``filters`` (null is not failed) and
    the columns that ``labels`` needs. An empty table gives an empty result.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters fit into a word, not {len(filters)}")
    bit = lambda flag, k: F.when(flag, 1 << k).otherwise(0)
    failed = sum((bit(F.col(x), k) for k, x in enumerate(filters)), F.lit(0))
    label = sum((bit(x, k) for k, x in enumerate(labels.values())), F.lit(0))
    sets, names, width = 1 << len(filters), ["all", *labels], len(labels)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            classes = parts.indices.to_numpy() << width | batch["label"].to_numpy()
            order = np.argsort(classes, kind="stable")
            words = survival_words(batch["failed"].to_numpy())[order]
            found, starts = np.unique(classes[order], return_index=True)
            counts = np.zeros((len(parts.dictionary), len(names), sets), np.int64)
            for one, group in zip(found, np.split(words, starts[1:]), strict=True):
                part, held = one >> width, one & (1 << width) - 1
                of = [0, *(1 + k for k in range(width) if held >> k & 1)]
                counts[part, of] += position_counts(group)[:sets]
            columns = [np.repeat(np.arange(len(counts)), sets), np.tile(np.arange(sets), len(counts)), *counts.transpose(1, 0, 2).reshape(len(names), -1)]
            yield pa.record_batch([parts.dictionary.take(pa.array(columns[0])), *map(pa.array, columns[1:])], ["part", "set", *names])

    narrow = flags.select("part", failed.cast("int").alias("failed"), label.cast("int").alias("label"))
    counts = narrow.mapInArrow(counted, ", ".join(["part string, set long", *(f"`{x}` long" for x in names)]))
    summed = counts.groupBy("part", "set").agg(*(F.sum(x).alias(x) for x in names))
    ordered = F.array_sort(F.collect_list(F.struct("set", *names)))  # 32 of each part
    return summed.groupBy("part").agg(ordered.alias("_sets")).select("part", *(F.col("_sets").getField(x).alias(x) for x in names))


def filter_orders(survivors: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """What each filter does at each step of every order, by part, from :func:`subset_survivors`.

    part, filter_order, step, kept, removed, redundant (fail the filter, but were removed
    before), unique_fails (fail no other filter), for each label the removed documents that
    have it, and shapley (removed by the filter at any step, summed over all orders).
    """
    orders = F.explode(F.split(F.lit(",".join(map("".join, permutations(filters)))), ","))
    steps = survivors.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    place = [F.instr("filter_order", x) for x in filters]
    before = sum((F.when(x < F.col("step"), 1 << k).otherwise(0) for k, x in enumerate(place)), F.lit(0))
    own = sum((F.when(x == F.col("step"), 1 << k).otherwise(0) for k, x in enumerate(place)), F.lit(0))
    steps = steps.withColumn("_before", before).withColumn("_own", own)

    every = (1 << len(filters)) - 1
    left = lambda name, subset: F.get(name, subset)
    removed = lambda name: left(name, F.col("_before")) - left(name, F.col("_before") + F.col("_own"))
    times = [factorial(s.bit_count()) * factorial(max(len(filters) - 1 - s.bit_count(), 0)) for s in range(every + 1)]
    gain = lambda s: F.when(F.lit(s).bitwiseAND(F.col("_own")) == 0, times[s] * (left("all", F.lit(s)) - left("all", F.lit(s) + F.col("_own")))).otherwise(0)
    return steps.select(
        "part",
        "filter_order",
        "step",
        left("all", F.col("_before") + F.col("_own")).alias("kept"),
        removed("all").alias("removed"),
        (left("all", F.lit(0)) - left("all", F.col("_own")) - removed("all")).alias("redundant"),
        (left("all", every - F.col("_own")) - left("all", F.lit(every))).alias("unique_fails"),
        *(removed(x).alias(x) for x in labels),
        sum((gain(s) for s in range(every + 1)), F.lit(0)).cast("long").alias("shapley"),
    )
