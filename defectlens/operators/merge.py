"""Keyed upsert of a batch of fresh rows into a stored table, and what it changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.sizing import broadcast_if_small, is_small

#: Most fresh keys that every task gets as they are. Of more, it gets a bitmap.
WHOLE_KEYS = 100_000
#: Bits of that bitmap for each fresh key, and the bits of one of its parts. At most 64 MB
#: of parts are made; with more keys than that is meant for, more rows need a second look.
BITS_PER_KEY, PART_BITS, MAX_PARTS = 32, 32_768, 16_384
#: Most keys that only look like fresh ones and are shipped to every task.
LOOKALIKE_ROWS = 1_000_000


def _unmatched(stored: DataFrame, renewed: DataFrame, same: Sequence[Column]) -> DataFrame:
    """The rows of ``stored`` whose key isn't in ``renewed``, however many keys that has.

    A join would shuffle the stored table with all its texts. Here every task gets a bitmap
    in which the hash of each renewed key sets a bit. A row whose bit isn't set stays where
    it is read. Of the others, only the keys are shuffled, to find those that are not renewed
    but share a bit with one that is; their rows are kept as well.
    """
    keys = [name.removeprefix("_new_") for name in renewed.columns]
    # Equal numbers of different types have different hashes.
    kinds = [field.dataType for field in stored.select(*keys).union(renewed).schema]
    parts = min(MAX_PARTS, renewed.count() * BITS_PER_KEY // PART_BITS + 1)
    place = lambda names: F.pmod(F.xxhash64(*[F.col(name).cast(kind) for name, kind in zip(names, kinds, strict=True)]), F.lit(parts * PART_BITS))
    part, bit = F.bitmap_bucket_number("_place"), F.bitmap_bit_position("_place")
    bitmap = renewed.select(place(renewed.columns).alias("_place")).groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.ascii(F.decode(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = stored.withColumn("_place", place(keys)).withColumn("_part", part).join(F.broadcast(bitmap), "_part", "left").select(*stored.columns, is_set.alias("_set"))
    lookalikes = marked.where("_set").select(*keys).join(renewed, same, "left_anti").toDF(*renewed.columns)
    kept = marked.where("_set").join(broadcast_if_small(lookalikes, LOOKALIKE_ROWS), same, "left_semi")
    return marked.where("not _set").union(kept).drop("_set")


def upsert(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key present in either side: keys in ``fresh`` take the fresh
    row, all others keep the stored row. ``fresh`` must hold one row per key; NULL is
    a key like any other.

    The stored rows are only compared with the keys of the fresh ones, where they are
    read, so that no refresh shuffles or sorts the stored table with its texts. Both sides
    are read several times: pass written tables.
    Applying the same ``fresh`` twice gives the same table.
    """
    keys = list(keys)
    renewed = fresh.select(*[F.col(key).alias(f"_new_{key}") for key in keys])
    same = [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys]
    few = is_small(renewed, WHOLE_KEYS)
    kept = stored.join(F.broadcast(renewed), same, "left_anti") if few else _unmatched(stored, renewed, same)
    return kept.select(*stored.columns).unionByName(fresh.select(*stored.columns))


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str], merged: bool = False) -> DataFrame:
    """One row that compares two versions of a table, each with one row per key: n_before,
    n_after, n_added, n_removed and n_changed (keys in both where another column differs).

    NULLs are equal, in keys too. Both versions need the same columns. Only keys and
    digests of the other columns are shuffled, so long texts stay where they are read.
    With ``merged``, ``after`` has only the rows that :func:`upsert` put into ``before``. All
    others stay as they were, so they needn't be read again from the new version.
    """
    others = [name for name in after.columns if name not in keys]
    # Hashes pass over NULLs, so which columns are NULL goes in as well.
    values = [*(F.col(name) for name in others), *(F.col(name).isNull() for name in others)]
    digest = F.struct(F.xxhash64(*values), F.xxhash64(F.lit("again"), *values))
    version = lambda rows, is_new: rows.select(*keys, digest.alias("_digest"), F.lit(is_new).alias("_new"))
    of = lambda is_new: F.max(F.when(F.col("_new") == is_new, F.col("_digest")))
    paired = version(before, False).unionByName(version(after, True)).groupBy(*keys).agg(of(False).alias("_old"), of(True).alias("_new"))
    count = lambda found, name: F.count(F.when(found, 1)).alias(name)
    old, new = F.col("_old").isNotNull(), F.lit(True) if merged else F.col("_new").isNotNull()
    return paired.agg(count(old, "n_before"), count(new, "n_after"), count(~old, "n_added"), count(~new, "n_removed"), count(F.col("_old") != F.col("_new"), "n_changed"))
