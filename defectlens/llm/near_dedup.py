"""Groups of near-duplicate documents, found with an LSH forest over MinHash signatures.

1. Documents with equal shingle sets form a class; its smallest ``doc_id`` stands for it.
2. Each of TREES sorted orders of the signature values puts documents with a long common
   prefix beside each other. Documents that share DEPTH values form a region; a region of
   more than REGION documents is first cut by longer prefixes until its parts are small enough.
3. Within a region, documents whose signatures agree closely are chained to one of them.
   Where a region was cut, its documents outside the largest group so found then meet all
   others of the region. The connected components of all chains are the neighbourhoods.
4. The full shingle sets of a neighbourhood confirm its links exactly, and the connected
   components of the confirmed links are the groups.

No step lists all pairs of a group: a region or neighbourhood gives at most one link for
each of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.graph import components
from defectlens.llm.storage import written
from defectlens.llm.words import mixed, random_numbers, row_slices, shingle_hashes

TREES = 16
#: Signature values of one tree: the longest prefix.
LEVELS = 8
#: Common values that make two documents candidates. At similarity 0.85, a pair is missed by
#: all 16 trees with a chance of 2.4e-7, at 0.80 of 1.0e-5.
DEPTH = 3
#: Most documents whose signatures one region compares.
REGION = 4096
#: A pair is worth a full comparison if the share of equal signature values is at most so many
#: standard deviations below the similarity sought.
DEVIATIONS = 4.5
#: Most shingles of the documents in a part of a neighbourhood, and most parts of which all pairs
#: are compared; in larger neighbourhoods, only documents outside the main group meet all others.
BLOCK_SHINGLES = 500_000
BLOCKS = 12


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column from the rows of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a binary column that :func:`_binary` made."""
    if not len(column):
        return np.zeros((0, width), np.uint32)
    data = np.frombuffer(column.buffers()[2], np.uint32)
    begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset] // 4
    return data[begin : begin + len(column) * width].reshape(-1, width)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every document: the size of its shingle set, a digest of the set and its signature."""
    factors = random_numbers(TREES * LEVELS, 3)
    for batch in batches:
        for i, j in row_slices(batch["text"]):
            shingles, begins = shingle_hashes(batch["text"][i:j])
            sizes, digests = np.zeros(j - i, np.int64), [None] * (j - i)
            for k in np.flatnonzero(np.diff(begins)):
                distinct = np.unique(shingles[begins[k] : begins[k + 1]])
                sizes[k], digests[k] = len(distinct), xxhash.xxh3_128_digest(distinct)
            signature = np.zeros((j - i, len(factors)), np.uint32)
            full = np.flatnonzero(sizes)
            if len(full):
                for k, factor in enumerate(factors):
                    signature[full, k] = np.minimum.reduceat(shingles * factor, begins[full]) >> np.uint64(32)
            yield pa.record_batch([batch["doc_id"][i:j], pa.array(sizes), pa.array(digests, pa.binary()), _binary(signature)], ["doc_id", "n_shingles", "digest", "signature"])


def _places(depths: list[int]):
    """For every document, tree and depth, a hash of the tree and the prefix."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["signature"], TREES * LEVELS).reshape(-1, TREES, LEVELS).astype(np.uint64)
            keys = np.tile(np.arange(TREES, dtype=np.uint64), (len(values), 1))
            for level in range(LEVELS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, level])
                if level + 1 in depths:
                    yield pa.record_batch(
                        [
                            pa.array(np.repeat(batch["doc_id"].to_numpy(), TREES)),
                            pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(values))),
                            pa.array(np.full(keys.size, level + 1, np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ],
                        ["doc_id", "tree", "depth", "region"],
                    )

    return places


PLACES = "doc_id long, tree int, depth int, region long"


def _regions(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, region) of regions of at least two and about REGION documents at most, and
    (doc_id, tree, crowd, count) of the larger regions that were cut for this."""
    at_first = signatures.mapInArrow(_places([DEPTH]), PLACES)
    shared = written(at_first.groupBy("region").count().where("count > 1"))
    small = at_first.join(shared.where(F.col("count") <= REGION), "region").select("doc_id", "region")
    crowded = written(at_first.join(shared.where(F.col("count") > REGION), "region").select("doc_id", "tree", F.col("region").alias("crowd"), "count"))
    deeper = signatures.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi")
    deeper = deeper.mapInArrow(_places(list(range(DEPTH + 1, LEVELS + 1))), PLACES).join(crowded.select("doc_id", "tree"), ["doc_id", "tree"])
    sizes = deeper.groupBy("region").count()
    # The shortest prefix with few enough documents; if even the longest has too many, its
    # documents are dealt into parts, in another way for each tree.
    parts = F.when(F.col("count") > REGION, F.pmod(F.xxhash64("doc_id", "tree"), F.ceil(F.col("count") / REGION))).otherwise(0)
    chosen = (
        deeper.join(sizes, "region")
        .where((F.col("count") <= REGION) | (F.col("depth") == LEVELS))
        .groupBy("doc_id", "tree")
        .agg(F.min_by(F.struct("region", parts.alias("part")), "depth").alias("at"))
    )
    return small.union(chosen.select("doc_id", F.xxhash64("at.region", "at.part").alias("region"))), crowded


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one or more whole groups at a time, from rows that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1][key][0].as_py() != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _chained(count: int, alike) -> np.ndarray:
    """For each of ``count`` items, one item of its component. ``alike(i, others)`` says which
    of the others are linked with item i; only items not yet reached are compared."""
    root, left = np.arange(count), np.arange(count)
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            found = alike(queue.pop(), left)
            root[left[found]] = first
            queue += left[found].tolist()
            left = left[~found]
    return root


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Chains of documents with close signatures within each region."""
    sought = percent / 100
    agreement = sought - DEVIATIONS * (sought * (1 - sought) / (TREES * LEVELS)) ** 0.5
    for table in _groups(batches, "region"):
        table = table.combine_chunks()
        ids, regions = table["doc_id"].to_numpy(), table["region"].to_numpy()
        values = _matrix(table["signature"].chunk(0), TREES * LEVELS)
        begins = np.append(np.flatnonzero(np.append(True, regions[1:] != regions[:-1])), len(ids))
        roots = np.arange(len(ids))
        pairs = begins[:-1][np.diff(begins) == 2]
        for part in np.array_split(pairs, len(pairs) // 10_000 + 1):
            roots[part + 1] -= (values[part] == values[part + 1]).mean(1) >= agreement
        for i, j in zip(begins[:-1], begins[1:], strict=True):
            if j - i > 2:
                own = values[i:j]
                roots[i:j] = i + _chained(j - i, lambda a, others, own=own: (own[others] == own[a]).mean(1) >= agreement)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])


def _confirmed(percent: int):
    """Chains of documents within each block whose full shingle sets are similar enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "block"):
            table = table.combine_chunks()
            ids, blocks = table["doc_id"].to_numpy(), table["block"].to_numpy()
            begins = np.append(np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])), len(ids))
            a, b = [], []
            for i, j in zip(begins[:-1], begins[1:], strict=True):
                shingles, at = shingle_hashes(table["text"].chunk(0)[i:j])
                sets = [np.unique(shingles[at[k] : at[k + 1]]) for k in range(j - i)]
                sizes = np.array([len(x) for x in sets])
                own, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                sets, marked = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(own), bool)

                def alike(x: int, others: np.ndarray) -> np.ndarray:
                    marked[sets[x]] = True
                    # Sets of too different sizes can't be similar enough.
                    fit = np.flatnonzero(100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x]))
                    found = np.zeros(len(others), bool)
                    if len(fit):
                        chosen = others[fit]
                        common = np.add.reduceat(marked[np.concatenate([sets[k] for k in chosen])], np.append(0, np.cumsum(sizes[chosen])[:-1]), dtype=np.int64)
                        found[fit] = 100 * common >= percent * (sizes[x] + sizes[chosen] - common)
                    marked[sets[x]] = False
                    return found

                roots = _chained(j - i, alike)
                linked = np.flatnonzero(roots != np.arange(j - i))
                a.append(ids[i + linked])
                b.append(ids[i + roots[linked]])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return confirmed


def _parts(members: DataFrame, most: int) -> DataFrame:
    """(component, parts): how many blocks of size ``most`` the documents of each component fill."""
    return members.groupBy("component").agg(F.ceil(F.sum("size") / most).alias("parts"))


def _blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc_id, block) from (doc_id, size, component).

    A neighbourhood is one block if its sets are small enough together. Otherwise its
    documents are dealt into parts and each pair of parts is a block; beyond BLOCKS
    parts, each document first goes to BLOCKS blocks, dealt in another way each time.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    turn = F.explode(F.sequence(F.lit(0), F.least("parts", F.lit(BLOCKS)) - 1))
    dealt = members.join(sizes, "component").select("doc_id", "component", "parts", part.alias("part"), turn.alias("turn"))
    pair = F.xxhash64("component", F.least("part", "turn"), F.greatest("part", "turn"))
    again = F.xxhash64("component", "turn", F.pmod(F.xxhash64("doc_id", "turn"), F.col("parts")))
    return dealt.select("doc_id", F.when(F.col("parts") <= BLOCKS, pair).otherwise(again).alias("block"))


def _open_blocks(members: DataFrame, large: DataFrame, linked: DataFrame, most: int) -> DataFrame:
    """(doc_id, block) for the pairs that are still open in the components of ``large``, which were compared in parts.

    Most of such a component is one group by now (``linked``). The blocks bring every
    document outside its largest group together with every other document once.
    """
    grouped = members.join(large, "component").join(linked.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left")
    grouped = written(grouped.select("doc_id", "size", "component", "parts", F.coalesce("group", "doc_id").alias("group")))
    largest = grouped.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    outside = grouped.join(largest, "component").where("group != largest")
    shares = _parts(outside, most).withColumnRenamed("parts", "shares")
    block = lambda part, share: F.xxhash64("component", part, share).alias("block")
    every = grouped.join(shares, "component").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    others = outside.join(shares, "component").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    every = every.select("doc_id", block(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.col("share")))
    return every.union(others.select("doc_id", block(F.col("part"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("shares"))))).distinct()


def _neighbourhoods(signatures: DataFrame, percent: int) -> DataFrame:
    """(node, component): documents that chains of close signatures connect, from (doc_id, signature)."""

    def links(regions: DataFrame) -> DataFrame:
        placed = regions.join(signatures, "doc_id").repartition("region").sortWithinPartitions("region", "doc_id")
        return placed.mapInArrow(lambda batches: _near(batches, percent), "a long, b long")

    regions, crowded = _regions(signatures)
    near = components(links(regions))
    if crowded.isEmpty():
        return near
    # In a longer prefix, a document may have lost those that share only DEPTH values with it.
    members = crowded.select("doc_id", F.lit(1).alias("size"), F.col("crowd").alias("component"))
    blocks = _open_blocks(members, _parts(members, REGION), near, REGION)
    return components(links(blocks.withColumnRenamed("block", "region")).union(near))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if the number of their common shingles (five words) is at
    least ``percent`` hundredths of the number of shingles of both. ``component_id`` is
    the smallest ``doc_id`` that links lead to; ``kept`` marks that document.

    A null, empty or blank text has no shingles and is linked with nothing; a text of one
    to four words has one shingle, all of it. Rows that repeat a ``doc_id`` stay rows and
    share its group. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sketches = written(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, signature binary"))
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"), F.count("*").alias("copies"))
    classes = written(classes.select("digest", "copies", "first.*"))
    near = _neighbourhoods(classes.select("doc_id", "signature"), percent)
    members = written(classes.select("doc_id", F.col("n_shingles").alias("size")).join(near.withColumnRenamed("node", "doc_id"), "doc_id"))

    def links(blocks: DataFrame) -> DataFrame:
        dealt = blocks.join(texts, "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
        return dealt.mapInArrow(_confirmed(percent), "a long, b long")

    sizes = _parts(members, BLOCK_SHINGLES)
    linked = components(links(_blocks(members, sizes)))
    large = sizes.where(F.col("parts") > BLOCKS)
    if not large.isEmpty():
        linked = components(links(_open_blocks(members, large, linked, BLOCK_SHINGLES)).union(linked))
    groups = classes.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").where("copies > 1 or component is not null").select("digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
