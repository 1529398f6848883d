"""Documents that contain items of a benchmark, by MinHash containment search.

A short item shares few shingles with a long document, so their similarity says little.
Items are therefore partitioned by size: for sizes up to C shingles, documents are cut
into windows of 2C shingles, C apart, so that every run of C shingles lies whole in one
of them. An item that a window contains to THRESHOLD has a similarity of 0.19 or more to
it, and at least one of HASHES minima agrees with a chance of 1 - 1.4e-6. Items of up to
four shingles have to be contained whole, so a document that holds one also has its first
shingle, which is looked up. The shingle sets of item and document then confirm each
candidate exactly.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import written
from defectlens.llm.words import random_numbers, row_slices, shingle_hashes

HASHES = 64
#: Share of an item's shingles that a document has to hold.
THRESHOLD = 0.8
#: Smallest size class in shingles.
LEAST = 8
#: Characters of items that are searched for in one pass over the documents.
PASS_SIZE = 1 << 24


class _Items:
    """Shingle sets of the items, the shingles of items that are contained whole or not at all,
    and by size class the sorted minima of the others' signatures."""

    def __init__(self, items: pd.DataFrame, threshold: float) -> None:
        shingles, begins = shingle_hashes(pa.array(items["text"], pa.string()), plain=True)
        self.ids = [None if pd.isna(x) else int(x) for x in items["item_id"]]
        self.sets = [np.unique(shingles[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
        self.factors = random_numbers(HASHES, 5)
        sizes = np.array([len(x) for x in self.sets], int)
        whole = np.flatnonzero((sizes > 0) & (threshold * sizes > sizes - 1))
        keys = np.array([self.sets[k][0] for k in whole], np.uint64)
        self.keys, self.whole = np.sort(keys), whole[keys.argsort()]
        sizes[whole] = 0
        classes = np.maximum(LEAST, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        self.classes = {}
        for size in np.unique(classes[sizes > 0]):
            of = np.flatnonzero((classes == size) & (sizes > 0))
            minima = np.array([[(self.sets[k] * f).min() for k in of] for f in self.factors])
            order = minima.argsort(1)
            self.classes[int(size)] = (np.take_along_axis(minima, order, 1), of[order])

    def candidates(self, shingles: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) where a window of the row shares a minimum with the item."""
        found = set()
        counts = np.diff(begins)
        grids = {}
        for size in self.classes:
            cells = -(-counts // size)
            row = np.repeat(np.arange(len(counts)), cells)
            start = begins[row] + size * (np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells))
            grids[size] = row, start, np.append(row[1:] == row[:-1], False)
        if not len(shingles):
            return found
        if len(self.keys):
            first, last = (np.searchsorted(self.keys, shingles, side) for side in ("left", "right"))
            held = np.flatnonzero(last > first)
            for i, row in zip(held, np.searchsorted(begins, held, "right") - 1, strict=True):
                found.update((int(row), int(self.whole[j])) for j in range(first[i], last[i]))
        for k, factor in enumerate(self.factors):
            values = shingles * factor
            for size, (row, start, followed) in grids.items():
                window = np.minimum.reduceat(values, start)
                window[followed] = np.minimum(window[followed], window[1:][followed[:-1]])
                minima, of = self.classes[size][0][k], self.classes[size][1][k]
                at = np.searchsorted(minima, window)
                hits = np.flatnonzero(minima[np.minimum(at, len(minima) - 1)] == window)
                for i in hits:
                    for j in range(at[i], np.searchsorted(minima, window[i], "right")):
                        found.add((int(row[i]), int(of[j])))
        return found


def _indexed(items: pd.DataFrame, name: str, threshold: float) -> _Items:
    """The items of one pass. Python workers run many tasks, so the process keeps the last index."""
    kept = vars(sys).setdefault("_defectlens_items", {})
    if name not in kept:
        kept.clear()
        kept[name] = _Items(items, threshold)
    return kept[name]


def _search(documents: DataFrame, items: pd.DataFrame, threshold: float) -> DataFrame:
    name = str(uuid.uuid4())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _indexed(items, name, threshold)
        for batch in batches:
            for i, j in row_slices(batch["text"]):
                shingles, begins = shingle_hashes(batch["text"][i:j], plain=True)
                rows, ids, shares, last, own = [], [], [], None, None
                for row, item in sorted(wanted.candidates(shingles, begins)):
                    if row != last:
                        last, own = row, np.unique(shingles[begins[row] : begins[row + 1]])
                    share = np.isin(wanted.sets[item], own, assume_unique=True).mean()
                    if share >= threshold:
                        rows.append(i + row)
                        ids.append(wanted.ids[item])
                        shares.append(share)
                yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

    return documents.mapInArrow(searched, "doc_id long, item_id long, containment double")


def contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, item_id, containment.

    ``containment`` is the share of the item's distinct shingles (five words, without
    punctuation or case) that the whole document holds. A text of one to four words has one
    shingle, all of it, so such an item is found only in documents with just these words.
    Null and blank texts match nothing. Items are searched for in passes of bounded size; what
    one finds is written before the next begins, so the driver holds the items of one pass.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // PASS_SIZE)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow().to_pandas()
        rows = _search(texts, part, threshold)
        rows = written(rows) if passes > 1 else rows
        found = rows if found is None else found.union(rows)
    return found
