"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to ORDER bytes long. A byte costs
-log2 of its share in the longest known context; where it never followed that context,
the cost of an escape is added and the next shorter context is asked (method C: a
context escapes as often as it has different followers). The statistics are frozen
after training, so the code length of a text is a sum over its byte groups. The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import bounded_sample
from defectlens.llm.words import row_slices, utf8

#: Longest context in bytes; with the byte that follows it, a group fits 64 bits.
ORDER = 4
#: Most documents per language that the trees are trained on.
SAMPLE = 400
UNKNOWN = "und"


def byte_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, and where each row begins.
    A-Z count as a-z; a text begins as if after spaces."""
    data, offsets = utf8(texts)
    data = np.insert(data, np.repeat(offsets[:-1], ORDER), 32).astype(np.uint64)
    data += np.uint64(32) * ((data >= 65) & (data <= 90))
    groups = data.copy()
    for k in range(1, ORDER + 1):
        groups[k:] |= data[:-k] << np.uint64(8 * k)
    own = np.ones(len(data), bool)
    begins = offsets[:-1] + ORDER * np.arange(len(texts))
    own[(begins[:, None] + np.arange(ORDER)).ravel()] = False
    return groups[own], offsets


@dataclass
class ContextTree:
    """Costs in bits, by length of context: of each known group, and of the escape from each known context."""

    costs: list[pd.Series]
    escapes: list[pd.Series]

    @classmethod
    def trained(cls, groups: np.ndarray, counts: np.ndarray) -> ContextTree:
        costs, escapes = [], []
        for order in range(ORDER + 1):
            seen = pd.Series(counts).groupby(groups & np.uint64((1 << 8 * (order + 1)) - 1)).sum()
            context = seen.index.to_numpy() >> np.uint64(8)
            of = seen.groupby(context).agg(["sum", "size"])
            total = of.sum(axis=1)
            costs.append(np.log2(total.reindex(context).to_numpy() / seen))
            escapes.append(np.log2(total / of["size"]))
        return cls(costs, escapes)

    def bits(self, groups: np.ndarray) -> np.ndarray:
        """The code length of each group's last byte."""
        total, left = np.zeros(len(groups)), np.arange(len(groups))
        for order in range(ORDER, -1, -1):
            key = groups[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            at = self.costs[order].index.get_indexer(key)
            known = at >= 0
            total[left[known]] += self.costs[order].to_numpy()[at[known]]
            left, key = left[~known], key[~known]
            at = self.escapes[order].index.get_indexer(key >> np.uint64(8))
            total[left[at >= 0]] += self.escapes[order].to_numpy()[at[at >= 0]]
        total[left] += 8
        return total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in set(languages):
            groups, counts = np.unique(byte_groups(batch["text"].filter(pa.array(languages == lang)))[0], return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(groups), pa.string()), pa.array(groups.view(np.int64)), pa.array(counts)], ["lang", "bytes", "n"])


def learn_languages(documents: DataFrame, sample: int = SAMPLE) -> dict[str, ContextTree]:
    """A tree for each value of ``lang``, from the whole texts of at most ``sample`` documents
    of each. Rows without text or language teach nothing. The driver gets one row for
    each different byte group of the sample."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = bounded_sample(known, sample, "lang").select("text", "lang").mapInArrow(_counted, "lang string, bytes long, n long")
    counts = counts.groupBy("lang", "bytes").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return {lang: ContextTree.trained(x["bytes"].to_numpy().view(np.uint64), x["n"].to_numpy()) for lang, x in counts.groupby("lang")}


def identify_languages(documents: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """doc_id, lang_pred, score and bits_per_byte of every document, from its whole text alone.

    ``score`` is the probability of the language among all learned ones, taken equally
    likely beforehand. A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Repeated rows stay rows.
    """
    trees = dict(sorted(trees.items()))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(trees)
        for batch in batches:
            for i, j in row_slices(batch["text"], 1 << 23):
                texts = batch["text"][i:j]
                has_letter = np.array([next(filter(str.isalpha, x or ""), None) is not None for x in texts.to_pylist()])
                groups, offsets = byte_groups(texts)
                codes, distinct = pd.factorize(groups)
                bits = np.zeros((len(names), j - i))
                full = np.flatnonzero(np.diff(offsets))
                for k, tree in enumerate(trees.values()):
                    if len(full):
                        bits[k, full] = np.add.reduceat(tree.bits(distinct)[codes], offsets[full])
                found = has_letter & bool(names)
                best = bits.argmin(0) if names else np.zeros(j - i, int)
                least = bits.min(0, initial=np.inf)
                score = np.where(found, 1 / np.maximum(1, np.exp2(np.minimum(0, least - bits)).sum(0)), 0)
                languages = [names[b] if ok else UNKNOWN for b, ok in zip(best, found, strict=True)]
                rate = np.where(found, least, 0) / np.maximum(1, np.diff(offsets))
                yield pa.record_batch([batch["doc_id"][i:j], pa.array(languages, pa.string()), pa.array(score), pa.array(rate)], ["doc_id", "lang_pred", "score", "bits_per_byte"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(identified, "doc_id long, lang_pred string, score double, bits_per_byte double")
