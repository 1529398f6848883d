"""Scores of documents by cross-entropy difference between two n-gram models.

One model is trained on texts of the wanted kind (the target), one on all texts (the
background). Both have the same form and share one vocabulary: a word's probability mixes
how often it follows the word before it, how often it occurs, and an equal share for each
word of the vocabulary. The vocabulary are all words but the very rare, which count as one.
Every pair of its words has a count of its own. These counts grow with the corpus, so they
stay a table, which the pairs of each document join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import written
from defectlens.llm.words import mixed, row_slices, word_hashes

#: Weights of the pair, the single word and the equal share.
MIX = (0.5, 0.4, 0.1)
#: A word with at least this share of all words is in the vocabulary, which every task holds.
#: There can't be more of them than 1 / KNOWN.
KNOWN = 1e-6
#: A pair with at least this share of all pairs is looked up where the texts are read, which
#: spares the join its frequent keys. There can't be more of them than 1 / FREQUENT.
FREQUENT = 1e-6
MODELS = ("background", "target")


class Domain(NamedTuple):
    """Both models. ``pairs`` has a row for each pair of words that occurs more than once."""

    known: np.ndarray  #: Hashes of the vocabulary, sorted; a word's number is its place.
    alone: np.ndarray  #: Bits of each word by itself in both models; the last is for all other words.
    pairs: DataFrame  #: pair, n, and the bits that the word before adds in both models.
    words: int  #: Number of words in all texts.


def _numbered(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair that each word ends, the word's number, and the index of each row's first word."""
    words, first = word_hashes(texts)
    number = np.searchsorted(known, words)
    number[np.append(known, np.uint64(0))[number] != words] = len(known)
    start = len(known) + 1  # stands for the word before a text's first one
    before = np.append(start, number)[:-1] if len(number) else number
    before[first[:-1][np.diff(first) > 0]] = start
    return before * (len(known) + 2) + number, number, first


def _counted(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values, how often each occurs, and how often where ``wanted``."""
    found, own, counts = np.unique(values, return_inverse=True, return_counts=True)
    return found, counts, np.bincount(own, wanted, len(found)).astype(np.int64)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and how often it ends a text."""
    for batch in batches:
        wanted = batch["wanted"].to_numpy(zero_copy_only=False).astype(bool)
        for i, j in row_slices(batch["text"]):
            words, first = word_hashes(batch["text"][i:j])
            filled = np.diff(first) > 0
            found, *counts = _counted(words, np.repeat(wanted[i:j], np.diff(first)))
            last, *ends = _counted(words[first[1:][filled] - 1], wanted[i:j][filled])
            spread = np.zeros((2, len(found)), np.int64)
            spread[:, np.searchsorted(found, last)] = ends
            yield pa.record_batch([pa.array(x) for x in (found.view(np.int64), *counts, *spread)], ["word", *MODELS, "background_ends", "target_ends"])


def learn_domain(documents: DataFrame) -> Domain:
    """Count the words and pairs of both models.

    Every document counts; the boolean column ``wanted`` marks the target. Without any
    target text, its model gives every word an equal share.
    """
    texts = documents.select(F.col("text").cast("string"), F.coalesce("wanted", F.lit(False)).alias("wanted"))
    columns = [*MODELS, "background_ends", "target_ends"]
    totals = [F.sum(x).alias(x) for x in columns]
    words = written(texts.mapInArrow(_words, "word long, " + ", ".join(f"{x} long" for x in columns)).groupBy("word").agg(*totals))
    total = np.array([x or 0 for x in words.agg(*totals).first()])
    common = words.where(F.col("background") >= float(total[0] * KNOWN)).toArrow()
    known = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, counts = known[order], np.stack([common[x].to_numpy()[order] for x in columns])
    counts = np.column_stack([counts, total - counts.sum(1)])  # all other words count as one

    # A word or pair that occurs once tells as little as one that doesn't: without this
    # discount, each text's own words would make it likely in the model that it trained.
    told = lambda n: np.maximum(n - 1, 0)
    after = np.maximum(told(np.column_stack([counts[:2] - counts[2:], total[2:]])), 1)
    size = max(np.count_nonzero(counts[0]), 1)
    alone = MIX[1] * told(counts[:2]) / np.maximum(told(counts[:2]).sum(1, keepdims=True), 1) + MIX[2] / size

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"].to_numpy(zero_copy_only=False).astype(bool)
            for i, j in row_slices(batch["text"]):
                pairs, _, first = _numbered(batch["text"][i:j], known)
                yield pa.record_batch([pa.array(x) for x in _counted(pairs, np.repeat(wanted[i:j], np.diff(first)))], ["pair", *MODELS])

    def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = np.divmod(batch["pair"].to_numpy(), len(known) + 2)
            bits = [np.log2(alone[k, word] / (alone[k, word] + MIX[0] * np.minimum(told(batch[x].to_numpy()) / after[k, before], 1))) for k, x in enumerate(MODELS)]
            yield pa.record_batch([batch["pair"], batch["background"], *(pa.array(x.astype(np.float32)) for x in bits)], ["pair", "n", *MODELS])

    pairs = texts.mapInArrow(paired, "pair long, background long, target long").groupBy("pair").agg(*totals[:2]).where("background > 1")
    return Domain(known, -np.log2(alone), written(pairs.mapInArrow(gained, "pair long, n long, background float, target float")), int(total[0]))


def domain_scores(documents: DataFrame, model: Domain) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss and score of every document.

    The losses are bits per word over the whole text. ``score`` is the target's loss less
    the background's: the lower, the more a text is like the target. A null or blank text
    has no words and null losses. Repeated rows stay rows, and no documents give no rows.
    """
    known, alone, pairs, total = model
    least = float(total * FREQUENT)
    frequent = pairs.where(F.col("n") >= least).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    common = np.append(frequent["pair"].to_numpy()[order], -1)
    # The last is for pairs that aren't among them.
    bits = np.stack([np.append(frequent[x].to_numpy()[order], np.float32(0)) for x in MODELS])

    def looked_up(texts: pa.Array):
        pair, number, first = _numbered(texts, known)
        at = np.searchsorted(common[:-1], pair)
        at[common[at] != pair] = len(common) - 1
        return pair, number, first, at

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of every document: its number of words, and their bits but for the rarer pairs."""
        for batch in batches:
            for i, j in row_slices(batch["text"]):
                _, number, first, at = looked_up(batch["text"][i:j])
                sums = [np.diff(np.append(0, np.cumsum(alone[k, number] + bits[k, at]))[first]) for k in range(2)]
                yield pa.record_batch([batch["row"][i:j], batch["doc_id"][i:j], pa.array(np.ones(j - i, np.int64)), pa.array(np.diff(first)), *map(pa.array, sums)], ["row", "doc_id", "copies", "n_words", *MODELS])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct rarer pairs of every document, with how often it has them."""
        for batch in batches:
            for i, j in row_slices(batch["text"]):
                pair, _, first, at = looked_up(batch["text"][i:j])
                left = np.flatnonzero(at == len(common) - 1)
                rows = np.repeat(np.arange(i, j), np.diff(first))[left]
                _, at, times = np.unique(mixed(pair[left].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rows.astype(np.uint64)), return_index=True, return_counts=True)
                at, times = at[order := np.argsort(at)], times[order]  # a document's pairs stay together, which packs well
                yield pa.record_batch([batch["row"].take(pa.array(rows[at])), pa.array(pair[left[at]]), pa.array(times)], ["row", "pair", "times"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    # The table of pairs grows with the corpus, so it meets the documents by a merge join at any size.
    rare = pairs.where(F.col("n") < least).select("pair", *MODELS).hint("merge")
    joined = texts.mapInArrow(others, "row long, pair long, times long").join(rare, "pair").groupBy("row").agg(*(F.sum(F.col("times") * F.col(x)).alias(x) for x in MODELS))
    sums = texts.mapInArrow(summed, "row long, doc_id long, copies long, n_words long, background double, target double")
    none = F.lit(None).cast("long")
    sums = sums.union(joined.select("row", none, none, none, *MODELS))
    sums = sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(x).alias(x) for x in ("copies", "n_words", *MODELS)))
    loss = lambda name: F.when(F.col("n_words") > 0, F.col(name) / F.col("n_words"))
    found = sums.select("doc_id", (F.col("n_words") / F.col("copies")).cast("long").alias("n_words"), loss("target").alias("target_loss"), loss("background").alias("background_loss"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return found.select("doc_id", "n_words", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
