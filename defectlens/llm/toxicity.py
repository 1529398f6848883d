"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other; the model of each also sees the
probabilities of the earlier ones. In training these come from models that have not seen
the document (out of fold), as they will for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import sampled
from defectlens.llm.words import mixed, row_slices, word_hashes

#: Classes of terms by hash.
VOCABULARY = 1 << 20
#: A term is a word or its first so many bytes, since words of one stem often mean the same.
STEMS = (5, 6, 7, 8)
#: Terms that a model weighs: those whose frequency differs most between the classes.
WORDS = 400
FOLDS = 5
#: Most labelled documents that the chain is trained on.
SAMPLE = 5000
#: Terms in fewer documents of the sample than this tell nothing.
RARE = 4


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the class of every term."""
    terms = []
    for stem in (None, *STEMS):
        words, first = word_hashes(texts, plain=True, prefix=stem)
        terms.append((mixed(words + np.uint64(stem or 0)) % np.uint64(VOCABULARY)).astype(np.int32))
    return np.tile(np.repeat(np.arange(len(texts)), np.diff(first)), len(terms)), np.concatenate(terms)


@dataclass
class LinearModel:
    """Logistic regression on the presence of words and on earlier probabilities."""

    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fitted(cls, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> LinearModel:
        size = np.maximum(np.bincount(truth, minlength=2), 1)
        shares = [np.bincount(words[truth[rows] == k], minlength=VOCABULARY) / size[k] for k in (0, 1)]
        all_share = np.bincount(words, minlength=VOCABULARY) / len(truth)
        spread = np.sqrt(np.maximum(all_share * (1 - all_share), 1 / len(truth)) * (1 / size).sum())
        slots = np.full(VOCABULARY, -1, np.int16)
        slots[np.argsort(-np.abs(shares[1] - shares[0]) / spread, kind="stable")[:WORDS]] = np.arange(WORDS)
        seen = cls(slots, np.zeros(0)).inputs(rows, words, earlier)
        weights = np.zeros(seen.shape[1])
        penalty = 0.3 * np.eye(len(weights))
        penalty[-1, -1] = 1e-6
        for _ in range(25):  # Newton's method
            chance = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
            slope = seen.T @ (truth - chance) - penalty @ weights
            weights += np.linalg.solve((seen.T * (chance * (1 - chance))) @ seen + penalty, slope)
        return cls(slots, weights)

    def inputs(self, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        seen = np.zeros((len(earlier), WORDS))
        known = self.slots[words] >= 0
        seen[rows[known], self.slots[words[known]]] = 1
        return np.hstack([seen, earlier, np.ones((len(earlier), 1))])

    def chances(self, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows, words, earlier) @ self.weights, -30, 30)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> dict[str, LinearModel]:
    """A model for each 0/1 column of ``labels`` (keyed by doc_id), in this order, from at most
    ``sample`` labelled documents. Rows with a null label teach nothing; without any other row
    there are no models. The driver gets the word sets of the sample."""
    labelled = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna().dropDuplicates(["doc_id"])
    # Each document has its fold by its id, so the models don't depend on how rows are dealt out.
    chosen = sampled(labelled, sample).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)))

    told = ["fold", *categories]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in row_slices(batch["text"]):
                rows, words = _terms(batch["text"][i:j])
                distinct = np.unique(rows * VOCABULARY + words)
                parts = np.split((distinct % VOCABULARY).astype(np.int32), np.searchsorted(distinct, np.arange(1, j - i) * VOCABULARY))
                yield pa.record_batch([pa.array(parts, pa.list_(pa.int32())), *(batch[c][i:j] for c in told)], ["words", *told])

    texts = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", *(F.col(c).cast("int") for c in told))
    known = texts.mapInArrow(sets, "words array<int>, " + ", ".join(f"{c} int" for c in told)).toArrow()
    if not len(known):
        return {}
    sets_of = known["words"].combine_chunks()
    words = sets_of.flatten().to_numpy()
    rows = np.repeat(np.arange(len(known), dtype=np.int32), sets_of.value_lengths().to_numpy())
    frequent = np.bincount(words, minlength=VOCABULARY)[words] >= RARE
    rows, words = rows[frequent], words[frequent]
    folds, earlier, models = known["fold"].to_numpy(), np.zeros((len(known), 0)), {}
    for category in categories:
        truth = (known[category].to_numpy() > 0).astype(int)
        models[category] = LinearModel.fitted(rows, words, earlier, truth)
        unseen = np.zeros(len(known))
        for fold in range(FOLDS if category != categories[-1] else 0):
            own = folds == fold
            place = np.cumsum(~own) - 1
            train, test = ~own[rows], own[rows]
            model = LinearModel.fitted(place[rows[train]], words[train], earlier[~own], truth[~own])
            unseen[own] = model.chances((np.cumsum(own) - 1)[rows[test]], words[test], earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return models


def toxicity(documents: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """doc_id and p_<category> of every document, from its whole text.

    Null and blank texts are judged as texts without words; repeated rows stay rows.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in row_slices(batch["text"]):
                rows, words = _terms(batch["text"][i:j])
                earlier = np.zeros((j - i, 0))
                for model in models.values():
                    earlier = np.column_stack([earlier, model.chances(rows, words, earlier)])
                yield pa.record_batch([batch["doc_id"][i:j], *map(pa.array, earlier.T)], ["doc_id", *(f"p_{c}" for c in models)])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(judged, ", ".join(["doc_id long", *(f"p_{c} double" for c in models)]))
