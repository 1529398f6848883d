"""Secrets in texts: known forms by pattern, unknown ones by character Markov models.

Models of both kinds give the probability of each character after the one before it, and
are trained on labelled strings. Random strings are drawn from each alphabet, and keys and
digests of known form are taken from a sample of the texts. Ordinary strings are the other
strings of that sample, and identifiers made from its words. A string whose log-likelihood
ratio is high enough is reported as ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.storage import bounded_sample

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that the models judge: 12 characters or more, among them a letter.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
#: Alphabets of random strings, the smallest first; each has a model of its own.
ALPHABETS = [re.compile(f"[{letters}]+") for letters in ("0-9a-f", "0-9A-F", "0-9a-z", "0-9A-Z", "A-Za-z", "0-9A-Za-z", "0-9A-Za-z+/", "0-9A-Za-z_-", "0-9A-Za-z+/=_-")]
LETTERS = "+/=_-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Characters drawn for the random strings of each alphabet.
DRAWN = 1 << 20
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
#: Most documents that the models are trained on.
SAMPLE = 4000
#: Log-likelihood ratio per character (natural logarithm) from which a string is reported.
#: Identifiers made from the words of held-out texts stay below 1, words below 0.2.
THRESHOLD = 1.5


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the known forms, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("ascii"), np.uint8)


def identifiers(text: str) -> list[str]:
    """Identifiers as programs have them, in six styles, from the words of a text."""
    words, made = re.findall(r"[A-Za-z]{2,}", text), []
    for k in range(len(words) // 3):
        a, b, c = (word.lower() for word in words[3 * k : 3 * k + 3])
        n = (3 * k * 7919 + len(text)) % 10 ** (1 + k % 4)
        styles = (f"{a}_{b}_{c}_{n}", f"{a}{b.title()}{c.title()}{n}", f"{a}_{b}_{c}_{n}".upper(), f"{a}-{n}-{b}-{c}", f"{a}/{b}/{c}{n}", f"{a.title()}{b.title()}{n}{c.title()}")
        made.append(styles[k % 6])
    return made


def _alphabet(text: str) -> int:
    """The number of the smallest alphabet that has all characters of the text."""
    return next(k for k, form in enumerate(ALPHABETS) if form.fullmatch(text))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows another: in random strings of each alphabet, and, last, in ordinary ones."""
    counts = np.zeros((len(ALPHABETS) + 1, 128, 128), np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            keys = [m[0].removeprefix("AKIA") for form in (ACCESS, HEX) for m in form.finditer(text or "")]
            words = [x for x in ORDINARY.findall(text or "") if not HEX.search(x) and not ACCESS.search(x)]
            for k, strings in [*((_alphabet(key), [key]) for key in keys), (-1, [*words, *identifiers(text or "")])]:
                codes = _codes(" ".join(strings))
                np.add.at(counts[k], (codes[:-1], codes[1:]), 1)
    model, one, two = np.nonzero(counts)
    yield pa.record_batch([*(pa.array(x.astype(np.int32)) for x in (model, one, two)), pa.array(counts[model, one, two])], ["model", "one", "two", "n"])


def _likely(counts: np.ndarray) -> np.ndarray:
    """Natural logarithm of each character's probability after another, by their counts."""
    letters = _codes(LETTERS)
    usual = counts.sum(0) + 0.5
    usual /= usual[letters].sum()
    # A rare first character leaves the second as likely as it is in general.
    return np.log((counts + 50 * usual) / (counts[:, letters].sum(1, keepdims=True) + 50))


def learn_randomness(documents: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """How much each ASCII character after another speaks for a random string of each
    alphabet (log-likelihood ratio), from at most ``sample`` whole texts and seeded draws."""
    pairs = bounded_sample(documents.select("doc_id", "text"), sample).select("text").mapInArrow(_pairs, "model int, one int, two int, n long")
    counts = np.zeros((len(ALPHABETS) + 1, 128, 128))
    for row in pairs.groupBy("model", "one", "two").agg(F.sum("n").alias("n")).collect():
        counts[row["model"], row["one"], row["two"]] = row["n"]
    for k, form in enumerate(ALPHABETS):
        drawn = np.random.default_rng(k).choice(_codes("".join(filter(form.fullmatch, LETTERS))), DRAWN).astype(np.int64)
        counts[k] += np.bincount(drawn[:-1] * 128 + drawn[1:], minlength=128 * 128).reshape(128, 128)
    likely = np.stack([_likely(x) for x in counts])
    return likely[:-1] - likely[-1]


def randomness(text: str, ratios: np.ndarray) -> float:
    """Log-likelihood ratio per character of a random string of the text's alphabet to an ordinary string."""
    codes = _codes(text)
    return ratios[_alphabet(text), codes[:-1], codes[1:]].mean()


def find_secrets(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and spans of every document; a span has kind, start and end (code points, end
    exclusive). Known forms always stay; ``random`` spans never overlap them. A null text
    has no spans, repeated rows stay rows, and an empty table gives no rows."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                spans = known_secrets(text or "")
                for m in STRING.finditer(text or ""):
                    if randomness(m[0], ratios) >= THRESHOLD and not any(a < m.end() and m.start() < b for a, _, b in spans):
                        spans.append((m.start(), 3, m.end()))
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scanned, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
