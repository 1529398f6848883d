"""Which tokens of two tokenizers belong together, over whole documents.

Both tokenizers cut the same bytes. Each gives an incidence matrix of tokens by columns,
where a column is a byte, a byte at which a token ends, or a group of tokens between two
common ends. The product of one with the transpose of the other links the tokens that
share a column. The matrices are compressed sparse rows, multiplied row by row: each token
of A gathers the rows of the transposed B that its own columns name.

No token spans a space after a visible character, so documents are made of pieces that are
aligned by themselves. Each task aligns the new pieces of many documents in one product,
and remembers them.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from defectlens.llm.words import row_slices

#: After so many pieces, a task forgets those that didn't occur since it last did so.
KNOWN_PIECES = 60_000
#: Bytes of whole texts that a task aligns at a time, or one longer text.
SLICE_SIZE = 1 << 20
#: Characters of new pieces that are aligned in one product.
PRODUCT_SIZE = 1 << 16
PIECE_END = re.compile(r"(?<=\S) ")
#: Texts without these are cut at every space.
BLANKS = re.compile(r"\s ")
#: How byte-level tokenizers part words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAMPLE = "It's  a sample: naïve, 1234 <tags>\n\n\tdon't"
KINDS = ("end", "byte", "group")


class Rows(NamedTuple):
    """A 0/1 matrix in compressed sparse rows: row i has ones at columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=width)
        return Rows(np.append(0, np.cumsum(counts)), row[np.argsort(self.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of what isn't zero in left * right, in order of rows and columns."""
    sizes = np.diff(right.starts)[left.columns]
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - begins, sizes)
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    width = int(right.columns.max(initial=0)) + 1
    cells, values = np.unique(row * width + right.columns[at], return_counts=True)
    return cells // width, cells % width, values


def incidence(ends: np.ndarray, common: np.ndarray, kind: str) -> Rows:
    """Tokens that end at ``ends`` by end, byte or group; ``common`` has the ends of the groups."""
    if kind == "byte":
        return Rows(np.append(0, ends), np.arange(ends[-1] if len(ends) else 0))
    columns = ends - 1 if kind == "end" else np.searchsorted(common, ends)
    return Rows(np.arange(len(ends) + 1), columns)


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, given as JSON.

    Its vocabulary writes bytes without a visible Latin-1 character as code points from 256 on.
    """
    shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    hidden = [x for x in range(256) if x not in shown]
    octet = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}
    described = json.loads(tokenizer)
    added = {x["content"]: x["id"] for x in described["added_tokens"]}
    vocabulary = described["model"]["vocab"] | added
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for text, i in vocabulary.items():
        tokens[i] = text.encode() if text in added else bytes(octet[x] for x in text)
    return tokens


def byte_level_encoder(tokenizer: str) -> tiktoken.Encoding:
    """A fast encoder without special tokens, for tokenizers whose ids follow the order of their merges."""
    added = {x["id"] for x in json.loads(tokenizer)["added_tokens"]}
    ranks = {x: i for i, x in enumerate(byte_level_tokens(tokenizer)) if i not in added}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model; U+2581 stands for a space."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]


class Aligner(dict):
    """How pieces of text align: numbers of tokens of A and of B and of groups, the groups' ids as
    text, and the links. None where a tokenizer doesn't keep the bytes.

    Each piece stands for itself with a space before it.
    """

    def __init__(self, tokenizer: str, model: bytes, kind: str) -> None:
        super().__init__()
        self.kind, self.older = kind, {}
        self.a, self.b = byte_level_encoder(tokenizer), SentencePieceProcessor(model_proto=model)
        self.tokens = byte_level_tokens(tokenizer), piece_tokens(self.b)
        self.sizes = [np.array([len(x) for x in tokens]) for tokens in self.tokens]
        # Each id in decimal, followed by each separator.
        most = max(map(len, self.tokens))
        self.decimals = np.array([[f"{i}{after}" for i in range(most)] for after in ",|;"], object)

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that aren't known yet, many in one product."""
        together, size = [], 0
        for piece in pieces:
            if not piece or piece[-1].isspace():  # how a blank is cut depends on what follows it
                self._align([piece])
                continue
            together.append(piece)
            size += len(piece)
            if size >= PRODUCT_SIZE:
                self._align(together)
                together, size = [], 0
        if together:
            self._align(together)

    def _align(self, pieces: list[str]) -> None:
        text = " ".join(pieces)
        b = self.b.encode(text) or [self.b.piece_to_id("▁")]  # it puts no space before an empty text
        ids = [np.array(x, np.int64) for x in (self.a.encode_ordinary(f" {text}"), b)]
        if any(b"".join(map(tokens.__getitem__, x.tolist())) != f" {text}".encode() for tokens, x in zip(self.tokens, ids, strict=True)):
            if len(pieces) == 1:
                self[text] = None
            else:
                self._align(pieces[: len(pieces) // 2])
                self._align(pieces[len(pieces) // 2 :])
            return
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids, strict=True)]
        common = np.intersect1d(*ends, assume_unique=True)
        left, right = (incidence(x, common, self.kind) for x in ends)
        row, column, _ = product(left, right.transposed(int(common[-1])))
        links = (ids[0][row] << 32 | ids[1][column]).tobytes()

        # All ids in order of groups, those of A first, each with the separator behind it.
        place = np.concatenate([2 * np.searchsorted(common, x) + side for side, x in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place = place[order]
        after = np.append(np.where(np.diff(place) == 0, 0, 1 + place[:-1] % 2), 2)
        decimals = self.decimals[after, np.concatenate(ids)[order]].tolist()

        stops = np.cumsum([1 + len(x.encode()) for x in pieces])
        upto = [np.append(0, np.searchsorted(x, stops, "right")) for x in (*ends, common)]
        linked = (8 * np.searchsorted(row, upto[0])).tolist()
        begins = (upto[0] + upto[1]).tolist()
        for piece, n_a, n_b, n_groups, i, j, first, last in zip(pieces, *(np.diff(x).tolist() for x in upto), begins, begins[1:], linked, linked[1:], strict=False):
            self[piece] = n_a, n_b, n_groups, "".join(decimals[i:j])[:-1], links[first:last]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Align whole texts, each with a space put before it."""
        if len(self) > KNOWN_PIECES:
            self.older = dict(self)
            self.clear()
        cut = [PIECE_END.split(text) if BLANKS.search(f" {text}") else text.split(" ") for text in (x or "" for x in texts)]
        new = [x for x in set(chain.from_iterable(cut)) if x not in self]
        self.update((x, self.older[x]) for x in new if x in self.older)
        self.learn([x for x in new if x not in self.older])
        for text, pieces in zip(texts, cut, strict=True):
            found = list(map(self.__getitem__, pieces)) if text else [None]
            if None in found:
                yield 0, 0, 0, "", b""
                continue
            n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)


def aligner(tokenizer: str, model: bytes, kind: str) -> Aligner:
    """Python workers run many tasks, so the process keeps its aligners, with the pieces they know."""
    kept = vars(sys).setdefault("_defectlens_aligners", {})
    key = hash((tokenizer, model, kind))
    if key not in kept:
        kept[key] = Aligner(tokenizer, model, kind)
    return kept[key]


def align_tokens(documents: DataFrame, tokenizer_file: str, pieces_file: str, kind: str = "end") -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups, links.

    A is a byte-level tokenizer (JSON) and reads a space and the text; B is a sentencepiece
    model, which adds that space. Special tokens in a text are plain text. ``groups`` lists
    the ids between two common ends as ``a1,a2|b1;a3|b2,b3``. ``links`` has a << 32 | b for
    each pair of tokens that end at the same byte, or share a byte or a group (``kind``).

    Null and empty texts have no tokens, nor have texts that one of the tokenizers doesn't
    give back byte by byte. Repeated rows give repeated rows; an empty table an empty one.
    """
    if kind not in KINDS:
        raise ValueError(f"kind is one of {', '.join(KINDS)}, not {kind}")
    tokenizer, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(pieces_file).read_bytes()
    if byte_level_encoder(tokenizer).encode_ordinary(SAMPLE) != Tokenizer.from_str(tokenizer).encode(SAMPLE, add_special_tokens=False).ids:
        raise ValueError(f"{tokenizer_file} isn't a byte-level tokenizer with ids in the order of its merges")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(tokenizer, model, kind)
        for batch in batches:
            for i, j in row_slices(batch["text"], SLICE_SIZE):
                n_a, n_b, n_groups, groups, links = zip(*known.align(batch["text"][i:j].to_pylist()), strict=True)
                ends = np.append(0, np.cumsum([len(x) // 8 for x in links])).astype(np.int32)
                links = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int64)))
                columns = [batch["doc_id"][i:j], *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()), links]
                yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: link, n_links."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_links"))


def link_strength(aligned: DataFrame, counts: DataFrame, row: str = "doc_id") -> DataFrame:
    """Adds n_links, n_best and count_sum to documents aligned by the ends of tokens.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included, and ``count_sum`` adds the counts of all links. ``row`` names a column that
    tells the rows apart.

    Of two tokens that end together, one is a suffix of the other; so there are at most as
    many different pairs as both vocabularies have bytes, however large the corpus is, and
    every task gets all counts.
    """
    of_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    judged = counts.withColumn("is_best", (F.col("n_links") == F.max("n_links").over(of_b)).cast("long"))
    links = aligned.select(row, F.explode("links").alias("link")).join(F.broadcast(judged), "link")
    sums = links.groupBy(row).agg(F.count("*").alias("n_links"), F.sum("is_best").alias("n_best"), F.sum("n_links").alias("count_sum"))
    return aligned.drop("links").join(sums, row, "left").na.fill(0, ["n_links", "n_best", "count_sum"])
