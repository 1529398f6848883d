"""Token ids of a corpus in fixed-width bit packing.

A store is a folder of Parquet files. Each row is a block of whole documents, in
ascending ``doc_id`` order:

* ``shard``, ``first``: the file's place in the order, and how many ids of the shard
  precede the block;
* ``bits``: the width of an id, the fewest bits that hold the largest id of the vocabulary;
* ``doc_id``, ``doc_tokens``: the documents of the block and how many ids each has;
* ``packed``: the ids, lowest bit first, without gaps.

Id number i of a block starts at bit ``i * bits``, so :func:`unpack` reads any range
without touching the rest, and a filter on ``shard`` and ``first`` reads a single block.
Spark writes the files, so a lost task leaves nothing behind and any file system will do.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids after which a block ends with the current document.
BLOCK_TOKENS = 1 << 18
#: Pieces of text that a task remembers with their ids; then it starts afresh.
KNOWN_PIECES = 1_000_000
#: Letters and visible ASCII characters, without apostrophes (which begin tokens such as 's) and
#: letters whose lower case depends on their neighbours.
PLAIN = re.compile(r"(?:[!-&(-~]|[^\W\d_\u0130\u03a3\u2150-\u218f\u00b2-\u00be])+")
RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")

BLOCK = "shard int, first long, bits int, doc_id array<long>, doc_tokens array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    each = np.unpackbits(octets, axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from id number ``start`` on."""
    begin, end = start * bits, (start + count) * bits
    part = np.frombuffer(packed, np.uint8)[begin // 8 : -(-end // 8)]
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(part, bitorder="little")[begin % 8 :][: count * bits].reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder(dict):
    """The ids of pieces of text without blanks, as little-endian 32-bit integers.

    For byte-level tokenizers that drop white space and case and part letters from other
    characters. Each distinct piece and run of letters is encoded once and remembered.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.added = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write the bytes without a visible Latin-1 character as 256, 257, ...
        hidden = [x for x in range(256) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]
        self.visible = {x: 256 + k for k, x in enumerate(hidden)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) > KNOWN_PIECES:
            self.clear()
            self[""] = b""
        if piece.isalpha() and piece.islower() and (piece.isascii() or is_normalized("NFC", piece)):
            shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.visible)
            ids = array("I", [x.id for x in self.model.tokenize(shown)]).tobytes()
        elif PLAIN.fullmatch(piece) and is_normalized("NFC", piece):
            runs = RUNS.findall(piece.lower())
            ids = b"".join([self[run] for run in runs]) if runs != [piece] else self.whole(piece)
        else:
            ids = self.whole(piece)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.added):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Encodes a text to little-endian 32-bit ids, with a tokenizer given as JSON.

    Python workers run many tasks, so the process keeps its encoders, with the words they know.
    """
    kept = vars(sys).setdefault("_defectlens_encoders", {})
    if tokenizer not in kept:
        words = WordEncoder(Tokenizer.from_str(tokenizer))
        fits = all(words.encode(x) == words.whole(x) for x in ("a b", "Over the\n lazy Dog, 12 times!! ", "x%y  it's ¿Qué? ÀÉ 'n'"))
        kept[tokenizer] = words.encode if fits else words.whole
    return kept[tokenizer]


def _blocks(tokenizer: str, end_id: int, bits: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shard, first, ids, texts = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(texts), "<u4"), bits)
            row = {"shard": shard, "first": first, "bits": bits, "doc_id": ids, "doc_tokens": [len(x) // 4 for x in texts], "packed": packed}
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size, ids, texts = first + size, 0, [], []
        if ids:
            yield block()

    return blocks


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode the whole text of every document, append ``end_id`` and write a store to ``path``.

    A null text is an empty one, so its document has only the end id. Documents with the
    same ``doc_id`` lie side by side in the order of their texts; those without one come
    first. An empty table gives a store without blocks.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(*Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values(), end_id, 1).bit_length()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_blocks(tokenizer, end_id, bits), BLOCK).write.option("compression", "zstd").parquet(path)


def _read(batches: Iterator[pa.RecordBatch], column: Callable[[np.ndarray], object], kind: pa.DataType, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["doc_tokens"])
            starts = np.cumsum(sizes) - sizes
            values = [column(unpack(row["packed"], row["bits"], i, n)) for i, n in zip(starts, sizes, strict=True)]
            columns = [pa.array(np.full(len(sizes), row["shard"], np.int32)), pa.array(row["doc_id"], pa.int64()), pa.array(starts + row["first"]), pa.array(sizes), pa.array(values, kind)]
            yield pa.record_batch(columns, ["shard", "doc_id", "start", "n_tokens", name])


def _documents(spark: SparkSession, path: str, column, kind: pa.DataType, name: str, spark_kind: str) -> DataFrame:
    blocks = spark.read.schema(BLOCK).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row per file.
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    rows = blocks.mapInArrow(lambda batches: _read(batches, column, kind, name), f"shard int, doc_id long, start long, n_tokens long, {name} {spark_kind}")
    return rows.join(F.broadcast(before), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", name)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all earlier documents), n_tokens and ids of every document of a store."""
    return _documents(spark, path, lambda ids: ids.view(np.int32), pa.list_(pa.int32()), "ids", "array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_tokens`, with ids_crc32 instead of the ids: the unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers."""
    return _documents(spark, path, lambda ids: zlib.crc32(ids.tobytes()), pa.int64(), "ids_crc32", "long")
