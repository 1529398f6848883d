"""SimHash fingerprints of documents, and the search for near ones.

Every pair of neighbouring words is a term. The bits of its hash vote for or against each
bit of the fingerprint, weighted by 1 + ln(occurrences), so that a line repeated many times
doesn't outvote the rest. The share of different bits estimates the angle between two
documents' term vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from defectlens.llm.words import mixed, random_numbers, row_slices, shingle_hashes

BITS = 256
#: Terms whose votes are counted at a time.
TERMS = 1 << 12


def simhash(terms: np.ndarray) -> bytes:
    """The fingerprint of a document with these term hashes; all zero without any."""
    distinct, counts = np.unique(terms, return_counts=True)
    weights, votes = (1 + np.log(counts)).astype(np.float32), np.zeros(BITS, np.float32)
    keys = random_numbers(BITS // 64, 11)
    for i in range(0, len(distinct), TERMS):
        hashes = mixed(distinct[i : i + TERMS, None] * keys)
        votes += weights[i : i + TERMS] @ np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
    return np.packbits(votes > weights.sum() / 2).tobytes()


def _fingerprints(batches: Iterator[pa.RecordBatch], columns: list[str], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = []
        for column in columns:
            prints.append([])
            for i, j in row_slices(batch[column]):
                terms, begins = shingle_hashes(batch[column][i:j], 2)
                prints[-1] += [simhash(terms[a:b]).hex() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        yield pa.record_batch([batch["doc_id"], *(batch[c] for c in keep), *(pa.array(x, pa.string()) for x in prints)], ["doc_id", *keep, *columns])


def fingerprints(documents: DataFrame, *columns: str, keep: str | None = None) -> DataFrame:
    """doc_id and, under the name of each given text column (``text`` by default), the fingerprint
    of its whole text in hexadecimal digits. Equal texts have equal fingerprints; a null or blank
    text has only zero bits. The column ``keep`` goes along. Repeated rows stay rows, and no
    documents give no rows."""
    names, kept = list(columns) or ["text"], [keep] if keep else []
    texts = documents.select(F.col("doc_id").cast("long"), *kept, *(F.col(c).cast("string") for c in names))
    schema = StructType([*texts.schema.fields[: 1 + len(kept)], *(StructField(c, StringType()) for c in names)])
    return texts.mapInArrow(lambda batches: _fingerprints(batches, names, kept), schema)


def _parts(print_: Column) -> list[Column]:
    return [F.conv(F.substring(print_, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(BITS // 32)]


def distance(one: Column, other: Column) -> Column:
    """The number of different bits of two fingerprints."""
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_parts(one), _parts(other), strict=True)), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The estimated cosine of two documents' terms: 1 for equal fingerprints, about 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (np.pi / BITS)))


def fingerprint_classes(prints: DataFrame) -> DataFrame:
    """doc_id and class_id of every document: the smallest doc_id with an equal fingerprint."""
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    return prints.select("doc_id", "fingerprint").join(first, "fingerprint").select("doc_id", "class_id")


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 7) -> DataFrame:
    """All classes of ``prints`` within ``radius`` bits of those of ``queries``: doc_id, near_id,
    distance. Both have doc_id and fingerprint.

    Documents with equal fingerprints form one class, named by its smallest doc_id;
    :func:`fingerprint_classes` lists the members. So copies never multiply the pairs. A
    fingerprint that is in both tables meets itself, with distance 0.

    Fingerprints within the radius agree on at least one of radius + 1 blocks. A table for
    each block, permuted so that this block comes first, is joined on it.
    """
    size = BITS // 4 // (radius + 1)
    if not size:
        raise ValueError(f"a radius of {radius} leaves no block of 4 bits or more")
    blocks = F.array(*(F.substring("fingerprint", 1 + size * k, size) for k in range(radius + 1)))
    classes = lambda x, name, own: x.groupBy("fingerprint").agg(F.min("doc_id").alias(name)).select(name, F.col("fingerprint").alias(own), F.posexplode(blocks).alias("place", "block"))
    met = classes(queries, "doc_id", "own").join(classes(prints, "near_id", "other"), ["place", "block"])
    return met.select("doc_id", "near_id", distance(F.col("own"), F.col("other")).alias("distance")).where(F.col("distance") <= radius).distinct()
