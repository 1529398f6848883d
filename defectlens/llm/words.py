"""Word and shingle hashes of whole Arrow columns, without a Python loop over words.

A word is a longest run of bytes other than ASCII white space, with A-Z lower-cased; on
request, ASCII punctuation parts words too and all letters are lower-cased.
Its hash is a polynomial in a fixed odd number modulo 2**64 over random values of its
bytes, so differences of running sums give the hashes of all words at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
#: Bytes hashed at a time; a longer word is hashed by itself.
SEGMENT = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit numbers; the same on every machine."""
    return mixed(mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))) | np.uint64(1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end)."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    if plain:
        space[[i for i in range(128) if not chr(i).isalnum()]] = True
    blank = np.append(space[data], True)
    after_blank = np.append(True, blank[:-1])
    after_blank[offsets] = True  # a row's end also ends its last word
    starts = np.flatnonzero(after_blank[:-1] & ~blank[:-1])
    ends = np.flatnonzero((after_blank | blank)[1:] & ~blank[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, plain: bool = False, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each row's first word (one more at the end).

    ``plain`` words are free of ASCII punctuation and of upper case in any alphabet. With
    ``prefix``, only so many bytes of each word count.
    """
    data, offsets = utf8(pc.utf8_lower(texts) if plain else texts)
    starts, ends, first = word_spans(data, offsets, plain)
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    value = random_numbers(256, 1)
    value[65:91] = value[97:123]
    base = random_numbers(1, 2)[0]
    power = np.cumprod(np.full(SEGMENT + 1, base))
    inverse = np.cumprod(np.full(SEGMENT + 1, np.uint64(pow(int(base), -1, 1 << 64))))
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        begin = starts[i]
        j = int(np.searchsorted(ends, begin + SEGMENT, "right"))
        if j == i:
            hashes[i] = xxhash.xxh3_64_intdigest(bytes(data[begin : ends[i]]).lower())
            i += 1
            continue
        size = ends[j - 1] - begin
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[begin : begin + size]] * power[:size], out=sums[1:])
        at = starts[i:j] - begin
        hashes[i:j] = (sums[ends[i:j] - begin] - sums[at]) * inverse[at]
        i = j
    return mixed(hashes), first


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and the index of each row's first one.

    A row of fewer words has one shingle, its whole sequence; a row without words has none.
    """
    words, first = word_hashes(texts, plain)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.append(0, np.cumsum(sizes))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], sizes)
    left = np.repeat(np.minimum(counts, width), sizes)  # words in the shingle
    padded = np.append(words, np.zeros(width, np.uint64))
    shingles = left.astype(np.uint64)
    for k in range(width):
        shingles = mixed(shingles * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[at + k], np.uint64(0)))
    return shingles, begins


def row_slices(texts: pa.Array, size: int = 1 << 22):
    """Ranges of rows that hold about ``size`` bytes of text, or one longer row."""
    _, offsets = utf8(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j
        i = j
