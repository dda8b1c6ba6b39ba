"""Words of whole UTF-8 texts as NumPy arrays, for functions on Arrow batches.

A batch of texts is one byte buffer with offsets.  Words are found and hashed
over the whole buffer at once, never text by text, and nothing is decoded:
the separators are ASCII, so they cannot occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of a batch are worked on in slices of about this many bytes.
SLICE_BYTES = 1 << 22
#: Hashing needs some 30 bytes of memory for each byte of text, so it goes in blocks.
BLOCK_BYTES = 1 << 18

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
DIGITS_AND_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Bytes of words parted by white space only.
SPACED = np.ones(256, bool)
SPACED[list(WHITE_SPACE)] = False
#: Bytes of words made of ASCII digits and letters and of all other scripts.
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[list(DIGITS_AND_LETTERS)] = True

ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case_values() -> np.ndarray:
    """A 64-bit value for each byte, the same for an ASCII letter in either case."""
    byte = np.arange(256)
    byte[65:91] += 32
    return mix((byte.astype(np.uint64) + np.uint64(1)) * ODD)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (int(ODD), pow(int(ODD), -1, 1 << 64)):
        p = np.full(n, np.uint64(base))
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def hash_parts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``, with ``start`` ascending.

    Equal ranges (but for the case of ASCII letters) have equal hashes wherever
    they stand: a range's share of a running sum is divided by its place.
    """
    value = lower_case_values()
    up, down = powers(BLOCK_BYTES * 2)
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(start, a + BLOCK_BYTES)))
        b = int(end[i:j].max())
        if b - a > len(up):
            up, down = powers(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(value[data[a:b]] * up[:b - a], out=total[1:])
        out[i:j] = (total[end[i:j] - a] - total[start[i:j] - a]) * down[start[i:j] - a]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def words(texts: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """All words of ``texts`` (runs of bytes for which ``inside`` holds); null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    # a word begins after a separator or at the start of a text, and ends likewise
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
    end = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
    return Words(np.searchsorted(start, offsets), hash_parts(data, start, end), start, end, data)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into slices of rows with about ``size`` bytes of text each."""
    for batch in batches:
        length = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(length.buffers()[1], np.int64)[length.offset:length.offset + len(length) + 1]
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def runs(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words within one text, and their first words."""
    n = len(w.hash)
    if n < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n - length + 1, np.uint64)
    for k in range(length):
        total = total * ODD + w.hash[k:n - length + 1 + k]
    last = np.repeat(w.first[1:], np.diff(w.first))
    at = np.flatnonzero(np.arange(n - length + 1) + length <= last[:n - length + 1])
    return mix(total[at]), at


def lists(flat: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """A list column from its concatenated values and the size of each list."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _counted(batches: Iterator[pa.RecordBatch], inside: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        word, n = np.unique(words(batch.column("text"), inside).hash, return_counts=True)
        yield pa.record_batch({"word": word.view(np.int64), "n": n})


def word_counts(texts: DataFrame, inside: np.ndarray = SPACED) -> DataFrame:
    """``word, n``: how often each word hash occurs in all of ``texts`` (column ``text``)."""
    return (texts.select("text").mapInArrow(lambda batches: _counted(batches, inside), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
