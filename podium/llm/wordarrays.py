"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A text column is one buffer of UTF-8 bytes. All bytes of non-ASCII characters
are 128 or more, so any word rule that only names ASCII separators can be
applied byte by byte, and the hashes of all words follow from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = np.asarray(x, U)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=U) + U(seed << 32)) | U(1)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte, whether it belongs to a word: all but the given inclusive ASCII ranges."""
    word = np.ones(256, bool)
    for low, high in ranges:
        word[low : high + 1] = False
    return word


#: Words are what white space leaves.
SPACED = separators((9, 13), (32, 32))
#: Words are ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = separators((0, 47), (58, 96), (123, 127))
ALPHANUMERIC[65:91] = True  # upper case, which is folded

_BYTE = constants(1, 256)
#: Upper-case ASCII letters hash as their lower-case forms.
_BYTE[65:91] = _BYTE[97:123]
_BASE = U(0x9E3779B97F4A7C15)
_BASE_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Words:
    """``first[i]`` to ``first[i + 1]`` are the words of text ``i``; starts and ends are byte positions."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for words that differ in ASCII case only."""
        with np.errstate(over="ignore"):
            power = np.full(len(self.data) + 1, _BASE)
            power[0] = 1
            inverse = np.full(len(self.data) + 1, _BASE_INVERSE)
            inverse[0] = 1
            np.multiply.accumulate(power, out=power)
            np.multiply.accumulate(inverse, out=inverse)
            sums = np.zeros(len(self.data) + 1, U)
            np.cumsum(_BYTE[self.data] * power[:-1], out=sums[1:])
            return mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text starts; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, is_word: np.ndarray) -> Words:
    """Find the words of each text."""
    data, offsets = text_bytes(column)
    inside = is_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where those of each text start.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    hashes, factors = found.hashes(), constants(2, k)
    full = np.maximum(found.counts - k + 1, 0)
    sizes = np.where(found.counts > 0, np.maximum(full, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(first[-1], U)
    with np.errstate(over="ignore"):
        if len(hashes) >= k:
            runs = sum(hashes[j : len(hashes) - k + 1 + j] * factors[j] for j in range(k))
            within = np.repeat(found.first[1:], found.counts)[: len(runs)] - np.arange(len(runs)) >= k
            out[np.repeat(full > 0, sizes)] = runs[within]
        for i in np.flatnonzero((full == 0) & (sizes > 0)):
            own = hashes[found.first[i] : found.first[i + 1]]
            out[first[i]] = (own * factors[: len(own)]).sum(dtype=U) + U(len(own))
    return mixed(out), first


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``most`` bytes of text, or one longer text.

    The arrays made from a slice stay small, whatever the size of Spark's batches.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
