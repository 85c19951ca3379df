"""Periodic runs: stretches of a text that say the same few words over and over.

Words are numbered, and texts are cut into blocks at doubling sizes. A run with
a period of about two to four blocks holds a whole block that comes again one
period later. Where it does follows from the sum of squared differences between
the block's numbers and those of every place in the window behind it, which a
number-theoretic transform gives for all places at once, in whole numbers. Each
place without a difference is a distance to try: extending it to both sides
gives the whole stretch that repeats at this distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import wordarrays as wa

#: A run has at least so many words, and its period at least twice.
LEAST_WORDS = 12

#: A prime with roots of unity for windows of up to 2^30 words; products of two remainders fit in 64 bits.
PRIME = wa.U((3 << 30) + 1)
GENERATOR = 5
#: Words that are transformed at a time, unless one window is longer.
TRANSFORMED = 1 << 20


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    return powers(pow(root, -1, int(PRIME)) if inverse else root, size // 2)


def powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), wa.U)
    size = 1
    while size < n:
        out[size : 2 * size] = _reduced(out[:size] * wa.U(pow(base, size, int(PRIME))))[: n - size]
        size *= 2
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, in the order that ``inverse_transform`` takes."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_reduced(first + second), _reduced(_reduced(first + PRIME - second) * _roots(2 * half, False))], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0], _reduced(pairs[:, :, 1] * _roots(2 * half, True))
        rows = np.stack([_reduced(first + second), _reduced(first + PRIME - second)], axis=2)
        half *= 2
    return _reduced(rows.reshape(len(rows), size) * wa.U(pow(size, -1, int(PRIME))))


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int, nearest: int, farthest: int) -> np.ndarray:
    """For each block and each distance from ``nearest`` to ``farthest``, whether the block comes again there.

    The squared differences are summed modulo the prime: every occurrence has
    the sum zero, and another place has it by rare chance only.
    """
    distances = farthest - nearest + 1
    window = 1 << (distances + size - 2).bit_length()
    blocks = np.zeros((len(starts), window), wa.U)
    own = codes[starts[:, None] + np.arange(size)]
    blocks[:, -np.arange(size) % window] = own
    following = np.zeros_like(blocks)
    following[:, : distances + size - 1] = codes[starts[:, None] + nearest + np.arange(distances + size - 1)]
    products = inverse_transform(_reduced(transform(blocks) * transform(following)))[:, :distances]
    squares = np.zeros((len(starts), window + 1), wa.U)
    np.cumsum(_reduced(following * following), axis=1, out=squares[:, 1:])
    theirs = squares[:, size : size + distances] - squares[:, :distances]
    ours = _reduced(own * own).sum(axis=1, dtype=wa.U)[:, None]
    return _reduced(_reduced(ours + theirs) + 2 * (PRIME - products)) == 0


class Extension:
    """How far two places of a sequence go on alike, from checksums of its beginnings."""

    def __init__(self, codes: np.ndarray):
        self.size, self.sums = len(codes), []
        for base in (1_000_003, 998_244_353):
            power = powers(base, self.size + 1)
            sums = np.zeros(self.size + 1, wa.U)
            np.cumsum(_reduced((codes + wa.U(1)) * power[:-1]), out=sums[1:])
            self.sums.append((power, _reduced(sums)))

    def alike(self, start: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
        same = np.ones(len(start), bool)
        for power, sums in self.sums:
            first = _reduced(sums[start + length] + PRIME - sums[start])
            second = _reduced(sums[start + distance + length] + PRIME - sums[start + distance])
            same &= _reduced(first * power[distance]) == second
        return same

    def both_ways(self, start: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and from ``start`` on equal those ``distance`` later."""
        before, after = np.zeros_like(start), np.zeros_like(start)
        for length in 1 << np.arange(self.size.bit_length())[::-1]:
            fits = start - before >= length
            fits[fits] = self.alike((start - before - length)[fits], distance[fits], length)
            before[fits] += length
            fits = start + distance + after + length <= self.size
            fits[fits] = self.alike((start + after)[fits], distance[fits], length)
            after[fits] += length
        return before, after


def _gaps(codes: np.ndarray) -> np.ndarray:
    """How far behind each place its three words come again; very far where they don't."""
    factors = wa.constants(7, 3)
    with np.errstate(over="ignore"):
        triples = codes[:-2] * factors[0] + wa.mixed(codes[1:-1]) * factors[1] + wa.mixed(codes[2:] + factors[2])
    order = np.argsort(triples, kind="stable")
    again = triples[order[1:]] == triples[order[:-1]]
    gaps = np.full(len(codes), np.iinfo(np.int64).max)
    gaps[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return gaps


def _inside(found: list[np.ndarray], starts: np.ndarray, longest_period: int, reach: int) -> np.ndarray:
    """Whether one of the runs found, with a period of at most ``longest_period``, goes on for ``reach`` words from each start."""
    known = np.concatenate(found)
    known = known[known[:, 2] <= longest_period]
    known = known[np.argsort(known[:, 0])]
    ends = np.maximum.accumulate(np.concatenate([[0], known[:, 0] + known[:, 1]]))
    return ends[np.searchsorted(known[:, 0], starts, "right")] >= starts + reach


def runs(codes: np.ndarray, longest: int, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All periodic runs of a sequence of word numbers, as rows (start, length, period) by start, then period.

    ``longest`` bounds the length of a run. A run has at least ``least_words``
    words (12 or more) and its smallest period at least twice, and can't be extended.
    """
    found = [np.zeros((0, 3), np.int64)]
    if len(codes) < least_words:
        return found[0]
    codes = codes.astype(wa.U)
    gaps, extension = _gaps(codes), None
    size, nearest, farthest = 3, 1, 6
    while 2 * nearest <= longest:
        padded = np.concatenate([codes, np.full(farthest + size, codes.max() + wa.U(1))])
        whole = len(codes) // size
        # a block whose words don't come again in reach can't either
        blocks = np.flatnonzero(gaps[: whole * size].reshape(whole, size)[:, : size - 2].max(axis=1, initial=0) <= farthest)
        # within a run of a shorter period, a block only comes again at its multiples
        blocks = blocks[~_inside(found, blocks * size, size, farthest + size)]
        at_once = max(1, TRANSFORMED // (4 * size))
        last, before = -2, None
        for first in range(0, len(blocks), at_once):
            some = blocks[first : first + at_once]
            again = occurrences(padded, some * size, size, nearest, farthest)
            # of neighbouring blocks with the same distance, one is enough
            earlier = np.zeros_like(again)
            earlier[1:] = again[:-1] & (np.diff(some) == 1)[:, None]
            if some[0] == last + 1:
                earlier[0] = before
            last, before = some[-1], again[-1]
            block, distance = np.nonzero(again & ~earlier)
            if len(block):
                extension = extension or Extension(codes)
                start, period = some[block] * size, distance + nearest
                left, right = extension.both_ways(start, period)
                length = left + right + period
                kept = (right >= size) & (length >= np.maximum(least_words, 2 * period))
                found.append(np.stack([start - left, length, period], axis=1)[kept])
        size, nearest, farthest = 1 << size.bit_length(), farthest + 1, (4 << size.bit_length()) - 2
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # a stretch is also found at multiples of its smallest period
    new = np.ones(len(every), bool)
    new[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    every = every[new]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches, "text"):
        split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
        words = split.flatten()
        full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        words = words.filter(pa.array(full))
        first = np.concatenate([[0], np.cumsum(full)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        # one sequence of all texts, each closed by a number of its own, so that no run leaves its text
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        ends = first[1:] + np.arange(batch.num_rows)
        codes = np.empty(len(numbers) + batch.num_rows, np.int64)
        text = np.ones(len(codes), bool)
        text[ends] = False
        codes[text], codes[ends] = numbers, len(numbers) + np.arange(batch.num_rows)
        found = runs(codes, int(np.diff(first).max(initial=0)))

        again = np.zeros(len(codes) + 1, np.int64)
        np.add.at(again, found[:, 0] + found[:, 2], 1)
        np.add.at(again, found[:, 0] + found[:, 1], -1)
        kept = (np.cumsum(again[:-1]) == 0)[text]
        left = np.concatenate([[0], np.cumsum(kept)])[first]
        texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))

        starts = np.concatenate([[0], ends + 1])
        at = np.searchsorted(found[:, 0], starts)
        found[:, 0] -= np.repeat(starts[:-1], np.diff(at))
        rows = pa.StructArray.from_arrays([pa.array(column) for column in found.T.copy()], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), rows), pc.binary_join(texts, " ")],
            ["doc_id", "runs", "collapsed"],
        )


def without_repetition(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and leave each run's words once.

    Returns one row per input row: doc_id, runs (start, length and period in
    words, by start, then period) and collapsed (the words left, joined by
    single spaces). Words are what white space leaves and are compared exactly.
    A run has at least 12 words and repeats its smallest period at least twice;
    all its words after the first period are left out. A text that is null, or
    has no words, has no runs and collapses to an empty one. Repeated rows are
    treated each on their own; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")


def repetition_report(documents: DataFrame) -> DataFrame:
    """The number of runs in every text, its longest run, and checksums of all runs and of the collapsed text.

    Returns doc_id, n_runs, start, length, period and exponent_milli (thousandths
    of how often the period fits) of the longest run, the first of equals, then
    runs_sha256 and collapsed_sha256. Texts without runs have nulls for the longest.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")), F.lit("\n")))
    return (
        without_repetition(documents)
        .withColumn("_longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("_longest.start")).alias("start"),
            F.col("_longest.length").alias("length"),
            (-F.col("_longest.period")).alias("period"),
            F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
