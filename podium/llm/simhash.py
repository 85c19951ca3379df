"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits, found by deletion variants.

A fingerprint is cut into two halves. Of three differing bits at most one lies
in one of the halves, so that half is equal once this bit is deleted in both.
Every distinct fingerprint is therefore listed under its two halves and under
each half with one bit deleted; fingerprints that share an entry are compared
in full. No pair within reach is missed, and only links of a spanning forest
leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.frequent import join_frequent
from podium.llm.storage import stored

SHINGLE_WORDS = 3
SEED = 42
#: Linked fingerprints differ in at most so many bits; two halves can't serve more.
MOST_BITS = 3
HALF = 32

#: Fingerprints that a task compares with each other at most; larger groups are cut into blocks.
BLOCK = 1 << 16
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text: each bit is set in more than half of its shingles' hashes.

    Shingles are three words, repeats included. Fewer words are one shingle; a
    text without words has the fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.concatenate([blanks, [len(joined)]])[SHINGLE_WORDS - 1 :]
    if not len(ends):
        ends = np.array([len(joined)])
    starts = starts[: len(ends)]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(ends), COUNTED):
        places = map(slice, starts[first : first + COUNTED].tolist(), ends[first : first + COUNTED].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, places), repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def variants(print_: Column) -> Column:
    """The entries of a fingerprint: for each half, itself (bit 32) and itself without each of its 32 bits."""
    keys = []
    for high in (0, 1):
        half = F.shiftrightunsigned(print_, HALF) if high else print_.bitwiseAND(F.lit((1 << HALF) - 1))
        for bit in range(HALF + 1):
            rest = half if bit == HALF else half.bitwiseAND(F.lit((1 << HALF) - 1 - (1 << bit)))
            keys.append(rest + F.lit((high * (HALF + 1) + bit) << HALF))
    return F.array(*keys)


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest over fingerprints that differ in few bits."""
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= MOST_BITS
            found, left = left[near], left[~near]
            yield from ((one, other) for other in found)
            queue += list(found)


def _groups(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole groups of rows with equal keys, many at a time: keys, fingerprints, and where groups start.

    Of a group of more than ``most`` rows only the first ones are returned.
    """
    names = ["key", "low", "high"]
    keys, prints = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.stack([batch.column(name).to_numpy() for name in names], axis=1)])
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])
        # the last group may go on
        whole = starts[-1] if len(keys) else 0
        if whole:
            yield keys[:whole], prints[:whole], starts[:-1]
        keys, prints = keys[whole:], prints[whole:]
        if most is not None and len(keys) > most + 1:
            keys, prints = keys[: most + 1], prints[: most + 1]
    if len(keys):
        yield keys, prints, np.zeros(1, np.int64)


def _linked(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each group; a group of more than ``most`` fingerprints is named instead."""
    for keys, prints, starts in _groups(batches, most):
        sizes = np.diff(np.append(starts, len(prints)))
        # fingerprints that are all equal in the deleted bit also share the whole half
        bit = keys[starts, 0] >> HALF
        place = bit % (HALF + 1) + HALF * (bit > HALF)
        differ = np.bitwise_or.reduceat(prints, starts) ^ np.bitwise_and.reduceat(prints, starts)
        both = (bit % (HALF + 1) == HALF) | (differ >> (place % 64).astype(np.uint64) & np.uint64(1) == 1)
        useful = both & (sizes > 1)
        two = starts[useful & (sizes == 2)]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MOST_BITS]
        links = list(zip(prints[near], prints[near + 1]))
        large = []
        for start, size in zip(starts[useful & (sizes > 2)], sizes[useful & (sizes > 2)]):
            if most is not None and size > most:
                large.append(keys[start, 0])
            else:
                links += spanning_links(prints[start : start + size])
        a, b = (np.array(side, np.uint64).view(np.int64) for side in (zip(*links) if links else ((), ())))
        nothing = [None] * len(large)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*a.tolist(), *nothing], pa.int64()), pa.array([*b.tolist(), *nothing], pa.int64()), pa.array([None] * len(a) + large, pa.int64())],
            ["a", "b", "large"],
        )


def links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column print) within three bits of each other.

    Groups of more than ``block`` fingerprints that share an entry are dealt out
    in blocks, and every two blocks are compared in a task of their own.
    """

    def compared(rows: DataFrame, most: int | None) -> DataFrame:
        dealt = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "print")
        return stored(dealt.mapInArrow(partial(_linked, most=most), "a long, b long, large long"))

    listed = prints.select("print", F.explode(variants(F.col("print"))).alias("key"))
    found = compared(listed.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(0).cast("long")}), block)
    near, large = found.where("large is null").select("a", "b"), found.where("large is not null").select(F.col("large").alias("key"))
    if large.isEmpty():
        return near
    rows = listed.join(large, "key")
    blocks = rows.groupBy("key").agg(F.ceil(2 * F.count("*") / block).alias("blocks"))
    own, other = F.pmod(F.xxhash64("print"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.join(blocks, "key").withColumn("own", own).withColumn("other", other)
    pairs = dealt.select("print", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return near.union(compared(pairs, None).select("a", "b"))


def simhash_groups(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints are linked by three or fewer differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id reachable over links. ASCII upper case
    is folded and words are what white space leaves. Texts without words, null
    ones included, share the fingerprint 0 and are linked like any other. Rows
    without a doc_id are grouped, too, but name no group: one of only such rows
    has a null component_id. Repeated rows stay; other columns are ignored.
    """
    prints = stored(documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    linked = components(links(distinct, block)).select(F.col("id").alias("print"), "component")
    grouped = distinct.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = stored(grouped.join(least, "component").select("print", "n", "component_id"))
    return join_frequent(prints, known, ["print"]).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
