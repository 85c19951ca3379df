"""Near-duplicate documents: SetSketch registers, banded, compared by likelihood, verified on full sets.

Each document is the set of its distinct five-word shingles. A register of its
sketch is the smallest hash of the set under one hash function, rounded to an
exponentially spaced scale and truncated to 16 bits; the registers of a union
are the maxima of both sketches. Documents that agree in all registers of a
band are gathered into clusters, and inside a cluster the exact similarity
decides. Only links of a spanning forest leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import wordarrays as wa
from podium.llm.components import components
from podium.llm.frequent import join_frequent
from podium.llm.storage import stored

#: Words in a shingle, and the usual least similarity of linked documents in percent.
SHINGLE_WORDS = 5
LEAST_PERCENT = 85

BAND_REGISTERS = 6
#: The probability that two sets of the least similarity share no band.
MISSED = 3e-7

#: Spacing and rate of the register scale; the largest 16-bit value truncates it.
BASE = 1.001
RATE = 20.0

#: A pair is dropped before verification when its likeliest similarity explains the registers
#: e^16 times better than any similarity that would make it a link.
MARGIN = 16.0

#: What one side of a comparison task holds at most on average: documents, and shingles.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000


def bands_for(percent: int) -> int:
    """How many bands find all but ``MISSED`` of the pairs with a similarity of ``percent``."""
    shared = (percent / 100) ** BAND_REGISTERS
    return 1 if shared >= 1 else math.ceil(math.log(MISSED) / math.log1p(-shared))


def registers(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes."""
    factors = (wa.constants(3, bands * BAND_REGISTERS) >> wa.U(32)).astype(np.uint32) | np.uint32(1)
    values = (shingles >> wa.U(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, (values[start : start + 1024, None] * factors).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_links(mine: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the registers leave it possible that each other set has a similarity of ``least`` or more.

    The numbers of registers in which one set is above, below or equal to the
    other are multinomial; their probabilities follow from the similarity and
    both set sizes.
    """
    above = (mine > others).sum(axis=1)[:, None]
    below = (mine < others).sum(axis=1)[:, None]
    equal = len(mine) - above - below
    u, v = size / (size + sizes)[:, None], (sizes / (size + sizes))[:, None]
    most = np.minimum(u / v, v / u)
    tried = np.concatenate([np.linspace(0, 1, 41)[None, :] * most, np.maximum(least, 0) + np.zeros_like(most)], axis=1)
    tried = np.minimum(tried, most)

    def greater(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = greater(np.maximum(u - v * tried, 0)), greater(np.maximum(v - u * tried, 0))
    likelihood = above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
    linked = np.where(tried >= least - 1e-9, likelihood, -np.inf).max(axis=1)
    return linked >= likelihood.max(axis=1) - MARGIN


def spanning_links(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest of the exact similarity graph over the given sets.

    Every set that is reached looks for links among the sets not reached yet, so
    that one large group of similar documents costs few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    left, links = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            fits = 100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i])
            fits[fits] = likely_links(sketches[i], sizes[i], sketches[left[fits]], sizes[left[fits]], percent / 100)
            near = left[fits]
            if not len(near):
                continue
            joined = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
            shared = np.add.reduceat(sets[i][at] == joined, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
            found = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
            links += [(i, j) for j in found]
            queue += list(found)
            left = np.setdiff1d(left, found, assume_unique=True)
    return links


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    hashes, first = wa.shingles(wa.words(batch.column("text"), wa.SPACED), SHINGLE_WORDS)
    for start, end in zip(first, first[1:]):
        yield np.unique(hashes[start:end])


def _sketched(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    factors = wa.constants(4, BAND_REGISTERS)
    for batch in wa.slices(batches, "text"):
        counts, digests, bands = [], [], []
        for own in _sets(batch):
            counts.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            if len(own):
                values = registers(own, n_bands).reshape(n_bands, BAND_REGISTERS).astype(wa.U)
                with np.errstate(over="ignore"):
                    keys = wa.mixed((values * factors).sum(axis=1, dtype=wa.U) + np.arange(n_bands, dtype=wa.U))
                bands.append(keys.view(np.int64))
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each task; the rows of one task stand together."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cluster", "low", "high", "doc_id")]
            shingles = batch.column("shingles")
            for *key, doc_id, data in zip(*columns, shingles):
                yield key, doc_id, np.frombuffer(data.as_buffer(), wa.U)

    for _, task in groupby(rows(), key=lambda row: row[0]):
        ids, sets = zip(*((doc_id, data) for _, doc_id, data in task))
        links = spanning_links(list(sets), np.stack([registers(s, bands_for(percent)) for s in sets]), percent) if len(sets) > 1 else []
        if links:
            left, right = zip(*links)
            yield pa.RecordBatch.from_pydict({"a": [ids[i] for i in left], "b": [ids[i] for i in right]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches, "text"):
        data = pa.array([own.tobytes() for own in _sets(batch)], pa.binary())
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), data], [*kept, "shingles"])


def near_duplicates(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are linked by a similarity of ``least_percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether it is that one).
    ASCII upper case is folded and words are what white space leaves. A text
    with fewer than five words is one shingle; a null text or one without words
    has none and is linked with nothing. Documents with equal sets are compared
    once. Rows that share a doc_id form one node with all their links. Rows
    without a doc_id keep a null component_id and are kept. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    sketched = stored(documents.mapInArrow(partial(_sketched, n_bands=bands_for(least_percent)), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    classes = (
        sketched.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
        .select("digest", "one.*")
    )

    keys = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    # documents with equal sets have equal keys: one of each is enough to find the bucket
    buckets = keys.groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    clusters = components(keys.join(buckets, ["band", "key"]).select("doc_id", "least"))

    members = clusters.join(classes.select(F.col("doc_id").alias("id"), "n_shingles", "digest").dropDuplicates(["id"]), "id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    dealt = (
        members.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("id").alias("doc_id"),
            F.col("component").alias("cluster"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    compared = (
        documents.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_with_shingles, "doc_id long, shingles binary")
        .join(dealt, "doc_id")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
    )
    links = compared.mapInArrow(partial(_linked, percent=least_percent), "a long, b long")

    # rows with equal sets share the group of the first of them; one set may hold a large share of all rows
    worded = sketched.where("digest is not null")
    firsts = stored(worded.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    repeated = worded.join(worded.groupBy("doc_id").count().where("count > 1").select("doc_id"), "doc_id", "left_semi")
    same = join_frequent(stored(repeated.select("doc_id", "digest").distinct()), firsts, ["digest"])
    groups = components(links.union(same.where("doc_id <> first").select("doc_id", "first")))
    known = stored(
        firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select("digest", "n", F.coalesce("component", "first").alias("component"))
    )
    return (
        join_frequent(worded, known, ["digest"])
        .select("doc_id", "n_shingles", "component")
        .union(sketched.where("digest is null").select("doc_id", "n_shingles", F.lit(None).cast("long")))
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
