"""Mix a corpus to target shares of its domains, with soft membership.

A classifier trained on labelled documents gives every document a probability
for each domain. A rate per document, how often it is to be used, is fitted by
projected-gradient least squares, so that the expected tokens of each domain
match the targets. Every step sums a few numbers over the corpus, and rates
follow from those sums, so nothing per document leaves the executors.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import wordarrays as wa
from podium.llm.storage import stored

#: Shares of all tokens wanted of each domain.
TARGETS = {"good": 0.93, "poor": 0.05, "toxic": 0.02}

#: The classifier is fitted on so many labelled documents at most, chosen by a checksum of their ids.
TRAINING_ROWS = 20_000
#: Words are counted in so many hashed cells; those that tell most about the domain are used.
CELLS = 1 << 18
WORDS = 1000
#: Non-word characters, upper-case letters and repeated words are features too.
MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n", np.uint8)

STEPS = 40
TOLERANCE = 1e-3


class Classifier(NamedTuple):
    domains: list[str]
    cells: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of words, distinct word cells and measures of each text."""
    found = wa.words(texts, wa.ALPHANUMERIC)
    cells = (found.hashes() % wa.U(CELLS)).astype(np.int32)
    for i in range(len(texts)):
        own = np.unique(cells[found.first[i] : found.first[i + 1]])
        count = int(found.first[i + 1] - found.first[i])
        bytes_ = np.bincount(found.data[found.offsets[i] : found.offsets[i + 1]], minlength=256)
        upper = bytes_[65:91].sum() / max(1, bytes_[65:91].sum() + bytes_[97:123].sum())
        yield count, own, np.concatenate([np.log1p(100 * bytes_[MARKS] / max(count, 1)), [upper, len(own) / max(count, 1), math.log1p(count)]])


def _matrix(rows: list[np.ndarray], measures: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each text has each chosen word, and its measures."""
    has = np.zeros((len(rows), len(cells)), np.float32)
    for i, own in enumerate(rows):
        at = np.minimum(np.searchsorted(own, cells), max(len(own) - 1, 0))
        has[i] = own[at] == cells if len(own) else 0
    return np.concatenate([has, measures.astype(np.float32), np.ones((len(rows), 1), np.float32)], axis=1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exponential = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exponential / exponential.sum(axis=1, keepdims=True)


def _telling_words(rows: DataFrame, sizes: Mapping[str, int]) -> list[int]:
    """The cells whose share of texts differs most from what the sizes of the domains suggest."""
    having = {d: F.count_if(F.col("domain") == d) for d in sizes}
    cells = rows.select("domain", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.count("*").alias("all"), F.array(*having.values()).alias("having")
    )
    differs = F.lit(0.0)
    for k, size in enumerate(sizes.values()):
        expected = F.col("all") * size / sum(sizes.values())
        differs += (F.col("having")[k] - expected) ** 2 / F.greatest(expected, F.lit(1.0))
    best = cells.where(F.col("all") >= 5).orderBy(differs.desc(), "cell").limit(WORDS)
    return sorted(row.cell for row in best.select("cell").collect())


def train(labelled: DataFrame, domains: list[str]) -> Classifier:
    """Fit a classifier on (doc_id, text, domain) rows with a bounded number of ids.

    Of texts that share a doc_id, one is used. Its words are counted in Spark;
    the driver gets the measures of each text and which of ``WORDS`` words it has.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wa.slices(batches, "text"):
            _, cells, measures = zip(*_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("domain"), pa.array(cells), pa.array(measures)], ["doc_id", "domain", "cells", "measures"]
            )

    every = labelled.mapInArrow(described, "doc_id long, domain string, cells array<int>, measures array<double>")
    texts = stored(every.groupBy("doc_id").agg(F.min(F.struct("domain", "measures", "cells")).alias("one")).select("one.*"))
    sizes = {domain: n for domain, n in texts.groupBy("domain").count().collect()}
    if not sizes:
        return Classifier(domains, np.zeros(0, int), np.zeros(len(MARKS) + 3), np.ones(len(MARKS) + 3), np.zeros((len(MARKS) + 4, len(domains))))
    cells = np.array(_telling_words(texts, sizes), np.int32)
    chosen = F.array(*map(F.lit, cells.tolist())).cast("array<int>")
    rows = texts.select("domain", "measures", F.array_intersect("cells", chosen).alias("cells")).toArrow()
    label = np.array([domains.index(d) for d in rows["domain"].to_pylist()])
    own = [np.asarray(cells.values) for cells in rows["cells"]]
    measures = np.stack([np.asarray(m.values) for m in rows["measures"]])
    centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-6
    # all in single precision: a product of mixed precisions copies the whole matrix
    x, wanted = _matrix(own, (measures - centre) / scale, cells), np.eye(len(domains), dtype=np.float32)[label]
    weights, speed = np.zeros((x.shape[1], len(domains)), np.float32), np.full((x.shape[1], len(domains)), 1e-8, np.float32)
    for _ in range(200):
        slope = x.T @ (_softmax(x @ weights) - wanted) / len(x) + 1e-4 * weights
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
    return Classifier(domains, cells, centre, scale, weights.astype(float))


def domain_posteriors(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add n_words and domains, the probability of each domain, to (doc_id, text_id, text); the text is dropped."""
    # a plain tuple, since broadcast values do not carry the code of their classes
    shared = documents.sparkSession.sparkContext.broadcast(tuple(classifier))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(*shared.value)
        for batch in wa.slices(batches, "text"):
            counts, own, measures = zip(*_features(batch.column("text")))
            x = _matrix(list(own), (np.stack(measures) - model.centre) / model.scale, model.cells)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(counts, pa.int64()), pa.array(list(_softmax(x @ model.weights)))],
                ["doc_id", "text_id", "n_words", "domains"],
            )

    return documents.select("doc_id", "text_id", "text").mapInArrow(scored, "doc_id long, text_id long, n_words long, domains array<double>")


def fitted_rate(posteriors: DataFrame, shares: list[float], most: float = math.inf) -> Column:
    """The rate of each row of (n_words, domains) as an expression over ``domains``.

    The total is chosen so that the domain with the largest share is used once.
    """
    p = [F.col("domains")[k] for k in range(len(shares))]
    n = F.col("n_words")
    pairs = [(k, m) for k in range(len(shares)) for m in range(k + 1)]
    sums = posteriors.agg(*(F.sum(n * q) for q in p), *(F.sum(n * p[k] * p[m]) for k, m in pairs)).first()
    there = np.array([s or 0.0 for s in sums[: len(shares)]])
    if not there.sum():
        return F.lit(1.0)
    overlap = np.zeros((len(shares), len(shares)))
    for (k, m), s in zip(pairs, sums[len(shares) :]):
        overlap[k, m] = overlap[m, k] = s / there.sum()
    main = int(np.argmax(shares))
    wanted = np.array(shares) * there[main] / shares[main] / there.sum()
    weights = 1 / np.maximum(np.diag(overlap), 1e-12)
    step = weights / np.linalg.eigvalsh(np.sqrt(weights)[:, None] * overlap * np.sqrt(weights)).max()

    rate, now = F.lit(1.0), there / there.sum()
    moves: list[np.ndarray] = []
    before = np.full(len(shares), np.inf)
    for _ in range(STEPS):
        # the targets are met, or bounded rates can't get any nearer
        if min(np.abs(now - wanted).max(), np.abs(now - before).max()) < TOLERANCE:
            break
        before = now
        moves.append(step * (now - wanted))
        rate = _rate(p, moves, most)
        sums = posteriors.agg(*(F.sum(n * q * rate) for q in p)).first()
        now = np.array(sums) / there.sum()
    else:
        warnings.warn(f"after {STEPS} steps, shares still move and are up to {np.abs(now - wanted).max():.4f} of all words off their targets")
    return rate


def _rate(p: list[Column], moves: list[np.ndarray], most: float) -> Column:
    """Start from 1 and take all steps, each kept between 0 and ``most``."""
    steps = F.array(*(F.array(*(F.lit(float(x)) for x in move)) for move in moves))

    def take(rate: Column, move: Column) -> Column:
        moved = rate - sum((q * move[k] for k, q in enumerate(p)), F.lit(0.0))
        return F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(most)))

    return F.aggregate(steps, F.lit(1.0), take)


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, most: float = math.inf) -> DataFrame:
    """How often to use each document so that the domains reach their target shares.

    ``labels`` has doc_id, quality and toxic (0 or 1): a toxic document is of the
    domain `toxic`, others are `good` or `poor`; rows with a null do not count.
    Returns doc_id, text_id (a checksum of the text), n_words, domains (probabilities
    in the order of ``targets``) and rate, for every input row. A null text is
    an empty one. Without labels all domains are equally likely.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    sample = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
        .select("doc_id", domain.alias("domain"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_ROWS)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "domain")
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    posteriors = stored(domain_posteriors(keyed, train(labelled, list(targets))))
    return posteriors.withColumn("rate", fitted_rate(posteriors, list(targets.values()), most))


def mixed(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Use each document as often as its rate says: the whole part surely, the rest by chance.

    The chance is a checksum of the row, so a repeated task decides alike. Rows
    equal in doc_id and text share one rate and one decision.
    """
    chance = F.pmod(F.xxhash64(F.lit("mix"), "_key"), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    keys = rates.groupBy(F.struct("doc_id", "text_id").alias("_key")).agg(F.first("rate").alias("rate")).select("_key", copies.alias("_copies"))
    return (
        documents.withColumn("_key", F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_id")))
        .join(keys.where("_copies > 0"), "_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*documents.columns)
    )
