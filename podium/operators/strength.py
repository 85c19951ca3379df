"""Strong species and merely popular ones: a logistic model of which teams reach a top 8.

A team's log-odds are those of its event plus one number for each species it
credits. The numbers are held near zero by a penalty of half their squares, so
the best ones are unique, and the length of the loss's gradient bounds how far
any numbers are from them. Each step of the fit is one pass over the entries,
which sends one number per species and format back.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.config import AS_CODED, ScoringConfig
from podium.sinks.store import ensure_checkpoint_dir

# tasks carry their code, so that executors need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest distance of a species' number from the best one; its odds ratio is then right to 0.05 %.
TOLERANCE = 5e-4
#: Passes over the entries before a fit counts as failed.
PASSES = 200
#: Earlier steps that the next direction takes into account.
MEMORY = 20

Loss = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def minimised(loss: Loss, size: int, tolerance: float = TOLERANCE, passes: int = PASSES) -> np.ndarray:
    """Where a loss with the penalty |b|² / 2 is least, by quasi-Newton steps.

    ``loss`` returns the value, gradient and second derivatives of its data part.
    """

    def penalised(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, curve = loss(b)
        return value + b @ b / 2, slope + b, curve + 1

    b = np.zeros(size)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    value, slope, curve = penalised(b)
    for _ in range(passes):
        if np.linalg.norm(slope) <= tolerance:
            return b
        direction, used = -slope, []
        for step, change in reversed(steps):
            share = step @ direction / (step @ change)
            direction = direction - share * change
            used.append(share)
        direction = direction / curve
        for (step, change), share in zip(steps, reversed(used)):
            direction = direction + (share - change @ direction / (step @ change)) * step
        length = 1.0
        new = penalised(b + direction)
        while new[0] > value + 1e-4 * length * (slope @ direction) + 1e-12 * abs(value) and length > 1e-6:
            length /= 2
            new = penalised(b + length * direction)
        steps = [*steps, (length * direction, new[1] - slope)][-MEMORY:]
        b, (value, slope, curve) = b + length * direction, new
    raise ArithmeticError(f"species strengths did not converge: the gradient is still {np.linalg.norm(slope):.3g} long")


def species_strength(entries: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Odds ratio of a top 8 for each format and species, given teammates and event.

    ``entries`` has one row per player entry: format, event_id, ids (of the species
    its team credits) and placement. Events in which all or no entries
    succeed say nothing and are left out. A fit that can't be made exact to
    0.1 % stops the job.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    won = F.coalesce(F.col("placement") <= cfg.top_placement, F.lit(False)).cast("int")
    known = entries.select("format", "event_id", "ids", won.alias("won")).checkpoint()
    events = known.groupBy("event_id").agg(F.count("*").alias("n"), F.sum("won").alias("t")).where("t > 0 and t < n")
    offsets = events.select("event_id", F.log(F.col("t") / (F.col("n") - F.col("t"))).alias("offset"))
    rows = known.join(offsets, "event_id").select("format", "ids", "won", "offset").checkpoint()
    # one row per format and species
    used = rows.select("format", F.explode("ids").alias("pokemon_id")).groupBy("format", "pokemon_id").count().orderBy("format", "pokemon_id").toPandas()
    formats = sorted(set(used["format"]))
    places = np.searchsorted(formats, used["format"].astype(str)).astype(np.int64) << 32 | used["pokemon_id"].to_numpy(np.int64)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sizes = ids.value_lengths().to_numpy()
            own = np.searchsorted(formats, np.array(batch.column("format").to_pylist(), str)).astype(np.int64)
            at = np.searchsorted(places, np.repeat(own, sizes) << 32 | ids.flatten().to_numpy())
            lot = {"at": at.astype(np.int32), "sizes": sizes.astype(np.int32), "won": batch.column("won").to_numpy().astype(np.int8), "offset": batch.column("offset").to_numpy()}
            yield pa.RecordBatch.from_pydict({name: [values.tobytes()] for name, values in lot.items()})

    # a row holds the numbers of thousands of entries, since every pass reads them all
    lots = rows.mapInArrow(numbered, "at binary, sizes binary, won binary, offset binary").checkpoint()

    def loss(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, slope, curve = 0.0, np.zeros(len(b)), np.zeros(len(b))
            for lot in (lot for batch in batches for lot in zip(*batch.columns)):
                at, sizes, won, offset = (np.frombuffer(values.as_buffer(), kind) for values, kind in zip(lot, (np.int32, np.int32, np.int8, np.float64)))
                entry = np.repeat(np.arange(len(sizes)), sizes)
                odds = offset + np.bincount(entry, b[at], len(sizes))
                total += np.logaddexp(0, np.where(won == 1, -odds, odds)).sum()
                chance = 1 / (1 + np.exp(-odds))
                slope += np.bincount(at, (chance - won)[entry], len(b))
                curve += np.bincount(at, (chance * (1 - chance))[entry], len(b))
            # the last place holds the loss itself
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(b) + 1), "slope": np.append(slope, total), "curve": np.append(curve, 0.0)})

        sums = lots.mapInArrow(summed, "place long, slope double, curve double").groupBy("place").agg(F.sum("slope"), F.sum("curve")).toPandas()
        slope, curve = sums.sort_values("place").iloc[:, 1:].to_numpy().T if len(sums) else np.zeros((2, len(b) + 1))
        return slope[-1], slope[:-1], curve[:-1]

    found = minimised(loss, len(places)) if len(places) else np.zeros(0)
    fitted = [(r.format, int(r.pokemon_id), int(r.n), float(ratio)) for r, ratio in zip(used.rename(columns={"count": "n"}).itertuples(), np.exp(found))]
    return entries.sparkSession.createDataFrame(fitted, "format string, pokemon_id int, entries long, odds_ratio double")
