"""Document fingerprints: one-permutation MinHash with densified bins and packed low-order bits.

All shingles of a text are hashed once. The top bits of a hash choose its bin
and each bin keeps its smallest hash. An empty bin borrows the value of the
first filled bin on a probing sequence of its own, which is the same for all
texts. The fingerprint is the lowest byte of every bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.quality import SPACE, let

SHINGLE_WORDS = 5
#: Bins; a power of two. The error of a likeness is about 0.5 / sqrt(BINS) at most.
BINS = 128
#: Low-order bits kept of each bin, and how often they agree by chance.
BITS = 8
CHANCE = 2.0**-BITS
#: Probes of an empty bin before it ranks all filled bins instead.
PROBES = 12

_SHIFT = 64 - (BINS.bit_length() - 1)
#: The largest hash of a bin marks it as empty.
_EMPTY = (1 << _SHIFT) - 1


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words, lower-cased; a shorter text is one run, an empty one has none."""
    words = F.array_remove(F.split(F.lower(text), SPACE), "")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE_WORDS))))

    return let(words, lambda words: F.when(F.size(words) > 0, runs(words)))


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, in the order of the bins' signed top bits."""
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), _SHIFT) + F.lit(_EMPTY))

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (F.shiftright(h, _SHIFT) != F.shiftright(F.get(ordered, F.greatest(i - 1, F.lit(0))), _SHIFT)))

    return let(F.sort_array(F.concat(hashes, marks)), least)


def _densified(bins: Column) -> Column:
    """Fill every empty bin from a filled one; at least one bin is filled."""

    def value(h: Column) -> Column:
        return F.when(h.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, h)

    def ranked(j: Column) -> Column:
        filled = F.filter(bins, lambda h: h.bitwiseAND(F.lit(_EMPTY)) != _EMPTY)
        return F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(j, F.shiftright(h, _SHIFT)).alias("rank"), h.alias("h"))))["h"]

    def borrowed(j: Column) -> Column:
        probes = (value(F.get(bins, F.pmod(F.hash(j, F.lit(t)), F.lit(BINS)))) for t in range(PROBES))
        return F.coalesce(*probes, ranked(j))

    return F.transform(bins, lambda h, j: F.coalesce(value(h), borrowed(j)))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint in hexadecimal digits; that of a text without words is empty."""

    def packed(hashes: Column) -> Column:
        values = let(_bins(hashes), _densified)
        return F.array_join(F.transform(values, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit((1 << BITS) - 1))), BITS // 4, "0")), "")

    return F.coalesce(let(shingle_hashes(text), lambda hashes: F.when(hashes.isNotNull(), packed(hashes))), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Estimate the similarity of two texts from their fingerprints, less what agrees by chance."""
    digits = BITS // 4
    same = F.filter(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda i: F.substr(one, i * digits + 1, F.lit(digits)) == F.substr(other, i * digits + 1, F.lit(digits)),
    )
    estimate = (F.size(same) / BINS - CHANCE) / (1 - CHANCE)
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.greatest(estimate, F.lit(0.0)))


def with_next(documents: DataFrame) -> DataFrame:
    """Pair every row with the next one by descending doc_id, and the last row with the first.

    Adds the next row as a struct column ``next``. Rows are sorted in as many
    ranges as the session has shuffle partitions. The row that opens a range is
    copied to the end of the range before it, so that no range has to be looked
    up from another. Rows with equal doc_ids follow each other in the order of
    their other columns' hash; those without a doc_id come last.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    known = F.col("doc_id").isNotNull()
    cuts, most = documents.agg(F.percentile_approx("doc_id", shares, 10 * ranges), F.max("doc_id")).first()
    cuts = sorted(set(cuts or []))
    listed = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    # range 0 has the smallest ids and, after them, the rows without one
    own = F.when(known, F.size(F.filter(listed, lambda cut: cut < F.col("doc_id")))).otherwise(0)
    opens = F.array_contains(listed, F.col("doc_id")) if cuts else F.lit(False)
    first = known & (F.col("doc_id") == F.lit(most)) if most is not None else F.lit(True)
    copies = F.array(
        F.struct(own.alias("range"), F.lit(0).alias("copy")),
        F.when(opens, F.struct((own + 1).alias("range"), F.lit(1).alias("copy"))),
        F.when(first, F.struct(F.lit(0).alias("range"), F.lit(2).alias("copy"))),
    )
    columns = documents.columns
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    return (
        documents.withColumn("_at", F.explode(F.array_compact(copies)))
        .withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where("_at.copy = 0")
        .drop("_at")
    )


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose second half comes from the next document.

    The last floor(n_chars / 2) characters are replaced by the first as many of
    the next text by descending doc_id (all of it if it is shorter). Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the edited text and to the next document). A null
    text is an empty one; equal texts have equal fingerprints.
    """
    prints = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next.text", F.lit(1), half))
    return (
        with_next(prints)
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next"), edited.alias("edited"))
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        )
    )
