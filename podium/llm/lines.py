"""Line de-duplication: delete later copies of line runs that the corpus repeats.

The corpus is one sequence of line ids with a separator after every document.
Prefix doubling ranks the suffixes of this sequence by their first 1, 2, 4, ...
lines, for as long as such prefixes repeat. Suffixes that share a prefix form
an interval of the suffix array; from the ranks, intervals are split off from the
longest prefixes down to single lines, until each knows the exact length of its
common prefix. An interval is known by its first place and that length, so no
order is needed between the suffixes in it. Where the first place of an
interval differs from that of the interval around it, a maximal run starts that
stands earlier in the corpus, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.frequent import join_frequent
from podium.llm.quality import SPACE, SPACES, let
from podium.llm.storage import written

#: The least number of words in a repeated run.
LEAST_WORDS = 5
#: The place of the interval around all others, whose suffixes share nothing.
ROOT = -1


def _ranked(places: DataFrame, key: list[str]) -> DataFrame:
    """(place, rank): equal keys have equal ranks, the first place of the key. Keys that stand once are left out."""
    repeated = written(places.groupBy(*key).agg(F.min("place").alias("rank"), F.count("*").alias("n")).where("n > 1"))
    return written(join_frequent(places, repeated, key).select("place", "rank"))


def prefix_ranks(lines: DataFrame) -> list[DataFrame]:
    """Ranks by the first 1, 2, 4, ... lines from each place on, up to the longest that repeat.

    ``lines`` has place and line_id, and no row for separators.
    """
    levels = [_ranked(lines, ["line_id"])]
    while not levels[-1].isEmpty():
        size = 1 << len(levels) - 1
        following = levels[-1].select((F.col("place") - size).alias("place"), F.col("rank").alias("next"))
        levels.append(_ranked(written(levels[-1].withColumnRenamed("rank", "own").join(following, "place")), ["own", "next"]))
    return levels[:-1]


def repeated_runs(lines: DataFrame) -> DataFrame:
    """(place, length): the longest run from each place on that also starts at an earlier place.

    ``lines`` has place, which counts on within a document and skips at least one
    number between documents, and line_id. Places without such a run are left out.
    """
    levels = prefix_ranks(lines)
    # suffixes and intervals by their first place, in the interval (parent, shared) around them
    inner = lines.sparkSession.createDataFrame([], "place long, parent long, shared long")
    for level in reversed(range(len(levels))):
        size, ranks = 1 << level, levels[level]
        new = ranks if level == len(levels) - 1 else ranks.join(levels[level + 1], "place", "left_anti")
        inner = inner.union(new.select("place", F.lit(ROOT).cast("long"), F.lit(0).cast("long")))
        # those that go on alike for ``size`` more lines form an interval of their own
        ahead = ranks.select(F.col("place").alias("at"), "rank")
        going_on = written(inner.withColumn("at", F.col("place") + F.col("shared")).join(ahead, "at", "left").drop("at"))
        key = ["parent", "shared", "rank"]
        alike = written(going_on.where("rank is not null").groupBy(*key).agg(F.min("place").alias("first"), F.count("*").alias("n")))
        joined = join_frequent(going_on, alike.withColumn("first", F.when(F.col("n") > 1, F.col("first"))), key)
        inner = written(
            going_on.where("rank is null").drop("rank")
            .union(joined.select("place", F.coalesce("first", "parent"), F.col("shared") + F.when(F.col("first").isNull(), 0).otherwise(size)))
            .union(alike.where("n > 1").select("first", "parent", "shared"))
        )
    return inner.where((F.col("parent") != ROOT) & (F.col("parent") < F.col("place"))).select("place", F.col("shared").alias("length"))


def _later_copies(lines: DataFrame, least_words: int) -> DataFrame:
    """(document, deleted): the numbers of all lines in later copies of runs of ``least_words`` words or more.

    ``lines`` has document, line, line_id, place and before, the words before the
    line in its document; the last row of each document is its separator.
    """
    runs = repeated_runs(lines.where("line_id is not null").select("place", "line_id"))
    ends = lines.select(F.col("place").alias("end"), F.col("before").alias("words"))
    long_enough = (
        runs.join(lines.select("document", "line", "place", "before"), "place")
        .withColumn("end", F.col("place") + F.col("length"))
        .join(ends, "end")
        .where(F.col("words") - F.col("before") >= least_words)
        .select("document", "line", (F.col("line") + F.col("length")).cast("int").alias("until"))
    )
    # runs overlap: each adds the lines that none before it has reached
    earlier = Window.partitionBy("document").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return (
        long_enough.withColumn("line", F.greatest("line", F.max("until").over(earlier)))
        .where("line < until")
        .groupBy("document")
        .agg(F.flatten(F.collect_list(F.sequence("line", F.col("until") - 1))).alias("deleted"))
    )


def deduplicated(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete every later copy of repeated line runs from ``text`` and add n_lines and n_deleted.

    Documents are ordered by doc_id, a missing one first, then by a checksum of
    the text. Lines end with a newline and count when they have a word; lines
    without words stay, unless nothing else is left of the text, which is then
    empty. A null text stays null. Rows equal in doc_id and text count as one
    document and keep the same lines. Other columns pass through; columns named
    n_lines or n_deleted are replaced.
    """
    documents = documents.drop("n_lines", "n_deleted")
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_id"))
    split = F.split("text", "\n")
    counted = F.filter(split, lambda line: F.btrim(line, F.lit(SPACES)) != "")
    hashed = F.transform(
        counted,
        lambda line: F.struct(
            F.struct(F.xxhash64(line).alias("a"), F.crc32(line).alias("b")).alias("line_id"),
            F.size(F.array_remove(F.split(line, SPACE), "")).alias("n_words"),
        ),
    )
    once = documents.select(key.alias("document"), hashed.alias("lines")).groupBy("document").agg(F.first("lines").alias("lines"))
    before = Window.partitionBy("document").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = written(
        once.repartitionByRange("document")
        .select("document", F.posexplode(F.concat("lines", F.array(F.lit(None)))).alias("line", "own"))
        .withColumn("before", F.coalesce(F.sum("own.n_words").over(before), F.lit(0)))
        .select("document", "line", "own.line_id", "before", F.monotonically_increasing_id().alias("place"))
    )
    deleted = _later_copies(lines, least_words).withColumnRenamed("deleted", "_deleted")

    def kept(lines: Column) -> Column:
        """Number the lines that have words, and leave out the deleted ones."""
        numbers = F.transform(lines, lambda line, i: F.when(F.btrim(line, F.lit(SPACES)) != "", i))
        gone = let(F.array_compact(numbers), lambda worded: F.transform("_deleted", lambda n: F.get(worded, n)))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("n_deleted") == 0, F.col("text")).when(F.col("n_deleted") == F.col("n_lines"), "").otherwise(let(split, kept))
    return (
        documents.withColumn("_key", key)
        .join(deleted.withColumnRenamed("document", "_key"), "_key", "left")
        .withColumn("n_lines", F.coalesce(F.size(counted), F.lit(0)).cast("long"))
        .withColumn("n_deleted", F.greatest(F.size("_deleted"), F.lit(0)).cast("long"))
        .withColumn("text", text)
        .select(*documents.columns, "n_lines", "n_deleted")
    )
