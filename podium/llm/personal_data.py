"""Personal data: detect identifiers, and sanitise the terms that reveal them.

Identifiers are found by their form. The corpus then tells which terms near
them give them away: by how much knowing the term raises the probability of the
identifier, in relation to all that there is to know about it (pointwise mutual
information over information content). Wherever it stands in any text, a term at
or above the upper threshold is removed, and one between both thresholds is
replaced by its kind.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.quality import SPACE, let
from podium.llm.storage import stored


class Kind(NamedTuple):
    name: str
    #: Text that every match contains; texts without it are not searched.
    needs: str
    #: Possessive and anchored so that a search takes time in proportion to the text.
    pattern: str


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]"),
)
TERM = "term"

#: Words on either side of an identifier that may reveal it, and the characters searched for them.
NEAR_WORDS = 5
NEAR_CHARS = 100
#: A term counts as evidence in so many different surroundings of one identifier or more.
LEAST_SUPPORT = 3
GENERALISE = 0.8
REMOVE = 0.95
#: Up to so many candidate terms are sent to all executors; more are joined by a shuffle.
FEW_TERMS = 10_000

_BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def totals_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    An array can only grow by being copied, so the totals are built in blocks of
    about the square root of the array's size, and the blocks are then joined.
    """
    none = F.array().cast("array<int>")

    def running(some: Column) -> Column:
        state = F.struct(F.lit(0).alias("sum"), none.alias("before"))
        add = lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["before"], F.array(done["sum"])).alias("before"))
        return F.aggregate(some, state, add)

    def joined(blocks: Column) -> Column:
        offsets = running(F.transform(blocks, lambda block: block["sum"]))["before"]
        return let(offsets, lambda offsets: F.flatten(F.transform(blocks, lambda block, i: F.transform(block["before"], lambda n: n + F.get(offsets, i)))))

    size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), size - 1), lambda i: running(F.slice(numbers, i * size + 1, size)))
    return F.when(F.size(numbers) > 0, let(blocks, joined)).otherwise(none)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches in order, as structs of start, end (characters from 0, end exclusive) and value."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def placed(found: Column, between: Column) -> Column:
        sizes = F.transform(found, lambda value, i: F.length(F.get(between, i)) + F.length(value))

        def place(before: Column) -> Column:
            start = lambda i: F.get(before, i) + F.length(F.get(between, i))
            return F.transform(found, lambda value, i: F.struct(start(i).alias("start"), (start(i) + F.length(value)).alias("end"), value.alias("value")))

        return let(sizes, lambda sizes: let(totals_before(sizes), place))

    return let(
        found, lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda between: placed(found, between)))
    )


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """All identifiers as structs of kind (its number in ``KINDS``), start, end and value, by kind and start."""
    none = F.array().cast("array<struct<kind: int, start: int, end: int, value: string>>")

    def of_kind(number: int, kind: Kind) -> Column:
        valid = F.filter(matches(text, kind.pattern), lambda m: _valid(kind.name, m["value"]))
        marked = F.transform(
            valid, lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))
        )
        return F.coalesce(F.when(F.contains(text, F.lit(kind.needs)), marked), none)

    return F.concat(*(of_kind(number, kind) for number, kind in enumerate(KINDS)))


def _terms_near(documents: DataFrame) -> DataFrame:
    """The words around each identifier: document, entity, context (its checksum), term, start and end."""
    word = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]+(?![^\x20\x09-\x0D])"
    each = documents.where(F.size("base") > 0).select("document", "text", "base", F.explode("base").alias("own"))
    before = F.greatest(F.col("own.start") - NEAR_CHARS, F.lit(0))
    # one character more on the cut side tells whether the first or last word is whole
    left = F.substr("text", before + 1, F.col("own.start") - before)
    right = F.substr("text", F.col("own.end") + 1, F.lit(NEAR_CHARS))

    def shifted(found: Column, by: Column) -> Column:
        return F.transform(found, lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), F.lower(m["value"]).alias("term")))

    whole_left = F.filter(shifted(matches(left, word), before), lambda m: (m["start"] > before) | (before == 0))
    whole_right = F.filter(
        shifted(matches(right, word), F.col("own.end")), lambda m: (m["start"] > F.col("own.end")) & ((m["end"] < F.col("own.end") + NEAR_CHARS) | (m["end"] == F.length("text")))
    )
    none = F.array().cast("array<struct<start: int, end: int, term: string>>")
    near = F.concat(
        F.coalesce(F.slice(F.reverse(whole_left), 1, NEAR_WORDS), none), F.coalesce(F.slice(whole_right, 1, NEAR_WORDS), none)
    )
    free = F.filter(near, lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return (
        each.select("document", F.struct("own.kind", "own.value").alias("entity"), free.alias("near"))
        .withColumn("context", F.xxhash64(F.transform("near", lambda m: m["term"])))
        .select("document", "entity", "context", F.inline("near"))
    )


def revealing_terms(documents: DataFrame, near: DataFrame) -> DataFrame:
    """(entity, term, disclosure) for terms that reveal an identifier by ``GENERALISE`` or more.

    Disclosure is 1 when the term stands with the identifier only, and 0 when it
    tells nothing. Equal surroundings, as in copies of a text, count once.
    """
    together = near.groupBy("entity", "term").agg(F.countDistinct("context").alias("together")).where(F.col("together") >= LEAST_SUPPORT)
    together = stored(together)
    wanted = together.select("term").distinct()
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), SPACE))).alias("term"))
    if wanted.count() <= FEW_TERMS:
        words = words.join(F.broadcast(wanted), "term", "left_semi")
    of_term = words.groupBy("term").agg(F.count("*").alias("texts"))
    of_entity = near.groupBy("entity").agg(F.countDistinct("context").alias("contexts"))
    total = F.lit(documents.count())
    share = F.least(F.lit(1.0), F.col("together") / F.col("texts"))
    information = F.log(total / F.col("contexts"))
    return (
        together.join(of_term, "term")
        .join(of_entity, "entity")
        .withColumn("disclosure", 1 + F.log(share) / F.nullif(information, F.lit(0.0)))
        .where(F.col("disclosure") >= GENERALISE)
        .select("entity", "term", "disclosure")
    )


def _terms_in(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """(document, words): the revealing terms of each text as it spells them, with their disclosure."""
    revealing = stored(revealing.groupBy("term").agg(F.max("disclosure").alias("disclosure")))
    words = texts.select("document", F.explode(F.array_distinct(F.split("text", SPACE))).alias("word")).withColumn("term", F.lower("word"))
    found = words.join(F.broadcast(revealing) if revealing.count() <= FEW_TERMS else revealing, "term")
    return found.groupBy("document").agg(F.collect_set(F.struct("word", "disclosure")).alias("words"))


def _places(text: Column, words: Column, base: Column) -> Column:
    """Where the given words stand in the text outside identifiers, as spans."""
    quoted = F.transform(words, lambda w: F.concat(F.lit(r"\Q"), F.replace(w["word"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    free = F.filter(matches(text, pattern), lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))

    def span(m: Column) -> Column:
        disclosure = F.get(F.filter(words, lambda w: w["word"] == m["value"]), F.lit(0))["disclosure"]
        return F.struct(F.lit(len(KINDS)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), disclosure.alias("disclosure"))

    return F.transform(free, span)


def found_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of (doc_id, text) and other columns: structs of kind, start, end and disclosure, by kind and start.

    Kinds below ``len(KINDS)`` are identifiers, the next one revealing terms,
    which are marked in every text, with the most that they disclose.
    Rows equal in doc_id and text have equal spans. A null text is searched as
    an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.withColumns({"document": F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_id")), "text": text}).withColumn("base", identifiers(F.col("text")))
    near = stored(_terms_near(keyed))
    revealing = revealing_terms(documents.select(text.alias("text")), near)
    terms = _terms_in(keyed.select("document", "text"), revealing)
    none = F.array().cast("array<struct<kind: int, start: int, end: int, disclosure: double>>")
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(1.0).alias("disclosure")))
    return (
        keyed.join(terms, "document", "left")
        .withColumn("spans", F.concat(base, F.coalesce(F.when(F.col("words").isNotNull(), _places(F.col("text"), F.col("words"), F.col("base"))), none)))
        .select(*documents.columns, "spans")
    )


def sanitised(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text``: identifiers by their kind, terms by their kind or nothing.

    Where spans overlap, the one that starts first counts. A null text stays
    null; columns other than text pass through.
    """
    names = F.array(*(F.lit(f"[{kind.name}]") for kind in KINDS))
    found = found_personal_data(documents.select("doc_id", "text", F.struct(*documents.columns).alias("row"))).withColumn("text", F.coalesce("text", F.lit("")))

    def replace(done: Column, span: Column) -> Column:
        general = F.when(F.substr("text", span["start"] + 1, span["end"] - span["start"]).rlike("[0-9]"), "[number]").otherwise("[word]")
        new = F.coalesce(F.get(names, span["kind"]), F.when(span["disclosure"] < REMOVE, general), F.lit(""))
        added = F.concat(done["text"], F.substr("text", done["end"] + 1, span["start"] - done["end"]), new)
        return F.when(span["start"] < done["end"], done).otherwise(F.struct(added.alias("text"), span["end"].alias("end")))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"], s["disclosure"])))
    spans = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["disclosure"].alias("disclosure")))
    done = F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), replace, lambda d: F.concat(d["text"], F.substr("text", d["end"] + 1, F.length("text"))))
    text = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(done)
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Count and list the personal data of each document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (checksum of the
    list of identifiers) and spans (kind:start:end of all spans, by kind and start,
    comma-joined; revealing terms come last, as `term`).
    """
    names = F.array(*(F.lit(kind.name) for kind in KINDS), F.lit(TERM))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number].name}")

    counts = map(count, range(len(KINDS)))
    found = found_personal_data(documents.select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
