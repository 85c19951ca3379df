"""Quality rules: a table of thresholds compiled into one projection over the texts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words.
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of the languages in the corpus; running text has plenty of them.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be",
    "der die und in den von zu das mit sich des auf ist im dem",
    "de la le et les des en un du une que est pour qui dans",
    "de la que el en y a los del se las por un para con",
)


class Rule(NamedTuple):
    """A text fails when the metric lies outside the bounds; None leaves a side open."""

    name: str
    metric: str
    least: float | None
    most: float | None


#: A metric is a SQL expression over the measures that ``measured`` adds.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.1),
    Rule("stop_words", "n_stop_words / n_words", 0.04, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.3),
    Rule("repeated_words", "n_repeat_words / n_words", None, 0.3),
)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it many times."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text has twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["window"] == F.get(ordered, j)["window"], F.lit(False))

        again = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
        places = F.flatten(F.transform(again, lambda i: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: F.get(ordered, i)["at"] + k)))
        return F.size(F.array_distinct(places))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at")))
        # few texts repeat a window, and only they need the windows in order
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(F.sort_array(placed), covered))

    return F.when(F.size(words) < 3, 0).otherwise(let(windows, count)).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """Add the measures the rules use: n_words, word_chars, n_symbols, n_stop_words, n_lines, n_dup_lines, n_repeat_words.

    A null text measures as an empty one. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    stop_words = F.array(*map(F.lit, sorted({word for line in STOP_WORDS for word in line.split()})))
    return (
        documents.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda word: F.array_contains(stop_words, F.lower(word)))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
    )


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules a measured text fails; a text without words fails none of them."""

    def outside(rule: Rule) -> Column:
        metric = F.expr(rule.metric.replace(" / ", " / nullif(") + ", 0)")
        bounds = [metric < rule.least] if rule.least is not None else []
        bounds += [metric > rule.most] if rule.most is not None else []
        found = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        return F.when(found, F.lit(rule.name))

    return F.array_compact(F.array(*map(outside, rules)))


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and judge it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or more than half of them in repeated windows),
    kept and failed (the names of the rules that the text fails). Repeated rows
    are judged each on their own.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured(documents.select("doc_id", "text"))
        .withColumns({"base_failed": base_failed, "failed": failed_rules(rules)})
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed",
        )
    )
