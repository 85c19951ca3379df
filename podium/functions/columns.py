"""Column helpers shared by the operators.

Each helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.config import ScoringConfig

_PLAIN_INTEGER = r"^\s*[+-]?[0-9]+\s*$"

DETAIL_URL_PREFIX = "https://results.example/events/"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Integer value of a text after trimming surrounding white space.

    Accepts an optional sign and leading zeros; anything else, and values out
    of ``int`` range, give NULL.
    """
    return F.when(col(c).rlike(_PLAIN_INTEGER), col(c).try_cast("int"))


def parse_long(c: str | Column) -> Column:
    return F.when(col(c).rlike(_PLAIN_INTEGER), col(c).try_cast("bigint"))


def fail_if(condition: Column, message: Column, value: Column) -> Column:
    """``value``, but stop the job with ``message`` on any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(message)).otherwise(value)


def place(where: Column | None) -> Column:
    """The end of a failure message that names where the value stands, if that is known."""
    return F.lit("") if where is None else F.coalesce(F.concat(F.lit(" in "), where), F.lit(""))


def not_an_integer(source: str, what: str, where: Column | None = None) -> Column:
    """The failure message for a text that should be an integer."""
    return F.concat(F.lit(f"{what}: not an integer: '"), F.coalesce(col(source), F.lit("NULL")), F.lit("'"), place(where))


def event_url(event_id: str | Column = "event_id") -> Column:
    """URL of an event's detail page."""
    return F.concat(F.lit(DETAIL_URL_PREFIX), col(event_id).cast("string"), F.lit("/"))


def with_strict_int(
    df: DataFrame, source: str, target: str, what: str, where: Column | None = None, unless: Column | None = None
) -> DataFrame:
    """``df`` plus ``target`` = integer of the text column ``source``; bad text stops the job, naming ``where``.

    The text is parsed once, in its own projection, and only then checked, so
    the parse is not repeated for the check. The optimizer drops the check with
    the column where a caller doesn't use it. With ``unless`` it always runs:
    that is a condition no row of ``df`` meets, on the column by which rows were
    left out before, and keeps the check above the step that left them out.
    """
    parsed = f"_{target}_parsed"
    typed = (
        df.withColumn(parsed, parse_int(source))
        .withColumn(
            target,
            fail_if(
                F.col(parsed).isNull(),
                not_an_integer(source, what, where),
                F.col(parsed),
            ),
        )
        .drop(parsed)
    )
    return typed if unless is None else typed.where(F.when(unless, True).otherwise(F.col(target).isNotNull()))


def not_equal_null_safe(c: str | Column, value: str) -> Column:
    """True unless the column equals ``value`` exactly; NULL counts as different."""
    return ~col(c).eqNullSafe(F.lit(value))


def map_literal(pairs: Iterable[tuple[object, object]]) -> Column:
    items = []
    for k, v in pairs:
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup_or_fail(c: str | Column, pairs: Sequence[tuple[str, str]], what: str, where: Column | None = None) -> Column:
    """Exact lookup of ``c`` in a constant table; an unknown or NULL key stops the job."""
    found = F.try_element_at(map_literal(pairs), col(c))
    return fail_if(
        found.isNull(),
        F.concat(F.lit(f"unknown {what}: '"), F.coalesce(col(c), F.lit("NULL")), F.lit("'"), place(where)),
        found,
    )


def tier_of(name: str | Column, cfg: ScoringConfig) -> Column:
    """First tier keyword found in the lower-cased name, else 'other' (also for NULL)."""
    lowered = F.lower(col(name))
    out = None
    for keyword in cfg.tier_keywords:
        cond = lowered.contains(keyword)
        out = F.when(cond, F.lit(keyword)) if out is None else out.when(cond, F.lit(keyword))
    return out.otherwise(F.lit("other"))


def placement_type_of(placement: str | Column, cfg: ScoringConfig) -> Column:
    """winner for 1, runner-up for 2, top8 for any other value up to 8, else other."""
    p = col(placement)
    return (
        F.when(p == 1, F.lit("winner"))
        .when(p == 2, F.lit("runner-up"))
        .when(p <= cfg.top_placement, F.lit("top8"))
        .otherwise(F.lit("other"))
    )


def tier_weight_of(tier: str | Column, cfg: ScoringConfig) -> Column:
    t = col(tier)
    out = F.coalesce(F.try_element_at(map_literal(cfg.tier_weights), t), F.lit(cfg.default_weight))
    return F.when(t.isNull(), F.lit(cfg.default_weight)).otherwise(out).cast("int")


def placement_points_of(placement_type: str | Column, cfg: ScoringConfig) -> Column:
    pt = col(placement_type)
    out = F.coalesce(F.try_element_at(map_literal(cfg.placement_points), pt), F.lit(0))
    return F.when(pt.isNull(), F.lit(0)).otherwise(out).cast("int")


def appearance_points_of(tier: str | Column, placement: str | Column, cfg: ScoringConfig) -> Column:
    """What one appearance is worth before the longevity bonus: tier weight x placement points."""
    return tier_weight_of(tier, cfg).cast("bigint") * placement_points_of(placement_type_of(placement, cfg), cfg)


def generation_of(pokemon_id: str | Column, cfg: ScoringConfig) -> Column:
    """Generation by inclusive upper bounds; above the last bound is the next one."""
    pid = col(pokemon_id)
    out = F.when(pid.isNull(), F.lit(None).cast("int"))
    for gen, bound in enumerate(cfg.generation_bounds, start=1):
        out = out.when(pid <= bound, F.lit(gen))
    return out.otherwise(F.lit(len(cfg.generation_bounds) + 1)).cast("int")


def tenths_to_score(tenths: str | Column) -> Column:
    """A score held as an exact count of tenths, as decimal(20,2)."""
    return (col(tenths).cast("decimal(20,0)") / F.lit(10)).cast("decimal(20,2)")


def last_path_segment(url: str | Column) -> Column:
    return F.regexp_extract(col(url), r"([^/]*)$", 1)


def detail_event_id(url: str | Column) -> Column:
    """Event id of a detail-page URL: the integer between its last two '/'."""
    return parse_long(F.regexp_extract(col(url), r"([^/]*)/[^/]*$", 1))
