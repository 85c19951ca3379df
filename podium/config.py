"""Scoring configuration.

Everything the leaderboard needs to know about a competition lives in one
frozen object, so a different competition (or a different reading of the
rules) is a different ``ScoringConfig`` rather than different code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ruleset label printed on an event page -> format era of that ruleset.
# Labels are compared exactly (case, spaces and punctuation count).
RULESET_FORMATS: tuple[tuple[str, str], ...] = (
    ("VGC 2010", "gen_4"),
    ("VGC 2011", "gen_5"),
    ("VGC 2012", "gen_5"),
    ("VGC 2013", "gen_5"),
    ("VGC 2014", "gen_6"),
    ("VGC 2015", "gen_6"),
    ("VGC 2016", "gen_6"),
    ("VGC 2017", "gen_7"),
    ("VGC 2018", "gen_7"),
    ("Sun Series", "gen_7"),
    ("Moon Series", "gen_7"),
    ("Ultra Series", "gen_7"),
    ("VGC 2020", "gen_8"),
    ("VGC 2022", "gen_8"),
    ("Scarlet & Violet - Regulation A", "gen_9"),
    ("Scarlet & Violet - Regulation B", "gen_9"),
    ("Scarlet & Violet - Regulation C", "gen_9"),
    ("Scarlet & Violet - Regulation D", "gen_9"),
    ("Scarlet & Violet - Regulation E", "gen_9"),
    ("Scarlet & Violet - Regulation F", "gen_9"),
    ("Scarlet & Violet - Regulation G", "gen_9"),
    ("Scarlet & Violet - Regulation H", "gen_9"),
)

# Event tiers, in the order their keywords are tried against the lower-cased
# event name; a name holding none of them is 'other'.
TIER_KEYWORDS: tuple[str, ...] = ("world", "international", "national", "regional", "special")
OTHER_TIER = "other"

# Placement buckets and their points (winner 1st, runner-up 2nd, top8 up to 8th).
PLACEMENT_POINTS: tuple[tuple[str, int], ...] = (
    ("winner", 7),
    ("runner-up", 4),
    ("top8", 1),
    ("other", 0),
)

# Inclusive upper species number of generations 1 to 8; anything higher is 9.
GENERATION_BOUNDS: tuple[int, ...] = (151, 251, 386, 493, 649, 721, 809, 905)

WIN_COLUMNS: tuple[str, ...] = (
    "times_won_world",
    "times_won_international",
    "times_won_national",
    "times_won_regional",
    "times_won_other",
)


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and lookup tables of one scoring preset.

    ``tier_weights`` gives the multiplier per event tier; tiers not listed,
    and events of unknown tier, get ``default_weight``. ``win_columns`` maps
    a tier to the ranking column that counts its wins; tiers not listed (and
    events of unknown tier) count in no column. The longevity bonus is
    ``1 + longevity / 10``, computed exactly in tenths.
    """

    name: str
    tier_weights: tuple[tuple[str, int], ...]
    default_weight: int
    placement_points: tuple[tuple[str, int], ...]
    win_columns: tuple[tuple[str, str], ...]
    tier_keywords: tuple[str, ...] = TIER_KEYWORDS
    ruleset_formats: tuple[tuple[str, str], ...] = RULESET_FORMATS
    generation_bounds: tuple[int, ...] = GENERATION_BOUNDS
    top_placement: int = 8


# The weights the leaderboard has always been computed with. International
# wins land in times_won_national and national wins in
# times_won_international; the published leaderboard carries that swap.
AS_CODED = ScoringConfig(
    name="as_coded",
    tier_weights=(("world", 5), ("international", 3), ("national", 2)),
    default_weight=1,
    placement_points=PLACEMENT_POINTS,
    win_columns=(
        ("world", "times_won_world"),
        ("international", "times_won_national"),
        ("national", "times_won_international"),
        ("regional", "times_won_regional"),
        ("special", "times_won_other"),
        ("other", "times_won_other"),
    ),
)

# The weights of the written scoring notes, with each tier's wins in the
# column of its own name.
AS_DOCUMENTED = ScoringConfig(
    name="as_documented",
    tier_weights=(("world", 5), ("international", 4), ("national", 3), ("regional", 2)),
    default_weight=1,
    placement_points=PLACEMENT_POINTS,
    win_columns=(
        ("world", "times_won_world"),
        ("international", "times_won_international"),
        ("national", "times_won_national"),
        ("regional", "times_won_regional"),
        ("special", "times_won_other"),
        ("other", "times_won_other"),
    ),
)

PRESETS: dict[str, ScoringConfig] = {AS_CODED.name: AS_CODED, AS_DOCUMENTED.name: AS_DOCUMENTED}


def preset(name: str) -> ScoringConfig:
    """Return the preset called ``name`` ('as_coded' or 'as_documented')."""
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown scoring preset {name!r}; choose one of {sorted(PRESETS)}") from None
