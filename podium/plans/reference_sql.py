"""Plain SQL statements of what the jobs compute, for cross-checking them.

Each constant is one standalone SQL query over the input tables
(``tournament_index``, ``event_rulesets``, ``event_standings``, ``species``,
``crawl_pages``) registered as views. They are written in the DuckDB dialect,
independently of the Spark plans: name matching, for instance, tests the
prefix/suffix conditions directly on every (name, species) pair instead of
expanding word runs, and keep-first de-duplication uses a window. Tests run
them with DuckDB and compare their rows with the jobs' results.
"""

from __future__ import annotations

from podium.config import AS_CODED, AS_DOCUMENTED, RULESET_FORMATS, ScoringConfig, WIN_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FORMAT_ROWS = ", ".join(f"({_quote(label)}, {_quote(fmt)})" for label, fmt in RULESET_FORMATS)

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trimmed(x: str) -> str:
    return _TRIM.format(x=x)


# Standings rows: explode, drop "" members, keep the first per key in page order.
_STANDINGS_CTES = f"""
members AS (
    SELECT event_id, row_pos,
           CAST(unnest(CASE WHEN team IS NULL OR len(team) = 0 THEN [NULL::BIGINT]
                            ELSE range(len(team)) END) AS INTEGER) AS slot_pos,
           placement, player, country,
           unnest(CASE WHEN team IS NULL OR len(team) = 0 THEN [NULL::VARCHAR] ELSE team END) AS member
    FROM event_standings
),
kept AS (SELECT * FROM members WHERE member IS DISTINCT FROM ''),
firsts AS (
    SELECT event_id, placement, player AS player_name, country AS player_country, member AS pokemon_name,
           row_number() OVER (PARTITION BY event_id, placement, player, member ORDER BY row_pos, slot_pos) AS rn
    FROM kept
),
standings_text AS (
    SELECT event_id, placement, player_name, player_country, pokemon_name FROM firsts WHERE rn = 1
),
standings AS (
    SELECT event_id, CAST({_trimmed("placement")} AS INTEGER) AS placement,
           player_name, player_country, pokemon_name
    FROM standings_text
)"""

_TOURNAMENT_CTES = f"""
formats(ruleset, format) AS (VALUES {_FORMAT_ROWS}),
with_ruleset AS (
    SELECT t.*, r.ruleset FROM tournament_index t LEFT JOIN event_rulesets r ON t.event_id = r.event_id
),
tournaments AS (
    SELECT w.event_id, w.event_date, w.event_country, w.event_name,
           CAST({_trimmed("w.num_players")} AS INTEGER) AS num_players, w.winner, f.format
    FROM with_ruleset w JOIN formats f ON f.ruleset = w.ruleset
    WHERE w.ruleset <> ''
)"""

_CATALOG_CTES = """
catalog AS (SELECT pokemon_id, name AS pokemon_name, type_1, type_2, img_url FROM species)"""

def _matches(raw: str, species: str) -> str:
    return (
        f"({raw} = {species} OR ends_with({raw}, ' ' || {species}) "
        f"OR starts_with({raw}, {species} || ' '))"
    )


def _values(rows) -> str:
    """A VALUES list of (text or number, ...) rows."""
    return "VALUES " + ", ".join("(" + ", ".join(_quote(x) if isinstance(x, str) else str(x) for x in row) + ")" for row in rows)


def facts(cfg: ScoringConfig) -> str:
    """The clean tables, one row per appearance with all that it is worth, and one row per scored name.

    Tiers, placement bands and generations are small tables that the facts are joined to.
    """
    columns = dict(cfg.win_columns)
    weights = dict(cfg.tier_weights)
    tiers = [(tier, n, weights.get(tier, cfg.default_weight), columns[tier]) for n, tier in enumerate([*cfg.tier_keywords, "other"])]
    points = dict(cfg.placement_points)
    ranges = [("winner", 1, 1), ("runner-up", 2, 2), ("top8", 3, 8), ("top8", -(2**31), 0), ("other", 9, 2**31 - 1)]
    bands = [(band, low, high, points.get(band, 0)) for band, low, high in ranges]
    won = ", ".join(f"count(*) FILTER (WHERE placement = 1 AND wins = '{c}') AS {c}" for c in WIN_COLUMNS)
    return f"""WITH {_STANDINGS_CTES},
{_TOURNAMENT_CTES},
{_CATALOG_CTES},
tier_words(event_type, priority, weight, wins) AS ({_values(tiers)}),
bands(placement_type, low, high, points) AS ({_values(bands)}),
generations(last_id) AS ({_values((n,) for n in cfg.generation_bounds)}),
events AS (
    SELECT t.event_id, t.format, coalesce(arg_min(w.event_type, w.priority), 'other') AS event_type
    FROM tournaments t LEFT JOIN tier_words w ON contains(lower(t.event_name), w.event_type) GROUP BY t.event_id, t.format
),
appearances AS (
    SELECT s.*, b.placement_type, e.event_type, e.format, b.points * coalesce(w.weight, {cfg.default_weight}) AS worth, w.wins
    FROM standings s
    JOIN bands b ON s.placement BETWEEN b.low AND b.high
    LEFT JOIN events e ON e.event_id = s.event_id
    LEFT JOIN tier_words w ON w.event_type = e.event_type
),
names AS (
    SELECT pokemon_name, count(DISTINCT format) FILTER (WHERE placement <= 8) AS longevity,
           CAST(sum(worth) * (10 + count(DISTINCT format) FILTER (WHERE placement <= 8)) / 10.0 AS DECIMAL(20, 2)) AS greatness_metric,
           {won}
    FROM appearances WHERE pokemon_name IS NOT NULL GROUP BY pokemon_name HAVING min(placement) <= 8
)
"""


def ranking(cfg: ScoringConfig) -> str:
    """The ranking in one aggregation over the names that credit each species."""
    won = ", ".join(f"CAST(sum(n.{c}) AS BIGINT) AS {c}" for c in WIN_COLUMNS)
    return f"""{facts(cfg)}
SELECT c.pokemon_id, c.pokemon_name, c.type_1, c.type_2,
       CAST(sum(n.greatness_metric * greatest(1, (SELECT count(*) FROM catalog k WHERE k.pokemon_name = n.pokemon_name)))
            AS DECIMAL(20, 2)) AS greatness_metric,
       CAST(1 + (SELECT count(*) FROM generations g WHERE g.last_id < c.pokemon_id) AS INTEGER) AS gen,
       max(n.longevity) AS longevity, {won}, c.img_url
FROM catalog c JOIN names n ON {_matches("n.pokemon_name", "c.pokemon_name")}
WHERE c.pokemon_id IS NOT NULL
GROUP BY c.pokemon_id, c.pokemon_name, c.type_1, c.type_2, c.img_url
ORDER BY greatness_metric DESC, c.pokemon_id"""


_CODED = facts(AS_CODED)

# --- cleaning ----------------------------------------------------------------

EXPLODE_TEAM = f"WITH {_STANDINGS_CTES} SELECT event_id, row_pos, slot_pos, placement, player, country, member FROM members"
DROP_BLANK_MEMBERS = f"WITH {_STANDINGS_CTES} SELECT event_id, row_pos, slot_pos, placement, player, country, member FROM kept"
SELECT_RENAME = (
    f"WITH {_STANDINGS_CTES} SELECT event_id, placement, player AS player_name, country AS player_country, "
    "member AS pokemon_name FROM kept"
)
DEDUPE_KEEP_FIRST = f"WITH {_STANDINGS_CTES} SELECT * FROM standings_text"
ATTACH_RULESET = f"WITH {_TOURNAMENT_CTES} SELECT * FROM with_ruleset"
DROP_BLANK_RULESETS = f"WITH {_TOURNAMENT_CTES} SELECT * FROM with_ruleset WHERE ruleset <> ''"
MAP_RULESET = (
    f"WITH {_TOURNAMENT_CTES} SELECT r.event_id, r.ruleset, f.format FROM event_rulesets r "
    "JOIN formats f ON f.ruleset = r.ruleset WHERE r.ruleset <> ''"
)
EVENT_URLS = (
    "SELECT event_id, 'https://results.example/events/' || CAST(event_id AS VARCHAR) || '/' AS url "
    "FROM tournament_index"
)
CLEAN_TOURNAMENTS = f"WITH {_TOURNAMENT_CTES} SELECT * FROM tournaments"
CLEAN_CATALOG = f"WITH {_CATALOG_CTES} SELECT * FROM catalog ORDER BY pokemon_id"
STANDINGS_TABLE = f"WITH {_STANDINGS_CTES} SELECT * FROM standings"
KEY_VIOLATIONS = (
    f"WITH {_STANDINGS_CTES} SELECT event_id, placement, player_name, pokemon_name, count(*) AS n "
    "FROM standings GROUP BY event_id, placement, player_name, pokemon_name "
    "HAVING count(*) > 1 OR bool_or(event_id IS NULL OR placement IS NULL OR player_name IS NULL "
    "OR pokemon_name IS NULL)"
)
_NOT_INT = "NOT coalesce(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL, FALSE)"
CONFORM_SCHEMA = (
    "SELECT 'tournament_index' AS table_name, 'num_players' AS column_name, event_id, "
    "CAST(NULL AS INTEGER) AS row_pos, num_players AS value FROM tournament_index WHERE "
    + _NOT_INT.format(t=_trimmed("num_players"))
    + " UNION ALL SELECT 'event_standings', 'placement', event_id, row_pos, placement FROM event_standings WHERE "
    + _NOT_INT.format(t=_trimmed("placement"))
)

# --- scoring steps -----------------------------------------------------------------

CLASSIFY_TIER = f"""WITH tier_words(event_type, priority) AS ({_values((t, n) for n, t in enumerate(AS_CODED.tier_keywords))})
SELECT t.event_id, t.event_name, coalesce(arg_min(w.event_type, w.priority), 'other') AS event_type
FROM tournament_index t LEFT JOIN tier_words w ON contains(lower(t.event_name), w.event_type) GROUP BY t.event_id, t.event_name"""
BUCKET_PLACEMENT = f"{_CODED} SELECT event_id, placement, player_name, pokemon_name, placement_type FROM appearances"
JOIN_STANDINGS_TOURNAMENTS = (
    f"{_CODED} SELECT event_id, placement, player_name, pokemon_name, placement_type, event_type, format FROM appearances"
)
APPEARANCE_COUNTS = f"""{_CODED}
SELECT a.pokemon_name, a.placement_type, a.event_type, a.format, n.longevity, count(*) AS n
FROM appearances a LEFT JOIN names n ON n.pokemon_name = a.pokemon_name GROUP BY ALL"""
DROP_UNSCORED = f"{_CODED} SELECT pokemon_name, greatness_metric, longevity FROM names"
WINS_BY_TIER = f"""{_CODED}
SELECT pokemon_name, event_type, count(*) AS times_won FROM appearances WHERE placement = 1 GROUP BY pokemon_name, event_type"""
AFFIX_NAME_JOIN = f"""{_CODED},
raw_names AS (SELECT DISTINCT pokemon_name AS raw_name FROM standings WHERE pokemon_name IS NOT NULL)
SELECT r.raw_name, c.pokemon_id, c.pokemon_name AS species_name
FROM raw_names r LEFT JOIN catalog c ON c.pokemon_name IS NOT NULL AND {_matches("r.raw_name", "c.pokemon_name")}"""
BUCKET_GENERATION = f"""{_CODED}
SELECT pokemon_id, CAST(1 + (SELECT count(*) FROM generations g WHERE g.last_id < pokemon_id) AS INTEGER) AS gen FROM catalog"""

# --- the ranking ----------------------------------------------------------------

SPECIES_RANKING = ranking(AS_CODED)
SPECIES_RANKING_DOCUMENTED = ranking(AS_DOCUMENTED)

# Appending the clean tournaments twice keeps every row twice.
TOURNAMENTS_TWICE = (
    f"WITH {_TOURNAMENT_CTES} SELECT * FROM tournaments UNION ALL "
    f"SELECT * FROM (WITH {_TOURNAMENT_CTES} SELECT * FROM tournaments)"
)

# --- usage statistics and reports ------------------------------------------------------

_REPORT_CTES = f"""{_CODED},
name_matches AS (
    SELECT r.raw_name, c.pokemon_id
    FROM (SELECT DISTINCT pokemon_name AS raw_name FROM standings WHERE pokemon_name IS NOT NULL) r
    JOIN catalog c ON c.pokemon_name IS NOT NULL AND {_matches("r.raw_name", "c.pokemon_name")}
),
entry_rows AS (
    SELECT format, event_id, player_name, pokemon_name, placement FROM appearances WHERE format IS NOT NULL
),
entries AS (
    SELECT format, count(*) AS entries
    FROM (SELECT DISTINCT format, event_id, player_name FROM entry_rows) GROUP BY format
),
credits AS (
    SELECT DISTINCT e.format, e.event_id, e.player_name, m.pokemon_id
    FROM entry_rows e JOIN name_matches m ON e.pokemon_name = m.raw_name
),
usage AS (SELECT format, pokemon_id, count(*) AS "using" FROM credits GROUP BY format, pokemon_id),
usage_share AS (
    SELECT u.format, u.pokemon_id, u."using", t.entries,
           CAST(u."using" AS DOUBLE) / t.entries AS usage_share
    FROM usage u JOIN entries t ON u.format = t.format
),
name_rows AS (SELECT pokemon_name, count(*) AS k FROM catalog WHERE pokemon_name IS NOT NULL GROUP BY pokemon_name)
"""

SPECIES_USAGE_SHARE_BY_FORMAT = f"{_REPORT_CTES} SELECT * FROM usage_share"
TOP_SPECIES_PER_FORMAT = f"""{_REPORT_CTES}
SELECT r.format, CAST(r.rank AS INTEGER) AS rank, r.pokemon_id, c.pokemon_name, r."using", r.usage_share
FROM (SELECT *, rank() OVER (PARTITION BY format ORDER BY "using" DESC) AS rank FROM usage_share) r
LEFT JOIN catalog c ON r.pokemon_id = c.pokemon_id
WHERE r.rank <= 10"""
SPECIES_PAIR_COOCCURRENCE = f"""{_REPORT_CTES},
together AS (
    SELECT a.format, a.pokemon_id AS pokemon_id_a, b.pokemon_id AS pokemon_id_b, count(*) AS together
    FROM credits a JOIN credits b
      ON a.format = b.format AND a.event_id = b.event_id AND a.player_name = b.player_name
     AND a.pokemon_id < b.pokemon_id
    GROUP BY a.format, a.pokemon_id, b.pokemon_id
    HAVING count(*) >= 20
)
SELECT t.format, t.pokemon_id_a, t.pokemon_id_b, t.together,
       CAST(t.together AS DOUBLE) * ua.entries / (CAST(ua."using" AS DOUBLE) * ub."using") AS lift
FROM together t
JOIN usage_share ua ON ua.format = t.format AND ua.pokemon_id = t.pokemon_id_a
JOIN usage_share ub ON ub.format = t.format AND ub.pokemon_id = t.pokemon_id_b"""
EVENT_SIZE_MISMATCH = f"""{_REPORT_CTES}
SELECT t.event_id, t.num_players AS printed, CAST(coalesce(l.listed, 0) AS BIGINT) AS listed
FROM tournaments t
LEFT JOIN (SELECT event_id, count(DISTINCT player_name) AS listed FROM standings GROUP BY event_id) l
  ON t.event_id = l.event_id
WHERE t.num_players <> coalesce(l.listed, 0)"""
WINNER_MISMATCH = f"""
WITH firsts AS (
    SELECT event_id, list_sort(list(DISTINCT player)) AS first_players FROM event_standings
    WHERE regexp_full_match({_trimmed("placement")}, '[+-]?[0-9]+')
      AND TRY_CAST({_trimmed("placement")} AS INTEGER) = 1
    GROUP BY event_id
)
SELECT t.event_id, t.winner, coalesce(f.first_players, []::VARCHAR[]) AS first_players
FROM tournament_index t LEFT JOIN firsts f ON t.event_id = f.event_id
WHERE NOT coalesce(list_contains(f.first_players, t.winner), FALSE)"""
UNMATCHED_TEAM_NAMES = f"""{_REPORT_CTES}
SELECT s.pokemon_name, s.greatness_metric, s.longevity FROM names s
WHERE NOT EXISTS (
    SELECT 1 FROM catalog c WHERE c.pokemon_name IS NOT NULL AND {_matches("s.pokemon_name", "c.pokemon_name")}
)"""
MULTI_SPECIES_NAMES = f"""{_REPORT_CTES}
SELECT raw_name, count(*) AS n_species, list_sort(list(pokemon_id)) AS pokemon_ids
FROM name_matches GROUP BY raw_name HAVING count(*) >= 2"""
ORPHAN_STANDINGS = f"""{_REPORT_CTES}
SELECT s.event_id, count(*) AS n_rows,
       CAST(sum(CASE WHEN s.placement = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_winner_rows,
       s.event_id IN (SELECT event_id FROM tournament_index) AS has_index_row
FROM standings s
WHERE s.event_id NOT IN (SELECT event_id FROM tournaments)
GROUP BY s.event_id"""
CATALOG_DUPLICATE_NAMES = f"""WITH {_CATALOG_CTES}
SELECT pokemon_name, count(*) AS n, list_sort(list(pokemon_id)) AS pokemon_ids
FROM catalog WHERE pokemon_name IS NOT NULL GROUP BY pokemon_name HAVING count(*) >= 2"""
SPECIES_CREDIT_BREAKDOWN = f"""{_REPORT_CTES}
SELECT m.pokemon_id, s.pokemon_name AS raw_name,
       CAST(s.greatness_metric * greatest(coalesce(n.k, 0), 1) AS DECIMAL(20, 2)) AS contribution,
       s.longevity
FROM names s
JOIN name_matches m ON s.pokemon_name = m.raw_name
LEFT JOIN name_rows n ON n.pokemon_name = s.pokemon_name"""
SPECIES_APPEARANCES_BY_FORMAT = f"""{_REPORT_CTES}
SELECT m.pokemon_id, e.format, count(*) AS appearances,
       CAST(count(*) FILTER (WHERE e.placement <= 8) AS BIGINT) AS top8_appearances
FROM entry_rows e JOIN name_matches m ON e.pokemon_name = m.raw_name
GROUP BY m.pokemon_id, e.format"""


def _ranked(cfg: ScoringConfig, tag: str) -> str:
    wins = ", ".join(f"{c} AS {tag}_{c}" for c in WIN_COLUMNS)
    return (
        f"(SELECT pokemon_id, greatness_metric AS greatness_{tag}, "
        f"CAST(row_number() OVER (ORDER BY greatness_metric DESC, pokemon_id) AS INTEGER) AS rank_{tag}, {wins} "
        f"FROM ({ranking(cfg)}))"
    )


LEADERBOARD_PRESET_DIFF = (
    "SELECT coalesce(a.pokemon_id, b.pokemon_id) AS pokemon_id, a.greatness_coded, b.greatness_documented, "
    "a.rank_coded, b.rank_documented, ("
    + " OR ".join(f"a.coded_{c} IS DISTINCT FROM b.documented_{c}" for c in WIN_COLUMNS)
    + f") AS wins_changed FROM {_ranked(AS_CODED, 'coded')} a FULL JOIN {_ranked(AS_DOCUMENTED, 'documented')} b "
    "ON a.pokemon_id = b.pokemon_id"
)

# --- fetched pages ------------------------------------------------------------------

_KIND_CASE = r"""CASE WHEN starts_with(url, 'https://results.example/events/?') THEN 'index'
         WHEN regexp_full_match(url, 'https://results\.example/events/[0-9]+/') THEN 'detail'
         WHEN starts_with(url, 'https://species.example/list/') THEN 'species' END"""

PAGE_SCAN = f"""
SELECT url, {_KIND_CASE} AS kind, timezone('UTC', fetched_at) AS fetched_at, html
FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS rn
    FROM crawl_pages WHERE status = 200 AND html IS NOT NULL
) WHERE rn = 1"""
PAGES_TO_REFETCH = f"""
SELECT url, {_KIND_CASE} AS kind, count(*) AS attempts, timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM crawl_pages GROUP BY url
HAVING NOT coalesce(bool_or(status = 200 AND html IS NOT NULL), FALSE)"""
ID_FROM_URL = r"""
SELECT DISTINCT url, CAST(regexp_extract(url, '([0-9]+)/$', 1) AS BIGINT) AS event_id
FROM crawl_pages WHERE regexp_full_match(url, 'https://results\.example/events/[0-9]+/')"""

PLAYER_RESULTS = f"""{_CODED},
entries AS (
    SELECT s.event_id, s.player_name, min(s.placement) AS placement, any_value(t.format) AS format
    FROM standings s LEFT JOIN tournaments t ON s.event_id = t.event_id
    GROUP BY s.event_id, s.player_name
)
SELECT player_name, count(*) AS events,
       CAST(sum(CASE WHEN placement = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN placement <= 8 THEN 1 ELSE 0 END) AS BIGINT) AS top8,
       min(placement) AS best_placement, count(DISTINCT format) AS formats
FROM entries GROUP BY player_name"""
