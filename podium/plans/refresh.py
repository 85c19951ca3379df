"""Validated full refresh of the stored tables.

A refresh first writes every new table beside the current one, which computes
each table exactly once and evaluates every strict cast, so a bad value stops
the run here. The primary keys are then checked on what was written, and only
when all tables pass does the store switch to them. A failed run therefore leaves the
previous tables as they were, and a rerun on the same input writes the same
contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from podium import schemas
from podium.config import AS_CODED, ScoringConfig
from podium.operators.clean import clean_catalog, clean_standings, clean_tournaments, standings_table
from podium.operators.quality import assert_keys
from podium.sinks.store import TableStore, ensure_checkpoint_dir
from podium.sources.extracts import Extracts


@dataclass(frozen=True)
class BaseTables:
    tournaments: DataFrame
    standings: DataFrame
    catalog: DataFrame


def clean_extracts(extracts: Extracts, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    """The three clean tables as lazy DataFrames (nothing validated yet)."""
    return BaseTables(
        tournaments=clean_tournaments(extracts.tournament_index, extracts.event_rulesets, cfg),
        standings=clean_standings(extracts.event_standings),
        catalog=clean_catalog(extracts.species),
    )


def tables_to_load(extracts: Extracts, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    """The three tables as a refresh builds them: standings de-duplicated and key-flagged at once."""
    return BaseTables(
        tournaments=clean_tournaments(extracts.tournament_index, extracts.event_rulesets, cfg),
        standings=standings_table(extracts.event_standings),
        catalog=clean_catalog(extracts.species),
    )


def materialise(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute each table once into the checkpoint folder, cutting its lineage."""
    out = {}
    for name, df in tables.items():
        ensure_checkpoint_dir(df.sparkSession)
        out[name] = df.checkpoint(eager=True)
    return out


def publish(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    already_staged: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Stage and validate all tables, then switch to them together; returns them read back.

    Tables named in ``already_staged`` are results of ``store.stage``, or of
    ``store.stage_changed``, whose other rows were validated before.
    """
    try:
        staged = {name: df if name in already_staged else store.stage(name, df) for name, df in tables.items()}
        assert_keys({name: (staged[name], keys[name]) for name in staged if name in keys})
    except Exception:
        store.discard()
        raise
    store.switch(staged)
    return {name: store.read(name) for name in staged}


BASE_KEYS = {
    "tournaments": schemas.TOURNAMENTS_KEY,
    "standings": schemas.STANDINGS_KEY,
    "catalog": schemas.CATALOG_KEY,
}


def refresh_base_tables(store: TableStore, tables: BaseTables) -> BaseTables:
    """Validated overwrite of tournaments, standings and catalog."""
    written = publish(
        store,
        {"tournaments": tables.tournaments, "standings": tables.standings, "catalog": tables.catalog},
        BASE_KEYS,
    )
    return BaseTables(written["tournaments"], written["standings"], written["catalog"])


def load_extracts(store: TableStore, extracts: Extracts, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    """Full refresh of the base tables from the extracted tables."""
    return refresh_base_tables(store, tables_to_load(extracts, cfg))
