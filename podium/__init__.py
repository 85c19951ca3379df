"""podium: competition-results analytics on Spark.

Turns fetched result pages (or tables already extracted from them) into clean
tournaments, standings and catalog tables, and ranks catalog species by the
weighted tournament results of the team members that name them.

Subpackages:

- ``sources``    readers for the extracted tables and for fetched HTML pages
- ``functions``  Column helpers (strict integer parsing, tiers, placements, ...)
- ``operators``  DataFrame -> DataFrame steps (cleaning, quality, scoring, matching)
- ``plans``      end-to-end jobs (ingest, full refresh, leaderboard, upsert)
- ``sinks``      Parquet, catalog and JDBC table stores
- ``streaming``  Structured Streaming ingest of pages as they arrive
"""

from podium.config import AS_CODED, AS_DOCUMENTED, PRESETS, ScoringConfig

__all__ = ["AS_CODED", "AS_DOCUMENTED", "PRESETS", "ScoringConfig"]
