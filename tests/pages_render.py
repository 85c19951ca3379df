"""Render extracted tables back into the page shapes of the two sites (test helper)."""

from __future__ import annotations

import datetime as dt
from html import escape

from podium import schemas

FETCHED = dt.datetime(2026, 12, 1)


def _e(value) -> str:
    return escape("" if value is None else str(value), quote=True)


def render_crawl(spark, extracts, rows_per_index_page: int = 100):
    """One crawl row per page: index pages, one detail page per event, one species page."""
    index = sorted(extracts.tournament_index.collect(), key=lambda r: r.event_id)
    rulesets = {r.event_id: r.ruleset for r in extracts.event_rulesets.collect()}
    standings: dict[int, list] = {}
    for r in sorted(extracts.event_standings.collect(), key=lambda r: (r.event_id, r.row_pos)):
        standings.setdefault(r.event_id, []).append(r)
    pages = []
    for start in range(0, len(index), rows_per_index_page):
        body = "".join(
            f"<tr><td>{_e(t.event_date)}</td><td><span title=\"{_e(t.event_country)}\"></span></td>"
            f"<td><a href=\"/{t.event_id}\">{_e(t.event_name)}</a></td><td>{_e(t.num_players)}</td>"
            f"<td>{_e(t.winner)}</td></tr>\n"
            for t in index[start : start + rows_per_index_page]
        )
        html = f'<table class="table striped"><thead><tr><th>Date</th></tr></thead><tbody>\n{body}</tbody></table>'
        pages.append((f"https://results.example/events/?page={start // rows_per_index_page + 1}", FETCHED, 200, html))
    for event_id in sorted({t.event_id for t in index} | set(standings)):
        rows = "".join(
            f"<tr><td>{_e(s.placement)}</td><td>{_e(s.player)}</td>"
            f"<td><span class=\"flag\" title=\"{_e(s.country)}\"></span></td><td class=\"team\">"
            + "".join(f"<span title=\"{_e(m)}\"></span>" for m in (s.team or []))
            + "</td><td><a href=\"/decks\">list</a></td></tr>\n"
            for s in standings.get(event_id, [])
        )
        html = (
            f'<div class="infobox-text">players <a href="/f">{_e(rulesets.get(event_id, ""))}</a></div>'
            f'<!-- standings --><table class="table standings"><tbody>\n{rows}</tbody></table>'
        )
        pages.append((f"https://results.example/events/{event_id}/", FETCHED, 200, html))
    species = "".join(
        f"<tr><td>#{s.pokemon_id:04d}</td><td><img alt=\"\" src=\"{_e(s.img_url)}\"></td><td>{_e(s.name)}</td>"
        f"<td>{_e(s.type_1)}</td>" + (f"<td>{_e(s.type_2)}</td>" if s.type_2 is not None else "") + "</tr>\n"
        for s in extracts.species.collect()
    )
    pages.append(("https://species.example/list/0", FETCHED, 200, f"<table><tr><th>#</th></tr>\n{species}</table>"))
    return spark.createDataFrame(pages, schemas.CRAWL_PAGES)
