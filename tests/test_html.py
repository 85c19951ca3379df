"""Parsing rules of fetched pages and the extraction jobs over them.

The pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from podium import schemas
from podium.sources import html_dom
from podium.sources import pages as P

INDEX = (
    '<table class="table striped"><thead><tr><th>Date</th></tr></thead><tbody>\n'
    '<tr><td>1 Aug 14</td><td><span title="Peru"></span></td><td><a href="/1">World Championships</a></td>'
    "<td>64</td><td>p1</td></tr>\n</tbody></table>"
)
DETAIL = (
    '<div class="infobox-text">64 players <a href="#">Scarlet &amp; Violet - Regulation H</a></div>'
    '<table class="table"><tbody>\n'
    '<tr><td>1</td><td>p1</td><td><span title="Chile"></span></td><td><span title="Arbo"></span>'
    '<span title="Brix"></span><span title=""></span></td><td>ignored</td></tr>\n</tbody></table>'
)
SPECIES = (
    "<table><tr><th>No.</th></tr>\n"
    '<tr><td>#0151</td><td><img src="151.png"></td><td>Arbo</td><td>Grass\n</td></tr>\n'
    '<tr><td>#0152</td><td><img src="152.png"></td><td>Brix</td><td>Rock</td><td>Fire</td></tr>\n'
    '<tr><td>#????</td><td><img src="x.png"></td><td>Unknown</td><td>Rock</td></tr>\n'
    '<tr><td>#0386</td><td><img src="386.png"></td><td>Coro</td><td>Water</td></tr>\n'
    "</table>\n<table><tr><td>navigation</td></tr><tr><td>not a species</td></tr></table>"
)
T0 = dt.datetime(2026, 12, 1)


def _crawl(spark, rows):
    return spark.createDataFrame(rows, schemas.CRAWL_PAGES)


def _parsed(spark, rows):
    return P.parse_pages(P.page_scan(_crawl(spark, rows)))


def test_class_must_be_a_whole_token():
    assert html_dom.parse('<div class="table-wide"></div>').find_class("table") is None
    assert html_dom.parse('<div class="x table"></div>').find_class("table").tag == "div"


def test_text_skips_comments_scripts_and_decodes_entities():
    root = html_dom.parse("<td>a<!-- c --><script>s()</script><style>.x{}</style>&amp;&#x27;b\n</td>")
    assert root.find("td").text() == "a&'b\n"


def test_no_closing_td_is_implied():
    root = html_dom.parse("<tr><td>a<td>b</tr>")
    tds = root.find("tr").find_all("td")
    assert [td.text() for td in tds] == ["ab", "b"]


def test_void_elements_close_themselves():
    root = html_dom.parse('<td><img src="a.png"><span title="t">x</span></td>')
    cell = html_dom.cell(root.find("td"))
    assert cell == {"text": "x", "span_titles": ["t"], "href": None, "img_src": "a.png"}


def test_page_scan_keeps_latest_usable_fetch(spark):
    url = "https://results.example/events/5/"
    rows = [
        (url, T0, 200, "old"),
        (url, T0 + dt.timedelta(days=1), 200, "new"),
        (url, T0 + dt.timedelta(days=2), 503, "error"),
        (url, T0 + dt.timedelta(days=3), 200, None),
        ("https://species.example/list/0", T0, 404, None),
        ("https://other.example/", T0, 200, "x"),
    ]
    got = sorted((r.url, r.kind, r.html) for r in P.page_scan(_crawl(spark, rows)).collect())
    assert got == [("https://other.example/", None, "x"), (url, "detail", "new")]
    refetch = P.pages_to_refetch(_crawl(spark, rows)).collect()
    assert [(r.url, r.kind, r.attempts) for r in refetch] == [("https://species.example/list/0", "species", 1)]


def test_index_detail_and_species_extraction(spark):
    rows = [
        ("https://results.example/events/?page=1", T0, 200, INDEX),
        ("https://results.example/events/1/", T0, 200, DETAIL),
        ("https://species.example/list/0", T0, 200, SPECIES),
    ]
    parsed = _parsed(spark, rows)
    assert [tuple(r) for r in P.extract_tournaments(parsed).collect()] == [
        (1, "1 Aug 14", "Peru", "World Championships", "64", "p1")
    ]
    assert [tuple(r) for r in P.extract_ruleset(parsed).collect()] == [(1, "Scarlet & Violet - Regulation H")]
    assert [tuple(r) for r in P.extract_standings(parsed).collect()] == [
        (1, "1", "p1", "Chile", ["Arbo", "Brix", ""], 0)
    ]
    assert [tuple(r) for r in P.extract_catalog(parsed).collect()] == [
        (151, "Arbo", "Grass", None, "151.png"),
        (152, "Brix", "Rock", "Fire", "152.png"),
    ]


def test_species_name_keeps_newline_type_loses_it(spark):
    page = '<table><tr><th>#</th></tr><tr><td>#0001</td><td><img src="1.png"></td><td>Arbo\n</td><td>Gr\nass\n</td></tr></table>'
    parsed = _parsed(spark, [("https://species.example/list/1", T0, 200, page)])
    assert [tuple(r) for r in P.extract_catalog(parsed).collect()] == [(1, "Arbo\n", "Grass", None, "1.png")]


@pytest.mark.parametrize(
    "body",
    [
        '<table class="table"><tr><td>1</td></tr></table>',
        '<table class="table"><tbody><tr><td>1</td><td>p</td><td><span title="C"></span></td><td></td></tr></tbody></table>',
        '<table class="table"><tbody><tr><td>1</td><td>p</td><td>no flag</td><td></td><td></td></tr></tbody></table>',
    ],
)
def test_malformed_detail_pages_name_the_url(spark, body):
    url = "https://results.example/events/77/"
    parsed = _parsed(spark, [(url, T0, 200, '<div class="infobox-text"><a>VGC 2014</a></div>' + body)])
    with pytest.raises(PySparkException, match="events/77/"):
        P.extract_standings(parsed).collect()


def test_empty_tbody_gives_no_rows(spark):
    url = "https://results.example/events/8/"
    page = '<div class="infobox-text"><a>VGC 2014</a></div><table class="table"><tbody></tbody></table>'
    assert P.extract_standings(_parsed(spark, [(url, T0, 200, page)])).count() == 0


@pytest.mark.parametrize("href", ["/12/", "/x", None])
def test_bad_event_links_fail(spark, href):
    link = f'<a href="{href}">Cup</a>' if href else "<a>Cup</a>"
    page = (
        '<table class="table"><tbody><tr><td>d</td><td><span title="P"></span></td>'
        f"<td>{link}</td><td>8</td><td>w</td></tr></tbody></table>"
    )
    parsed = _parsed(spark, [("https://results.example/events/?page=3", T0, 200, page)])
    with pytest.raises(PySparkException, match="page=3 row 0"):
        P.extract_tournaments(parsed).collect()


def test_detail_ids_from_urls(spark):
    rows = [
        ("https://results.example/events/12/", T0, 404, None),
        ("https://results.example/events/12/", T0, 200, "x"),
        ("https://results.example/events/?page=2", T0, 200, "x"),
    ]
    got = [tuple(r) for r in P.id_from_url(_crawl(spark, rows)).collect()]
    assert got == [("https://results.example/events/12/", 12)]


def test_missing_detail_pages_are_named(spark, tmp_store):
    from podium.operators.quality import ValidationError
    from podium.plans.crawl import ingest_crawl

    index = INDEX.replace("</tbody>", INDEX.split("<tbody>\n")[1].split("\n</tbody>")[0].replace('"/1"', '"/2"') + "\n</tbody>")
    rows = [
        ("https://results.example/events/?page=1", T0, 200, index),
        ("https://results.example/events/1/", T0, 200, DETAIL),
        ("https://results.example/events/2/", T0, 503, None),
    ]
    crawl = _crawl(spark, rows)
    chosen = P.page_scan(crawl)
    missing = P.missing_detail_pages(P.extract_tournaments(P.parse_pages(chosen)), chosen).collect()
    assert [tuple(r) for r in missing] == [(2, "https://results.example/events/2/")]
    with pytest.raises(ValidationError, match="events/2/"):
        ingest_crawl(tmp_store, crawl)


def test_union_keeps_both_batches_and_duplicates(spark):
    from podium.operators import clean

    old = spark.createDataFrame([(1, "1", "p", "X", ["Arbo"], 0), (1, "1", "p", "X", ["Arbo"], 0)], schemas.EVENT_STANDINGS)
    parsed = _parsed(spark, [("https://results.example/events/1/", T0, 200, DETAIL)])
    new = P.extract_standings(parsed)
    rows = clean.union_standings(old, new).collect()
    assert len(rows) == 3 and sum(1 for r in rows if r.country == "X") == 2
    empty = spark.createDataFrame([], schemas.EVENT_STANDINGS)
    assert clean.union_standings(empty, empty).count() == 0


def test_parsed_pages_are_handed_on_before_the_batch_ends():
    long_page = "<p>" + "x" * 2**20
    pages = [{"url": f"u{i}", "kind": "detail", "fetched_at": None, "html": html} for i, html in enumerate([long_page, "", None, long_page, ""])]
    parsed = list(P._parse_batches(iter([pa.RecordBatch.from_pylist(pages)])))
    assert [lot.column("url").to_pylist() for lot in parsed] == [["u0"], ["u1", "u2", "u3"], ["u4"]]
