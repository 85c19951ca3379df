"""Fetched HTML pages -> the extracted tables.

A crawl is a table of fetches (url, fetched_at, status, html). ``page_scan``
keeps the latest successful fetch of each URL and tags its page kind from the
URL. ``parse_pages`` then parses every page exactly once in Python workers
(``mapInArrow``, one Arrow batch of pages at a time) into generic cells; all
field extraction, validation and positional logic after that is Spark
expressions.

Malformed pages stop the job with a message naming the URL (and row): the
checks are filters that raise, so they run whatever columns a caller keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from podium import schemas
from podium.functions.columns import detail_event_id, event_url, last_path_segment, parse_int, parse_long
from podium.sources import html_dom

# URL layout of the two sites.
INDEX_PREFIX = "https://results.example/events/?"
DETAIL_PATTERN = r"^https://results\.example/events/[0-9]+/$"
SPECIES_PREFIX = "https://species.example/list/"


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Read a crawl table with its declared schema."""
    return spark.read.schema(schemas.CRAWL_PAGES).parquet(path)


def page_kind(url: str | Column = "url") -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return (
        F.when(u.startswith(INDEX_PREFIX), F.lit("index"))
        .when(u.rlike(DETAIL_PATTERN), F.lit("detail"))
        .when(u.startswith(SPECIES_PREFIX), F.lit("species"))
    )


def usable(crawl: DataFrame) -> DataFrame:
    return crawl.where((F.col("status") == 200) & F.col("html").isNotNull())


def page_scan(crawl: DataFrame) -> DataFrame:
    """The latest successful fetch (status 200, some html) of each URL, with its kind.

    Only successful fetches are ranked, and the row_number() = 1 filter lets
    Spark drop older snapshots within each task before the shuffle.
    """
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("html").desc())
    return (
        usable(crawl)
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("url", page_kind("url").alias("kind"), "fetched_at", "html")
    )


def pages_to_refetch(crawl: DataFrame) -> DataFrame:
    """URLs none of whose fetches is usable, with attempts and the last fetch time."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    return (
        crawl.groupBy("url")
        .agg(
            F.max(F.coalesce(ok, F.lit(False))).alias("_ok"),
            F.count(F.lit(1)).alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(~F.col("_ok"))
        .select("url", page_kind("url").alias("kind"), "attempts", "last_fetched_at")
    )


def id_from_url(crawl: DataFrame) -> DataFrame:
    """Distinct detail-page URLs with the event id between their last two '/'."""
    return (
        crawl.select("url")
        .where(F.col("url").rlike(DETAIL_PATTERN))
        .distinct()
        .select("url", detail_event_id("url").alias("event_id"))
    )


# --- parsing --------------------------------------------------------------------

ROW = T.StructType([T.StructField("row_pos", T.IntegerType()), T.StructField("cells", T.ArrayType(schemas.CELL))])

PARSED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("table_rows", T.ArrayType(ROW)),
        T.StructField("table_error", T.StringType()),
        T.StructField("ruleset", T.StringType()),
        T.StructField("ruleset_error", T.StringType()),
        T.StructField("list_tables", T.ArrayType(T.ArrayType(T.ArrayType(schemas.CELL)))),
    ]
)


#: Characters of HTML after which a worker hands on what it has parsed.
PARSED_AT_ONCE = 1 << 20


def _parsed_page(kind: str | None, html: str) -> dict:
    """The last five columns of ``PARSED`` for one page."""
    root = html_dom.parse(html)
    rows = err = rules = rules_err = tables = None
    if kind in ("index", "detail"):
        rows, err = html_dom.results_table_rows(root)
    if kind == "detail":
        rules, rules_err = html_dom.infobox_link_text(root)
    if kind == "species":
        tables = html_dom.list_tables(root)
    return {"table_rows": rows, "table_error": err, "ruleset": rules, "ruleset_error": rules_err, "list_tables": tables}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages one by one; parsed cells take many times the memory of their HTML."""
    out_schema = to_arrow_schema(PARSED)
    for batch in batches:
        kinds, pages = batch.column("kind"), batch.column("html")
        start, size, parsed = 0, 0, []
        for end in range(1, batch.num_rows + 1):
            html = pages[end - 1].as_py() or ""
            parsed.append(_parsed_page(kinds[end - 1].as_py(), html))
            size += len(html)
            if size >= PARSED_AT_ONCE or end == batch.num_rows:
                given = batch.slice(start, end - start)
                arrays = [given.column("url"), given.column("kind"), given.column("fetched_at")]
                arrays += [pa.array([page[f.name] for page in parsed], type=out_schema.field(f.name).type) for f in PARSED.fields[3:]]
                start, size, parsed = end, 0, []
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def _ship_parser() -> None:
    """Send the parser's code with the task instead of importing it on executors.

    Executors then need neither this package installed nor a particular
    working directory.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(html_dom)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once: results-table rows, ruleset link, species list tables.

    Input batches to the Python workers are capped in bytes by
    ``spark.sql.execution.arrow.maxBytesPerBatch``, and parsed pages are handed on
    after ``PARSED_AT_ONCE`` characters, so a worker holds one input batch and
    few parsed pages.
    """
    _ship_parser()
    return pages.select("url", "kind", "fetched_at", "html").mapInArrow(_parse_batches, PARSED)


# --- extraction ----------------------------------------------------------------------


def guard(df: DataFrame, problem: Column, where: Column) -> DataFrame:
    """Stop the job on the first row with a non-NULL ``problem``, naming ``where``."""
    msg = F.concat(problem, F.lit(" in "), where)
    return df.where(F.when(problem.isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))


def html_table_rows(parsed: DataFrame) -> DataFrame:
    """url, row_pos, cells for every row of the results table of index and detail pages."""
    pages = guard(
        parsed.where(F.col("kind").isin("index", "detail")),
        F.col("table_error"),
        F.col("url"),
    )
    return pages.select("url", F.explode("table_rows").alias("r")).select(
        "url", F.col("r.row_pos").alias("row_pos"), F.col("r.cells").alias("cells")
    )


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def row_label() -> Column:
    """The page and position of a parsed row."""
    return F.concat(F.col("url"), F.lit(" row "), F.col("row_pos").cast("string"))


def _country(cell: int) -> Column:
    return F.get(_cell(cell).getField("span_titles"), 0)


def _linked_event() -> Column:
    return parse_long(last_path_segment(_cell(2).getField("href")))


def index_row_problem() -> Column:
    """What keeps a row of an index page from being a tournament; NULL if nothing does."""
    return (
        F.when(F.size("cells") != 5, F.lit("index row without exactly 5 cells"))
        .when(_country(1).isNull(), F.lit("index row without a country flag title"))
        .when(_cell(2).getField("href").isNull(), F.lit("index row without an event link"))
        .when(_linked_event().isNull(), F.lit("event link does not end in an integer"))
    )


def index_row_columns() -> list[Column]:
    """The raw tournament that a row of an index page stands for."""
    return [
        _linked_event().alias("event_id"),
        _cell(0).getField("text").alias("event_date"),
        _country(1).alias("event_country"),
        _cell(2).getField("text").alias("event_name"),
        _cell(3).getField("text").alias("num_players"),
        _cell(4).getField("text").alias("winner"),
    ]


def extract_tournaments(parsed: DataFrame, *more: Column) -> DataFrame:
    """Raw tournament rows of the event index pages, with ``more`` columns of the parsed rows."""
    rows = html_table_rows(parsed.where(F.col("kind") == "index"))
    return guard(rows, index_row_problem(), row_label()).select(*index_row_columns(), *more)


def standings_row_problem() -> Column:
    """What keeps a row of a detail page from being a player's entry; NULL if nothing does."""
    return F.when(F.size("cells") != 5, F.lit("standings row without exactly 5 cells")).when(
        _country(2).isNull(), F.lit("standings row without a country flag title")
    )


def standings_row_columns() -> list[Column]:
    """The raw entry that a row of a detail page stands for."""
    return [
        detail_event_id("url").alias("event_id"),
        _cell(0).getField("text").alias("placement"),
        _cell(1).getField("text").alias("player"),
        _country(2).alias("country"),
        _cell(3).getField("span_titles").alias("team"),
        F.col("row_pos").cast("int").alias("row_pos"),
    ]


def extract_standings(parsed: DataFrame, *more: Column) -> DataFrame:
    """Raw standings rows of the event detail pages, each team as a list of sprite titles, with ``more`` columns."""
    rows = html_table_rows(parsed.where(F.col("kind") == "detail"))
    return guard(rows, standings_row_problem(), row_label()).select(*standings_row_columns(), *more)


def extract_ruleset(parsed: DataFrame) -> DataFrame:
    """event_id and ruleset label of every detail page."""
    pages = guard(parsed.where(F.col("kind") == "detail"), F.col("ruleset_error"), F.col("url"))
    return pages.select(detail_event_id("url").alias("event_id"), "ruleset")


def _species_row_is_bad(cells: Column) -> Column:
    pid = parse_int(F.regexp_replace(F.get(cells, 0).getField("text"), "#", ""))
    return (F.size(cells) < 4) | pid.isNull() | F.get(cells, 1).getField("img_src").isNull()


def catalog_rows(parsed: DataFrame) -> DataFrame:
    """Species rows of the list pages with their url, keeping each table's rows before its first bad row.

    The cut is computed inside each table's row array, so it needs no shuffle.
    """
    tables = parsed.where(F.col("kind") == "species").select("url", F.explode("list_tables").alias("rows"))
    first_bad = F.array_position(F.transform("rows", _species_row_is_bad), True)
    kept = tables.select(
        "url", F.when(first_bad == 0, F.col("rows")).otherwise(F.slice("rows", 1, first_bad - 1)).alias("rows")
    )
    cells = F.col("cells")
    return (
        kept.select("url", F.explode("rows").alias("cells"))
        .select(
            "url",
            parse_int(F.regexp_replace(F.get(cells, 0).getField("text"), "#", "")).alias("pokemon_id"),
            F.get(cells, 2).getField("text").alias("name"),
            F.regexp_replace(F.get(cells, 3).getField("text"), "\n", "").alias("type_1"),
            F.when(F.size(cells) > 4, F.regexp_replace(F.get(cells, 4).getField("text"), "\n", "")).alias("type_2"),
            F.get(cells, 1).getField("img_src").alias("img_url"),
        )
    )


def extract_catalog(parsed: DataFrame) -> DataFrame:
    """The species of the list pages, ordered by number."""
    return catalog_rows(parsed).drop("url").orderBy("pokemon_id")


def missing_detail_pages(index_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Indexed events whose detail page has no usable fetch: event_id, url."""
    wanted = index_rows.select("event_id").distinct().select("event_id", event_url().alias("url"))
    have = pages.where(F.col("kind") == "detail").select("url")
    return wanted.join(have, "url", "left_anti").select("event_id", "url")
