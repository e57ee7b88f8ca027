"""Published scoreboards from stored pages, their rejects, and the points overlay.

Plan: the scoreboard pages are parsed once in Arrow batches (``mapInArrow``);
the parser passes the page's own columns through, so no join back to the
page table is needed. Choosing the latest parsable fetch per url is one
aggregation, and the long (row, voter) form is two array generators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.lookup import decode
from refrain.schemas import SCOREBOARD
from refrain.sources.html import tables_with_class
from refrain.sources.tables import read_input, spread

SCOREBOARD_CLASS = "scoreboard_table"
NO_TABLE = "no_table"
MISSING_VOTER_CODE = "missing_voter_code"
MALFORMED = "malformed"
OVERLAY_YEARS = (1957, 2015)

_INTEGER = re.compile(r"[+-]?[0-9]+")
_PASS_THROUGH = ["page_id", "url", "contest_id", "year", "fetched_at"]

_BODY_TYPE = pa.list_(pa.struct([
    ("country", pa.string()), ("total_points", pa.int32()), ("points", pa.list_(pa.int32())),
]))

PARSED_SCHEMA = (
    "page_id bigint, url string, contest_id bigint, year int, fetched_at timestamp_ntz, "
    "reason string, voters array<string>, "
    "body array<struct<country:string,total_points:int,points:array<int>>>"
)


def _integer(text: str) -> int | None:
    """The number in a cell; None for anything that is no 32-bit integer."""
    value = int(text) if len(text) < 20 and _INTEGER.fullmatch(text) else None
    return value if value is not None and -(1 << 31) <= value < 1 << 31 else None


def parse_scoreboard(html: str | None) -> tuple[str | None, list[str] | None, list[dict] | None]:
    """(reason or None, voter codes, body rows) of one page."""
    tables = tables_with_class(html, SCOREBOARD_CLASS)
    if not tables:
        return NO_TABLE, None, None
    table = tables[0]
    head = [r for r in table.rows if r.section == "thead"]
    if not head:
        return MALFORMED, None, None
    voter_cells = [c for c in head[0].cells if c.tag == "td"][1:-1]
    voters = [c.attrs.get("data-from") for c in voter_cells]
    if any(not v for v in voters):
        return MISSING_VOTER_CODE, None, None
    body = []
    for row in table.rows:
        if row.section == "thead" or row.section == "tfoot":
            continue
        cells = row.cells
        if len(cells) < 4 + len(voters):
            return MALFORMED, None, None
        total = _integer(cells[3].text)
        if total is None:
            return MALFORMED, None, None
        points = []
        for cell in cells[4:4 + len(voters)]:
            text = cell.text
            value = 0 if text == "" else _integer(text)
            if value is None:
                return MALFORMED, None, None
            points.append(value)
        body.append({"country": cells[2].text, "total_points": total, "points": points})
    return None, voters, body


def parse_scoreboard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [parse_scoreboard(h) for h in batch.column("html").to_pylist()]
        columns = [batch.column(c) for c in _PASS_THROUGH]
        columns += [
            pa.array([p[0] for p in parsed], pa.string()),
            pa.array([p[1] for p in parsed], pa.list_(pa.string())),
            pa.array([p[2] for p in parsed], _BODY_TYPE),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[*_PASS_THROUGH, "reason", "voters", "body"])


def parsed_scoreboard_pages(pages: DataFrame) -> DataFrame:
    """Every scoreboard fetch with its parse outcome."""
    fetches = spread(pages.where(F.col("kind") == "scoreboard").select(*_PASS_THROUGH, "html"))
    return fetches.mapInArrow(parse_scoreboard_batches, PARSED_SCHEMA)


def _fetch_order() -> Column:
    return F.struct("fetched_at", "page_id")


def latest_by_url(fetches: DataFrame) -> DataFrame:
    """Per url, the latest of its fetches (by fetched_at, then page_id)."""
    best = F.max(F.struct(_fetch_order().alias("o"), F.struct(
        "page_id", "contest_id", "year", "fetched_at", "voters", "body").alias("r")))
    return fetches.groupBy("url").agg(best.alias("b")).select("url", "b.r.*")


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """Per url, the latest fetch that parses."""
    return latest_by_url(parsed.where(F.col("reason").isNull()))


def scoreboard_rows(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per contest, body row and voter of each url's latest fetch that parses."""
    return published_points(latest_parsed(parsed), countries)


def published_points(chosen: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per contest, body row and voter of the chosen fetches."""
    rows = chosen.select(
        "page_id", "contest_id", "year", "voters",
        F.posexplode("body").alias("i", "b"),
    ).select(
        "page_id", "contest_id", "year", (F.col("i") + 1).cast("int").alias("row_no"),
        F.col("b.country").alias("country"), F.col("b.total_points").alias("total_points"),
        F.inline(F.arrays_zip(F.col("voters").alias("code"), F.col("b.points").alias("points"))),
    )
    named = decode(rows, "code", countries, out="voter", missing=None)
    return named.select(*[f.name for f in SCOREBOARD.fields])


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Urls none of whose fetches parses, with the latest fetch and its reason."""
    latest = F.max(F.struct(_fetch_order().alias("o"), F.col("reason").alias("reason")))
    per_url = parsed.groupBy("url").agg(
        latest.alias("l"), F.count_if(F.col("reason").isNull()).alias("_ok"))
    return per_url.where(F.col("_ok") == 0).select(
        "url", F.col("l.o.page_id").alias("page_id"), F.col("l.o.fetched_at").alias("fetched_at"),
        F.col("l.reason").alias("reason"))


def overlaid_entrants(entrants: DataFrame, rows: DataFrame,
                      years: tuple[int, int] = OVERLAY_YEARS) -> DataFrame:
    """Finalist feed rows with published totals overlaid, all columns kept, plus ``overlaid``.

    For a finalist of 1957-2015 whose contest has a published row for its
    country (the last body row wins), both ``points_final`` and
    ``points_jury_final`` become the published total. Nothing is inserted,
    and applying the overlay again changes nothing: the published totals do
    not depend on the points they replace.
    """
    totals = (
        rows.groupBy("contest_id", "country", "row_no").agg(F.first("total_points").alias("t"))
        .groupBy("contest_id", "country").agg(F.max(F.struct("row_no", "t")).alias("last"))
        .select(F.col("contest_id").alias("_contest"), F.col("country").alias("_country"),
                F.col("last.t").alias("_total"))
    )
    finalists = entrants.where(F.col("place_final").isNotNull())
    joined = finalists.join(
        totals,
        (F.col("contest_id") == F.col("_contest")) & (F.col("to_country") == F.col("_country")),
        "left",
    )
    hit = F.coalesce(F.col("year").between(*years) & F.col("_country").isNotNull(), F.lit(False))
    return joined.withColumns({
        "points_final": F.when(hit, F.col("_total")).otherwise(F.col("points_final")),
        "points_jury_final": F.when(hit, F.col("_total")).otherwise(F.col("points_jury_final")),
        "overlaid": hit,
    }).drop("_contest", "_country", "_total")


def overlay_finalists(entrants: DataFrame, rows: DataFrame,
                      years: tuple[int, int] = OVERLAY_YEARS) -> DataFrame:
    return overlaid_entrants(entrants, rows, years).select(
        "seq", "contest_id", "year", "to_country", "points_final", "points_jury_final", "overlaid")


def published_rows(spark: SparkSession, base: str) -> DataFrame:
    parsed = parsed_scoreboard_pages(read_input(spark, base, "fetched_pages"))
    return scoreboard_rows(parsed, read_input(spark, base, "countries"))


# Jobs

def scoreboards(spark: SparkSession, base: str) -> DataFrame:
    """Total and per-voter points of every finalist on each stored scoreboard."""
    return published_rows(spark, base)


def scoreboard_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Scoreboard urls none of whose fetches parses, with the latest fetch's reason."""
    return rejects_of(parsed_scoreboard_pages(read_input(spark, base, "fetched_pages")))


def overlay_totals(spark: SparkSession, base: str) -> DataFrame:
    """Finalist totals after overlaying published scoreboards for 1957-2015."""
    return overlay_finalists(read_input(spark, base, "entrants"), published_rows(spark, base))
