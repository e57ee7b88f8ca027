"""The participant roster from stored list pages.

Each roster page is parsed once in Arrow batches; the parser returns the
cells, first-cell link and colour attributes of every row of the page's
second ``wikitable``. Link resolution and the podium colour rules are Spark
column expressions over those fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.schemas import ROSTER
from refrain.session import output_dir
from refrain.sources.html import tables_with_class
from refrain.sources.tables import read_input, read_table, spread, write_table

ROSTER_CLASS = "wikitable"
ROSTER_TABLE_INDEX = 1
WIKI_BASE = "https://wiki.example.org"
WIKI_PREFIX = "/wiki/"

_ROW_TYPE = pa.list_(pa.struct([
    ("cells", pa.list_(pa.string())),
    ("link", pa.string()),
    ("row_style", pa.string()),
    ("row_bgcolor", pa.string()),
    ("cell_background", pa.string()),
]))

PARSED_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, "
    "rows array<struct<cells:array<string>,link:string,row_style:string,row_bgcolor:string,"
    "cell_background:string>>"
)


def parse_roster(html: str | None) -> list[dict]:
    """Data rows of the second wikitable: cell texts, first-cell link and colours."""
    tables = tables_with_class(html, ROSTER_CLASS)
    if len(tables) <= ROSTER_TABLE_INDEX:
        return []
    rows = []
    for row in tables[ROSTER_TABLE_INDEX].rows[1:]:
        tds = [c for c in row.cells if c.tag == "td"]
        link = tds[0].links[0] if tds and tds[0].links else None
        styled = next((c.attrs["style"] for c in tds if "background" in c.attrs.get("style", "").lower()),
                      None)
        rows.append({
            "cells": [c.text for c in row.cells],
            "link": link,
            "row_style": row.attrs.get("style"),
            "row_bgcolor": row.attrs.get("bgcolor"),
            "cell_background": styled,
        })
    return rows


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([parse_roster(h) for h in batch.column("html").to_pylist()], _ROW_TYPE)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("fetched_at"), rows],
            names=["page_id", "url", "fetched_at", "rows"])


def placement(row_style: Column, row_bgcolor: Column, cell_background: Column) -> Column:
    """Podium placement from row and first-cell colours."""
    s = F.lower(F.coalesce(row_style, F.lit("")))
    b = F.lower(F.coalesce(row_bgcolor, F.lit("")))
    both = (s != "") & (b != "")
    s = F.when(~both & cell_background.isNotNull(), F.lower(cell_background)).otherwise(s)
    return (
        F.when(b.contains("gold"), F.lit("1st place"))
        .when(s.contains("silver"), F.lit("2nd place"))
        .when(s.contains("#cc9966") | s.contains("bronze"), F.lit("3rd place"))
        .otherwise(F.lit("None"))
    )


def artist_link(href: Column) -> Column:
    return F.when(href.startswith(WIKI_PREFIX), F.concat(F.lit(WIKI_BASE), href)).otherwise(href)


def roster_rows(pages: DataFrame) -> DataFrame:
    """Roster rows of the latest fetch of every roster url."""
    fetches = pages.where(F.col("kind") == "roster")
    latest = fetches.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("l")).select(F.col("l.page_id").alias("page_id"))
    chosen = fetches.join(latest, "page_id", "left_semi").select("page_id", "url", "fetched_at", "html")
    parsed = spread(chosen).mapInArrow(_parse_batches, PARSED_SCHEMA)
    rows = parsed.select("page_id", F.posexplode("rows").alias("i", "r"))

    def cell(k: int) -> Column:
        return F.get(F.col("r.cells"), k)

    year = F.when(cell(2).rlike(r"^[+-]?[0-9]+$"), cell(2).try_cast("int"))
    return rows.select(
        "page_id",
        (F.col("i") + 1).cast("int").alias("row_no"),
        cell(0).alias("artist"),
        cell(1).alias("country"),
        year.alias("year"),
        cell(3).alias("song"),
        cell(4).alias("category"),
        artist_link(F.col("r.link")).alias("artist_link"),
        placement(F.col("r.row_style"), F.col("r.row_bgcolor"), F.col("r.cell_background")).alias("placement"),
    )


def roster_table(spark: SparkSession, base: str) -> DataFrame:
    """Extract the roster, write it as a typed table and return the written table."""
    target = output_dir(spark, "roster_table", base)
    write_table(roster_rows(read_input(spark, base, "fetched_pages")), target)
    return read_table(spark, target, ROSTER)
