"""Run DuckDB statements over the raw Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["contests", "contest_hosts", "countries", "entrants", "votes", "fetched_pages", "media_files",
          "descriptor_files", "biographies"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in picked) for r in rel.fetchall()), key=repr)


def rows_of_df(df, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols = df.columns
    got = rows_of_df(df, cols)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want)
    assert got == want
