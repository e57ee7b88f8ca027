"""Flattening nested contest documents.

A contest is one row holding its contestants and rounds as arrays. Everything
that only looks inside one contest (deduplicating ids, finding the final,
matching performances to contestants) is done with higher-order array
functions on that row, so flattening needs no shuffle at all: it scales with
the number of contests and runs fully in parallel over the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round-name tests used to pick "the final".
FINAL_EXACT_CI = "ci"          # first round whose lower-cased name is 'final'
FINAL_EXACT = "exact"          # first round named exactly 'final'
FINAL_CONTAINS = "contains"    # rounds whose lower-cased name contains 'final'


def round_matches(round_name: Column, match: str = FINAL_EXACT_CI) -> Column:
    if match == FINAL_EXACT_CI:
        return F.lower(round_name) == "final"
    if match == FINAL_EXACT:
        return round_name == "final"
    if match == FINAL_CONTAINS:
        return F.lower(round_name).contains("final")
    raise ValueError(f"unknown round match {match!r}")


def final_round(rounds: Column, match: str = FINAL_EXACT_CI) -> Column:
    """The first matching round, or NULL."""
    return F.get(F.filter(rounds, lambda r: round_matches(r["name"], match)), 0)


def last_final_like_round(rounds: Column) -> Column:
    """The last round whose lower-cased name contains 'final', or NULL."""
    return F.try_element_at(
        F.filter(rounds, lambda r: round_matches(r["name"], FINAL_CONTAINS)), F.lit(-1)
    )


def _run_ends(pairs: Column) -> Column:
    """Elements of a key-sorted ``struct(k, ...)`` array that end a run of equal ``k``.

    Each element is compared with its successor through ``arrays_zip``, so the
    scan is linear and the lambda reads nothing outside its own element.
    """
    following = F.slice(pairs, 2, F.size(pairs))
    zipped = F.arrays_zip(pairs.alias("cur"), following.alias("nxt"))
    ends = F.filter(zipped, lambda z: z["nxt"].isNull() | ~z["nxt"]["k"].eqNullSafe(z["cur"]["k"]))
    return F.transform(ends, lambda z: z["cur"])


def _run_starts(pairs: Column) -> Column:
    """Elements of a key-sorted ``struct(k, ...)`` array that start a run, in key order."""
    return F.reverse(_run_ends(F.reverse(pairs)))


def _keyed(items: Column, key) -> Column:
    """``struct(k, i, v)`` per element, sorted by key then position (position breaks ties)."""
    return F.array_sort(F.transform(items, lambda x, i: F.struct(key(x).alias("k"), i.alias("i"), x.alias("v"))))


def index_contestants(contests: DataFrame) -> DataFrame:
    """Add ``_kept`` and ``_by_id``: the contestants with one element per id.

    A repeated id keeps its later element; ``first_pos`` is the 1-based
    position of the id's first occurrence (the order a dictionary keyed by id
    lists entries in). ``_by_id`` maps each non-NULL id to its kept element.
    Sorting by (id, position) and reading run boundaries costs O(n log n) per
    contest, so a document with a huge contestant list stays cheap. The
    staged columns are meant to be read by a generator (``inline``/
    ``explode``) or referenced more than once, so the optimizer keeps them as
    one value per row instead of rebuilding them inside a lambda.
    """
    staged = contests.withColumn("_cpairs", _keyed(F.col("contestants"), lambda c: c["id"]))
    staged = staged.withColumn("_cstarts", _run_starts(F.col("_cpairs"))) \
        .withColumn("_cends", _run_ends(F.col("_cpairs")))
    kept = F.transform(
        F.arrays_zip(F.col("_cstarts").alias("s"), F.col("_cends").alias("e")),
        lambda z: F.struct(
            (z["s"]["i"] + 1).cast("int").alias("first_pos"),
            z["e"]["k"].alias("entry_id"),
            z["e"]["v"].alias("c"),
        ),
    )
    staged = staged.withColumn("_kept", kept).drop("_cpairs", "_cstarts", "_cends")
    by_id = F.map_from_entries(F.transform(
        F.filter(F.col("_kept"), lambda e: e["entry_id"].isNotNull()),
        lambda e: F.struct(e["entry_id"], e["c"]),
    ))
    return staged.withColumn("_by_id", by_id)


def index_final(contests: DataFrame, match: str = FINAL_EXACT_CI) -> DataFrame:
    """Add ``_final_by_id``: contestant id -> its last performance in the final.

    A re-listed id keeps the later performance; performances without an id
    are left out. NULL when the contest has no final.
    """
    perfs = final_round(F.col("rounds"), match)["performances"]
    staged = contests.withColumn(
        "_ppairs", _keyed(F.filter(perfs, lambda p: p["contestantId"].isNotNull()), lambda p: p["contestantId"]))
    ends = _run_ends(F.col("_ppairs"))
    by_id = F.map_from_entries(F.transform(ends, lambda e: F.struct(e["k"], e["v"])))
    return staged.withColumn("_final_by_id", by_id).drop("_ppairs")


def kept_contestants(contestants: Column) -> Column:
    """Column form of the kept contestants, ``struct(first_pos, c)`` per id (for small lists).

    For whole tables prefer :func:`index_contestants`, which stages the sort.
    """
    pairs = _keyed(contestants, lambda c: c["id"])
    return F.transform(
        F.arrays_zip(_run_starts(pairs).alias("s"), _run_ends(pairs).alias("e")),
        lambda z: F.struct((z["s"]["i"] + 1).cast("int").alias("first_pos"), z["e"]["v"].alias("c")),
    )


def last_performance(performances: Column, contestant_id: Column) -> Column:
    """The last performance listing ``contestant_id`` (a re-listed id: the later one stands)."""
    return F.try_element_at(
        F.filter(performances, lambda p: p["contestantId"] == contestant_id), F.lit(-1)
    )


def first_total(scores: Column, name: str = "total") -> Column:
    """Points of the first score named exactly ``name`` (NULL when none)."""
    return F.get(F.filter(scores, lambda s: s["name"] == name), 0)["points"]


def entries(contests: DataFrame, match: str = FINAL_EXACT_CI) -> DataFrame:
    """One row per contest and distinct contestant id, with its final result.

    Columns: contest_id, year, entry_pos (first position of the id), entry_id,
    the contestant struct ``c`` and the final-round performance ``perf``
    (NULL when the entry has none). Contests with NULL or empty contestants
    give no rows. Both lookups are staged per contest (sorted once, read by
    map), so the work is O(n log n) in the contest's list sizes.
    """
    staged = index_final(index_contestants(
        contests.select("contest_id", "year", "contestants", "rounds")), match)
    kept = F.transform(
        F.col("_kept"),
        lambda e: F.struct(
            e["first_pos"].alias("entry_pos"),
            e["entry_id"].alias("entry_id"),
            e["c"].alias("c"),
            F.try_element_at(F.col("_final_by_id"), e["entry_id"]).alias("perf"),
        ),
    )
    return staged.select("contest_id", "year", F.inline(kept))


def with_final_results(df: DataFrame) -> DataFrame:
    """Place, running order, dances and points from the ``perf`` struct."""
    return df.select(
        "*",
        F.col("perf.place").alias("place"),
        F.col("perf.running").alias("running_order"),
        F.col("perf.dances").alias("dances"),
        first_total(F.col("perf.scores")).alias("points"),
    )
