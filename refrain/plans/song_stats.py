"""Aggregate reports over the song table.

Each is one hash aggregation with partial aggregation before the shuffle, so
the exchanged data is one row per (task, group) however skewed the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.plans.songs import load_song_facts

# DuckDB statements over the raw tables that state the same results
# independently; the tests compare each job with its statement. Entry rows:
# the later element wins for a repeated id, its position is the first one.
ENTRY_ROWS_SQL = """
WITH c AS (SELECT contest_id, year, rounds, unnest(contestants) AS c,
                  unnest(generate_series(1, len(contestants))) AS pos FROM contests),
k AS (SELECT *, row_number() OVER (PARTITION BY contest_id, c.id ORDER BY pos DESC) AS rn,
                min(pos) OVER (PARTITION BY contest_id, c.id) AS first_pos FROM c),
f AS (SELECT *, list_filter(rounds, lambda r: lower(r.name) = 'final')[1] AS fin FROM k WHERE rn = 1),
p AS (SELECT *, list_filter(fin.performances, lambda x: x.contestantId = c.id)[-1] AS perf FROM f)
SELECT p.contest_id, p.year, p.first_pos, c.id AS entry_id, c.artist AS artist, c.song AS song,
       coalesce(n.name, c.country, '??') AS country, perf.place AS place, perf.running AS running_order,
       list_filter(perf.scores, lambda s: s.name = 'total')[1].points AS points
FROM p LEFT JOIN (SELECT upper(code) AS code, min(name) AS name FROM countries GROUP BY 1) n
  ON upper(p.c.country) = n.code
"""

COUNTRY_RECORD_SQL = f"""
SELECT country, count(*) AS entries, count(*) FILTER (WHERE place > 0) AS finals,
       count(*) FILTER (WHERE place = 1) AS wins, min(place) FILTER (WHERE place > 0) AS best_place,
       avg(place) FILTER (WHERE place > 0) AS mean_place
FROM ({ENTRY_ROWS_SQL}) GROUP BY country
"""

RUNNING_ORDER_PLACES_SQL = f"""
SELECT running_order, count(*) AS entries, count(*) FILTER (WHERE place = 1) AS wins, avg(place) AS mean_place
FROM ({ENTRY_ROWS_SQL}) WHERE running_order IS NOT NULL AND place > 0 GROUP BY running_order
"""

CONTEST_SUMMARY_SQL = f"""
WITH e AS ({ENTRY_ROWS_SQL}),
w AS (SELECT contest_id, arg_min({{'country': country, 'artist': artist, 'song': song, 'points': points}},
                                 first_pos) AS win
      FROM e WHERE place = 1 GROUP BY contest_id)
SELECT e.contest_id, min(e.year) AS year, count(*) AS entries, count(*) FILTER (WHERE e.place > 0) AS finalists,
       min(w.win.country) AS winner_country, min(w.win.artist) AS winner_artist,
       min(w.win.song) AS winner_song, min(w.win.points) AS winner_points
FROM e LEFT JOIN w USING (contest_id) GROUP BY e.contest_id
"""

TEMPO_BY_YEAR_SQL = """
WITH c AS (SELECT contest_id, year, unnest(contestants) AS c,
                  unnest(generate_series(1, len(contestants))) AS pos FROM contests),
k AS (SELECT *, row_number() OVER (PARTITION BY contest_id, c.id ORDER BY pos DESC) AS rn FROM c)
SELECT year, count(*) AS songs, avg(c.bpm) AS mean_bpm, min(c.bpm) AS min_bpm, max(c.bpm) AS max_bpm
FROM k WHERE rn = 1 AND c.bpm IS NOT NULL GROUP BY year
"""


def contest_summary_of(songs: DataFrame) -> DataFrame:
    """Entries, finalists and the winner (earliest listed place-1 entry) per contest."""
    winner = F.min(F.when(
        F.col("place") == 1,
        F.struct("entry_pos", "country", "artist", "song", "points"),
    ))
    summary = songs.groupBy("contest_id").agg(
        F.first("year").alias("year"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("place") > 0).alias("finalists"),
        winner.alias("w"),
    )
    return summary.select(
        "contest_id", "year", "entries", "finalists",
        F.col("w.country").alias("winner_country"),
        F.col("w.artist").alias("winner_artist"),
        F.col("w.song").alias("winner_song"),
        F.col("w.points").alias("winner_points"),
    )


def country_record_of(songs: DataFrame) -> DataFrame:
    placed = F.when(F.col("place") > 0, F.col("place"))
    return songs.groupBy("country").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("place") > 0).alias("finals"),
        F.count_if(F.col("place") == 1).alias("wins"),
        F.min(placed).alias("best_place"),
        F.avg(placed).alias("mean_place"),
    )


def running_order_places_of(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("running_order").isNotNull() & (F.col("place") > 0))
    return rows.groupBy("running_order").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("place") == 1).alias("wins"),
        F.avg("place").alias("mean_place"),
    )


def tempo_by_year_of(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("bpm").isNotNull())
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("bpm").alias("mean_bpm"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
    )


# Jobs

def contest_summary(spark: SparkSession, base: str) -> DataFrame:
    """One overview row per contest: entries, finalists and the winner with its points."""
    return contest_summary_of(load_song_facts(spark, base))


def country_record(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded country's entries, finals, wins, best and mean final place."""
    return country_record_of(load_song_facts(spark, base))


def running_order_places(spark: SparkSession, base: str) -> DataFrame:
    """Entries, wins and mean place by position in the running order."""
    return running_order_places_of(load_song_facts(spark, base))


def tempo_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Songs with a declared tempo per year: count, mean, minimum and maximum bpm."""
    return tempo_by_year_of(load_song_facts(spark, base))
