"""Whether countries place better in the contests that they host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.plans.song_stats import ENTRY_ROWS_SQL
from refrain.plans.songs import flatten_basic
from refrain.sources.tables import read_contest_facts, read_input

HOST_ADVANTAGE_SQL = f"""
WITH a AS (SELECT upper(p.c.country) AS country, place, upper(p.c.country) = upper(host_country) AS home
           FROM ({ENTRY_ROWS_SQL.replace("SELECT p.contest_id,", "SELECT p.c, p.contest_id,")}) p
           JOIN contest_hosts USING (contest_id)
           WHERE place > 0 AND p.c.country IS NOT NULL AND host_country IS NOT NULL)
SELECT country, count(*) FILTER (WHERE home) AS home_finals, avg(place) FILTER (WHERE home) AS home_place,
       count(*) FILTER (WHERE NOT home) AS away_finals, avg(place) FILTER (WHERE NOT home) AS away_place,
       avg(place) FILTER (WHERE NOT home) - avg(place) FILTER (WHERE home) AS advantage
FROM a GROUP BY country HAVING count(*) FILTER (WHERE home) > 0
"""


def host_advantage_of(contests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Mean final place at home and away of every country that took part in a final it hosted.

    Contests without a known host country count for neither side.
    """
    placed = flatten_basic(contests).where("place > 0 AND country IS NOT NULL").select(
        "contest_id", F.upper("country").alias("country"), "place")
    known = hosts.where("host_country IS NOT NULL").select("contest_id", F.upper("host_country").alias("host"))
    home = F.col("country") == F.col("host")
    return (placed.join(known, "contest_id").groupBy("country")
            .agg(F.count(F.when(home, 1)).alias("home_finals"), F.avg(F.when(home, F.col("place"))).alias("home_place"),
                 F.count(F.when(~home, 1)).alias("away_finals"), F.avg(F.when(~home, F.col("place"))).alias("away_place"))
            .where("home_finals > 0")
            .withColumn("advantage", F.col("away_place") - F.col("home_place")))


def host_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Do hosts place better at home than elsewhere?"""
    return host_advantage_of(read_contest_facts(spark, base), read_input(spark, base, "contest_hosts"))
