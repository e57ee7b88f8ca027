"""Final results worked out from the votes: against the feed, by channel, and without blocs.

A voter may send a vote in several batches, so its points are the mean of their values.
Votes collapse to one row per voter and recipient before anything is added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.operators.graph import mutual_top_k_components
from refrain.plans.entrants import CURRENT_ENTRANTS_SQL, current_entrants
from refrain.plans.votes import final_records, vote_edges
from refrain.sources.tables import read_input

TOLERANCE = 0.001
KEYS = ["contest_id", "to_country_id"]

# DuckDB statements over the raw tables stating the same results independently.

CHANNEL_TOTALS_SQL = """
SELECT contest_id, to_country_id, sum(jury) AS jury_votes, sum(tele) AS tele_votes FROM (
  SELECT contest_id, to_country_id, from_country_id, avg(jury_points) AS jury, avg(tele_points) AS tele
  FROM (SELECT DISTINCT * FROM votes) WHERE lower(round) = 'final' AND to_country_id IS NOT NULL
  GROUP BY ALL)
GROUP BY ALL
"""

VOTE_TOTAL_AUDIT_SQL = f"""
WITH feed AS (SELECT contest_id, to_country_id, points_jury_final AS jury_feed, points_tele_final AS tele_feed, 1 AS f
              FROM ({CURRENT_ENTRANTS_SQL}) WHERE place_final IS NOT NULL),
counted AS (SELECT *, 1 AS v FROM ({CHANNEL_TOTALS_SQL}))
SELECT contest_id, to_country_id, jury_feed, jury_votes, tele_feed, tele_votes,
       CASE WHEN v IS NULL THEN 'no_votes' WHEN f IS NULL THEN 'no_finalist'
            WHEN (jury_feed IS NULL) <> (jury_votes IS NULL) OR (tele_feed IS NULL) <> (tele_votes IS NULL)
              OR coalesce(abs(jury_feed - jury_votes) > 0.001, false)
              OR coalesce(abs(tele_feed - tele_votes) > 0.001, false) THEN 'differs'
            ELSE 'match' END AS status
FROM feed FULL JOIN counted USING (contest_id, to_country_id)
"""

RESULTS_BY_CHANNEL_SQL = f"""
WITH t AS ({CHANNEL_TOTALS_SQL}), now AS ({CURRENT_ENTRANTS_SQL})
SELECT t.contest_id, t.to_country_id, now.place_final, jury_votes, tele_votes,
       CASE WHEN jury_votes IS NOT NULL THEN 1 + (SELECT count(*) FROM t o WHERE o.contest_id = t.contest_id
            AND round(o.jury_votes, 6) > round(t.jury_votes, 6)) END AS jury_place,
       CASE WHEN tele_votes IS NOT NULL THEN 1 + (SELECT count(*) FROM t o WHERE o.contest_id = t.contest_id
            AND round(o.tele_votes, 6) > round(t.tele_votes, 6)) END AS tele_place
FROM t LEFT JOIN now ON now.contest_id = t.contest_id AND now.to_country_id = t.to_country_id
"""


def voter_points(votes: DataFrame) -> DataFrame:
    """Mean jury and audience points of each voter for each recipient in a contest's final."""
    return final_records(votes.where(F.col("to_country_id").isNotNull())).groupBy(*KEYS, "from_country_id").agg(
        F.avg("jury_points").alias("jury"), F.avg("tele_points").alias("tele"))


def channel_totals(votes: DataFrame) -> DataFrame:
    """Each recipient's totals by channel; NULL where nobody gave points in it."""
    return voter_points(votes).groupBy(*KEYS).agg(F.sum("jury").alias("jury_votes"), F.sum("tele").alias("tele_votes"))


def place(points: str) -> Column:
    """Places within a contest: equal points share one, NULL has none and never counts against others."""
    order = Window.partitionBy("contest_id").orderBy(F.round(points, 6).desc_nulls_last())
    return F.when(F.col(points).isNotNull(), F.rank().over(order))


def total_audit_of(entrants: DataFrame, votes: DataFrame) -> DataFrame:
    """The feed's totals beside those of the votes, for every recipient that either side has."""
    feed = current_entrants(entrants).where("place_final IS NOT NULL").select(
        *KEYS, F.col("points_jury_final").alias("jury_feed"), F.col("points_tele_final").alias("tele_feed"), F.lit(True).alias("fed"))
    both = feed.join(channel_totals(votes).withColumn("voted", F.lit(True)), KEYS, "full")

    def differs(a: str, b: str) -> Column:
        apart = F.coalesce(F.abs(F.col(a) - F.col(b)) > TOLERANCE, F.lit(False))
        return (F.col(a).isNull() != F.col(b).isNull()) | apart

    status = (F.when(F.col("voted").isNull(), "no_votes").when(F.col("fed").isNull(), "no_finalist")
              .when(differs("jury_feed", "jury_votes") | differs("tele_feed", "tele_votes"), "differs").otherwise("match"))
    return both.select(*KEYS, "jury_feed", "jury_votes", "tele_feed", "tele_votes", status.alias("status"))


def bloc_effect_of(votes: DataFrame) -> DataFrame:
    """Points and place of each recipient, with and without the votes from its own bloc."""
    blocs = mutual_top_k_components(vote_edges(votes), k=3).select("code", "bloc").checkpoint()
    given = voter_points(votes.where("from_country_id <> to_country_id")).select(
        *KEYS, "from_country_id", (F.coalesce("jury", F.lit(0.0)) + F.coalesce("tele", F.lit(0.0))).alias("given"))
    sides = (given.join(blocs.select(F.col("code").alias("to_country_id"), "bloc"), "to_country_id", "left")
             .join(blocs.select(F.col("code").alias("from_country_id"), F.col("bloc").alias("voters")), "from_country_id", "left"))
    inside = F.coalesce(F.col("bloc") == F.col("voters"), F.lit(False))
    totals = sides.groupBy(*KEYS).agg(F.first("bloc").alias("bloc"), F.sum("given").alias("points"),
                                      F.sum(F.when(inside, 0.0).otherwise(F.col("given"))).alias("outside_points"))
    return totals.select(*KEYS, "bloc", "points", place("points").alias("place"),
                         "outside_points", place("outside_points").alias("outside_place"))


# Jobs

def vote_total_audit(spark: SparkSession, base: str) -> DataFrame:
    """Finalists' totals in the feed checked against the votes, and finalists missing from either."""
    return total_audit_of(read_input(spark, base, "entrants"), read_input(spark, base, "votes"))


def results_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """How each final would have ended had the juries or the public alone decided it."""
    official = current_entrants(read_input(spark, base, "entrants")).select(*KEYS, "place_final")
    return channel_totals(read_input(spark, base, "votes")).join(official, KEYS, "left").select(
        *KEYS, "place_final", "jury_votes", place("jury_votes").alias("jury_place"),
        "tele_votes", place("tele_votes").alias("tele_place"))


def bloc_effect(spark: SparkSession, base: str) -> DataFrame:
    """Each finalist's points and place with all votes, and without those from its own voting bloc."""
    return bloc_effect_of(read_input(spark, base, "votes"))
