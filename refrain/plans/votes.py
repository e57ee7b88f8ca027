"""The raw vote feed: ingest, per-contest matrices, feed quality and vote graphs.

Redelivered records are whole-row copies of one ``vote_id``. Deduplication
is an aggregation on ``vote_id``: copies collapse inside each task before the
shuffle, so even a record copied a million times costs one row per task,
and hashing on the record id spreads a contest that holds a large share of
the feed over all tasks. Every report after that pre-aggregates by its own
keys before shuffling. Voter names come from a lookup bounded by the number
of country ids and are broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.graph import mutual_top_k_components, stationary_scores
from refrain.operators.lookup import small_side
from refrain.plans.entrants import voter_names_of
from refrain.schemas import VOTES
from refrain.session import output_dir
from refrain.sources.tables import read_input, read_table, write_table

JURY = "Jury"
TELEVOTE = "Televote"

# DuckDB statements over the raw tables that state the same results
# independently; the tests compare each job with its statement.

LATEST_NAMES_SQL = """
SELECT code, name FROM (
  SELECT to_country_id AS code, to_country AS name,
         row_number() OVER (PARTITION BY to_country_id ORDER BY seq DESC) AS rn
  FROM entrants) WHERE rn = 1
"""

VOTE_CELLS_SQL = f"""
WITH names AS ({LATEST_NAMES_SQL}),
recs AS (SELECT DISTINCT * FROM votes WHERE lower(round) = 'final' AND to_country_id IS NOT NULL),
named AS (SELECT r.*, n.name AS voter FROM recs r JOIN names n ON r.from_country_id = n.code
          WHERE n.name IS NOT NULL),
cells AS (
  SELECT contest_id, year, to_country_id, voter, 'Jury' AS channel, jury_points AS points
  FROM named WHERE jury_points IS NOT NULL
  UNION ALL
  SELECT contest_id, year, to_country_id, voter, 'Televote', tele_points
  FROM named WHERE tele_points IS NOT NULL)
SELECT contest_id, min(year) AS year, to_country_id, voter, channel, avg(points) AS points
FROM cells GROUP BY contest_id, to_country_id, voter, channel
"""

VOTER_AFFINITY_SQL = f"""
SELECT voter, to_country_id, count(DISTINCT contest_id) AS contests, sum(points) AS points,
       sum(points) / count(DISTINCT contest_id) AS mean_points
FROM ({VOTE_CELLS_SQL}) GROUP BY voter, to_country_id
"""

VOTE_REDELIVERIES_SQL = """
SELECT vote_id, count(*) AS copies FROM votes GROUP BY vote_id HAVING count(*) >= 2
"""

LATE_VOTES_SQL = """
WITH recs AS (SELECT DISTINCT vote_id, contest_id, received_at FROM votes),
firsts AS (SELECT contest_id, min(received_at) AS first_received FROM recs GROUP BY contest_id)
SELECT r.contest_id, min(f.first_received) AS first_received, max(r.received_at) AS last_received,
       count(*) AS records,
       count(*) FILTER (WHERE r.received_at > f.first_received + INTERVAL 24 HOURS) AS late
FROM recs r JOIN firsts f USING (contest_id) GROUP BY r.contest_id
"""

POINTS_EXCHANGE_SQL = """
WITH recs AS (SELECT DISTINCT * FROM votes
              WHERE lower(round) = 'final' AND to_country_id IS NOT NULL AND from_country_id <> to_country_id),
edges AS (SELECT from_country_id AS src, to_country_id AS dst,
                 sum(coalesce(jury_points, 0) + coalesce(tele_points, 0)) AS w
          FROM recs GROUP BY 1, 2)
SELECT least(src, dst) AS code_a, greatest(src, dst) AS code_b,
       sum(CASE WHEN src < dst THEN w ELSE 0 END) AS a_to_b,
       sum(CASE WHEN src > dst THEN w ELSE 0 END) AS b_to_a,
       sum(CASE WHEN src < dst THEN w ELSE -w END) AS balance
FROM edges GROUP BY 1, 2
"""

INGEST_VOTES_SQL = """
SELECT DISTINCT * FROM votes
WHERE to_country_id IS NOT NULL AND coalesce(jury_points, 0) >= 0 AND coalesce(tele_points, 0) >= 0
"""


def distinct_records(votes: DataFrame) -> DataFrame:
    """One row per ``vote_id`` (copies are identical rows)."""
    return votes.dropDuplicates(["vote_id"])


def final_records(votes: DataFrame) -> DataFrame:
    """Distinct final-round records. Row filters go before the deduplication:
    copies are identical, so filtering first only shrinks the shuffle."""
    return distinct_records(votes.where(F.lower(F.col("round")) == "final"))


def vote_cells_of(votes: DataFrame, entrants: DataFrame) -> DataFrame:
    """Mean points per contest final, recipient, named voter and channel (long form)."""
    names = small_side(voter_names_of(entrants).where(F.col("name").isNotNull()))
    named = (
        final_records(votes.where(F.col("to_country_id").isNotNull()))
        .join(names, F.col("from_country_id") == F.col("code"), "inner")
        .select("contest_id", "year", "to_country_id", F.col("name").alias("voter"),
                "jury_points", "tele_points")
    )
    channels = named.select(
        "contest_id", "year", "to_country_id", "voter",
        F.explode(F.array(
            F.struct(F.lit(JURY).alias("channel"), F.col("jury_points").alias("points")),
            F.struct(F.lit(TELEVOTE).alias("channel"), F.col("tele_points").alias("points")),
        )).alias("cell"),
    ).select("contest_id", "year", "to_country_id", "voter", "cell.channel", "cell.points")
    return (
        channels.where(F.col("points").isNotNull())
        .groupBy("contest_id", "to_country_id", "voter", "channel")
        .agg(F.first("year").alias("year"), F.avg("points").alias("points"))
        .select("contest_id", "year", "to_country_id", "voter", "channel", "points")
    )


def voter_affinity_of(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("voter", "to_country_id").agg(
            F.count_distinct("contest_id").alias("contests"),
            F.sum("points").alias("points"),
        ).withColumn("mean_points", F.col("points") / F.col("contests"))
    )


def redeliveries_of(votes: DataFrame) -> DataFrame:
    return (votes.groupBy("vote_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_votes_of(votes: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per contest: first and last arrival, distinct records, records later than a day.

    The first arrival per contest is a small aggregate joined back to the
    records (adaptive execution broadcasts it when it is measured small and
    splits a hot contest on the large side), then one more aggregation counts.
    """
    records = distinct_records(votes.select("vote_id", "contest_id", "received_at"))
    firsts = records.groupBy("contest_id").agg(F.min("received_at").alias("first_received"))
    limit = F.col("first_received") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    marked = records.join(firsts, "contest_id").withColumn("_late", F.col("received_at") > limit)
    return marked.groupBy("contest_id").agg(
        F.first("first_received").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("_late").alias("late"),
    )


def invalid_reason():
    return (
        F.when(F.col("to_country_id").isNull(), F.lit("missing_recipient"))
        .when(F.col("jury_points") < 0, F.lit("negative_jury_points"))
        .when(F.col("tele_points") < 0, F.lit("negative_tele_points"))
    )


def ingest_votes_into(votes: DataFrame, target: str) -> DataFrame:
    """Write one row per valid ``vote_id`` by year; invalid records go to quarantine.

    Both writes replace what an earlier run wrote, so reruns and restarts
    leave exactly one copy of each record. Returns the written table.
    """
    records = votes.withColumn("reason", invalid_reason())
    # Copies of a record are equal, so only the rows that a table takes are compared.
    write_table(distinct_records(records.where(F.col("reason").isNotNull())), f"{target}/quarantine", ["year"])
    write_table(distinct_records(records.where(F.col("reason").isNull()).drop("reason")), f"{target}/votes", ["year"])
    return read_table(votes.sparkSession, f"{target}/votes", VOTES)


def approx_voters_of(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct voter codes per year (HyperLogLog++, ~1% error)."""
    return votes.groupBy("year").agg(
        F.approx_count_distinct("from_country_id", rsd).cast("long").alias("voters"))


def vote_edges(votes: DataFrame) -> DataFrame:
    """Points-weighted voter -> recipient edges over all final records (src, dst, w)."""
    rows = final_records(votes.where(
        F.col("to_country_id").isNotNull() & (F.col("from_country_id") != F.col("to_country_id"))))
    weight = F.coalesce("jury_points", F.lit(0.0)) + F.coalesce("tele_points", F.lit(0.0))
    return rows.groupBy(F.col("from_country_id").alias("src"), F.col("to_country_id").alias("dst")) \
        .agg(F.sum(weight).alias("w"))


def points_exchange_of(edges: DataFrame) -> DataFrame:
    """Per unordered country pair: points each way over all finals, and the balance.

    One aggregation over the voter -> recipient edges keyed by the ordered
    pair; the direction becomes a conditional sum, so no self-join is needed.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    forward = F.col("src") == a
    return (
        edges.groupBy(a.alias("code_a"), b.alias("code_b")).agg(
            F.sum(F.when(forward, F.col("w")).otherwise(F.lit(0.0))).alias("a_to_b"),
            F.sum(F.when(~forward, F.col("w")).otherwise(F.lit(0.0))).alias("b_to_a"),
        ).withColumn("balance", F.col("a_to_b") - F.col("b_to_a"))
    )


# Jobs

def vote_cells(spark: SparkSession, base: str) -> DataFrame:
    """Long-form jury and televote matrix of each contest final."""
    return vote_cells_of(read_input(spark, base, "votes"), read_input(spark, base, "entrants"))


def voter_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Points each named voter gave each recipient over all finals."""
    return voter_affinity_of(vote_cells(spark, base))


def vote_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Vote records delivered more than once, with their number of copies."""
    return redeliveries_of(read_input(spark, base, "votes"))


def late_votes(spark: SparkSession, base: str) -> DataFrame:
    """Per contest, how many records arrived more than a day after its first record."""
    return late_votes_of(read_input(spark, base, "votes"))


def ingest_votes(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicate the vote feed, quarantine invalid rows, write accepted votes by year."""
    return ingest_votes_into(read_input(spark, base, "votes"), output_dir(spark, "ingest_votes", base))


def approx_distinct_voters(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct voter codes per year."""
    return approx_voters_of(read_input(spark, base, "votes"))


def vote_prestige(spark: SparkSession, base: str) -> DataFrame:
    """Stationary score of the points-weighted final vote graph (damping 0.85)."""
    return stationary_scores(vote_edges(read_input(spark, base, "votes")))


def points_exchange(spark: SparkSession, base: str) -> DataFrame:
    """Points exchanged each way between every pair of countries over all finals."""
    return points_exchange_of(vote_edges(read_input(spark, base, "votes")))


def voting_blocs(spark: SparkSession, base: str) -> DataFrame:
    """Blocs of countries linked by mutual top-3 favourite voting."""
    return mutual_top_k_components(vote_edges(read_input(spark, base, "votes")), k=3)
