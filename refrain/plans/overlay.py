"""Published points per voter, laid over the jury points that the vote feed gives.

Both sides are long tables with one row per finalist and voter. They are put together and
reduced to one row each, so a published figure replaces the feed's, adds a missing one, and
leaves all others as they are. Doing so again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.plans.scoreboards import OVERLAY_YEARS, published_rows
from refrain.plans.votes import JURY, vote_cells
from refrain.sources.tables import read_input


def published_points(rows: DataFrame) -> DataFrame:
    """``contest_id, country, cells``: the points by voter in the last scoreboard row of each country.

    A voter listed twice in one row counts with the higher figure.
    """
    cells = F.collect_list(F.struct("voter", "points"))
    lines = (rows.groupBy("contest_id", "country", "row_no", "total_points", "page_id", "voter").agg(F.max("points").alias("points"))
             .groupBy("contest_id", "country", "row_no", "total_points", "page_id").agg(F.sort_array(cells).alias("cells")))
    last = F.max(F.struct("row_no", "total_points", "page_id", "cells"))
    return lines.groupBy("contest_id", "country").agg(last.alias("last")).select("contest_id", "country", "last.cells")


def overlaid_points(finalists: DataFrame, cells: DataFrame, rows: DataFrame,
                    years: tuple[int, int] = OVERLAY_YEARS) -> DataFrame:
    """``seq, contest_id, to_country_id, voter, points, published``: jury points of each finalist by voter.

    ``cells`` are the vote feed's, ``rows`` the published scoreboards'. Voters who never gave
    jury points in the feed are left out.
    """
    jury = cells.where(F.col("channel") == JURY)
    keys = ["seq", "contest_id", "to_country_id"]
    counted = finalists.select(*keys, "year", "to_country")
    own = counted.select(*keys).join(jury.select("contest_id", "to_country_id", "voter", "points"),
                                     ["contest_id", "to_country_id"])
    boards = published_points(rows).withColumnRenamed("country", "to_country")
    listed = (counted.where(F.col("year").between(*years)).join(boards, ["contest_id", "to_country"])
              .select(*keys, F.inline("cells")).join(jury.select("voter").distinct(), "voter", "left_semi"))
    both = own.select(*keys, "voter", F.lit(False).alias("published"), "points").unionByName(
        listed.select(*keys, "voter", F.lit(True).alias("published"), F.col("points").cast("double")))
    return (both.groupBy(*keys, "voter").agg(F.max(F.struct("published", "points")).alias("last"))
            .select(*keys, "voter", "last.points", "last.published"))


def voter_points_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Each finalist's jury points from every voter, the published ones of 1957 to 2015 first."""
    finalists = read_input(spark, base, "entrants").where("place_final IS NOT NULL")
    # The cells give both the points and the list of voters, so the vote feed is summed up once.
    return overlaid_points(finalists, vote_cells(spark, base).checkpoint(), published_rows(spark, base))
