"""Songs with what the stored biographies say about their artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.plans.biographies import AS_OF_YEAR, biography_facts_of, event_year
from refrain.plans.songs import load_song_facts
from refrain.sources.tables import read_input

FACTS = ["person_id", "birth_date", "years_active", "act"]


def plain_name(name: Column) -> Column:
    """A name without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def artist_data_of(songs: DataFrame, bios: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Every song once, with the latest biography of its artist's name, or NULLs.

    Each name keeps one biography before the join, so neither namesakes nor repeated
    biographies repeat a song. A negative age shows that a namesake was found.
    """
    # Texts become facts first, so that only these few values are compared and moved.
    facts = biography_facts_of(bios, as_of_year, keep=["title", "fetched_at"])
    latest = facts.withColumn("name", plain_name(F.col("title"))).groupBy("name").agg(F.max(F.struct("fetched_at", *FACTS)).alias("last")).select("name", "last.*")
    age = F.col("year") - event_year(F.col("birth_date"))
    return songs.select("contest_id", "entry_id", "year", "artist", plain_name(F.col("artist")).alias("name")).join(
        latest, "name", "left").select("contest_id", "entry_id", "year", "artist", "person_id", "birth_date",
                                       age.cast("int").alias("age"), "years_active", "act")


def artist_data(spark: SparkSession, base: str) -> DataFrame:
    """Birth date, age at the contest, years active and act of every song's artist."""
    return artist_data_of(load_song_facts(spark, base), read_input(spark, base, "biographies"))
