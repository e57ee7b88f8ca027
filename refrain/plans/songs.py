"""The song table and the basic entry table, flattened from contest documents.

Plan shape: one scan of ``contests`` (only the nested fields used are read),
a per-row projection that deduplicates contestants and matches them to the
final, an ``inline`` generator, and a broadcast lookup of country names. No
shuffle touches the contest data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions import lyrics as L
from refrain.operators.lookup import decode
from refrain.operators.nested import entries, with_final_results
from refrain.schemas import SONGS
from refrain.session import output_dir
from refrain.sources.tables import read_contest_facts, read_input, read_table, spread, write_table

SONG_COLUMNS = [f.name for f in SONGS.fields]

BASIC_COLUMNS = [
    "contest_id", "entry_id", "year", "country", "artist", "song", "running_order",
    "place", "points", "dances", "tone", "bpm", "stage_director",
]


def songs_with_position(contests: DataFrame, countries: DataFrame, texts: bool = True) -> DataFrame:
    """Song rows plus ``entry_pos``, the first position of the entry's id.

    Without ``texts``, the columns made from lyric texts are left out and the contests
    need not hold them.

    ``entry_pos`` orders entries the way the source document lists them and is
    used by the reports that break ties by first appearance.
    """
    flat = with_final_results(entries(spread(contests)))
    lyr = F.col("c.lyrics")
    previews = [L.original_preview(lyr).alias("lyrics_original"),
                L.english_preview(lyr).alias("lyrics_english")] if texts else []
    songs = flat.select(
        "contest_id",
        "entry_id",
        "year",
        "entry_pos",
        F.col("c.country").alias("country_code"),
        F.col("c.artist").alias("artist"),
        F.col("c.song").alias("song"),
        L.all_languages(lyr).alias("all_languages"),
        L.main_language(lyr).alias("main_language"),
        *previews,
        F.col("c.bpm").alias("bpm"),
        F.col("c.tone").alias("tone"),
        F.col("dances").alias("dancers"),
        F.col("c.stageDirector").alias("stage_director"),
        "place",
        "points",
        "running_order",
    )
    decoded = decode(L.with_top_3_words(songs) if texts else songs, "country_code", countries, out="country")
    return decoded.select(*SONG_COLUMNS[:3], "entry_pos", *[c for c in SONG_COLUMNS[3:] if c in decoded.columns])


def flatten_songs(contests: DataFrame, countries: DataFrame) -> DataFrame:
    """The 18-column song table: one row per contest and distinct contestant id."""
    return songs_with_position(contests, countries).select(*SONG_COLUMNS)


def flatten_basic(contests: DataFrame) -> DataFrame:
    """The basic entry table: final results with the country left as its raw code."""
    flat = with_final_results(entries(contests))
    return flat.select(
        "contest_id",
        "entry_id",
        "year",
        F.col("c.country").alias("country"),
        F.col("c.artist").alias("artist"),
        F.col("c.song").alias("song"),
        "running_order",
        "place",
        "points",
        "dances",
        F.col("c.tone").alias("tone"),
        F.col("c.bpm").alias("bpm"),
        F.col("c.stageDirector").alias("stage_director"),
    )


def song_top_words_of(songs: DataFrame) -> DataFrame:
    return songs.select("contest_id", "entry_id", "top_3_words")


def load_songs(spark: SparkSession, base: str) -> DataFrame:
    """Song rows with ``entry_pos`` straight from the raw inputs under ``base``."""
    return songs_with_position(read_input(spark, base, "contests"), read_input(spark, base, "countries"))


def load_song_facts(spark: SparkSession, base: str) -> DataFrame:
    """Song rows without the columns made from lyric texts, which are not read either."""
    return songs_with_position(read_contest_facts(spark, base), read_input(spark, base, "countries"), texts=False)


# Jobs: each takes the session and the folder holding the input tables.

def song_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the song table, write it partitioned by year and return the written table."""
    target = output_dir(spark, "song_table", base)
    write_table(flatten_songs(read_input(spark, base, "contests"),
                              read_input(spark, base, "countries")), target, ["year"])
    return read_table(spark, target, SONGS)


def song_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Each entry's three most frequent content words of its English preview."""
    return song_top_words_of(load_songs(spark, base))


def basic_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the basic entry table, write it partitioned by year and return it."""
    target = output_dir(spark, "basic_table", base)
    basic = flatten_basic(read_contest_facts(spark, base))
    write_table(basic, target, ["year"])
    return spark.read.schema(basic.schema).parquet(target).select(*BASIC_COLUMNS)
