"""Song table export as CSV, checked by reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.songs import flatten_songs
from refrain.schemas import SONGS
from refrain.session import output_dir
from refrain.sources.files import read_csv, write_csv
from refrain.sources.tables import read_input


def songs_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the song table as UTF-8 CSV with a header, then read it back with its schema."""
    target = output_dir(spark, "songs_csv", base)
    write_csv(flatten_songs(read_input(spark, base, "contests"), read_input(spark, base, "countries")), target)
    return read_csv(spark, target, SONGS)
