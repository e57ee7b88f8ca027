import json
import os

import pytest
from inputs import data_dir
from refrain.plans import songs
from refrain.schemas import SONGS

SONG_COLS = [f.name for f in SONGS.fields]


def test_song_table_schema_is_declared(spark):
    df = songs.song_table(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in SONGS.fields
    ]


def test_song_top_words_edge_cases(spark):
    from pyspark.sql import functions as F

    from refrain.functions.lyrics import top_3_words
    df = spark.createDataFrame(
        [("sun moon moon star sun sky",), ("Not available in English",),
         ("Don't stop, it's the well-known oh… oh… oh…",), ("a an the",)], "t string")
    got = [r[0] for r in df.select(top_3_words(F.col("t"))).collect()]
    assert got == ["sun, moon, star", "", "oh…, dont, stop", ""]
