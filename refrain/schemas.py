"""Declared schemas of the raw inputs.

Every job reads its inputs with these schemas instead of inferring them, so a
malformed file fails loudly at the scan and nested column pruning reaches the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LYRIC = _struct(("languages", ArrayType(StringType())), ("content", StringType()))


def _contestant(lyric: StructType) -> StructType:
    return _struct(
        ("id", IntegerType()),
        ("country", StringType()),
        ("artist", StringType()),
        ("song", StringType()),
        ("bpm", IntegerType()),
        ("tone", StringType()),
        ("stageDirector", StringType()),
        ("lyrics", ArrayType(lyric)),
    )


SCORE = _struct(("name", StringType()), ("points", IntegerType()))

PERFORMANCE = _struct(
    ("contestantId", IntegerType()),
    ("running", IntegerType()),
    ("place", IntegerType()),
    ("dances", IntegerType()),
    ("scores", ArrayType(SCORE)),
)

ROUND = _struct(("name", StringType()), ("performances", ArrayType(PERFORMANCE)))


def _contests(lyric: StructType) -> StructType:
    return _struct(
        ("contest_id", LongType()),
        ("year", IntegerType()),
        ("city", StringType()),
        ("contestants", ArrayType(_contestant(lyric))),
        ("rounds", ArrayType(ROUND)),
    )


CONTESTS = _contests(LYRIC)
# Contests without the lyrics' texts, which make up nearly all of their bytes.
CONTEST_FACTS = _contests(_struct(("languages", ArrayType(StringType()))))

COUNTRIES = _struct(("code", StringType()), ("name", StringType()))

ENTRANTS = _struct(
    ("seq", LongType()),
    ("contest_id", LongType()),
    ("year", IntegerType()),
    ("to_country_id", StringType()),
    ("to_country", StringType()),
    ("performer", StringType()),
    ("song", StringType()),
    ("language", StringType()),
    ("host_city", StringType()),
    ("running_final", IntegerType()),
    ("place_final", IntegerType()),
    ("points_final", IntegerType()),
    ("points_jury_final", IntegerType()),
    ("points_tele_final", IntegerType()),
    ("place_sf", IntegerType()),
    ("points_sf", IntegerType()),
    ("youtube_url", StringType()),
    ("lyrics", StringType()),
)

VOTES = _struct(
    ("vote_id", LongType()),
    ("contest_id", LongType()),
    ("year", IntegerType()),
    ("round", StringType()),
    ("from_country_id", StringType()),
    ("to_country_id", StringType()),
    ("jury_points", DoubleType()),
    ("tele_points", DoubleType()),
    ("received_at", TimestampNTZType()),
)

FETCHED_PAGES = _struct(
    ("page_id", LongType()),
    ("url", StringType()),
    ("kind", StringType()),
    ("contest_id", LongType()),
    ("year", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

MEDIA_FILES = _struct(
    ("path", StringType()),
    ("length", LongType()),
    ("modified_at", TimestampNTZType()),
)

DESCRIPTOR_FILES = _struct(
    ("path", StringType()),
    ("modified_at", TimestampNTZType()),
    ("body", StringType()),
)

BIOGRAPHIES = _struct(
    ("person_id", LongType()),
    ("title", StringType()),
    ("summary", StringType()),
    ("content", StringType()),
    ("fetched_at", TimestampNTZType()),
)

CONTEST_HOSTS = _struct(("contest_id", LongType()), ("host_country", StringType()))

INPUTS: dict[str, StructType] = {
    "contests": CONTESTS,
    "contest_hosts": CONTEST_HOSTS,
    "countries": COUNTRIES,
    "entrants": ENTRANTS,
    "votes": VOTES,
    "fetched_pages": FETCHED_PAGES,
    "media_files": MEDIA_FILES,
    "descriptor_files": DESCRIPTOR_FILES,
    "biographies": BIOGRAPHIES,
}

SONGS = _struct(
    ("contest_id", LongType()),
    ("entry_id", IntegerType()),
    ("year", IntegerType()),
    ("country", StringType()),
    ("artist", StringType()),
    ("song", StringType()),
    ("all_languages", StringType()),
    ("main_language", StringType()),
    ("lyrics_original", StringType()),
    ("lyrics_english", StringType()),
    ("bpm", IntegerType()),
    ("tone", StringType()),
    ("dancers", IntegerType()),
    ("stage_director", StringType()),
    ("place", IntegerType()),
    ("points", IntegerType()),
    ("running_order", IntegerType()),
    ("top_3_words", StringType()),
)

AUDIO_FEATURES = _struct(
    ("path", StringType()),
    ("year", IntegerType()),
    ("country", StringType()),
    ("song", StringType()),
    ("performer", StringType()),
    ("tempo", DoubleType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("loudness", DoubleType()),
    ("spectral_centroid", DoubleType()),
)

SCOREBOARD = _struct(
    ("page_id", LongType()),
    ("contest_id", LongType()),
    ("year", IntegerType()),
    ("row_no", IntegerType()),
    ("country", StringType()),
    ("total_points", IntegerType()),
    ("voter", StringType()),
    ("points", IntegerType()),
)

ROSTER = _struct(
    ("page_id", LongType()),
    ("row_no", IntegerType()),
    ("artist", StringType()),
    ("country", StringType()),
    ("year", IntegerType()),
    ("song", StringType()),
    ("category", StringType()),
    ("artist_link", StringType()),
    ("placement", StringType()),
)
