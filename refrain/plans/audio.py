"""Audio descriptor documents, finalist features and the media work list.

Descriptor bodies are parsed with ``try_parse_json`` into VARIANT values in
the JVM, so an unparsable document is simply NULL and no Python runs. File
names are parsed with string functions. Joins against the file inventories
are shuffled equi-joins on the path (both sides grow with the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.paths import clean_name, media_path, name_fields, swap_extension, year_segment
from refrain.schemas import AUDIO_FEATURES
from refrain.session import output_dir
from refrain.sources.files import read_documents
from refrain.sources.tables import read_input, write_table

FEATURE_COLUMNS = [f.name for f in AUDIO_FEATURES.fields]
DESCRIPTORS = ["tempo", "danceability", "energy", "loudness", "spectral_centroid"]
_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")

# DuckDB statement over the raw tables stating the same result independently.
PENDING_DESCRIPTORS_SQL = """
SELECT DISTINCT m.path FROM media_files m
WHERE m.path LIKE '%.mp3'
  AND NOT EXISTS (SELECT 1 FROM descriptor_files d
                  WHERE d.path = substr(m.path, 1, length(m.path) - 4) || '.json')
"""


def _number(doc: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; NULL when missing or not a number."""
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    numeric = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        numeric = numeric | kind.startswith(prefix)
    return F.when(numeric, F.try_variant_get(doc, path, "double"))


def _without_repeated_keys(body: Column) -> Column:
    """The fields in use of a document that VARIANT refuses, as for a repeated key: the last value stands."""
    top = F.from_json(body, "rhythm string, lowlevel string, _bad string", {"columnNameOfCorruptRecord": "_bad"})
    rhythm = F.from_json(top["rhythm"], "bpm variant, danceability variant")
    loudness = F.from_json(top["lowlevel"], "average_loudness variant")["average_loudness"]
    text = F.from_json(top["lowlevel"], "spectral_centroid string")["spectral_centroid"]
    centroid = F.coalesce(F.try_parse_json(text), F.try_parse_json(F.to_json(F.from_json(text, "mean variant"))))
    lowlevel = F.struct(loudness.alias("average_loudness"), centroid.alias("spectral_centroid"))
    parsed = F.to_json(F.struct(rhythm.alias("rhythm"), lowlevel.alias("lowlevel")))
    return F.when(top.isNotNull() & top["_bad"].isNull(), parsed)


def with_document(docs: DataFrame) -> DataFrame:
    body = F.col("body")
    return docs.withColumn("_doc", F.coalesce(
        F.try_parse_json(body), F.try_parse_json(_without_repeated_keys(body))))


def features_of(parsed: DataFrame) -> DataFrame:
    """The nine feature fields (plus path) of parsed descriptor documents."""
    doc = F.col("_doc")
    country, song, performer = name_fields(F.col("path"))
    loudness = _number(doc, "$.lowlevel.average_loudness")
    centroid = F.coalesce(_number(doc, "$.lowlevel.spectral_centroid"),
                          _number(doc, "$.lowlevel.spectral_centroid.mean"))
    return parsed.select(
        "path",
        year_segment(F.col("path")).alias("year"),
        country.alias("country"), song.alias("song"), performer.alias("performer"),
        _number(doc, "$.rhythm.bpm").alias("tempo"),
        _number(doc, "$.rhythm.danceability").alias("danceability"),
        loudness.alias("energy"),
        loudness.alias("loudness"),
        centroid.alias("spectral_centroid"),
    )


def audio_features(docs: DataFrame) -> DataFrame:
    """One feature row per descriptor document whose body parses as JSON."""
    return features_of(with_document(docs).where(F.col("_doc").isNotNull()))


def unparsable(docs: DataFrame) -> DataFrame:
    return with_document(docs).where(F.col("_doc").isNull()).select("path", "modified_at")


def finalists_with_audio(entrants: DataFrame, features: DataFrame) -> DataFrame:
    """Every finalist once per matching feature row (cleaned names), or once with NULLs."""
    finalists = entrants.where(F.col("place_final").isNotNull())
    keyed = finalists.select(
        "seq", "contest_id", "year", "to_country", "song", "performer", "place_final",
        clean_name(F.col("to_country")).alias("_country"),
        clean_name(F.col("song")).alias("_song"),
        clean_name(F.col("performer")).alias("_performer"),
    )
    audio = features.select(
        F.col("year").alias("_year"), F.col("country").alias("_country"),
        F.col("song").alias("_song"), F.col("performer").alias("_performer"), *DESCRIPTORS)
    joined = keyed.join(
        audio,
        (keyed["year"] == audio["_year"]) & (keyed["_country"] == audio["_country"])
        & (keyed["_song"] == audio["_song"]) & (keyed["_performer"] == audio["_performer"]),
        "left",
    )
    return joined.select("seq", "contest_id", "year", "to_country", "song", "performer",
                         "place_final", *DESCRIPTORS)


def audio_by_place_of(finalist_audio: DataFrame) -> DataFrame:
    rows = finalist_audio.where(F.col("tempo").isNotNull())
    return rows.groupBy("place_final").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("tempo").alias("mean_tempo"),
        F.avg("danceability").alias("mean_danceability"),
        F.avg("loudness").alias("mean_loudness"),
    )


def tempo_quantiles_of(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year: exact track count and approximate median and 90th percentile tempo.

    ``percentile_approx`` keeps a bounded summary per group and task, so a
    year holding most tracks still merges small summaries, never raw rows.
    """
    rows = features.where(F.col("year").isNotNull() & F.col("tempo").isNotNull())
    q = F.percentile_approx("tempo", [0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("tracks"), q.alias("_q")).select(
        "year", "tracks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def manifest_of(entrants: DataFrame, media: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Each entry with a video link: its audio target path and pending step."""
    url = F.col("youtube_url")
    wanted = entrants.where(
        url.isNotNull() & (F.regexp_replace(url, r"(?U)^\s+|\s+$", "") != "")
    ).select(
        "seq", "youtube_url",
        media_path(F.col("year"), F.col("to_country"), F.col("song"), F.col("performer"))
        .alias("target_path"),
    )
    have_audio = media.select(F.col("path").alias("target_path")).distinct() \
        .withColumn("_audio", F.lit(True))
    have_doc = descriptors.select(F.col("path").alias("_doc_path")).distinct() \
        .withColumn("_doc", F.lit(True))
    joined = (
        wanted.join(have_audio, "target_path", "left")
        .withColumn("_doc_path", swap_extension(F.col("target_path"), ".mp3", ".json"))
        .join(have_doc, "_doc_path", "left")
    )
    status = (
        F.when(F.col("_audio").isNull(), F.lit("pending_download"))
        .when(F.col("_doc").isNull(), F.lit("pending_features"))
        .otherwise(F.lit("done"))
    )
    return joined.select("seq", "youtube_url", "target_path", status.alias("status"))


def pending_descriptors_of(media: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Distinct ``.mp3`` paths whose ``.json`` sibling is not among the descriptor paths."""
    audio = media.select("path").where(F.col("path").endswith(".mp3")).distinct() \
        .withColumn("_doc_path", swap_extension(F.col("path"), ".mp3", ".json"))
    docs = descriptors.select(F.col("path").alias("_doc_path"))
    return audio.join(docs, "_doc_path", "left_anti").select("path")


# Jobs

def audio_table(spark: SparkSession, base: str) -> DataFrame:
    """The nine-field feature table; unparsable documents are listed with their path."""
    docs = read_input(spark, base, "descriptor_files")
    write_table(unparsable(docs), output_dir(spark, "audio_table_rejects", base))
    return audio_features(docs).select(*FEATURE_COLUMNS)


def descriptor_folder_features(spark: SparkSession, root: str, rejects: str) -> DataFrame:
    """The feature table of all ``.json`` files below ``root``; the new table ``rejects`` lists those that don't parse."""
    docs = read_documents(spark, root)
    with_document(docs).where(F.col("_doc").isNull()).select("path").write.parquet(rejects)
    return audio_features(docs).select(*FEATURE_COLUMNS)


def finalist_audio(spark: SparkSession, base: str) -> DataFrame:
    """Audio features attached to every finalist by year, country, song and performer."""
    joined = finalists_with_audio(read_input(spark, base, "entrants"),
                                  audio_features(read_input(spark, base, "descriptor_files")))
    return joined.drop("place_final")


def audio_by_place(spark: SparkSession, base: str) -> DataFrame:
    """Mean audio features of finalists by final place."""
    return audio_by_place_of(finalists_with_audio(
        read_input(spark, base, "entrants"), audio_features(read_input(spark, base, "descriptor_files"))))


def tempo_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of measured tempo per year."""
    return tempo_quantiles_of(audio_features(read_input(spark, base, "descriptor_files")))


def media_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Audio target path and pending step of every entry with a video link."""
    return manifest_of(read_input(spark, base, "entrants"), read_input(spark, base, "media_files"),
                       read_input(spark, base, "descriptor_files"))


def pending_descriptors(spark: SparkSession, base: str) -> DataFrame:
    """Audio files that still have no descriptor document beside them."""
    return pending_descriptors_of(read_input(spark, base, "media_files"),
                                  read_input(spark, base, "descriptor_files"))
