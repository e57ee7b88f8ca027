"""Tracks that sound alike by their audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.nearest import nearest
from refrain.plans.audio import audio_features
from refrain.sources.tables import read_input

SOUND = ["tempo", "danceability", "loudness", "spectral_centroid"]
NEIGHBOURS = 5

# DuckDB statement over a table ``features`` with one row per track, stating the same result by comparing all pairs.
SIMILAR_TRACKS_SQL = f"""
WITH s AS (SELECT path, {", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS {c}" for c in SOUND)}
           FROM features WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SOUND)}),
p AS (SELECT a.path, b.path AS neighbour, sqrt({" + ".join(f"(a.{c} - b.{c}) ** 2" for c in SOUND)}) AS distance
      FROM s a JOIN s b ON a.path <> b.path)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY distance, neighbour) AS rank, neighbour, distance
FROM p QUALIFY rank <= {NEIGHBOURS}
"""


def latest_features(docs: DataFrame) -> DataFrame:
    """The features of every path's latest descriptor document."""
    last = docs.groupBy("path").agg(F.max(F.struct("modified_at", "body")).alias("last"))
    return audio_features(last.select("path", "last.*"))


def similar_tracks_of(features: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` tracks nearest to each, with every feature scaled to its spread; a constant one tells nothing."""
    tracks = features.select("path", *SOUND).dropna(subset=SOUND).checkpoint()
    spread = tracks.agg(*[f(c).alias(f"{name}_{c}") for c in SOUND for name, f in (
        ("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    scaled = [F.lit(0.0).alias(c) if spread[f"low_{c}"] == spread[f"high_{c}"]
              else ((F.col(c) - spread[f"mean_{c}"]) / spread[f"deviation_{c}"]).alias(c) for c in SOUND]
    return nearest(tracks.select("path", *scaled), "path", SOUND, k)


def similar_tracks(spark: SparkSession, base: str) -> DataFrame:
    """For every analysed track, the five that sound most like it."""
    return similar_tracks_of(latest_features(read_input(spark, base, "descriptor_files")))
