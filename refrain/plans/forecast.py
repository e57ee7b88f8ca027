"""Final places forecast from facts that are known before the final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.regression import fit_ridge
from refrain.plans.languages import ENGLISH_ALIASES
from refrain.plans.merge import overlaid_feed, song_reconciliation_of
from refrain.plans.songs import load_song_facts

FIRST_FORECAST_YEAR = 2016
FACTS = ["running_order", "points_sf", "bpm", "english"]


def forecast_of(placed: DataFrame, first_year: int = FIRST_FORECAST_YEAR) -> DataFrame:
    """Fit the places before ``first_year`` and forecast the others; no rows if there is nothing to fit."""
    model = fit_ridge(placed.where(F.col("year") < first_year), "place", FACTS)
    later = placed.where(F.col("year") >= first_year)
    forecast = model.prediction() if model else F.lit(None).cast("double")
    return (later if model else later.limit(0)).select("contest_id", "entry_id", "year", "place", forecast.alias("forecast"))


def place_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The place of every finalist since 2016, forecast by a model of the finals before."""
    songs = load_song_facts(spark, base)
    matched = song_reconciliation_of(songs, overlaid_feed(spark, base), extra=["bpm", "main_language"])
    english = F.col("main_language").isin("English", *ENGLISH_ALIASES).cast("int")
    facts = matched.where("place > 0").select(
        "contest_id", "entry_id", "year", "place", "running_order", "points_sf", "bpm",
        F.coalesce(english, F.lit(0)).alias("english"))
    # Fitting and forecasting read the same rows, so the reconciliation runs once.
    return forecast_of(facts.checkpoint())
