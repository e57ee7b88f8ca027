"""Properties that hold whatever the partitioning or the number of passes."""

import pytest
from pyspark.sql import functions as F

from inputs import data_dir
from refrain.operators.ranking import global_rank
from refrain.plans import keywords, languages, scoreboards, songs, votes
from refrain.sources.tables import read_input


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, parts):
    base = data_dir("sf0.01")
    contests = read_input(spark, base, "contests").repartition(parts)
    countries = read_input(spark, base, "countries")
    feed = read_input(spark, base, "votes").repartition(parts)
    entrants = read_input(spark, base, "entrants").repartition(parts)
    reference_songs = rows(songs.flatten_songs(read_input(spark, base, "contests"), countries))
    assert rows(songs.flatten_songs(contests, countries)) == reference_songs
    reference_cells = rows(votes.vote_cells(spark, base))
    got = votes.vote_cells_of(feed, entrants).withColumn("points", F.round("points", 9))
    assert rows(got) == sorted(((a, b, c, d, e, round(f, 9)) for a, b, c, d, e, f in reference_cells), key=repr)


def test_keyword_ranks_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    loaded = songs.load_songs(spark, base)
    one = keywords.keyword_report(loaded.repartition(1), keywords.low_rank_cohort())
    many = keywords.keyword_report(loaded.repartition(13), keywords.low_rank_cohort())
    assert rows(one) == rows(many)


def test_overlay_is_idempotent(spark):
    base = data_dir("odd")
    published = scoreboards.published_rows(spark, base)
    once = scoreboards.overlaid_entrants(read_input(spark, base, "entrants"), published)
    twice = scoreboards.overlaid_entrants(once.drop("overlaid"), published)
    assert rows(once.drop("overlaid")) == rows(twice.drop("overlaid"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_totals_never_fall(spark, scale):
    got = languages.cumulative_language_wins(spark, data_dir(scale)).collect()
    by_language = {}
    for r in sorted(got, key=lambda r: (r.language, r.year)):
        assert r.cumulative_wins >= by_language.get(r.language, 0)
        by_language[r.language] = r.cumulative_wins


def test_global_rank_is_a_permutation(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("n"), F.col("id").alias("first")).repartition(9)
    ranked = global_rank(df, [F.col("n").desc(), F.col("first").asc()])
    ranks = [r[0] for r in ranked.select("rank").collect()]
    assert sorted(ranks) == list(range(1, 5001))
