"""Winner languages and participation trends by year.

Picking each contest's winner only looks inside the contest row (array
functions), so it needs no shuffle. The small year x language reports are
aggregated afterwards; their language dimension is bounded and checked
before it is spread over the years, the way a pivot bounds its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.functions.lyrics import UNKNOWN, has_no_lyrics
from refrain.operators.nested import FINAL_EXACT, final_round
from refrain.operators.ranking import top_ranked
from refrain.plans.songs import load_song_facts
from refrain.sources.tables import read_contest_facts

# Spellings of English that the language reports fold into 'English'.
ENGLISH_ALIASES = ["English version", "english", "eng"]
HEATMAP_ALIASES = ["English version"]
NO_CONTEST_YEARS = [2020]

# DuckDB statements over the raw tables that state the same results
# independently; the tests compare each job with its statement.

WINNER_LANGUAGES_SQL = """
WITH f AS (SELECT contest_id, year, contestants,
                  list_filter(rounds, lambda r: r.name = 'final')[1] AS fin FROM contests),
w AS (SELECT contest_id, year, contestants,
             list_filter(fin.performances, lambda p: p.place = 1)[1].contestantId AS wid
      FROM f WHERE fin IS NOT NULL),
c AS (SELECT contest_id, year, list_filter(contestants, lambda x: x.id = wid)[1] AS who
      FROM w WHERE wid IS NOT NULL)
SELECT contest_id, year,
       CASE WHEN who.lyrics IS NULL OR len(who.lyrics) = 0 THEN 'Unknown'
            WHEN who.lyrics[1].languages IS NULL THEN 'Unknown'
            ELSE array_to_string(who.lyrics[1].languages, ' & ') END AS language
FROM c WHERE who IS NOT NULL
"""

PARTICIPATION_SQL = """
WITH codes AS (SELECT year, unnest(contestants).country AS code FROM contests)
SELECT y.year, count(DISTINCT nullif(codes.code, '')) AS countries
FROM (SELECT DISTINCT year FROM contests) y LEFT JOIN codes USING (year)
GROUP BY y.year
"""


def winners_of(contests: DataFrame) -> DataFrame:
    """One row per contest with a winner: (contest_id, year, language).

    The final is the first round named exactly 'final'; its first performance
    with place 1 wins; the first contestant with that id supplies the lyrics.
    """
    final = final_round(F.col("rounds"), FINAL_EXACT)
    win = F.get(F.filter(final["performances"], lambda p: p["place"] == 1), 0)
    # The winning id is projected (and filtered) first, so the contestant
    # search below compares against a column instead of re-finding the winner.
    staged = contests.select("contest_id", "year", "contestants", win["contestantId"].alias("_win")) \
        .where(F.col("_win").isNotNull())
    contestant = F.get(F.filter(F.col("contestants"), lambda c: c["id"] == F.col("_win")), 0)
    picked = staged.select("contest_id", "year", contestant.alias("w")).where(F.col("w").isNotNull())
    lyrics = F.col("w.lyrics")
    langs = F.get(lyrics, 0)["languages"]
    language = (
        F.when(has_no_lyrics(lyrics), F.lit(UNKNOWN))
        .when(langs.isNull(), F.lit(UNKNOWN))
        .otherwise(F.array_join(langs, " & "))
    )
    return picked.select("contest_id", "year", language.alias("language"))


def fold_aliases(df: DataFrame, aliases: list[str], target: str = "English") -> DataFrame:
    """Whole-value replacement of alias spellings."""
    return df.withColumn(
        "language", F.when(F.col("language").isin(aliases), F.lit(target)).otherwise(F.col("language"))
    )


def top_languages_of(winners: DataFrame, n: int = 5) -> DataFrame:
    counts = fold_aliases(winners, ENGLISH_ALIASES).groupBy("language").agg(
        F.count(F.lit(1)).alias("wins"))
    return top_ranked(counts, [F.col("wins").desc(), F.col("language").asc()], n).select(
        "rank", "language", "wins")


def _values(df: DataFrame, column: str) -> list:
    """The sorted distinct values of a dimension (languages)."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def cumulative_wins_of(winners: DataFrame, n: int = 5) -> DataFrame:
    top = top_languages_of(winners, n)
    languages = _values(top, "language")
    won = fold_aliases(winners, ENGLISH_ALIASES).where(F.col("language").isin(languages))
    yearly = won.groupBy("year", "language").agg(F.count(F.lit(1)).alias("wins"))
    years = won.select("year").distinct()
    grid = years.select("year", F.explode(F.array(*[F.lit(x) for x in languages])).alias("language"))
    w = Window.partitionBy("language").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(yearly, ["year", "language"], "left")
        .select("year", "language",
                F.sum(F.coalesce("wins", F.lit(0))).over(w).cast("long").alias("cumulative_wins"))
    )


def win_matrix_of(winners: DataFrame, min_wins: int = 2) -> DataFrame:
    """Year x language win counts (long form) for languages with ``min_wins`` wins.

    Years without a winner that are listed in ``NO_CONTEST_YEARS`` get -1 for
    every kept language.
    """
    won = fold_aliases(winners, HEATMAP_ALIASES)
    totals = won.groupBy("language").agg(F.count(F.lit(1)).alias("total"))
    kept = _values(totals.where(F.col("total") >= min_wins), "language")
    if not kept:
        return won.sparkSession.createDataFrame([], "year int, language string, wins bigint")
    cells = won.groupBy("year", "language").agg(F.count(F.lit(1)).alias("wins"))
    years = won.select("year").distinct()
    spread = F.explode(F.array(*[F.lit(x) for x in kept])).alias("language")
    grid = years.select("year", spread)
    counted = grid.join(cells, ["year", "language"], "left").select(
        "year", "language", F.coalesce("wins", F.lit(0)).cast("long").alias("wins"))
    spark = won.sparkSession
    gaps = spark.createDataFrame([(y,) for y in NO_CONTEST_YEARS], "year int").join(
        years, "year", "left_anti")
    marked = gaps.select("year", spread).withColumn("wins", F.lit(-1).cast("long"))
    return counted.unionByName(marked)


def participation_of(contests: DataFrame) -> DataFrame:
    codes = contests.select("year", F.explode_outer("contestants.country").alias("code"))
    return codes.groupBy("year").agg(
        F.count_distinct(F.nullif(F.col("code"), F.lit(""))).alias("countries"))


def language_by_year_of(songs: DataFrame) -> DataFrame:
    return songs.groupBy("year", "main_language").agg(F.count(F.lit(1)).alias("entries"))


def decade_language_share_of(songs: DataFrame) -> DataFrame:
    """Entries per decade and main language, with the language's share of the decade."""
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).alias("decade")
    counts = songs.groupBy(decade, "main_language").agg(F.count(F.lit(1)).alias("entries"))
    total = F.sum("entries").over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("entries") / total)


# Jobs

def winner_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each contest's winning song, from its first lyric."""
    return winners_of(read_contest_facts(spark, base))


def top_languages(spark: SparkSession, base: str) -> DataFrame:
    """The five languages that won most often, English spellings folded."""
    return top_languages_of(winners_of(read_contest_facts(spark, base)))


def cumulative_language_wins(spark: SparkSession, base: str) -> DataFrame:
    """Running win totals by year of the five most successful winner languages."""
    return cumulative_wins_of(winners_of(read_contest_facts(spark, base)))


def language_win_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Year x language win counts for languages with at least two wins, -1 for 2020."""
    return win_matrix_of(winners_of(read_contest_facts(spark, base)))


def participation(spark: SparkSession, base: str) -> DataFrame:
    """Distinct participating country codes per contest year."""
    return participation_of(read_contest_facts(spark, base))


def language_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Entries per year and main language of the song table."""
    return language_by_year_of(load_song_facts(spark, base))


def decade_language_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each main language among the entries of every decade."""
    return decade_language_share_of(load_song_facts(spark, base))
