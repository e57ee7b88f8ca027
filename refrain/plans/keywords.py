"""Word-frequency reports over the song table and over full lyric texts.

Counting is explode -> partial count per task -> shuffle of (word, partial)
-> final count, so a very frequent word costs one row per task, not one per
occurrence. Ties are broken by the first appearance of a word, carried as the
minimum of an ordering struct through the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.functions.text import NO_ENGLISH, NO_LYRICS, content_words, count_occurrences, split_list
from refrain.operators.nested import index_contestants
from refrain.operators.ranking import global_rank, top_ranked
from refrain.plans.songs import load_songs
from refrain.session import output_dir
from refrain.sources.files import write_frequencies
from refrain.sources.tables import read_input

EXCLUDED_YEAR = 1956
RANKED = ["rank", "word", "n"]


def count_words(items: DataFrame) -> DataFrame:
    """(first, word) rows -> one row per word with its count and first appearance."""
    return items.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min("first").alias("first")
    )


def rank_all(counts: DataFrame) -> DataFrame:
    """Every word numbered by count descending, then first appearance."""
    ranked = global_rank(counts, [F.col("n").desc(), F.col("first").asc()])
    return ranked.select(*RANKED)


def rank_top(counts: DataFrame, n: int) -> DataFrame:
    return top_ranked(counts, [F.col("n").desc(), F.col("first").asc()], n).select(*RANKED)


def keyword_items(songs: DataFrame, cohort: Column) -> DataFrame:
    """Top-3 keyword items of the cohort, each with its first-appearance key."""
    chosen = songs.where(cohort & (F.col("year") != EXCLUDED_YEAR))
    return chosen.select(
        "year", "contest_id", "entry_pos",
        F.posexplode(split_list(F.col("top_3_words"))).alias("item_pos", "word"),
    ).select(
        "word",
        F.struct("year", "contest_id", "entry_pos", "item_pos").alias("first"),
    )


def winner_cohort() -> Column:
    return F.col("place") == 1


def low_rank_cohort(min_place: int = 22) -> Column:
    return F.col("place").isNull() | (F.col("place") >= min_place)


def podium_places(best: int = 1, worst: int = 3) -> Column:
    return F.col("place").between(best, worst)


def podium_cohort() -> Column:
    english = F.col("lyrics_english")
    return (
        podium_places()
        & english.isNotNull() & (english != "") & (english != NO_ENGLISH)
    )


def keyword_report(songs: DataFrame, cohort: Column) -> DataFrame:
    return rank_all(count_words(keyword_items(songs, cohort)))


def text_items(df: DataFrame, text: Column, order: list[str]) -> DataFrame:
    """Content words of ``text`` with a first-appearance key ``(order..., token position)``."""
    return df.select(
        *order, F.posexplode(content_words(text)).alias("token_pos", "word")
    ).select("word", F.struct(*order, "token_pos").alias("first"))


def podium_words_of(songs: DataFrame, n: int = 100) -> DataFrame:
    cohort = songs.where(podium_cohort() & (F.col("year") != EXCLUDED_YEAR))
    items = text_items(cohort, F.col("lyrics_english"), ["year", "contest_id", "entry_pos"])
    return rank_top(count_words(items), n)


def words_by_language_of(songs: DataFrame, k: int = 20) -> DataFrame:
    """Per main language, its ``k`` most frequent content words (ties by word)."""
    rows = songs.where(F.col("lyrics_original") != NO_LYRICS).select(
        "main_language", F.explode(content_words(F.col("lyrics_original"))).alias("word")
    )
    counts = rows.groupBy("main_language", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("main_language").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("main_language", "rank", "word", "n")
    )


def all_lyric_texts(contests: DataFrame) -> DataFrame:
    """Every lyric element of every contestant element (repeats included)."""
    contestants = contests.select("contest_id", F.explode("contestants").alias("c"))
    return contestants.select(
        "contest_id", F.col("c.id").alias("entry_id"),
        F.posexplode("c.lyrics").alias("lyric_pos", "lyric"),
    ).select("contest_id", "entry_id", (F.col("lyric_pos") + 1).alias("lyric_pos"),
             F.col("lyric.content").alias("content"))


def top_lyric_words(contests: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent content words over all lyric texts, ties by word.

    The counts are exact: a partial count per task before the shuffle keeps
    the exchanged data at one row per (task, word), so an exact count costs
    no more than a sketch would here, and it meets any error bound.
    """
    words = all_lyric_texts(contests).select(F.explode(content_words(F.col("content"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_ranked(counts, [F.col("n").desc(), F.col("word").asc()], n).select(*RANKED)


def lyric_matches(contests: DataFrame, phrase: str = "tonight") -> DataFrame:
    """Lyric texts of the kept contestants containing ``phrase`` (any case), with counts."""
    kept = index_contestants(contests.select("contest_id", "contestants")).select(
        "contest_id", F.inline("_kept")
    ).select("contest_id", "entry_id", F.posexplode("c.lyrics").alias("lyric_pos", "lyric"))
    content = F.col("lyric.content")
    return kept.where(F.lower(content).contains(phrase.lower())).select(
        "contest_id", "entry_id",
        (F.col("lyric_pos") + 1).cast("int").alias("lyric_pos"),
        count_occurrences(content, phrase).alias("occurrences"),
    )


def _with_json(spark: SparkSession, base: str, job: str, ranked: DataFrame) -> DataFrame:
    write_frequencies(ranked, output_dir(spark, job, base))
    return ranked


# Jobs

def winner_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Top-3 keywords of winning songs (place 1, not 1956), all counted and ranked."""
    ranked = keyword_report(load_songs(spark, base), winner_cohort())
    return _with_json(spark, base, "winner_keywords", ranked)


def low_rank_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Top-3 keywords of songs placed 22nd or lower or unplaced (not 1956)."""
    ranked = keyword_report(load_songs(spark, base), low_rank_cohort())
    return _with_json(spark, base, "low_rank_keywords", ranked)


def podium_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent content words in English previews of places 1-3."""
    ranked = podium_words_of(load_songs(spark, base)).checkpoint()
    return _with_json(spark, base, "podium_words", ranked)


def words_by_language(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most frequent content words of each main language's previews."""
    return words_by_language_of(load_songs(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent content words across all lyric texts of all contests."""
    return top_lyric_words(read_input(spark, base, "contests"))


def lyric_search(spark: SparkSession, base: str, phrase: str = "tonight") -> DataFrame:
    """Lyric texts containing ``phrase`` ignoring case, with non-overlapping counts."""
    return lyric_matches(read_input(spark, base, "contests"), phrase)
