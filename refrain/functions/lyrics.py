"""Lyric-list summaries of one contestant, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.text import NO_ENGLISH, NO_LYRICS, content_words, preview, top_words

UNKNOWN = "Unknown"


def has_no_lyrics(lyrics: Column) -> Column:
    return lyrics.isNull() | (F.size(lyrics) == 0)


def first_lyric(lyrics: Column) -> Column:
    return F.get(lyrics, 0)


def lyric_in(lyrics: Column, language: str = "English") -> Column:
    """The first lyric whose language list contains exactly ``language``."""
    return F.get(F.filter(lyrics, lambda l: F.array_contains(l["languages"], language)), 0)


def main_language(lyrics: Column) -> Column:
    langs = first_lyric(lyrics)["languages"]
    return (
        F.when(has_no_lyrics(lyrics), F.lit(UNKNOWN))
        .when(langs.isNull() | (F.size(langs) == 0), F.lit(UNKNOWN))
        .otherwise(F.get(langs, 0))
    )


def all_languages(lyrics: Column, sep: str = ", ") -> Column:
    langs = first_lyric(lyrics)["languages"]
    return (
        F.when(has_no_lyrics(lyrics), F.lit(UNKNOWN))
        .when(langs.isNull(), F.lit(""))
        .otherwise(F.array_join(langs, sep))
    )


def original_preview(lyrics: Column) -> Column:
    return F.when(has_no_lyrics(lyrics), F.lit(NO_LYRICS)).otherwise(
        preview(first_lyric(lyrics)["content"])
    )


def english_preview(lyrics: Column) -> Column:
    english = lyric_in(lyrics, "English")
    return F.when(english.isNull(), F.lit(NO_ENGLISH)).otherwise(preview(english["content"]))


def with_top_3_words(df: DataFrame, english: str = "lyrics_english", out: str = "top_3_words") -> DataFrame:
    """Add the three most frequent content words of an English preview ('' for the sentinel).

    The word array is projected as a column first (and read several times
    below), so the tokeniser runs once per row; each distinct word's count
    is the length lost by removing it, a native scan of a preview-sized array.
    """
    staged = df.withColumn("_words", content_words(F.col(english)))
    words = F.col("_words")
    scored = F.transform(
        F.array_distinct(words),
        lambda w, i: F.struct(
            (F.size(F.array_remove(words, w)) - F.size(words)).alias("neg_count"),
            i.alias("first_pos"),
            w.alias("word"),
        ),
    )
    best = F.array_join(F.transform(F.slice(F.sort_array(scored), 1, 3), lambda s: s["word"]), ", ")
    value = F.when(F.col(english) == NO_ENGLISH, F.lit("")).otherwise(best)
    return staged.withColumn(out, value).drop("_words")


def top_3_words(english: Column) -> Column:
    """Column form of :func:`with_top_3_words` for small inputs (tokenises per word)."""
    return F.when(english == NO_ENGLISH, F.lit("")).otherwise(top_words(content_words(english), 3))
