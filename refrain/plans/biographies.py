"""Facts extracted from stored biographies: birth date, years active, act.

All extraction is JVM regular expressions and date parsing on each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.sources.tables import read_input

AS_OF_YEAR = 2025
CAREER_START_AGE = 20
GROUP_WORDS = ["band", "group", "duo"]

# 'born', one whitespace, a month name, one whitespace, day, ',', one whitespace, year.
BORN = r"(?U)born\s([A-Za-z]+\s[0-9]{1,2},\s[0-9]{4})"
DIED = r"(?U)died\s([A-Za-z]+\s[0-9]{1,2},\s[0-9]{4})"
# 'Years active', optional whitespace, optional ':', one space, A, dash or hyphen, B.
YEARS_ACTIVE = r"(?iU)Years active\s*:? ([0-9]{4})\s*[–-]\s*([0-9]{4})"
DATE_FORMAT = "MMMM d, yyyy"


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match, or NULL when there is none."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def event_year(date_text: Column) -> Column:
    return F.year(F.try_to_date(date_text, DATE_FORMAT))


def years_active(summary: Column, content: Column, as_of_year: int) -> Column:
    """Span of 'Years active A-B', else (death or as-of year) - (birth year + 20)."""
    span = first_match(content, YEARS_ACTIVE, 2).cast("int") - first_match(content, YEARS_ACTIVE, 1).cast("int")
    birth_year = event_year(first_match(summary, BORN))
    died = first_match(content, DIED)
    end_year = F.when(died.isNull(), F.lit(as_of_year)).otherwise(event_year(died))
    estimate = end_year - (birth_year + F.lit(CAREER_START_AGE))
    return F.when(content.rlike(YEARS_ACTIVE), span).otherwise(estimate).cast("int")


def act_label(content: Column, words: list[str] = GROUP_WORDS) -> Column:
    lowered = F.lower(content)
    hit = F.lit(False)
    for w in words:
        hit = hit | lowered.contains(w)
    return F.when(hit, F.lit("group")).otherwise(F.lit("solo"))


def biography_facts_of(bios: DataFrame, as_of_year: int = AS_OF_YEAR, keep: Sequence[str] = ()) -> DataFrame:
    """Facts of every biography, after its own columns named in ``keep``."""
    summary, content = F.col("summary"), F.col("content")
    return bios.select(
        *keep,
        "person_id",
        first_match(summary, BORN).alias("birth_date"),
        years_active(summary, content, as_of_year).alias("years_active"),
        act_label(content).alias("act"),
    )


def biography_facts(spark: SparkSession, base: str) -> DataFrame:
    """Birth date, years active (as of 2025) and act label of every stored biography."""
    return biography_facts_of(read_input(spark, base, "biographies"))
