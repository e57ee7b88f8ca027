"""Per-contest reports: losing entries and their words, qualification, integrity.

Each contest is evaluated from its own row. The cohort of losing entries, the
contestant behind each one and its English lyric are all found with array
functions inside the row; only the final word counts shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.lyrics import lyric_in
from refrain.functions.text import content_words
from refrain.operators.nested import (
    FINAL_CONTAINS,
    entries,
    final_round,
    index_contestants,
    round_matches,
    with_final_results,
)
from refrain.plans.keywords import EXCLUDED_YEAR, count_words, podium_places, rank_top
from refrain.session import output_dir
from refrain.sources.files import write_frequencies
from refrain.sources.tables import read_contest_facts, read_input, spread, write_table

BOTTOM = "bottom"
NON_FINALIST = "non_finalist"


def _ids(contestants: Column) -> Column:
    return F.transform(contestants, lambda c: c["id"])


def _performer_ids(rounds: Column) -> Column:
    """All contestant ids listed by the given rounds (NULL-safe, repeats kept)."""
    return F.flatten(F.transform(
        F.coalesce(rounds, F.array()),
        lambda r: F.transform(F.coalesce(r["performances"], F.array()), lambda p: p["contestantId"]),
    ))


def losing_slots(contests: DataFrame, k: int = 3, match: str = FINAL_CONTAINS) -> DataFrame:
    """The losing entries of each contest (except 1956) as rows.

    Bottom: the ``k`` worst places (not NULL, not 0) of the last final-like
    round, ties in list order, cut before dropping ids with no contestant.
    Non-finalists: distinct ids seen in no final-like round. A round is
    final-like by ``match``: ``contains`` (the default, so semi-finals count),
    ``ci`` or ``exact``.
    Columns: contest_id, year, entry_id, kind, slot, plus ``kind_order`` and
    ``order_id`` for first-appearance ordering and ``c`` (the contestant).
    """
    rounds = F.coalesce(F.col("rounds"), F.array())
    final_like = F.filter(rounds, lambda r: round_matches(r["name"], match))
    last = F.try_element_at(final_like, F.lit(-1))
    scored = F.filter(
        F.transform(
            F.coalesce(last["performances"], F.array()),
            lambda p, i: F.struct((-p["place"]).alias("neg_place"), i.alias("pos"),
                                  p["contestantId"].alias("id")),
        ),
        lambda x: x["neg_place"].isNotNull() & (x["neg_place"] != 0),
    )
    bottom = F.transform(
        F.slice(F.sort_array(scored), 1, k),
        lambda x, i: F.struct(F.lit(BOTTOM).alias("kind"), (i + 1).alias("slot"),
                              x["id"].alias("entry_id"), F.lit(0).alias("kind_order"),
                              (i + 1).alias("order_id")),
    )
    ids = F.coalesce(_ids(F.col("contestants")), F.array())
    outside = F.array_except(F.array_distinct(ids), _performer_ids(final_like))
    non_finalists = F.transform(
        outside,
        lambda x: F.struct(F.lit(NON_FINALIST).alias("kind"), F.lit(None).cast("int").alias("slot"),
                           x.alias("entry_id"), F.lit(1).alias("kind_order"),
                           x.alias("order_id")),
    )
    slots = F.transform(
        F.concat(bottom, non_finalists),
        lambda s: F.struct(
            s["kind"].alias("kind"), s["slot"].alias("slot"), s["entry_id"].alias("entry_id"),
            s["kind_order"].alias("kind_order"), s["order_id"].alias("order_id"),
            F.try_element_at(F.col("_by_id"), s["entry_id"]).alias("c"),
        ),
    )
    # The contestant lookup is a map built once per contest and read by the generator.
    indexed = index_contestants(contests.where(F.col("year") != EXCLUDED_YEAR))
    rows = indexed.select("contest_id", "year", F.inline(slots))
    # A bottom performance whose id names no contestant is dropped after the cut.
    return rows.where((F.col("kind") == NON_FINALIST) | F.col("c").isNotNull())


def losing_entries_of(contests: DataFrame, match: str = FINAL_CONTAINS) -> DataFrame:
    return losing_slots(contests, match=match).select("contest_id", "year", "entry_id", "kind", "slot")


def losing_words_of(contests: DataFrame, n: int = 100) -> DataFrame:
    """Top content words of the full English lyrics of the losing entries."""
    slots = losing_slots(contests)
    english = lyric_in(F.col("c.lyrics"), "English")["content"]
    items = slots.select(
        "year", "contest_id", "kind_order", "order_id",
        F.posexplode(content_words(english)).alias("token_pos", "word"),
    ).select("word", F.struct("year", "contest_id", "kind_order", "order_id", "token_pos").alias("first"))
    return rank_top(count_words(items), n)


def word_shares_of(contests: DataFrame) -> DataFrame:
    """How many podium and how many losing songs use each word of their full English lyrics.

    An entry counts once in each group that it belongs to, and a word once per entry, so
    repeated choruses don't matter. Both groups are counted in one pass over the words.
    """
    text = lyric_in(F.col("c.lyrics"), "English")["content"]
    podium = with_final_results(entries(contests)).where(
        podium_places() & (F.col("year") != EXCLUDED_YEAR)).select(text.alias("text"), F.lit(1).alias("podium"))
    losing = losing_slots(contests).dropDuplicates(["contest_id", "entry_id"]).select(text.alias("text"), F.lit(0).alias("podium"))
    used = podium.unionByName(losing).where("text IS NOT NULL").select(
        "podium", F.array_distinct(content_words(F.col("text"))).alias("words"))
    size = used.agg(F.sum("podium").alias("podium"), F.sum(1 - F.col("podium")).alias("losing")).first()
    counts = used.select("podium", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("podium").alias("podium_songs"), F.sum(1 - F.col("podium")).alias("losing_songs"))
    shares = counts.withColumns({f"{group}_share": F.col(f"{group}_songs") / F.lit(float(size[group] or 1))
                                 for group in ("podium", "losing")})
    return shares.withColumn("difference", F.col("podium_share") - F.col("losing_share"))


def qualification_of(contests: DataFrame) -> DataFrame:
    """Per upper-cased country: semi-final entries, how many reached the final, the rate."""
    final = final_round(F.col("rounds"))
    rounds = F.coalesce(F.col("rounds"), F.array())
    semis = F.filter(rounds, lambda r: F.lower(r["name"]).contains("semi")
                     & ~(F.lower(r["name"]) == "final"))
    semi_ids = F.filter(F.array_distinct(_performer_ids(semis)), lambda x: x.isNotNull())
    final_ids = F.array_distinct(F.filter(
        F.transform(F.coalesce(final["performances"], F.array()), lambda p: p["contestantId"]),
        lambda x: x.isNotNull()))
    staged = index_contestants(contests.where(final.isNotNull())).withColumn(
        "_finalists", F.map_from_arrays(final_ids, F.array_repeat(F.lit(True), F.size(final_ids))))
    # Both lookups are maps built once per contest and read by the generator.
    qualified = F.transform(
        semi_ids,
        lambda x: F.struct(
            F.upper(F.try_element_at(F.col("_by_id"), x)["country"]).alias("country"),
            F.coalesce(F.try_element_at(F.col("_finalists"), x), F.lit(False)).alias("qualified"),
        ),
    )
    rows = staged.select(F.inline(qualified)).where(F.col("country").isNotNull())
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("semi_entries"),
        F.count_if(F.col("qualified")).alias("qualified"),
    ).withColumn("rate", F.col("qualified") / F.col("semi_entries"))


def _status(n_contestants: Column) -> Column:
    return (F.when((n_contestants == 0) | F.col("year").isNull(), F.lit("rejected"))
            .otherwise(F.lit("ok")))


def _n_contestants() -> Column:
    return F.coalesce(F.size(F.col("contestants")), F.lit(0)).cast("int")


def contest_integrity(contests: DataFrame) -> DataFrame:
    """One integrity row per contest and its status ('ok' or 'rejected').

    Orphan performances are found through a set of the contest's ids (a map
    built once per row), so the check is linear in the list sizes.
    """
    ids = _ids(F.col("contestants"))
    known = F.filter(ids, lambda x: x.isNotNull())
    final = final_round(F.col("rounds"))
    staged = contests.select(
        "contest_id", "year", "contestants", "rounds",
        F.map_from_arrays(F.array_distinct(F.coalesce(known, F.array())),
                          F.array_repeat(F.lit(True), F.size(F.array_distinct(F.coalesce(known, F.array())))))
        .alias("_ids"),
    )
    # _ids is referenced twice below, so it stays one value per row.
    orphans = F.when(F.col("_ids").isNull(), F.lit(0)).otherwise(F.size(F.filter(
        _performer_ids(F.col("rounds")),
        lambda x: F.try_element_at(F.col("_ids"), x).isNull(),
    ))).cast("int")
    shared = F.coalesce(
        F.size(F.filter(final["performances"], lambda p: p["place"] == 1)) > 1, F.lit(False))
    has_final = F.coalesce(
        F.exists(F.col("rounds"), lambda r: F.lower(r["name"]) == "final"), F.lit(False))
    return staged.select(
        "contest_id", "year",
        _n_contestants().alias("n_contestants"),
        F.size(F.map_keys("_ids")).cast("int").alias("n_ids"),
        has_final.alias("has_final"),
        orphans.alias("orphans"),
        shared.alias("shared_first"),
    ).withColumn("status", _status(F.col("n_contestants")))


def ingest_contests_into(contests: DataFrame, target: str) -> DataFrame:
    """Write accepted contests by year and rejected ones to a quarantine table.

    The status is computed on each contest row, so the split needs no join.
    Both writes replace earlier runs, so a rerun leaves one copy of each contest.
    Returns the integrity report.
    """
    tagged = contests.withColumn("_status", _status(_n_contestants()))
    write_table(tagged.where(F.col("_status") == "ok").drop("_status"), f"{target}/contests", ["year"])
    write_table(tagged.where(F.col("_status") == "rejected").drop("_status"), f"{target}/quarantine")
    return contest_integrity(contests)


# Jobs

def losing_entries(spark: SparkSession, base: str) -> DataFrame:
    """Each contest's three worst final-like placings, then its non-finalists."""
    return losing_entries_of(read_contest_facts(spark, base))


def losing_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent content words in the full English lyrics of losing entries."""
    ranked = losing_words_of(read_input(spark, base, "contests")).checkpoint()
    write_frequencies(ranked, output_dir(spark, "losing_words", base))
    return ranked


def podium_vs_losing_words(spark: SparkSession, base: str) -> DataFrame:
    """Which words set podium songs apart from losing ones."""
    return word_shares_of(spread(read_input(spark, base, "contests")))


def qualification_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often each country's semi-final entries reached the final."""
    return qualification_of(read_contest_facts(spark, base))


def ingest_contests(spark: SparkSession, base: str) -> DataFrame:
    """Load contests with the declared schema, report integrity, quarantine, write by year."""
    return ingest_contests_into(read_input(spark, base, "contests"),
                                output_dir(spark, "ingest_contests", base))
