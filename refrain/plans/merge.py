"""The data-set build: voting table, reconciliation with the song table, enrichment.

Stages hand typed Parquet tables to each other (``build_dataset``), so a
lost executor or a failed stage never forces the whole build to rerun.
Wide per-voter columns are produced only at the output by a pivot over
an explicit, bounded list of voter names; everything before it is long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.ranking import keep_first
from refrain.operators.relational import order_columns, quoted
from refrain.plans.audio import DESCRIPTORS, audio_features, finalists_with_audio
from refrain.plans.overlay import overlaid_points
from refrain.plans.roster import roster_rows
from refrain.plans.scoreboards import overlaid_entrants, published_rows
from refrain.plans.songs import load_song_facts, songs_with_position
from refrain.plans.votes import JURY, TELEVOTE, vote_cells_of
from refrain.schemas import ENTRANTS, ROSTER
from refrain.session import output_dir
from refrain.sources.tables import read_input, read_table, write_table

RECONCILED_COLUMNS = [
    "contest_id", "entry_id", "year", "country", "artist", "song", "place", "points", "running_order",
    "seq", "artist_drop", "running_order_drop", "place_drop", "points_drop", "points_jury_final",
    "points_tele_final", "place_sf", "points_sf",
]


def overlaid_feed(spark: SparkSession, base: str) -> DataFrame:
    """Finalist feed rows with the published scoreboard totals overlaid."""
    return overlaid_entrants(read_input(spark, base, "entrants"), published_rows(spark, base))


FEED_COLUMNS = ["seq", "performer", "running_final", "place_final", "points_final",
                "points_jury_final", "points_tele_final", "place_sf", "points_sf"]


def reconcile(songs: DataFrame, finalists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept song rows, kept feed finalists) deduplicated on (contest, country, song).

    Song rows keep the entry listed first; feed rows keep the lowest seq.
    """
    left = keep_first(songs, ["contest_id", "country", "song"], "entry_pos")
    feed = finalists.select(
        F.col("contest_id").alias("r_contest"), F.col("to_country").alias("r_country"),
        F.col("song").alias("r_song"), *FEED_COLUMNS)
    right = keep_first(feed, ["r_contest", "r_country", "r_song"], "seq")
    return left, right


def _match(left: DataFrame, right: DataFrame):
    return (left["contest_id"].eqNullSafe(right["r_contest"])
            & left["country"].eqNullSafe(right["r_country"])
            & left["song"].eqNullSafe(right["r_song"]))


def song_reconciliation_of(songs: DataFrame, finalists: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every kept song row with its matched feed finalist's columns (NULL when none).

    ``extra`` names further song columns to keep.
    """
    left, right = reconcile(songs, finalists)
    joined = left.join(right, _match(left, right), "left")
    return joined.select(
        "contest_id", "entry_id", "year", "country", "artist", "song", "place", "points",
        "running_order", "seq",
        F.col("performer").alias("artist_drop"),
        F.col("running_final").alias("running_order_drop"),
        F.col("place_final").alias("place_drop"),
        F.col("points_final").alias("points_drop"),
        "points_jury_final", "points_tele_final", "place_sf", "points_sf", *extra,
    )


def merge_audit_of(songs: DataFrame, finalists: DataFrame) -> DataFrame:
    """Matched, song-only, total and feed-only row counts of the reconciliation."""
    left, right = reconcile(songs, finalists)
    both = left.select("contest_id", "country", "song", F.lit(True).alias("_l")).join(
        right.select("r_contest", "r_country", "r_song", F.lit(True).alias("_r")),
        _match(left, right), "full")
    counts = both.agg(
        F.count_if(F.col("_l") & F.col("_r")).alias("matched"),
        F.count_if(F.col("_l") & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_l").isNull() & F.col("_r")).alias("right_only"),
    )
    return counts.select("matched", "left_only", (F.col("matched") + F.col("left_only")).alias("total"),
                         "right_only")


def plain_text(text: Column) -> Column:
    """Lower case without outer spaces; NULL counts as empty."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(""))


def lost_finalists_of(songs: DataFrame, finalists: DataFrame) -> DataFrame:
    """Feed finalists that match no song, each with the song of its contest that reads most like it.

    ``distance`` counts the characters to change in song and artist together; the lowest
    entry id wins a tie. The flags tell which key kept the two apart. Songs are gathered per
    contest, so each finalist is compared within one row and only its best song stays.
    """
    left, right = reconcile(songs, finalists)
    own = F.struct("entry_id", "country", "song", plain_text(F.col("song")).alias("title"),
                   plain_text(F.col("artist")).alias("artist"))
    known = left.groupBy(F.col("contest_id").alias("contest")).agg(F.collect_list(own).alias("songs"))
    lost = right.join(left, _match(left, right), "left_anti").select(
        "seq", F.col("r_contest").alias("contest_id"), F.col("r_country").alias("to_country"), F.col("r_song").alias("song"),
        "performer", plain_text(F.col("r_song")).alias("title"), plain_text(F.col("performer")).alias("artist"))
    distance = lambda s: F.levenshtein(F.col("title"), s["title"]) + F.levenshtein(F.col("artist"), s["artist"])
    best = F.array_min(F.transform("songs", lambda s: F.struct(
        distance(s).alias("distance"), s["entry_id"].alias("entry_id"), s["country"].alias("country"), s["song"].alias("song"))))
    found = lost.join(known, F.col("contest_id") == F.col("contest"), "left").withColumn("best", best)

    def differs(own: str, other: str) -> Column:
        return F.when(F.col("best").isNotNull(), ~F.col(own).eqNullSafe(F.col(f"best.{other}")))

    return found.select("seq", "contest_id", "to_country", "song", "performer", "best.entry_id", "best.distance",
                        differs("to_country", "country").alias("country_differs"), differs("song", "song").alias("song_differs"))


def enrich(reconciled: DataFrame, roster: DataFrame, attribute: str = "category") -> DataFrame:
    """Attach one roster attribute by artist, country and year; NULL where the roster is silent."""
    attrs = roster.select(F.col("artist").alias("_artist"), F.col("country").alias("_country"),
                          F.col("year").alias("_year"), F.col(attribute).alias(attribute))
    cond = ((reconciled["artist"] == attrs["_artist"]) & (reconciled["country"] == attrs["_country"])
            & (reconciled["year"] == attrs["_year"]))
    # The roster is parsed from pages, so its size is only known at run time:
    # adaptive execution broadcasts it when the measured side is small.
    return reconciled.join(attrs, cond, "left").drop("_artist", "_country", "_year")


def vote_columns(cells: DataFrame) -> list[str]:
    """Sorted values of the pivot: ``<voter> Jury`` before ``<voter> Televote`` per voter."""
    voters = sorted(r[0] for r in cells.select("voter").distinct().collect())
    return [f"{v} {c}" for v in voters for c in (JURY, TELEVOTE)]


def distinct_names(names: list[str]) -> list[str]:
    """Column names that stay apart where case is ignored: a later ``x`` after ``X`` becomes ``x (2)``."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        voter, channel = name.rsplit(" ", 1)
        out.append(name if n == 1 else f"{voter} ({n}) {channel}")
    return out


def wide_votes(cells: DataFrame, columns: list[str],
               keys: tuple[str, ...] = ("contest_id", "to_country_id")) -> DataFrame:
    """One row per recipient with one column per voter and channel; gaps are 0."""
    keyed = cells.withColumn("_cell", F.concat_ws(" ", "voter", "channel"))
    wide = keyed.groupBy(*keys).pivot("_cell", columns).agg(F.first("points"))
    # Voter names may hold dots or differ only in case: work on plain names, then rename.
    plain = [f"_v{i}" for i in range(len(columns))]
    wide = wide.toDF(*keys, *plain)
    filled = wide.na.fill(0.0, plain) if plain else wide
    return filled.toDF(*keys, *distinct_names(columns))


def voting_table_of(feed: DataFrame, cells: DataFrame, features: DataFrame | None = None,
                    boards: DataFrame | None = None) -> DataFrame:
    """Finalists with jury and televote columns per voter, optional audio, overlaid totals.

    ``boards`` are published scoreboard rows, whose points replace the feed's jury points.
    Finalists without any vote keep NULL vote columns; audio rows fan out when
    several descriptor documents match one finalist.
    """
    columns = vote_columns(cells)
    keys = ["contest_id", "to_country_id"]
    given = feed.select("seq", *keys).join(cells.select(*keys, "voter", "channel", "points"), keys)
    if boards is not None:
        jury = overlaid_points(feed, cells, boards).withColumn("channel", F.lit(JURY))
        given = given.where(F.col("channel") == TELEVOTE).unionByName(jury.drop("published"))
    wide = wide_votes(given, columns, ("seq",)).withColumnRenamed("seq", "_seq")
    base = feed
    if features is not None:
        attached = finalists_with_audio(feed, features).select("seq", *DESCRIPTORS)
        base = base.join(attached, "seq", "left")
    joined = base.join(wide, F.col("seq") == F.col("_seq"), "left").drop("_seq")
    main = [c for c in feed.columns if c not in ("lyrics", "youtube_url")]
    return order_columns(joined, main, optional=DESCRIPTORS, tail=["lyrics", "youtube_url"])


def merged_table_of(reconciled: DataFrame, voting: DataFrame, roster: DataFrame) -> DataFrame:
    """Reconciled songs with all voting-table columns of their feed row and the roster category.

    A feed row that several descriptor documents match counts once, so no song repeats.
    """
    enriched = enrich(reconciled, roster)
    held = {c.lower() for c in enriched.columns}
    extra = voting.dropDuplicates(["seq"]).select(
        F.col("seq").alias("_seq"), *[F.col(quoted(c)) for c in voting.columns if c.lower() not in held])
    return enriched.join(extra, F.col("seq") == F.col("_seq"), "left").drop("_seq")


# Jobs

def song_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Songs reconciled with the feed's finalists on contest, country and song."""
    songs = load_song_facts(spark, base)
    return song_reconciliation_of(songs, overlaid_feed(spark, base))


def merge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Matched, song-only and lost feed rows of the song reconciliation."""
    songs = load_song_facts(spark, base)
    return merge_audit_of(songs, overlaid_feed(spark, base))


def lost_finalists(spark: SparkSession, base: str) -> DataFrame:
    """Feed finalists that the song reconciliation loses, with the song they most likely belong to."""
    songs = load_song_facts(spark, base)
    return lost_finalists_of(songs, read_input(spark, base, "entrants").where("place_final IS NOT NULL"))


def artist_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Reconciled songs with the roster category by artist, country and year."""
    enriched = enrich(song_reconciliation(spark, base), roster_rows(read_input(spark, base, "fetched_pages")))
    return enriched.select("contest_id", "entry_id", "year", "country", "artist", "song", "category")


def voting_table(spark: SparkSession, base: str) -> DataFrame:
    """Finalists with per-voter jury and televote columns, audio descriptors and overlaid totals."""
    # The cells feed both the voter list and the pivot: checkpoint them once
    # instead of deduplicating the vote feed twice.
    cells = vote_cells_of(read_input(spark, base, "votes"), read_input(spark, base, "entrants")).checkpoint()
    boards = published_rows(spark, base).checkpoint()
    features = audio_features(read_input(spark, base, "descriptor_files"))
    return voting_table_of(overlaid_entrants(read_input(spark, base, "entrants"), boards), cells, features, boards)


def merged_table(spark: SparkSession, base: str) -> DataFrame:
    """The final data set: reconciled songs, per-voter points and the roster category."""
    boards = published_rows(spark, base).checkpoint()
    feed = overlaid_entrants(read_input(spark, base, "entrants"), boards).checkpoint()
    songs = load_song_facts(spark, base)
    cells = vote_cells_of(read_input(spark, base, "votes"), read_input(spark, base, "entrants")).checkpoint()
    features = audio_features(read_input(spark, base, "descriptor_files"))
    voting = voting_table_of(feed, cells, features, boards)
    return merged_table_of(song_reconciliation_of(songs, feed), voting,
                           roster_rows(read_input(spark, base, "fetched_pages")))


def build_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole build from raw inputs with typed Parquet hand-offs between stages.

    voting table -> song table -> roster -> merged final table; each stage
    reads the previous stages' written tables, not their plans.
    """
    out = output_dir(spark, "build_dataset", base)
    write_table(voting_table(spark, base), f"{out}/voting_table", ["year"])
    songs = songs_with_position(read_input(spark, base, "contests"), read_input(spark, base, "countries"))
    write_table(songs, f"{out}/songs", ["year"])
    write_table(roster_rows(read_input(spark, base, "fetched_pages")), f"{out}/roster")
    voting_back = spark.read.parquet(f"{out}/voting_table")
    songs_back = spark.read.schema(songs.schema).parquet(f"{out}/songs")
    roster_back = read_table(spark, f"{out}/roster", ROSTER)
    feed = voting_back.select(*[c.name for c in ENTRANTS.fields])
    final = merged_table_of(song_reconciliation_of(songs_back, feed), voting_back, roster_back)
    write_table(final, f"{out}/merged_table", ["year"])
    return spark.read.parquet(f"{out}/merged_table")
