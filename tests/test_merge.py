from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from inputs import data_dir
from refrain.plans import export, merge, overlay, scoreboards
from refrain.plans.roster import roster_rows
from refrain.sources.tables import read_input

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_artist_enrichment_fans_out(spark, scale):
    base = data_dir(scale)
    reconciled = [r.asDict() for r in merge.song_reconciliation(spark, base).collect()]
    roster = defaultdict(list)
    for r in roster_rows(read_input(spark, base, "fetched_pages")).collect():
        roster[(r.artist, r.country, r.year)].append(r.category)
    want = sorted(
        (r["contest_id"], r["entry_id"], c or "")
        for r in reconciled
        for c in (roster.get((r["artist"], r["country"], r["year"])) or [None])
    )
    got = sorted((r.contest_id, r.entry_id, r.category or "")
                 for r in merge.artist_enrichment(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_songs_csv_round_trip_is_exact(spark, scale):
    base = data_dir(scale)
    back = export.songs_csv_round_trip(spark, base)
    original = merge.songs_with_position(read_input(spark, base, "contests"),
                                         read_input(spark, base, "countries")).drop("entry_pos")
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_voter_names_with_dots_or_other_case(spark):
    # Made-up voter names.
    cells = spark.createDataFrame(
        [(1, "x", "St. Bland", "Jury", 5.0), (1, "x", "bland", "Jury", 3.0), (1, "x", "Bland", "Televote", 2.0)],
        "contest_id long, to_country_id string, voter string, channel string, points double")
    wide = merge.wide_votes(cells, merge.vote_columns(cells))
    assert wide.columns[2:] == ["Bland Jury", "Bland Televote", "St. Bland Jury", "St. Bland Televote",
                                "bland (2) Jury", "bland (2) Televote"]
    assert tuple(wide.first())[2:] == (0.0, 2.0, 5.0, 0.0, 3.0, 0.0)


def test_merged_table_has_voting_columns_and_no_repeats(spark):
    base = data_dir("odd")
    merged = merge.merged_table(spark, base)
    voting = merge.voting_table(spark, base)
    assert {c.lower() for c in voting.columns} <= {c.lower() for c in merged.columns}
    assert merged.count() == merge.artist_enrichment(spark, base).count()


def test_overlay_replaces_adds_and_keeps(spark):
    # Made-up points: A's figure is replaced, B's is added, C is not on the scoreboard, D never votes as a jury.
    finalists = spark.createDataFrame([(1, 7, 1990, "x", "Xland"), (2, 7, 2020, "x", "Xland"), (3, 7, 1990, "y", "Yland")],
                                      "seq long, contest_id long, year int, to_country_id string, to_country string")
    cells = spark.createDataFrame([(7, "x", "A", "Jury", 5.0), (7, "x", "C", "Jury", 2.5), (8, "x", "B", "Jury", 1.0),
                                   (7, "x", "D", "Televote", 3.0)],
                                  "contest_id long, to_country_id string, voter string, channel string, points double")
    rows = spark.createDataFrame([(9, 7, "Xland", n, 20, voter, points) for n, voter, points in
                                  [(1, "A", 12), (1, "B", 11), (2, "A", 8), (2, "B", 0), (2, "D", 7)]],
                                 "page_id long, contest_id long, country string, row_no int, total_points int, voter string, points int")
    once = overlay.overlaid_points(finalists, cells, rows)
    assert {(r.seq, r.voter, r.points, r.published) for r in once.collect()} == {
        (1, "A", 8.0, True), (1, "B", 0.0, True), (1, "C", 2.5, False), (2, "A", 5.0, False), (2, "C", 2.5, False)}
    first = once.where("seq = 1").withColumn("channel", F.lit("Jury"))
    others = cells.where("contest_id = 8").unionByName(first.select(cells.columns))
    again = overlay.overlaid_points(finalists.where("seq = 1"), others, rows)
    assert {(r.voter, r.points) for r in again.collect()} == {("A", 8.0), ("B", 0.0), ("C", 2.5)}
