"""Hand-written inputs for the behaviours that define results."""

from datetime import datetime

from refrain.operators.nested import FINAL_CONTAINS, FINAL_EXACT_CI
from refrain.plans import contests, languages, merge, scoreboards, votes
from refrain.schemas import CONTESTS, ENTRANTS, SCOREBOARD, VOTES


def contest(cid, year, contestants, rounds):
    return {"contest_id": cid, "year": year, "city": None, "contestants": contestants, "rounds": rounds}


def person(i, lyrics=None, country="AA"):
    return {"id": i, "country": country, "artist": f"a{i}", "song": f"s{i}", "bpm": None, "tone": None,
            "stageDirector": None, "lyrics": lyrics}


def perf(i, place, running=1):
    return {"contestantId": i, "running": running, "place": place, "dances": None,
            "scores": [{"name": "total", "points": 10 * i}]}


def test_semifinal_only_entry_depends_on_the_round_test(spark):
    df = spark.createDataFrame([contest(1, 2000, [person(1), person(2), person(3)], [
        {"name": "semifinal", "performances": [perf(3, 5)]},
        {"name": "Final", "performances": [perf(1, 1), perf(2, 2)]},
    ])], CONTESTS)
    contains = {(r.entry_id, r.kind) for r in contests.losing_entries_of(df, FINAL_CONTAINS).collect()}
    ci = {(r.entry_id, r.kind) for r in contests.losing_entries_of(df, FINAL_EXACT_CI).collect()}
    assert (3, "non_finalist") not in contains
    assert (3, "non_finalist") in ci


def test_shared_first_place_keeps_the_first_winner(spark):
    english = [{"languages": ["English"], "content": "x"}]
    french = [{"languages": ["French", "English"], "content": "y"}]
    df = spark.createDataFrame([contest(1, 2000, [person(1, english), person(2, french)], [
        {"name": "final", "performances": [perf(2, 1), perf(1, 1)]},
    ])], CONTESTS)
    assert [tuple(r) for r in languages.winners_of(df).collect()] == [(1, 2000, "French & English")]


def test_heatmap_marks_a_year_without_winner(spark):
    winners = spark.createDataFrame(
        [(1, 2018, "English"), (2, 2019, "English version"), (3, 2021, "Italian")],
        "contest_id long, year int, language string")
    got = {tuple(r) for r in languages.win_matrix_of(winners).collect()}
    assert got == {(2018, "English", 1), (2019, "English", 1), (2021, "English", 0), (2020, "English", -1)}


def test_repeated_votes_average_and_unknown_voters_drop(spark):
    rows = [
        (1, 10, 2000, "final", "aa", "bb", 2.0, None, datetime(2000, 5, 1)),
        (2, 10, 2000, "Final", "aa", "bb", 4.0, None, datetime(2000, 5, 1)),
        (2, 10, 2000, "Final", "aa", "bb", 4.0, None, datetime(2000, 5, 1)),
        (3, 10, 2000, "final", "zz", "bb", 12.0, 0.0, datetime(2000, 5, 1)),
        (4, 10, 2000, "semi-final", "aa", "bb", 8.0, None, datetime(2000, 5, 1)),
    ]
    feed = spark.createDataFrame(rows, VOTES)
    entrants = spark.createDataFrame(
        [(1, 10, 2000, "aa", "Aland", None, None, None, None, None, 1, None, None, None, None, None, None, None)],
        ENTRANTS)
    got = {tuple(r) for r in votes.vote_cells_of(feed, entrants).collect()}
    assert got == {(10, 2000, "bb", "Aland", "Jury", 3.0)}


def test_finalist_without_votes_keeps_null_columns(spark):
    feed = spark.createDataFrame([
        (1, 10, 2000, "aa", "Aland", "p", "s", None, None, 1, 1, 50, 50, None, None, None, None, None),
        (2, 10, 2000, "bb", "Bland", "q", "t", None, None, 2, 2, 40, 40, None, None, None, None, None),
    ], ENTRANTS)
    cells = spark.createDataFrame([(10, 2000, "aa", "Bland", "Jury", 7.0)],
                                  "contest_id long, year int, to_country_id string, voter string, channel string, points double")
    table = {r.seq: r for r in merge.voting_table_of(feed, cells).collect()}
    assert table[1]["Bland Jury"] == 7.0 and table[1]["Bland Televote"] == 0.0
    assert table[2]["Bland Jury"] is None and table[2]["Bland Televote"] is None


def test_null_song_matches_null_song(spark):
    songs = spark.createDataFrame([(10, 1, 2000, 1, "Aland", "p", None, 1, 50, 1)],
                                  "contest_id long, entry_id int, year int, entry_pos int, country string, "
                                  "artist string, song string, place int, points int, running_order int")
    feed = spark.createDataFrame(
        [(5, 10, 2000, "aa", "Aland", "P", None, None, None, 1, 1, 50, 50, None, None, None, None, None)], ENTRANTS)
    got = merge.song_reconciliation_of(songs, feed).first()
    assert got.seq == 5 and got.artist_drop == "P"


def test_overlay_only_inside_its_years(spark):
    feed = spark.createDataFrame([
        (1, 1, 1956, "aa", "Aland", None, "s", None, None, 1, 1, 10, 10, None, None, None, None, None),
        (2, 2, 2015, "aa", "Aland", None, "s", None, None, 1, 1, 10, 10, None, None, None, None, None),
        (3, 3, 2016, "aa", "Aland", None, "s", None, None, 1, 1, 10, 10, None, None, None, None, None),
    ], ENTRANTS)
    published = spark.createDataFrame(
        [(9, c, y, 1, "Aland", 99, "Bland", 5) for c, y in ((1, 1956), (2, 2015), (3, 2016))], SCOREBOARD)
    got = {r.seq: (r.points_final, r.overlaid) for r in scoreboards.overlay_finalists(feed, published).collect()}
    assert got == {1: (10, False), 2: (99, True), 3: (10, False)}


def test_orphan_performances_and_rejects(spark):
    df = spark.createDataFrame([
        contest(1, 2000, [person(1), person(1)], [{"name": "final", "performances": [perf(1, 1), perf(7, 1)]}]),
        contest(2, 2001, [], None),
    ], CONTESTS)
    got = {r.contest_id: r for r in contests.contest_integrity(df).collect()}
    assert (got[1].n_contestants, got[1].n_ids, got[1].orphans, got[1].shared_first, got[1].status) == (2, 1, 1, True, "ok")
    assert (got[2].n_contestants, got[2].has_final, got[2].status) == (0, False, "rejected")


def test_prestige_power_iteration_matches_squaring(spark, monkeypatch):
    from refrain.operators import graph
    edges = spark.createDataFrame(
        [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 0.0)],
        "src string, dst string, w double")
    dense = {r.code: r.prestige for r in graph.stationary_scores(edges).collect()}
    monkeypatch.setattr(graph, "DENSE_MAX_NODES", 2)
    sparse = {r.code: r.prestige for r in graph.stationary_scores(edges).collect()}
    assert set(dense) == set(sparse) == {"a", "b", "c", "d"}
    assert abs(sum(dense.values()) - 1) < 1e-12
    for k in dense:
        assert abs(dense[k] - sparse[k]) <= 1e-8 * dense[k]
