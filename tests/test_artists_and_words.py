"""Artist data and word shares against row-by-row versions."""

import datetime
from collections import Counter

import pytest
from refrain.plans import artists, contests
from refrain.schemas import CONTESTS

SCALES = ["sf0.01", "odd"]


def test_words_of_one_entry_in_both_groups(spark):
    # A made-up final of three, so the podium is also the bottom three. Nobody lost in 1956.
    lyric = [{"languages": ["English"], "content": "Golden golden river"}]
    people = [{"id": i, "lyrics": lyric if i < 3 else None} for i in (1, 2, 3)]
    final = [{"name": "final", "performances": [{"contestantId": i, "place": i} for i in (1, 2, 3)]}]

    rows = [{"contest_id": year, "year": year, "contestants": people, "rounds": final} for year in (1956, 1999)]
    table = spark.createDataFrame([{"city": None, **row} for row in rows], CONTESTS)
    assert {tuple(r) for r in contests.word_shares_of(table).collect()} == {
        ("golden", 2, 2, 1.0, 1.0, 0.0), ("river", 2, 2, 1.0, 1.0, 0.0)}
    winner = [{"name": "final", "performances": [{"contestantId": 1, "place": 1}]}]
    table = spark.createDataFrame([{"contest_id": 1, "year": 1999, "city": None, "contestants": people[:1], "rounds": winner}], CONTESTS)
    assert {r.losing_songs for r in contests.word_shares_of(table).collect()} == {1}
    assert contests.word_shares_of(table.limit(0)).count() == 0


def test_namesakes_and_repeated_biographies(spark):
    # Made-up people: two share a name, one biography was stored twice.
    day = datetime.datetime(2020, 1, 1)
    bios = spark.createDataFrame(
        [(1, " Ann Ek", "born May 1, 1990", "", day), (2, "ann ek ", "born May 2, 2001", "a band", day),
         (2, "ann ek ", "born May 2, 2001", "a band", day), (3, "ANN EK", "", "", day - datetime.timedelta(1))],
        "person_id long, title string, summary string, content string, fetched_at timestamp_ntz")
    songs = spark.createDataFrame([(1, 1, 1999, "Ann Ek "), (1, 2, 1999, None), (1, 3, 1999, "Änn Ek")],
                                  "contest_id long, entry_id int, year int, artist string")
    found = {r.entry_id: (r.person_id, r.age, r.act) for r in artists.artist_data_of(songs, bios).collect()}
    assert found == {1: (2, -2, "group"), 2: (None, None, None), 3: (None, None, None)}
