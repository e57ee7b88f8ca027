"""Lost finalists against a comparison of every song of their contest."""

import pytest
from inputs import data_dir
from refrain.plans import merge
from refrain.plans.songs import load_songs
from refrain.sources.tables import read_input


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return (text or "").strip(" ").lower()


def test_contest_without_songs(spark):
    base = data_dir("sf0.001")
    finalists = read_input(spark, base, "entrants").where("place_final IS NOT NULL").limit(1)
    row = merge.lost_finalists_of(load_songs(spark, base).limit(0), finalists).first()
    assert row.seq is not None and tuple(row)[5:] == (None, None, None, None)
