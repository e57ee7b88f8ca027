"""The regression against a direct solution, with missing and constant facts."""

import random

import numpy as np

from inputs import data_dir
from refrain.operators.regression import fit_ridge
from refrain.plans import forecast, merge, songs
from refrain.plans.forecast import FACTS

SCHEMA = "contest_id long, entry_id int, year int, place int, running_order int, points_sf int, bpm int, english int"


def solved(rows):
    """Forecasts by solving the scaled and extended equations in one piece."""
    facts = np.array([[np.nan if x is None else x for x in row[4:]] for row in rows], float)
    train = np.array([row[2] < 2016 for row in rows])
    known = [column[~np.isnan(column)] for column in facts[train].T]
    facts = np.where(np.isnan(facts), [column.mean() if len(column) else 0 for column in known], facts)
    mean, deviation = facts[train].mean(0), facts[train].std(0)
    constant = np.ptp(facts[train], axis=0) == 0
    scaled = np.where(constant, 0, (facts - mean) / np.where(constant, 1, deviation))
    left = np.vstack([np.column_stack([np.ones(train.sum()), scaled[train]]),
                      np.column_stack([np.zeros(len(FACTS)), np.eye(len(FACTS))])])
    right = np.append([row[3] for row, old in zip(rows, train) if old], np.zeros(len(FACTS)))
    found = np.linalg.lstsq(left, right, rcond=None)[0]
    return {row[:2]: found[0] + x @ found[1:] for row, x, old in zip(rows, scaled, train) if not old}


def check(spark, rows):
    found = {(r.contest_id, r.entry_id): r.forecast
             for r in forecast.forecast_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = solved(rows)
    assert found.keys() == want.keys()
    assert all(abs(found[key] - want[key]) < 1e-8 for key in want)


def test_missing_and_constant_facts(spark):
    rng = random.Random(4)
    some = lambda x: None if rng.random() < 0.3 else x
    rows = []
    for i in range(200):
        order = rng.randint(1, 26)
        rows.append((i // 20, i, rng.randint(2005, 2025), max(1, order + rng.randint(-9, 9)), some(order),
                     some(rng.randint(0, 300)), some(1_000_000), rng.randint(0, 1)))
    check(spark, rows)
    check(spark, [(*row[:6], None, 1 if row[2] < 2016 else 0) for row in rows])


def test_whole_table(spark):
    base = data_dir("sf0.01")
    found = forecast.place_forecast(spark, base).collect()
    facts = {(r.contest_id, r.entry_id): r for r in songs.load_songs(spark, base).collect()}
    spellings = {"English", "English version", "english", "eng"}
    rows = [(r.contest_id, r.entry_id, r.year, r.place, r.running_order, r.points_sf, facts[r.contest_id, r.entry_id].bpm,
             int(facts[r.contest_id, r.entry_id].main_language in spellings))
            for r in merge.song_reconciliation(spark, base).where("place > 0").collect()]
    want = solved(rows)
    assert {(r.contest_id, r.entry_id) for r in found} == want.keys()
    assert all(abs(r.forecast - want[r.contest_id, r.entry_id]) < 1e-8 for r in found)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, 1, 2020, 3, 1, None, None, 0)], SCHEMA)
    assert forecast.forecast_of(rows).count() == 0
    assert fit_ridge(rows.limit(0), "place", FACTS) is None
    assert fit_ridge(rows, "place", FACTS).terms == ()
