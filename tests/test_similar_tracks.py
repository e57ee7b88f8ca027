import numpy as np
import pytest

from inputs import data_dir
from oracle import duck, rows_of_df
from refrain.operators import nearest
from refrain.plans import similar
from refrain.sources.tables import read_input


@pytest.mark.parametrize("box_points", [4_000, 20])
def test_neighbours_equal_a_full_comparison(spark, monkeypatch, box_points):
    monkeypatch.setattr(nearest, "BOX_POINTS", box_points)  # small boxes make points ask their neighbours' boxes
    rng = np.random.default_rng(4)
    at = np.round(rng.normal(size=(400, 3)), 1)
    at[:60] = at[0]  # many rows at one place
    at[60:62] += 50  # and some far from all others
    rows = [(f"é{i}" if i % 3 else f"t{i}", *map(float, p)) for i, p in enumerate(at)]
    table = spark.createDataFrame([*rows, ("none", None, 1.0, 1.0)], "name string, x double, y double, z double")
    found = {(r["name"], r["rank"]): (r.neighbour, r.distance) for r in nearest.nearest(table, "name", ["x", "y", "z"], 5).collect()}
    assert len(found) == 5 * len(rows)
    for i, (name, *_) in enumerate(rows):
        distance = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        others = sorted((d, rows[j][0]) for j, d in enumerate(distance) if j != i)[:5]
        assert [found[name, rank] for rank in range(1, 6)] == [(other, pytest.approx(d)) for d, other in others]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_tracks_equal_the_statement(spark, folder):
    base = data_dir(folder)
    features = similar.latest_features(read_input(spark, base, "descriptor_files"))
    con = duck(base)
    con.register("features", features.toPandas())
    expected = {(path, rank): distance for path, rank, _, distance in con.sql(similar.SIMILAR_TRACKS_SQL).fetchall()}
    rows = rows_of_df(similar.similar_tracks(spark, base), ["path", "rank", "neighbour", "distance"])
    assert {(path, rank) for path, rank, *_ in rows} == set(expected)
    assert all(abs(distance - expected[path, rank]) < 1e-5 for path, rank, _, distance in rows)


def test_few_or_constant_tracks(spark):
    table = spark.createDataFrame([("a", 1.0, 2.0, 3.0, 4.0), ("b", 1.0, 2.0, 3.0, 5.0), ("c", 1.0, 2.0, None, 5.0)],
                                  "path string, tempo double, danceability double, loudness double, spectral_centroid double")
    assert rows_of_df(similar.similar_tracks_of(table), ["path", "rank", "neighbour", "distance"]) == [
        ("a", 1, "b", 2.0), ("b", 1, "a", 2.0)]
    assert similar.similar_tracks_of(table.limit(0)).isEmpty()
