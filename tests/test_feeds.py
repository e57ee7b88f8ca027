from datetime import datetime

import pytest

import oracle
from inputs import data_dir
from refrain.plans import  votes
from refrain.schemas import VOTES
from refrain.sources.tables import read_input
from refrain.streaming import feeds

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_voters_within_error(spark, scale):
    base = data_dir(scale)
    exact = dict(oracle.duck(base).sql(
        "SELECT year, count(DISTINCT from_country_id) FROM votes GROUP BY year").fetchall())
    got = {r.year: r.voters for r in votes.approx_distinct_voters(spark, base).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_vote_prestige_is_the_fixed_point(spark):
    import numpy as np

    base = data_dir("sf0.01")
    edges = votes.vote_edges(votes.read_input(spark, base, "votes")).collect()
    codes = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {c: i for i, c in enumerate(codes)}
    n = len(codes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.src], idx[e.dst]] += e.w
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(3000):
        q = np.full(n, 0.15 / n)
        for a in range(n):
            q += 0.85 * p[a] * (w[a] / out[a] if out[a] > 0 else np.full(n, 1.0 / n))
        p = q
    got = {r.code: r.prestige for r in votes.vote_prestige(spark, base).collect()}
    assert set(got) == set(codes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c in codes:
        assert abs(got[c] - p[idx[c]]) <= 1e-9 * p[idx[c]]


def test_voting_blocs_by_brute_force(spark):
    base = data_dir("sf0.01")
    edges = votes.vote_edges(votes.read_input(spark, base, "votes")).collect()
    fav = {}
    for e in edges:
        if e.w > 0:
            fav.setdefault(e.src, []).append((-e.w, e.dst))
    top = {a: {b for _, b in sorted(v)[:3]} for a, v in fav.items()}
    links = {(a, b) for a in top for b in top[a] if a in top.get(b, set())}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    groups = {}
    for x in {a for a, _ in links}:
        groups.setdefault(find(x), []).append(x)
    want = {(x, min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {tuple(r) for r in votes.voting_blocs(spark, base).collect()}
    assert got == want


def test_later_scoreboard_without_rows_clears_its_url(spark, tmp_path):
    # Made-up pages: the second fetch of the same url has an empty table body.
    head = '<table class="scoreboard_table"><thead><tr><td></td><td data-from="aa"></td><td></td></tr></thead><tbody>'
    row = "<tr><td>1</td><td></td><td>Bland</td><td>5</td><td>5</td><td></td></tr>"
    countries = spark.createDataFrame([("aa", "Aland")], "code string, name string")
    schema = "page_id long, url string, kind string, contest_id long, year int, fetched_at timestamp_ntz, html string"
    state, counts = str(tmp_path / "state"), []
    for page, body in ((1, row), (2, "")):
        spark.createDataFrame([(page, "u", "scoreboard", 1, 2000, datetime(2024, page, 1), f"{head}{body}</tbody></table>")],
                              schema).write.mode("append").parquet(str(tmp_path / "pages"))
        fetches = spark.readStream.schema(schema).parquet(str(tmp_path / "pages"))
        feeds.start_scoreboard_upsert(fetches, state, str(tmp_path / "progress")).awaitTermination()
        counts.append(feeds.scoreboard_table(spark, state, countries).count())
    assert counts == [1, 0]


def test_stored_scoreboards_grow_with_pages_not_with_points(spark, tmp_path):
    # Made-up page: 40 rows with points from 50 voters.
    voters = "".join(f'<td data-from="v{i}"></td>' for i in range(50))
    rows = "".join(f"<tr><td>{i}</td><td></td><td>C{i}</td><td>50</td>{'<td>1</td>' * 50}</tr>" for i in range(40))
    html = f'<table class="scoreboard_table"><thead><tr><td></td>{voters}<td></td></tr></thead><tbody>{rows}</tbody></table>'
    schema = "page_id long, url string, kind string, contest_id long, year int, fetched_at timestamp_ntz, html string"
    spark.createDataFrame([(i, f"u{i % 2}", "scoreboard", i, 2000, datetime(2024, 1, i), html) for i in (1, 2, 3)],
                          schema).write.parquet(str(tmp_path / "pages"))
    state = str(tmp_path / "state")
    feeds.start_scoreboard_upsert(spark.readStream.schema(schema).parquet(str(tmp_path / "pages")), state,
                                  str(tmp_path / "progress")).awaitTermination()
    countries = spark.createDataFrame([("v1", "Aland")], "code string, name string")
    found = feeds.scoreboard_table(spark, state, countries)
    assert sorted({(r.page_id, r.contest_id) for r in found.collect()}) == [(2, 2), (3, 3)] and found.count() == 2 * 40 * 50
    assert spark.read.parquet(f"{state}/table").count() == 2


def test_quarantine_holds_each_invalid_vote_once(spark, tmp_path):
    # Made-up votes: the second and third are invalid, and the second arrives twice.
    rows = [(1, 10, 2000, "final", "aa", "bb", 2.0, None, datetime(2000, 5, 1)),
            (2, 10, 2000, "final", "aa", None, 4.0, None, datetime(2000, 5, 1)),
            (2, 10, 2000, "final", "aa", None, 4.0, None, datetime(2000, 5, 1)),
            (3, 10, 2000, "final", "aa", "bb", -1.0, None, datetime(2000, 5, 1))]
    accepted = votes.ingest_votes_into(spark.createDataFrame(rows, VOTES), str(tmp_path))
    assert [r.vote_id for r in accepted.collect()] == [1]
    refused = spark.read.parquet(str(tmp_path / "quarantine")).select("vote_id", "reason").collect()
    assert sorted(map(tuple, refused)) == [(2, "missing_recipient"), (3, "negative_jury_points")]
