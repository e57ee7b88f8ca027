import re
from collections import defaultdict
from datetime import datetime

import pytest
from inputs import data_dir
from refrain.plans import audio, biographies, roster, scoreboards

SCALES = ["sf0.01", "odd"]
UNSAFE = re.compile(r'[\\/*?:"<>|]')


def feature_rows(spark, base):
    return [r.asDict() for r in audio.audio_table(spark, base).collect()]


def test_audio_table_fields(spark):
    # Made-up descriptor documents.
    rows = [
        ("audio/2001/Land_My Song_Ann.json",
         '{"rhythm": {"bpm": 120.5, "danceability": 1}, "lowlevel": {"average_loudness": 0.5, "spectral_centroid": {"mean": 9.0, "var": 1}}}'),
        ("audio/2002/Land_Song_Bob.json", '{"lowlevel": {"spectral_centroid": 7}}'),
        ("audio/misc/stray.json", '{"rhythm": {"bpm": "fast"}}'),
        ("audio/2003/Cut_Short_Cy.json", '{"rhythm": {"bpm": 12'),
    ]
    docs = spark.createDataFrame(rows, "path string, body string")
    got = {tuple(r) for r in audio.audio_features(docs).select(audio.FEATURE_COLUMNS).collect()}
    by_name = {r[audio.FEATURE_COLUMNS.index("song")]: dict(zip(audio.FEATURE_COLUMNS, r)) for r in got}
    assert len(got) == 3
    first = by_name["My Song"]
    assert (first["year"], first["country"], first["performer"]) == (2001, "Land", "Ann")
    assert (first["tempo"], first["danceability"], first["energy"], first["loudness"],
            first["spectral_centroid"]) == (120.5, 1.0, 0.5, 0.5, 9.0)
    assert (by_name["Song"]["tempo"], by_name["Song"]["spectral_centroid"]) == (None, 7.0)
    assert (by_name[None]["year"], by_name[None]["country"], by_name[None]["tempo"]) == (None, "stray", None)


@pytest.mark.parametrize("scale", SCALES)
def test_tempo_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    per_year = defaultdict(list)
    for f in feature_rows(spark, base):
        if f["year"] is not None and f["tempo"] is not None:
            per_year[f["year"]].append(f["tempo"])
    got = {r.year: r for r in audio.tempo_quantiles(spark, base).collect()}
    assert set(got) == set(per_year)
    for y, ts in per_year.items():
        ts.sort()
        n = len(ts)
        r = got[y]
        assert r.tracks == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i for i, t in enumerate(ts, 1) if t == v]
            slack = max(1, 0.01 * n)
            assert positions and min(abs(p - q * n) for p in positions) <= slack + 1


def test_biography_facts(spark):
    # Made-up biographies with the facts a reader would take from them.
    cases = [
        ("Ann (born May 5, 1950) sings.", "Years active: 1970–1990 in a duo", ("May 5, 1950", 20, "group")),
        ("Bob (born May 5, 1950) sings.", "Solo career.", ("May 5, 1950", 55, "solo")),
        ("Cy (born February 30, 1950).", "Solo.", ("February 30, 1950", None, "solo")),
        ("Di (born 5 May 1950).", "Band leader.", (None, None, "group")),
        ("Ed (born May 5, 1950).", "He died June 1, 2000 at home.", ("May 5, 1950", 30, "solo")),
        ("reborn May 5, 1950 ", "years active 1999 - 2004", ("May 5, 1950", 5, "solo")),
        ("No date.", "Years active ١٩٧٠-١٩٩٠", (None, None, "solo")),
    ]
    bios = spark.createDataFrame([(i, s, c) for i, (s, c, _) in enumerate(cases)],
                                 "person_id long, summary string, content string")
    got = {r.person_id: (r.birth_date, r.years_active, r.act) for r in biographies.biography_facts_of(bios).collect()}
    assert got == {i: facts for i, (_, _, facts) in enumerate(cases)}


SCOREBOARD_PAGE = """<html><body><table class="scoreboard_table">
<thead><tr><td></td><td data-from="AA"></td><td data-from="zz"></td><td></td></tr></thead>
<tbody>
<tr><td>1</td><td><img src="x"></td><td><a href="/c/a">Alpha&amp;Co</a></td><td><b>20</b></td><td>12</td><td></td><td><br></td></tr>
<tr><td>2</td><td></td><td> Beta </td><td>7</td><td>5</td><td>2</td><td><br></td></tr>
</tbody></table></body></html>"""


def test_parse_scoreboard_page():
    reason, voters, body = scoreboards.parse_scoreboard(SCOREBOARD_PAGE)
    assert reason is None
    assert voters == ["AA", "zz"]
    assert body == [
        {"country": "Alpha&Co", "total_points": 20, "points": [12, 0]},
        {"country": "Beta", "total_points": 7, "points": [5, 2]},
    ]
    assert scoreboards.parse_scoreboard("<html><h1>Too many requests</h1></html>")[0] == "no_table"
    no_code = SCOREBOARD_PAGE.replace('data-from="zz"', 'title="zz"')
    assert scoreboards.parse_scoreboard(no_code)[0] == "missing_voter_code"
    for total in ("n/a", "99999999999"):
        assert scoreboards.parse_scoreboard(SCOREBOARD_PAGE.replace("<b>20</b>", total))[0] == "malformed"


def test_scoreboard_rows_decode_voters(spark):
    pages = spark.createDataFrame(
        [(1, "u1", "scoreboard", 10, 1990, datetime(2024, 1, 1), SCOREBOARD_PAGE),
         (2, "u1", "scoreboard", 10, 1990, datetime(2024, 2, 1), "<html>later error page</html>"),
         (3, "u2", "scoreboard", 11, 1991, datetime(2024, 1, 1), "<html></html>")],
        "page_id long, url string, kind string, contest_id long, year int, fetched_at timestamp_ntz, html string")
    countries = spark.createDataFrame([("AA", "Aland")], "code string, name string")
    parsed = scoreboards.parsed_scoreboard_pages(pages)
    rows = {tuple(r) for r in scoreboards.scoreboard_rows(parsed, countries).collect()}
    assert rows == {
        (1, 10, 1990, 1, "Alpha&Co", 20, "Aland", 12), (1, 10, 1990, 1, "Alpha&Co", 20, "zz", 0),
        (1, 10, 1990, 2, "Beta", 7, "Aland", 5), (1, 10, 1990, 2, "Beta", 7, "zz", 2),
    }
    rejects = [tuple(r) for r in scoreboards.rejects_of(parsed).collect()]
    assert rejects == [("u2", 3, datetime(2024, 1, 1), "no_table")]


ROSTER_PAGE = """<html><body><table class="wikitable"><tr><th>Key</th></tr></table>
<table class="wikitable sortable">
<tr><th>Artist</th><th>Country</th><th>Year</th><th>Song</th><th>Category</th></tr>
<tr bgcolor="Gold"><td><a href="/wiki/A_&amp;_B">A &amp; B</a></td><td>X</td><td>1970</td><td>"S"</td><td>Duo</td></tr>
<tr style="background:gold"><td>C</td><td>Y</td><td>n/a</td><td>"T"</td><td>Solo</td></tr>
<tr><td style="background:#CC9966"><a href="https://other.example/x">D</a></td><td>Z</td><td>1980</td><td>"U"</td><td>Group</td></tr>
<tr style="background: Silver" bgcolor="white"><td style="background:gold">E</td><td>W</td><td>1990</td><td>"V"</td><td>Choir</td></tr>
</table></body></html>"""


def test_roster_rows(spark):
    pages = spark.createDataFrame(
        [(7, "r1", "roster", None, None, datetime(2024, 1, 1), ROSTER_PAGE)],
        "page_id long, url string, kind string, contest_id long, year int, fetched_at timestamp_ntz, html string")
    got = [tuple(r) for r in roster.roster_rows(pages).orderBy("row_no").collect()]
    assert got == [
        (7, 1, "A & B", "X", 1970, '"S"', "Duo", "https://wiki.example.org/wiki/A_&_B", "1st place"),
        (7, 2, "C", "Y", None, '"T"', "Solo", None, "None"),
        (7, 3, "D", "Z", 1980, '"U"', "Group", "https://other.example/x", "3rd place"),
        (7, 4, "E", "W", 1990, '"V"', "Choir", None, "2nd place"),
    ]


def regex_scoreboard(page):
    """An independent reading of a stored scoreboard page with regular expressions."""
    import html as htmllib
    tables = [t for t in re.finditer(r'<table class="([^"]*)">(.*?)</table>', page or "", re.S)
              if "scoreboard_table" in t.group(1).split()]
    if not tables:
        return "no_table", None
    body = tables[0].group(2)
    head = re.search(r"<thead>(.*?)</thead>", body, re.S)
    first_row = re.search(r"<tr[^>]*>(.*?)</tr>", head.group(1), re.S).group(1)
    cells = re.findall(r"<td([^>]*)>(.*?)</td>", first_row, re.S)[1:-1]
    codes = [re.search(r'data-from="([^"]*)"', a) for a, _ in cells]
    if any(c is None or not c.group(1) for c in codes):
        return "missing_voter_code", None
    codes = [c.group(1) for c in codes]
    tbody = re.search(r"<tbody>(.*?)</tbody>", body, re.S).group(1)
    out = []
    for row in re.findall(r"<tr[^>]*>(.*?)</tr>", tbody, re.S):
        texts = [htmllib.unescape(re.sub(r"<[^>]+>", "", t)).strip() for _, t in re.findall(r"<td([^>]*)>(.*?)</td>", row, re.S)]
        if not re.fullmatch(r"[+-]?[0-9]+", texts[3]):
            return "malformed", None
        pts = [0 if t == "" else int(t) for t in texts[4:4 + len(codes)]]
        out.append((texts[2], int(texts[3]), list(zip(codes, pts))))
    return None, out
