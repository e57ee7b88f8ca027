from collections import Counter, defaultdict

import pytest
from inputs import data_dir
from oracle import assert_same, duck
from refrain.plans import languages

SCALES = ["sf0.01", "odd"]


def winners(spark, base):
    return [r.asDict() for r in languages.winner_languages(spark, base).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_winner_languages(spark, scale):
    base = data_dir(scale)
    assert_same(languages.winner_languages(spark, base), duck(base), languages.WINNER_LANGUAGES_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_top_languages_and_cumulative(spark, scale):
    base = data_dir(scale)
    folded = [dict(w, language="English" if w["language"] in ("English version", "english", "eng")
                   else w["language"]) for w in winners(spark, base)]
    counts = Counter(w["language"] for w in folded)
    top = sorted(counts, key=lambda x: (-counts[x], x))[:5]
    got = [tuple(r) for r in languages.top_languages(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, x, counts[x]) for i, x in enumerate(top)]

    years = sorted({w["year"] for w in folded if w["language"] in top})
    want = set()
    for y in years:
        for lang in top:
            want.add((y, lang, sum(1 for w in folded if w["language"] == lang and w["year"] <= y)))
    got = {tuple(r) for r in languages.cumulative_language_wins(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_language_win_matrix(spark, scale):
    base = data_dir(scale)
    won = [dict(w, language="English" if w["language"] == "English version" else w["language"])
           for w in winners(spark, base)]
    totals = Counter(w["language"] for w in won)
    kept = [x for x in totals if totals[x] >= 2]
    years = {w["year"] for w in won}
    want = {(y, x, sum(1 for w in won if w["year"] == y and w["language"] == x)) for y in years for x in kept}
    if 2020 not in years:
        want |= {(2020, x, -1) for x in kept}
    got = {tuple(r) for r in languages.language_win_matrix(spark, base).collect()}
    assert got == want
