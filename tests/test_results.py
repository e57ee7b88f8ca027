"""Results worked out from the votes, against SQL statements and plain sums."""

from collections import defaultdict

import pytest
from inputs import data_dir
from oracle import assert_same, duck
from refrain.plans import results, votes

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", [(results.vote_total_audit, results.VOTE_TOTAL_AUDIT_SQL),
                                      (results.results_by_channel, results.RESULTS_BY_CHANNEL_SQL)])
def test_reports_equal_their_statements(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_every_status_occurs(spark):
    # Made-up feed lines and votes: a match by two batches, a wrong total, a total nobody voted for, no votes, no finalist.
    feed = spark.createDataFrame(
        [(1, 7, "a", 1, 15, None), (2, 7, "b", 2, 9, None), (3, 7, "c", 3, 5, 4), (4, 7, "d", 4, 1, None), (5, 7, "e", None, 1, None)],
        "seq long, contest_id long, to_country_id string, place_final int, points_jury_final int, points_tele_final int")
    records = spark.createDataFrame(
        [(1, "x", "a", 10.0), (2, "x", "a", 20.0), (2, "x", "a", 20.0), (3, "x", "b", 8.0), (4, "x", "c", 5.0), (5, "x", "e", 2.0)],
        "vote_id long, from_country_id string, to_country_id string, jury_points double").selectExpr(
        "*", "7L AS contest_id", "'Final' AS round", "CAST(NULL AS double) AS tele_points")
    found = {r.to_country_id: (r.jury_votes, r.status) for r in results.total_audit_of(feed, records).collect()}
    assert found == {"a": (15.0, "match"), "b": (8.0, "differs"), "c": (5.0, "differs"), "d": (None, "no_votes"),
                     "e": (2.0, "no_finalist")}
