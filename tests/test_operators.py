import json
import os
import tempfile

from pyspark.sql import functions as F

from refrain.functions.paths import media_path, name_fields, year_segment
from refrain.functions.text import content_words, count_occurrences, preview
from refrain.operators import relational as R
from refrain.operators.ranking import global_rank, keep_first, keep_last, top_ranked


def test_preview_and_tokeniser(spark):
    df = spark.createDataFrame([("a\nb",), (None,), ("x" * 301,)], "t string")
    assert [r[0] for r in df.select(preview(F.col("t"))).collect()] == ["a b...", "...", "x" * 300 + "..."]
    # Python's str.split() whitespace set includes these separators.
    text = "Don't stop, it's the\x1cwell-known oh… “yeah”"
    words = spark.createDataFrame([(text,)], "t string").select(content_words(F.col("t"))).first()[0]
    assert words == ["dont", "stop", "wellknown", "oh…", "“yeah”"]


def test_count_occurrences_non_overlapping(spark):
    df = spark.createDataFrame([("aaaa",), ("Tonight, TONIGHT tonigh",), (None,)], "t string")
    got = [r[0] for r in df.select(count_occurrences(F.col("t"), "aa")).collect()]
    assert got[0] == 2
    got = [r[0] for r in df.select(count_occurrences(F.col("t"), "tonight")).collect()]
    assert got[1:] == [2, None]


def test_keep_first_and_last(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, None), (1, 20, "c"), (2, 5, "d")], "k int, seq int, v string")
    assert sorted(tuple(r) for r in keep_last(df, ["k"], "seq").collect()) == [(1, 30, None), (2, 5, "d")]
    assert sorted(tuple(r) for r in keep_first(df, ["k"], "seq").collect()) == [(1, 10, "a"), (2, 5, "d")]


def test_global_rank_matches_sequential_numbering(spark):
    rows = [(f"w{i % 97}", (i * 7919) % 13, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "word string, n int, first int").repartition(7)
    ranked = global_rank(df, [F.col("n").desc(), F.col("first").asc()])
    got = [(r["rank"], r["first"]) for r in ranked.orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(want)]
    top = top_ranked(df, [F.col("n").desc(), F.col("first").asc()], 5).orderBy("rank").collect()
    assert [r["first"] for r in top] == [r[2] for r in want[:5]]


def test_media_paths(spark):
    df = spark.createDataFrame([("audio/2001/Land_My_Song_Singer.json",), ("audio/misc/untitled.mp3",),
                                ("audio/1999/Only.json",)], "p string")
    got = [tuple(r) for r in df.select(year_segment(F.col("p")), *name_fields(F.col("p"))).collect()]
    assert got == [(2001, "Land", "My", "Song"), (None, "untitled", None, None), (1999, "Only", None, None)]
    names = spark.createDataFrame([(2001, 'A/B', 'Why?: "x"', None)], "y int, c string, s string, p string")
    path = names.select(media_path(F.col("y"), F.col("c"), F.col("s"), F.col("p"))).first()[0]
    assert path == "audio/2001/AB_Why x_.mp3"


def test_relational_helpers(spark):
    df = spark.createDataFrame([("2001", "1"), ("2002", ""), ("2003", "1.0"), ("x", "2"), ("2004", None)],
                               "year string, place string")
    assert sorted((r.year, r.place) for r in R.typed_rows(df).collect()) == [
        (2001, 1), (2002, None), (2004, None)]
    wide = spark.createDataFrame([(1, 2.0, 3.0, "l", "u")], "id int, `B Televote` double, `B Jury` double, lyrics string, youtube_url string")
    ordered = R.order_columns(wide.withColumn("A Jury", F.lit(1.0)), ["id"], tail=["lyrics", "youtube_url"])
    assert ordered.columns == ["id", "A Jury", "B Jury", "B Televote", "lyrics", "youtube_url"]
    votes = spark.createDataFrame([(1, 0.0, None), (2, None, 5.0)], "k int, jury_points double, tele_points double")
    assert sorted(tuple(r) for r in R.vote_channels(votes, ["k"]).collect()) == [(1, "Jury", 0.0), (2, "Televote", 5.0)]
    urls = spark.createDataFrame([(None,), ("",), (" ",), ("u",)], "u string")
    assert [r.u for r in R.has_text(urls, "u", trim=True).collect()] == ["u"]
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, "y")], "k int, b string")
    assert sorted(tuple(r) for r in R.append_by_name(a, b).collect()) == [(1, "x", None), (2, None, "y")]
    langs = spark.createDataFrame([("eng",), ("English version",), ("Italian",)], "language string")
    folded = R.normalize_labels(langs, "language", ["eng", "English version"], "English")
    assert [r[0] for r in folded.collect()] == ["English", "English", "Italian"]


def test_global_rank_of_nothing(spark):
    empty = spark.createDataFrame([], "word string, n int, first int")
    assert global_rank(empty, [F.col("n").desc(), F.col("first").asc()]).count() == 0


def test_work_root_is_stable_across_contexts(spark):
    from refrain.session import output_dir, work_root
    root = work_root(spark)
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:").startswith(root.removeprefix("file:"))
    assert output_dir(spark, "job", "/in") == output_dir(spark, "job", "/in")
    assert output_dir(spark, "job", "/in") != output_dir(spark, "job", "/other")


def test_job_registry_lists_batch_jobs():
    from refrain.jobs import JOBS
    assert {"song_table", "vote_cells", "build_dataset", "voting_blocs"} <= set(JOBS)
    assert not any(name.endswith("_of") for name in JOBS)
