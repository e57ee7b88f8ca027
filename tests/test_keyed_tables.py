"""Keyed tables and the media inventory, with stops and restarts in between."""

from datetime import datetime

from pyspark.sql import functions as F

from refrain.schemas import DESCRIPTOR_FILES, MEDIA_FILES
from refrain.streaming import feeds
from refrain.streaming.versioned import KeyedTable


def latest(rows, new):
    return rows.unionByName(new).groupBy("id").agg(F.max("value").alias("value"))


def written(root):
    return {str(path.relative_to(root)) for path in root.glob("v=*/_bucket=*")}


def test_merges_rewrite_only_touched_buckets(spark, tmp_path):
    rows = spark.range(1000).select("id", F.lit(0).cast("long").alias("value"))
    table = KeyedTable(spark, str(tmp_path), rows.schema, ["id"], buckets=20)
    assert table.read().count() == 0
    assert table.merge(1, rows, latest)
    first = written(tmp_path)
    assert len(first) == 20
    one = spark.createDataFrame([(7, 5)], rows.schema)
    assert table.merge(2, one, latest) and not table.merge(2, one, latest)
    added = written(tmp_path) - first
    assert len(added) == 1
    assert table.read().count() == 1000 and table.read().agg(F.sum("value")).first()[0] == 5
    assert table.merge(3, one, latest)  # the first version of this bucket isn't needed any more
    assert len(first - written(tmp_path)) == 1
    again = KeyedTable(spark, str(tmp_path), rows.schema, ["id"], buckets=20)
    assert again.merge(4, one, latest) and again.merge(5, one, latest)
    assert added < written(tmp_path)  # an object deletes only what it wrote itself
    assert again.read().count() == 1000 and again.read().agg(F.sum("value")).first()[0] == 5


def test_interrupted_merges_start_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, 1)], "id long, value long")
    table = KeyedTable(spark, str(tmp_path), rows.schema, ["id"])
    table.merge(1, rows, latest)
    table.merge(2, rows.withColumn("value", F.col("value") + 1), latest)
    (tmp_path / "v=000000000002" / "_SUCCESS").unlink()  # as if the second merge had been cut off
    assert {r.value for r in table.read().collect()} == {1}
    assert table.merge(2, rows.withColumn("value", F.col("value") + 2), latest)
    assert {r.value for r in table.read().collect()} == {3}


def test_inventory_in_any_order(spark, tmp_path):
    # Made-up file lists: a descriptor comes before its audio file, one list repeats a file.
    day = lambda n: datetime(2024, 1, n)
    media = [[("a/é x.mp3", 1, day(2)), ("a/b.mp3", 1, day(1)), ("a/b.txt", 1, day(1))], [("a/b.mp3", 1, day(3)), ("c.mp3", 1, None)]]
    docs = [[("c.json", day(5), "{}")], [("a/b.json", day(1), "broken"), ("only.json", day(2), ""), ("A/b.json", day(2), "")]]
    state, progress = str(tmp_path / "state"), str(tmp_path / "progress")
    for files, texts in zip(media, docs):
        spark.createDataFrame(files, MEDIA_FILES).write.mode("append").parquet(str(tmp_path / "media"))
        spark.createDataFrame(texts, DESCRIPTOR_FILES).write.mode("append").parquet(str(tmp_path / "docs"))
        for _ in range(2):  # a restart without new files changes nothing
            feeds.start_media_inventory(
                spark.readStream.schema(MEDIA_FILES).parquet(str(tmp_path / "media")),
                spark.readStream.schema(DESCRIPTOR_FILES).parquet(str(tmp_path / "docs")), state, progress).awaitTermination()
    assert {tuple(r) for r in feeds.inventory_table(spark, state).collect()} == {
        ("a/é x", 1, 0, day(2), None, "pending"), ("a/b", 2, 1, day(3), day(1), "done"), ("c", 1, 1, None, day(5), "done"),
        ("only", 0, 1, None, day(2), "no_audio"), ("A/b", 0, 1, None, day(2), "no_audio")}
