"""Merkle fingerprints of documents, from DataFrame functions only.

The lines of a text are its paragraphs, every ``SECTION`` paragraphs are a section. A
paragraph's hash covers its words, a section's the hashes of its paragraphs and the root
those of the sections: equal roots mean equal texts, and two texts that differ are
compared downwards, opening only branches whose hashes differ. Below the paragraphs lie
phrases, cut where the characters on both sides ask for it, so an edit moves no cut
elsewhere; the share of phrases that two texts have in common is their likeness.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SECTION = 8
# A phrase ends at white space after punctuation or one of three common letters, and at every line end.
PHRASE_END = r"(?<=[\p{Punct}ens])[ \t]+|\n"
# Ranges of ids per shuffle partition, so that their sizes even out.
RANGES = 4


def tree(text: Column) -> Column:
    """``root, sections, paragraphs, phrases`` of a text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), F.md5)
    leaves = F.array_distinct(F.transform(F.split(text, PHRASE_END), lambda p: F.xxhash64(p)))
    return F.struct(paragraphs.alias("paragraphs"), leaves.alias("phrases"))


def with_tree(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the Merkle tree of a text column as struct ``name``."""
    parts = f"_{name}"
    starts = F.sequence(F.lit(0), F.floor((F.size(f"{parts}.paragraphs") - 1) / SECTION).cast("int"))
    sections = F.transform(starts, lambda i: F.md5(
        F.array_join(F.slice(F.col(f"{parts}.paragraphs"), i * SECTION + 1, F.lit(SECTION)), "")))
    return (df.withColumn(parts, tree(F.col(text))).withColumn(f"{parts}_sections", sections)
            .withColumn(name, F.struct(
                F.sha2(F.array_join(f"{parts}_sections", "").cast("binary"), 256).alias("root"),
                F.col(f"{parts}_sections").alias("sections"),
                F.col(f"{parts}.paragraphs").alias("paragraphs"), F.col(f"{parts}.phrases").alias("phrases")))
            .drop(parts, f"{parts}_sections"))


def likeness(a: str, b: str) -> Column:
    """Shared phrases over all phrases of two trees, 1 for equal texts."""
    both = F.size(F.array_intersect(f"{a}.phrases", f"{b}.phrases"))
    every = F.size(f"{a}.phrases") + F.size(f"{b}.phrases") - both
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), 1.0).otherwise(both / every)


def first_change(a: str, b: str) -> Column:
    """Index from 0 of the first paragraph in which two texts differ; NULL for equal texts."""
    def differs(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True).cast("int") - 1
    section = differs(F.col(f"{a}.sections"), F.col(f"{b}.sections"))
    inside = [F.slice(F.col(f"{t}.paragraphs"), section * SECTION + 1, F.lit(SECTION)) for t in (a, b)]
    return F.when(F.col(f"{a}.root") != F.col(f"{b}.root"), section * SECTION + differs(*inside))


def with_next(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id, text, next_text``: each text with that of the next smaller id, the last with the first.

    Ids are cut into ranges of about equal counts. Each range also gets the first row of
    the range after it, so neighbours meet without sorting all rows in one task. Rows
    without an id come last; rows with equal ids follow each other by a hash of the text.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("place"))
    rows = rows.withColumn("tie", F.xxhash64("text")).withColumn("number", F.col("place").cast("double"))
    n = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("number", [i / n for i in range(1, n)], 1 / (4 * n))))
    rows = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="number", outputCol="range").transform(rows)
    first = (rows.groupBy("range").agg(F.max(F.struct("place", "tie")).alias("first"))
             .orderBy(F.desc("range")).collect())  # a row per range
    guests = [(f["first"]["place"], f["first"]["tie"], first[i - 1]["range"]) for i, f in enumerate(first)]
    guests = docs.sparkSession.createDataFrame(guests, "place long, tie long, host double")
    visiting = (rows.join(F.broadcast(guests), ["place", "tie"])
                .select("id", "text", "place", "tie", F.col("host").alias("range"), F.lit(True).alias("guest")))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), F.desc("tie"))
    return (rows.select("id", "text", "place", "tie", "range", F.lit(False).alias("guest")).unionByName(visiting)
            .withColumn("next_text", F.lead("text").over(order)).where("NOT guest").select("id", "text", "next_text"))


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form and its neighbour, and compare them.

    The edited text has the last half of the text's characters replaced by the first
    ones of the next document. NULL texts are empty; repeated rows are neighbours of each
    other; a single row is its own neighbour.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    df = (with_next(docs, id, text).withColumn("n_chars", F.char_length("text").cast("long"))
          .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                         F.substring("next_text", F.lit(1), half))))
    for column, name in (("text", "own"), ("edited", "changed"), ("next_text", "neighbour")):
        df = with_tree(df, column, name)
    return df.select(
        F.col("id").alias(id), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("own.root").alias("fingerprint"), F.col("changed.root").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "neighbour").alias("near_next"),
        first_change("own", "changed").alias("first_changed_paragraph"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprints(spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text"))
