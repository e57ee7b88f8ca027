"""From raw documents to sampled training pieces, in stages that each write a table.

Stages take ``(spark, docs, sf_dir)`` and return the documents they keep; the last
returns segmentations of the mixed corpus. ``run`` chains them over ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.jaccard import keep_first
from refrain.llm.mixing import mix
from refrain.llm.pieces import sample_pieces
from refrain.llm.quality import keep_good
from refrain.llm.repeats import drop_repeats
from refrain.llm.tables import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_first(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds too."""
    return drop_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the sources' weights ask for, shuffled."""
    return mix(docs)


def document_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled vocabulary pieces of every document in the mix."""
    return sample_pieces(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", documents_without_repeats),
    ("source mix", mixed_documents),
    ("pieces", document_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the table that the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
