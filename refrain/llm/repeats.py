"""Removal of passages that repeat across documents, by super-k-mer partitioning.

A window is a run of ``WINDOW`` words of one document. A window repeats if its word
sequence also starts in a document with a smaller id; every word that such a window
covers is removed.

The minimiser of a window is the least hash among its short word runs, so neighbouring
windows mostly share it. Consecutive windows with the same minimiser (a super-k-mer)
travel as one string to the minimiser's bucket instead of one row per window. A bucket
is sorted by document id, so the first document that shows a window is the one that
keeps it. There windows are compared by their words, not by hashes.

Two things keep the traffic small without changing results: a filter of fixed size
names minimisers that more than one document may hold, and each block of texts settles
its own repeats first (by 64-bit window hashes), so a passage quoted everywhere sends one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refrain.llm.filters import passing, shared_filter
from refrain.llm.tables import saved
from refrain.llm.words import Block, Words, blocks, grams, words

WINDOW = 13
RUN = 5
# Windows in one super-k-mer; a longer stretch (one word repeated) is sent in parts.
LONGEST = 256


def _windows(block: Block) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and for every window its hash, its first word and its minimiser."""
    found = words(block)
    hashes, first = grams(found, WINDOW)
    runs, at = grams(found, RUN)
    width = WINDOW - RUN + 1
    if not len(first):
        return found, hashes, first, hashes
    least = sliding_window_view(runs, width).min(axis=1)
    return found, hashes, first, least[found.doc[at[:len(least)]] == found.doc[at[width - 1:]]]


def _minimisers(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found, _, first, least = _windows(block)
    return least, found.doc[first]


def _super_kmers(texts: DataFrame, shared: np.ndarray) -> DataFrame:
    """Packed runs of windows to judge, and the windows that their own block has judged already.

    ``minimiser, id, digest, first, packed, repeats``: ``packed`` holds the words of a
    super-k-mer that starts at word ``first``; ``repeats`` the first words of windows
    found to repeat.
    """
    filter_bits = texts.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = filter_bits.value
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            digests = batch.column("digest").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                yield _pack(block, ids[block.first:block.first + len(block)],
                            digests[block.first:block.first + len(block)], flags)
    return texts.mapInArrow(
        run, "minimiser long, id long, digest long, first int, packed binary, repeats array<int>")


def _pack(block: Block, ids: np.ndarray, digests: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
    found, hashes, first, least = _windows(block)
    base = np.searchsorted(found.doc, np.arange(len(block)))  # each text's first word
    some = passing(flags, least)
    hashes, first, least, doc = hashes[some], first[some], least[some], found.doc[first[some]]
    rows: list[tuple] = []
    if len(some):
        order = np.lexsort((ids[doc], hashes))
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])
        later = np.empty(len(some), bool)
        later[order] = ids[doc[order]] > ids[doc[order[np.flatnonzero(new)]]][np.cumsum(new) - 1]
        texts, at = np.unique(doc[later], return_index=True)
        for d, starts in zip(texts, np.split(first[later], at[1:])):
            rows.append((int(digests[d]), int(ids[d]), int(digests[d]), 0, None, (starts - base[d]).astype(np.int32)))
        first, doc, least = first[~later], doc[~later], least[~later]
        cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(doc) != 0) | (np.diff(least) != 0)) + 1
        cut = np.unique(np.concatenate([[0], cut, np.arange(0, len(first), LONGEST), [len(first)]]))
        for a, b in zip(cut[:-1], cut[1:]):
            d = doc[a]
            packed = block.data[found.starts[first[a]]:found.ends[first[b - 1] + WINDOW - 1]].tobytes()
            rows.append((int(least[a].view(np.int64)), int(ids[d]), int(digests[d]), int(first[a] - base[d]),
                         b" ".join(packed.split()), None))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32())]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["minimiser", "id", "digest", "first", "packed", "repeats"])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller document holds too, from super-k-mers sorted by minimiser and id."""
    minimiser, owners = None, {}
    for batch in batches:
        ids, digests, repeats = [], [], []
        for key, i, digest, first, packed, known in zip(*(c.to_pylist() for c in batch.columns)):
            if packed is not None:
                if key != minimiser:
                    minimiser, owners = key, {}
                parts = packed.split(b" ")
                known = [first + k for k in range(len(parts) - WINDOW + 1)
                         if owners.setdefault(b" ".join(parts[k:k + WINDOW]), i) < i]
            if known:
                ids.append(i)
                digests.append(digest)
                repeats.append(known)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(digests, pa.int64()), pa.array(repeats, pa.list_(pa.int32()))],
            ["id", "digest", "repeats"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words covered by repeated windows out of the texts."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = slice(block.first, block.first + len(block))
            found = words(block)
            base = np.searchsorted(found.doc, np.arange(len(block) + 1))
            cover = np.zeros(len(found.doc) + WINDOW + 1, np.int64)
            for i, repeats in enumerate(batch.column("repeats")[rows]):
                if repeats.is_valid:
                    at = base[i] + np.unique(repeats.values.to_numpy())
                    cover[at] += 1
                    cover[at + WINDOW] -= 1
            gone = np.cumsum(cover)[:len(found.doc)] > 0
            # A removed word goes with the white space up to the next word of its text.
            stop = np.append(found.starts[1:], len(block.data))
            stop = np.minimum(stop, block.offsets[found.doc + 1])
            edge = np.zeros(len(block.data) + 1, np.int64)
            edge[found.starts[gone]] += 1
            np.subtract.at(edge, stop[gone], 1)
            stay = np.cumsum(edge[:-1]) == 0
            texts = [block.data[a:b][stay[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document")[rows], pa.array(np.diff(base)),
                 pa.array(np.bincount(found.doc[gone], minlength=len(block))),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["document", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (the input row as a struct), ``n_words, n_removed, kept_text`` for every row.

    ``kept_text`` is the text without the words of repeated windows; white space
    between kept words stays. A NULL text counts as empty. Copies under one id keep
    their passages alike; of two texts under one id each is judged on its own words.
    Rows without an id are returned whole and are nobody's smaller document.
    """
    named = docs.select(F.struct("*").alias("document"), F.col(id).cast("long").alias("id"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = named.where("id IS NOT NULL").select("id", F.xxhash64("text").alias("digest"), "text")
    packed = _super_kmers(texts, shared_filter(texts, _minimisers))
    repeats = (packed.repartition("minimiser").sortWithinPartitions("minimiser", "id")
               .mapInArrow(_judge, "id long, digest long, repeats array<int>")
               .groupBy("id", "digest").agg(F.flatten(F.collect_list("repeats")).alias("repeats")))
    schema = StructType([named.schema["document"], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return (named.withColumn("digest", F.xxhash64("text"))
            .join(saved(repeats, "repeats"), ["id", "digest"], "left")
            .select("document", "text", "repeats").mapInArrow(_cut, schema))


def unrepeated_text(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("document.doc_id", "n_words", "n_removed",
                                       F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts; all rows and columns stay."""
    kept = F.when(F.col(f"document.`{text}`").isNotNull(), F.col("kept_text"))
    return remove_repeats(docs, id, text).select(
        *[kept.alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns])
