"""Token counts of whole texts, counted once per distinct pre-token.

No piece of the vocabulary has a space after another character. So a text falls apart
before each run of spaces, its parts are encoded alone, and the pieces of a text are the
sum over its parts. Each distinct part of the corpus is encoded once. Counts of the most
frequent parts go to every task; a document's other parts are summed up by part and meet
their count in a join. No list of token ids of a document is ever made.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.tables import saved
from refrain.llm.words import Block, Words, blocks, hash_ranges
from refrain.sources.tables import spread

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how the vocabulary writes a space; in a text it counts as one
# A part is frequent if at least one in so many of all parts equals it. So no more than so many
# are, at 12 bytes each, and rare ones have the same share of the work in a corpus of any size.
FREQUENT = 1 << 23
# Larger blocks than usual: a part that returns within a block leaves it once.
BLOCK = 8 << 20


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model, if texts may be cut before runs of spaces; other models are refused."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError(f"{path} has pieces that reach over a space")
    if model.encode("  a  b ") != [*model.encode("  a"), *model.encode(" b"), model.piece_to_id(SPACE)]:
        raise ValueError(f"{path} changes white space")
    return model


def parts(block: Block) -> Words:
    """Cut texts before each run of spaces; the ranges leave out the space that the model adds itself."""
    space = block.data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    begins = block.offsets[:-1][np.diff(block.offsets) > 0]
    cut[begins] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(block.data))
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    inner = np.ones(len(starts), bool)
    inner[np.searchsorted(starts, begins)] = False
    starts = starts + inner
    return Words(hash_ranges(block.data, starts, ends), starts, ends, doc)


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def part_counts(texts: DataFrame, model: str) -> DataFrame:
    """``part, pieces, total`` for each distinct part of all texts: its hash, length in pieces and frequency."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK):
                found = parts(block)
                _, first, total = np.unique(found.hashes, return_index=True, return_counts=True)
                column = _texts(block.data, found.starts[first], found.ends[first]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([column, pa.array(total)], ["part", "total"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model)
        for batch in batches:
            for block in blocks(batch.column("part")):
                chosen = batch.slice(block.first, len(block))
                ids = processor.encode(chosen.column("part").to_pylist(), num_threads=1)
                # An empty part is a lone space at the end of a text, which is a piece of its own.
                pieces = np.maximum(np.fromiter(map(len, ids), np.int64, len(ids)), 1)
                hashes = hash_ranges(block.data, block.offsets[:-1], block.offsets[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(pieces), chosen.column("total")], ["part", "pieces", "total"])

    found = texts.select("text").mapInArrow(distinct, "part string, total long")
    return (found.groupBy("part").agg(F.sum("total").alias("total"))
            .mapInArrow(encoded, "part long, pieces long, total long"))


def frequent_parts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent parts, and their pieces."""
    size = counts.agg(F.sum("total")).first()[0] or 0
    found = counts.where(F.col("total") * FREQUENT >= size).select("part", F.col("pieces").cast("int")).toArrow()
    hashes = found["part"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["pieces"].to_numpy()[order]


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """``key, n_bytes, n_tokens`` of every whole text, as the model's library encodes it.

    No begin, end or other special tokens are added; their names inside a text are plain
    text. A NULL or empty text has no bytes and no tokens. Rows that share a key add up,
    NULL keys too. ``model`` defaults to the one in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.octet_length(content).cast("long").alias("n_bytes"),
                        F.translate(content, SPACE, " ").alias("text"))
    counts = saved(part_counts(texts, model), "part-counts")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_parts(counts))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, pieces = shared.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                found, rows = parts(block), batch.slice(block.first, len(block))
                at = np.minimum(np.searchsorted(often, found.hashes), max(len(often) - 1, 0))
                known = often[at] == found.hashes if len(often) else np.zeros(len(at), bool)
                tokens = np.bincount(found.doc[known], pieces[at[known]], len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), rows.column("n_bytes"), pa.array(tokens), pa.nulls(len(block), pa.int64())],
                    ["key", "n_bytes", "n", "part"])
                doc, part = found.doc[~known], found.hashes[~known]
                order = np.lexsort((part, doc))
                doc, part = doc[order], part[order]
                new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(part, prepend=~part[:1]) != 0))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(doc[new])), pa.array(np.zeros(len(new), np.int64)),
                     pa.array(np.diff(new, append=len(doc))), pa.array(part[new].view(np.int64))],
                    ["key", "n_bytes", "n", "part"])

    schema = texts.select("key", "n_bytes", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("part")).schema
    sums = saved(texts.mapInArrow(summed, schema), "part-sums")
    rare = sums.where("part IS NOT NULL").join(counts.select("part", "pieces"), "part")
    return (sums.where("part IS NULL").select("key", "n_bytes", "n")
            .unionAll(rare.select("key", "n_bytes", (F.col("n") * F.col("pieces")).alias("n")))
            .groupBy(F.col("key").alias(key)).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")))


def document_tokens(spark: SparkSession, base: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit``."""
    docs = spread(spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text"))
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > limit)
