"""Hard negatives for contrastive training, from exact integer products.

Every anchor meets every vector, so the work lies in the products. Vectors become whole
numbers, and several candidates share one wide integer: their components, made positive by
a bias, lie in separate fields, each wide enough for a whole inner product. One
multiplication per anchor component then serves all of them, and each field of the sum,
less what the biases add, is an exact score.

Anchors and candidates are dealt into blocks, and each pair of blocks is one group of a
cogroup, so the memory of a task doesn't grow with the table. A group passes on only its
best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.tables import saved

# Most rows in a block of candidates and in a block of anchors.
CANDIDATES = 50_000
ANCHORS = 10_000
# Scores held at once: some anchors with all candidates of a block.
SCORES = 4_000_000
# A double holds whole numbers of so many bits exactly, and multiplies matrices of them fast.
EXACT_BITS = 53
LARGEST = (1 << 63) - 1


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, vector``: components times ``scale``, rounded down, as packed doubles."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            values = column.flatten().to_numpy(zero_copy_only=False)  # NULL becomes NaN
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            flaws = np.concatenate([[0], np.cumsum(~np.isfinite(values))])[ends]
            data, ends = np.floor(scale * values).tobytes(), 8 * ends
            vectors = pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            found = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), vectors], ["id", "label", "vector"])
            yield found.filter(pa.array(np.diff(flaws) == 0))

    complete = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    return complete.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector")
                           ).mapInArrow(packed, "id long, label long, vector binary")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Packed vectors as rows; a shorter one ends in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors)).reshape(len(vectors), width)


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, one row per anchor; beyond 64 bits they stop at the largest long."""
    bias_a, bias_c = anchors.min(initial=0), candidates.min(initial=0)
    a, c = anchors - bias_a, candidates - bias_c
    width = a.shape[1]
    bits = max(1, (int(a.max(initial=0)) * int(c.max(initial=0)) * width).bit_length())
    fields = EXACT_BITS // bits
    if not fields:  # huge components: Python's integers are as wide as need be
        exact = np.vectorize(int, otypes=[object])
        return np.clip(exact(anchors) @ exact(candidates).T, -LARGEST, LARGEST).astype(np.int64)
    words = np.zeros((-(-len(c) // fields), width))
    for field in range(fields):
        part = c[field::fields]
        words[:len(part)] += part * float(1 << field * bits)
    sums = (a @ words.T).astype(np.int64)
    scores = np.empty((len(a), len(c)), np.int64)
    for field in range(fields):
        part = scores[:, field::fields]
        part[:] = (sums >> field * bits)[:, :part.shape[1]] & ((1 << bits) - 1)
    added = bias_c * anchors.sum(1)[:, None] + bias_a * candidates.sum(1) - width * bias_a * bias_c
    return scores + added.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> list[dict]:
    """The ``count`` highest scores; ``ids`` ascend, so the smaller id wins a tie."""
    if len(scores) > count:
        enough = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        scores, ids = scores[enough], ids[enough]
    order = np.argsort(-scores, kind="stable")[:count]
    return [{"id": i, "score": s} for i, s in zip(ids[order].tolist(), scores[order].tolist())]


def _scored(anchors: pd.DataFrame, candidates: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's position with its scores of all candidates."""
    if anchors.empty or candidates.empty:
        return
    width = max(1, max(anchors["vector"].map(len).max(), candidates["vector"].map(len).max()) // 8)
    a, c = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width)
    step = max(1, SCORES // len(c))
    for first in range(0, len(a), step):
        yield from enumerate(products(a[first:first + step], c), first)


def _nearest(count: int):
    """For each anchor, the best other candidates of its label in this block."""
    def run(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows, candidates = [], candidates.sort_values("id")
        others = dict(list(candidates.groupby("label")))
        for label, own in anchors.groupby("label"):
            same = others.get(label, candidates[:0])
            ids = same["id"].to_numpy()
            for i, scores in _scored(own, same):
                anchor = own["id"].iat[i]
                rest = ids != anchor
                rows.append((anchor, _best(scores[rest], ids[rest], count)))
        return pd.DataFrame(rows, columns=["anchor_id", "found"])
    return run


def _below(count: int, percent: int):
    """For each anchor and positive, the best candidates of other labels in the positive's range."""
    def run(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows, candidates = [], candidates.sort_values("id")
        ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
        for i, scores in _scored(anchors, candidates):
            anchor = anchors.iloc[i]
            other = labels != anchor["label"]
            for positive in anchor["positives"]:
                most = positive["score"]
                near = np.flatnonzero(other & (scores <= most) & (scores >= -(-percent * most // 100)))
                if len(near):
                    rows.append((anchor["id"], positive["id"], most, _best(scores[near], ids[near], count)))
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "found"])
    return run


def _each_pair(anchors: DataFrame, candidates: DataFrame, blocks: int, parts: int, run, schema: str) -> DataFrame:
    """Apply ``run`` to every block of anchors with every block of candidates."""
    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))}).groupBy("part", "block")

    return (dealt(anchors, "part", parts, "block", blocks)
            .cogroup(dealt(candidates, "block", blocks, "part", parts))
            .applyInPandas(lambda a, c: run(a, c), f"{schema}, found array<struct<id:long,score:long>>"))


def _merged(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` of all blocks: higher scores first, then smaller ids."""
    ordered = F.array_sort(F.transform(F.flatten(F.collect_list("found")),
                                       lambda x: F.struct((-x["score"]).alias("below"), x["id"].alias("id"))))
    best = F.transform(F.slice(ordered, 1, count), lambda x: F.struct(x["id"].alias("id"), (-x["below"]).alias("score")))
    return found.groupBy(*keys).agg(best.alias("found"))


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``anchors`` says which rows are anchors. Components count as ``floor(scale * x)``, and a
    row's score is its inner product with the anchor. A negative scores at most as high as
    the positive, and at least ``percent`` hundredths of it. Higher scores come first, then
    smaller keys. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no rows.

    Rows with a NULL key, label, vector or component, or one that is not finite, take no
    part. Of rows that share a key, the one with the least label, then vector, counts. A
    shorter vector ends in zeros. An empty table gives no rows.
    """
    marked = rows.where(F.coalesce(anchors, F.lit(False))).select(F.col(key).cast("long").alias("id")).distinct()
    vectors = saved(whole_vectors(rows, key, vector, label, scale).groupBy("id")
                    .agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"), "whole-vectors")
    chosen = saved(vectors.join(marked, "id", "left_semi"), "anchors")
    parts = max(1, -(-chosen.count() // ANCHORS))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-vectors.count() // CANDIDATES), -(-cores // parts))
    found = _each_pair(chosen, vectors, blocks, parts, _nearest(positives), "anchor_id long")
    nearest = _merged(found, ["anchor_id"], positives).select(F.col("anchor_id").alias("id"), F.col("found").alias("positives"))
    paired = saved(chosen.join(nearest, "id"), "positives")
    found = _each_pair(paired, vectors, blocks, parts, _below(negatives, percent),
                       "anchor_id long, positive_id long, positive_score long")
    return (_merged(found, ["anchor_id", "positive_id", "positive_score"], negatives)
            .select("*", F.posexplode("found").alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))
