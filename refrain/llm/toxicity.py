"""Toxic spans and document scores from a linear-chain conditional random field (CRF).

Labels mark whole documents. Words that occur mostly in toxic ones are telling words;
their occurrences in toxic documents are the tokens labelled toxic, all other tokens are
labelled clean. A CRF with two states learns how telling each word is and how toxic
tokens follow each other. Forward-backward marginals give every telling word in a text
its chance to be toxic. Their sum and maximum give the document's score through a
logistic regression, which also learns how far document labels can be trusted.

Training uses at most ``LABELLED`` documents; word counts, windows and calibration all
come from them. Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.words import NO_LETTER, Block, Words, blocks, words

# Bound of the training sample, in labelled documents.
LABELLED = 20_000
# A telling word's documents are toxic at least this often, and so much more often than others
# that chance is ruled out (likelihood-ratio statistic; among a million words, chance seldom gives 30).
PRECISION = 0.5
EVIDENCE = 30
# Clean tokens kept on both sides of a telling word in a training window.
CONTEXT = 4
# Windows fitted at once; this bounds memory, not their number.
CHAINS = 20_000
SPAN = "array<struct<start:int,end:int,chance:double>>"


@dataclass
class Tagger:
    """Hashes of telling words in order, their weights, the chain's scores, and the score's weights."""

    telling: np.ndarray
    weights: np.ndarray
    plain: float = -6.0
    follow: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    score: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def powers(self) -> list[np.ndarray]:
        """Scaled products of the step over 0, 1, 2, ... plain words; they soon stop changing."""
        step = np.exp(self.follow) * np.exp([0.0, self.plain])
        out = [np.eye(2)]
        for _ in range(64):
            out.append(out[-1] @ step / (out[-1] @ step).max())
        return out


def _marginals(emit: np.ndarray, follow: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State marginals of many chains of one length, and transitions weighted by ``share``; ``emit`` is (chains, length, 2)."""
    length, step = emit.shape[1], np.exp(follow)
    local = np.exp(emit - emit.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = local[:, 0]
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ step.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    states = ahead * back
    states /= states.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return states, np.tensordot(share, pairs.sum(axis=1), 1)


def fit_chain(chains: np.ndarray, toxic: np.ndarray, times: np.ndarray, telling: np.ndarray, steps: int = 150) -> Tagger:
    """Fit the CRF to token windows: ``chains`` holds telling-word numbers or -1, ``toxic`` token labels.

    ``times`` tells how often each window occurs.
    """
    tagger = Tagger(telling, np.zeros(len(telling)))
    if not len(chains):
        return tagger
    theta = np.concatenate([np.zeros(len(telling)), [tagger.plain], np.zeros(4)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    labels, share = toxic.astype(int), times / times.sum()
    seen = np.bincount((labels[:, :-1] * 2 + labels[:, 1:]).ravel(), np.repeat(share, chains.shape[1] - 1), minlength=4)
    word = np.where(chains < 0, len(telling), chains)  # plain words share the entry after the telling ones
    for k in range(1, steps + 1):
        slope = np.concatenate([np.zeros(len(telling) + 1), seen]) - 1e-4 * theta
        for first in range(0, len(chains), CHAINS):
            part = slice(first, first + CHAINS)
            emit = np.stack([np.zeros(word[part].shape), theta[word[part]]], axis=2)
            states, pairs = _marginals(emit, theta[-4:].reshape(2, 2), share[part])
            gap = (toxic[part] - states[..., 1]) * share[part, None]
            slope[:-4] += np.bincount(word[part].ravel(), gap.ravel(), minlength=len(telling) + 1)
            slope[-4:] -= pairs.ravel()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.2 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-9)
    return Tagger(telling, theta[:len(telling)], float(theta[len(telling)]), theta[-4:].reshape(2, 2))


def _hits(found: Words, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and numbers of telling words in a block."""
    if not len(telling):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    number = np.minimum(np.searchsorted(telling, found.hashes), len(telling) - 1)
    at = np.flatnonzero(telling[number] == found.hashes)
    return at, number[at]


def chances(tagger: Tagger, places: np.ndarray, numbers: np.ndarray, length: int,
            powers: list[np.ndarray]) -> np.ndarray:
    """Marginal chance of every telling word of one text; the plain words between are one product."""
    last = len(powers) - 1
    step = np.exp(tagger.follow)
    local = np.exp(np.stack([np.zeros(len(numbers)), tagger.weights[numbers]], axis=1))
    between = [powers[min(g, last)] for g in np.diff(np.concatenate([[-1], places, [length]])) - 1]
    ahead, back = np.empty((len(places), 2)), np.empty((len(places), 2))
    state = np.ones(2)
    for i in range(len(places)):
        state = state @ between[i]
        state = (state @ step if places[i] else state) * local[i]
        state = ahead[i] = state / state.sum()
    state = np.ones(2)
    for i in range(len(places) - 1, -1, -1):
        state = between[i + 1] @ state
        state = back[i] = state / state.sum()
        state = step @ (state * local[i])
    both = ahead * back
    return both[:, 1] / both.sum(axis=1)


def _measures(block: Block, tagger: Tagger, powers: list[np.ndarray]) -> tuple[np.ndarray, dict[int, tuple]]:
    """Inputs of the document score, and per text with telling words their byte ranges and chances."""
    found = words(block, lower=True, gaps=NO_LETTER)
    at, numbers = _hits(found, tagger.telling)
    base = np.searchsorted(found.doc, np.arange(len(block) + 1))
    out, spans = np.zeros((len(block), 4)), {}
    out[:, 0], out[:, 3] = 1.0, np.log1p(np.diff(base)) / 10
    texts, first = np.unique(found.doc[at], return_index=True)
    for d, own, number in zip(texts, np.split(at, first[1:]), np.split(numbers, first[1:])):
        chance = chances(tagger, own - base[d], number, int(base[d + 1] - base[d]), powers)
        out[d, 1:3] = np.log1p(chance.sum()), chance.max()
        spans[int(d)] = found.starts[own] - block.offsets[d], found.ends[own] - block.offsets[d], chance
    return out, spans


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, clean``: in how many documents of each label a word occurs, per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("toxic").to_numpy()
            for block in blocks(batch.column("text")):
                found = words(block, lower=True, gaps=NO_LETTER)
                once = np.unique(np.stack([found.hashes, found.doc.astype(np.uint64)]), axis=1)
                word, number = np.unique(once[0], return_inverse=True)
                toxic = np.bincount(number, labels[block.first + once[1].astype(np.int64)], minlength=len(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(toxic.astype(np.int64)),
                     pa.array((np.bincount(number, minlength=len(word)) - toxic).astype(np.int64))],
                    ["word", "toxic", "clean"])
    return texts.mapInArrow(run, "word long, toxic long, clean long")


def _windows(block: Block, labels: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token windows around every telling word with their labels; places beyond the text count as plain words."""
    found = words(block, lower=True, gaps=NO_LETTER)
    at, numbers = _hits(found, telling)
    number = np.full(len(found.doc) + 2 * CONTEXT, -1)
    number[at + CONTEXT] = numbers
    doc = np.pad(found.doc, CONTEXT, constant_values=-1)
    near = at[:, None] + np.arange(2 * CONTEXT + 1)
    chains = np.where(doc[near] == found.doc[at][:, None], number[near], -1)
    return chains, (chains >= 0) & (labels[found.doc[at]] == 1)[:, None]


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          toxic: str = "toxic") -> Tagger:
    """Learn from a sample of at most ``LABELLED`` labelled documents, chosen by a hash of the id."""
    spark = docs.sparkSession
    chosen = (labels.where(F.col(id).isNotNull() & F.col(toxic).isNotNull())
              .groupBy(F.col(id).alias("id")).agg(F.max(toxic).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(LABELLED))
    # The sample is bounded, so its ids can go to every task.
    chosen = chosen.collect()
    rate = (sum(row["toxic"] for row in chosen) + 0.5) / (len(chosen) + 1)
    chosen = spark.createDataFrame(chosen, "id long, toxic int")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    n = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log((F.col("toxic") + 1e-9) / n / rate)
                    + F.col("clean") * F.log((F.col("clean") + 1e-9) / n / (1 - rate)))
    telling = (_word_counts(texts).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") / n >= PRECISION) & (evidence >= EVIDENCE))
               .select("word").toPandas()["word"])
    telling = np.sort(telling.to_numpy(np.int64).view(np.uint64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("toxic").to_numpy()
            for block in blocks(batch.column("text")):
                chains, marks = _windows(block, values[block.first:block.first + len(block)], telling)
                yield pa.RecordBatch.from_arrays([pa.array(chains.tolist(), pa.list_(pa.int32())),
                                                  pa.array(marks.tolist(), pa.list_(pa.bool_()))], ["chain", "marks"])
    # Equal windows are one row with their number, so all windows of the sample take part.
    windows = (texts.mapInArrow(gather, "chain array<int>, marks array<boolean>")
               .groupBy("chain", "marks").agg(F.count("*").alias("times")).orderBy("chain", "marks").toPandas())
    width = (0, 2 * CONTEXT + 1)
    tagger = fit_chain(np.array(windows["chain"].tolist(), int).reshape(-1, width[1]),
                       np.array(windows["marks"].tolist(), bool).reshape(-1, width[1]),
                       windows["times"].to_numpy(float), telling)
    inputs = _measured(texts, tagger, "toxic", "int").select("toxic", "inputs").toPandas()
    if len(inputs):
        order = np.lexsort(np.array(inputs["inputs"].tolist()).T)
        tagger.score = _logistic(np.array(inputs["inputs"].tolist())[order], inputs["toxic"].to_numpy()[order])
    return tagger


def _measured(texts: DataFrame, tagger: Tagger, carry: str, kind: str) -> DataFrame:
    """``carry, inputs, spans`` of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        powers = model.powers()
        for batch in batches:
            for block in blocks(batch.column("text")):
                inputs, found = _measures(block, model, powers)
                spans = []
                for i in range(len(block)):
                    starts, ends, chance = found.get(i, ((), (), ()))
                    if len(starts):  # from bytes to characters
                        characters = np.cumsum((block.data[block.offsets[i]:block.offsets[i + 1]] & 0xC0) != 0x80)
                        starts, ends = characters[starts] - 1, characters[ends - 1]
                    spans.append([{"start": int(a), "end": int(b), "chance": float(c)}
                                  for a, b, c in zip(starts, ends, chance) if c >= 0.5])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(carry).slice(block.first, len(block)), pa.array(inputs.tolist()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                         ("chance", pa.float64())])))], [carry, "inputs", "spans"])
    return texts.select(carry, "text").mapInArrow(run, f"{carry} {kind}, inputs array<double>, spans {SPAN}")


def tag(docs: DataFrame, tagger: Tagger, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score, spans`` of every document; spans are character ranges of toxic words.

    The score only depends on the text. NULL and empty texts have no spans and the score
    of a text without telling words. Repeated rows stay.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    total = sum((F.col("inputs")[i] * float(w) for i, w in enumerate(tagger.score)), F.lit(0.0))
    return _measured(rows, tagger, "id", rows.schema["id"].dataType.simpleString()).select(
        F.col("id").alias(id), (1 / (1 + F.exp(-total))).alias("score"), "spans")


def held_out(id: Column) -> Column:
    """One document in five, by checksum of its id, takes no part in training."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents not held out."""
    folder = base.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return tag(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
