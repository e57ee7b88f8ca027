"""Stupid-backoff scores of documents against the rest of the corpus.

A word after others scores the share of that run of ``ORDER`` words among the occurrences
of the run without its last word. If no other document has the run, a run shorter by its
first word takes its place, at ``BACKOFF`` times the score, down to the word's own share.
A document's own counts are taken off, so its text cannot vouch for itself.

Texts are hashed once, in blocks of many documents. A block asks for the count of each of
its different runs once, however many of its documents have it. The questions of all
blocks are grouped by ranges of hashes and counted there, and the answers go back in the
order of the questions, so they need no hashes. With them a block scores its documents by
itself. Runs with a part that no other document has are not asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.filters import FILTER_BITS, flagged, passing, slots
from refrain.llm.tables import saved
from refrain.llm.words import Words, blocks, grams, words

ORDER = 3
BACKOFF = 0.4
# Most words whose counts go to every task: 32 MB. Blocks ask for those of rarer words.
FREQUENT = 1 << 21
# Words of the corpus for each range of hashes, about.
RANGE_WORDS = 1 << 21


@dataclass
class Counts:
    """What every task knows: words in all, the frequent words' hashes and counts, and by length a filter of shared runs."""

    size: int
    frequent: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    shared: list[np.ndarray] = field(default_factory=list)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for all others."""
        often, total = self.frequent
        if not len(often):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(often, hashes), len(often) - 1)
        return np.where(often[at] == hashes, total[at], 0)

    @property
    def range_bits(self) -> int:
        return min(max(4, (self.size // RANGE_WORDS).bit_length()), FILTER_BITS - 6)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; bytes of equal weight stand together, as most high ones are 0."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(kind)


def _steps(hashes: np.ndarray) -> np.ndarray:
    """Differences between neighbours, which are small in sorted hashes; ``cumsum`` undoes it."""
    return np.diff(hashes, prepend=np.zeros(1, np.uint64))


def hashed_blocks(texts: DataFrame) -> DataFrame:
    """``block, ids, lengths, words, vocabulary, numbers``: documents with their words as numbers in a list of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block, lower=True)
                order = np.argsort(found.hashes)
                hashes = found.hashes[order]
                new = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
                times = np.diff(new, append=len(hashes))
                often = np.argsort(-times, kind="stable")  # small numbers for frequent words
                rank = np.empty(len(new), np.uint32)
                rank[often] = np.arange(len(new), dtype=np.uint32)
                numbers = np.empty(len(hashes), np.uint32)
                numbers[order] = np.repeat(rank, times)
                one = pa.array([0, len(block)], pa.int32())
                lengths = np.bincount(found.doc, minlength=len(block)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch.column("id").slice(block.first, len(block))),
                     pa.ListArray.from_arrays(one, pa.array(lengths)), pa.array([len(hashes)], pa.int64()),
                     pa.array([_pack(_steps(hashes[new][often]))]), pa.array([_pack(numbers)])],
                    ["ids", "lengths", "words", "vocabulary", "numbers"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"ids array<{kind}>, lengths array<int>, words long, vocabulary binary, numbers binary")
    return saved(found.withColumn("block", F.monotonically_increasing_id()), "hashed-texts")


def _opened(rows: pa.RecordBatch | pa.Table, i: int, known: Counts) -> tuple[Words, np.ndarray]:
    """The words of a block, and the count of each that is frequent."""
    vocabulary = np.cumsum(_unpack(rows["vocabulary"][i].as_py(), np.uint64), dtype=np.uint64)
    numbers = _unpack(rows["numbers"][i].as_py(), np.uint32)
    lengths = rows["lengths"][i].values.to_numpy()
    none = np.zeros(0, np.int64)
    found = Words(vocabulary[numbers], none, none, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths))
    return found, known.of(vocabulary)[numbers]


@dataclass
class Runs:
    """Some runs of a block in the order of their hashes: hash, text, and where equal hashes begin."""

    order: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    new: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, doc: np.ndarray) -> Runs:
        order = np.argsort(hashes, kind="stable")  # texts stay in order within a run
        hashes = hashes[order]
        return cls(order, hashes, doc[order], np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and count of each different run, and whether several texts have it."""
        end = np.append(self.new[1:], len(self.hashes))[:len(self.new)]
        return self.hashes[self.new], end - self.new, self.doc[self.new] != self.doc[end - 1]

    def elsewhere(self, total: np.ndarray) -> np.ndarray:
        """For each run as given, its count in other texts; ``total`` has the count of each different run, or 0."""
        first = np.diff(self.doc, prepend=-1) != 0
        first[self.new] = True
        first = np.flatnonzero(first)
        own = np.diff(first, append=len(self.doc))
        everywhere = np.repeat(total, np.diff(self.new, append=len(self.doc)))
        out = np.empty(len(self.doc), np.int64)
        out[self.order] = np.maximum(everywhere - np.repeat(own, own), 0)
        return out


def frequent_runs(totals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent runs, at most ``FREQUENT``."""
    level = F.floor(8 * F.log2("total"))
    least, room = None, FREQUENT
    for row in sorted(totals.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    found = totals.where(level >= F.lit(least)).select("run", "total").toArrow()
    runs = found["run"].to_numpy().view(np.uint64)
    order = np.argsort(runs)
    return runs[order], found["total"].to_numpy()[order]


def _asked(found: Words, often: np.ndarray, known: Counts, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and first words of the runs to ask for, and how many of them have ``length`` words; rare words follow pairs."""
    if length == 1:
        return found.hashes, np.arange(len(found.hashes)), len(found.hashes)
    hashes, first = grams(found, length)
    parts = found.hashes
    if length > 2:
        parts = np.zeros(len(found.hashes), np.uint64)
        shorter, at = grams(found, length - 1)
        parts[at] = shorter
    for skip in (0, 1):  # a shared run has shared parts
        some = passing(known.shared[length - 2], parts[first + skip])
        hashes, first = hashes[some], first[some]
    size = len(hashes)
    if length == 2:
        rare = np.flatnonzero(often == 0)
        rare = rare[passing(known.shared[0], found.hashes[rare])]
        hashes, first = np.concatenate([hashes, found.hashes[rare]]), np.concatenate([first, rare])
    return hashes, first, size


def questions(hashed: DataFrame, length: int, known: Counts) -> DataFrame:
    """``part, block, runs, times``: the different runs of each block by range of hashes.

    ``times`` is twice the count in the block, and one more if several of its documents have the run.
    """
    shared, bits = hashed.sparkSession.sparkContext.broadcast(known), known.range_bits

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for i in range(len(batch)):
                found, often = _opened(batch, i, shared.value)
                hashes, first, _ = _asked(found, often, shared.value, length)
                hashes, total, several = Runs.of(hashes, found.doc[first]).distinct()
                cut = np.searchsorted(hashes, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array(np.full(1 << bits, batch["block"][i].as_py())),
                     pa.array([_pack(_steps(part)) for part in np.split(hashes, cut)]),
                     pa.array([_pack(part) for part in np.split(2 * total + several, cut)])],
                    ["part", "block", "runs", "times"])

    return hashed.mapInArrow(ask, "part int, block long, runs binary, times binary")


def _summed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes and counts of the runs in a range that several documents have, and each question's answers."""
    runs = [np.cumsum(_unpack(data.as_py(), np.uint64), dtype=np.uint64) for data in rows["runs"]]
    times = np.concatenate([_unpack(data.as_py(), np.int64) for data in rows["times"]])
    hashes = np.concatenate(runs)
    order = np.argsort(hashes)
    hashes, times = hashes[order], times[order]
    new = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    sizes = np.diff(new, append=len(hashes))
    several = (sizes > 1) | (times[new] % 2 > 0)
    total = np.where(several, np.add.reduceat(times // 2, new) if len(new) else 0, 0)
    back = np.empty(len(hashes), np.int64)
    back[order] = np.repeat(total, sizes)
    return hashes[new[several]], total[several], np.split(back, np.cumsum([len(own) for own in runs])[:-1])


def word_counts(hashed: DataFrame, known: Counts) -> DataFrame:
    """``run, total`` of every word that several documents have."""
    def count(rows: pa.Table) -> pa.Table:
        hashes, total, _ = _summed(rows)
        return pa.table({"run": hashes.view(np.int64), "total": total})
    return saved(questions(hashed, 1, known).groupBy("part").applyInArrow(count, "run long, total long"), "word-counts")


def answers(hashed: DataFrame, length: int, known: Counts) -> DataFrame:
    """``block, part, length, counts``: for each range of hashes the counts of a block's runs, 0 if no other document has one.

    Rows without a block hold the range's part of the filter of shared runs.
    """
    bits = known.range_bits

    def answer(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        hashes, _, counts = _summed(rows)
        width = 1 << (FILTER_BITS - bits)
        flags = np.zeros(width, bool)
        flags[slots(hashes) - part * width] = True
        size = len(counts) + 1
        return pa.table({"block": pa.array([*rows["block"].to_pylist(), None], pa.int64()), "part": pa.array([part] * size, pa.int32()),
                         "length": pa.array([length] * size, pa.int32()),
                         "counts": pa.array([*map(_pack, counts), _pack(np.packbits(flags, bitorder="little"))], pa.binary())})

    asked = questions(hashed, length, known)
    return saved(asked.groupBy("part").applyInArrow(answer, "block long, part int, length int, counts binary"), "run-counts")


def _filter(found: DataFrame, bits: int) -> np.ndarray:
    flags = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), np.uint8)
    for row in found.where("block IS NULL").select("part", "counts").toLocalIterator():
        flags[row["part"]] = _unpack(row["counts"], np.uint8)
    return flags.reshape(-1).view(np.uint64)


def _log_scores(found: Words, often: np.ndarray, counts: dict[int, np.ndarray], known: Counts) -> np.ndarray:
    """The log score of each word of a block; ``counts`` has the answers by length."""
    # By length, for the run that begins at each word: its count in other texts.
    others = {length: np.zeros(len(found.hashes), np.int64) for length in range(1, ORDER + 1)}
    some = np.flatnonzero(often)
    runs = Runs.of(found.hashes[some], found.doc[some])
    others[1][some] = runs.elsewhere(often[some][runs.order][runs.new])
    for length in range(2, ORDER + 1):
        hashes, first, size = _asked(found, often, known, length)
        elsewhere = Runs.of(hashes, found.doc[first]).elsewhere(counts[length])
        others[length][first[:size]] = elsewhere[:size]
        others[1][first[size:]] = elsewhere[size:]
    # A word that no other document has counts as half a word.
    score = np.log(np.maximum(others[1], 0.5) / max(known.size, 1))
    for length in range(2, ORDER + 1):
        score += np.log(BACKOFF)
        run = np.flatnonzero(others[length])
        score[run + length - 1] = np.log(others[length][run] / np.maximum(others[length - 1][run], 1))
    return score


def score(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, log_score`` (natural log, sum over all words) of every document.

    A NULL or empty text has no words and scores 0. Repeated rows add up under one id;
    rows without an id share one row.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    hashed = hashed_blocks(texts)
    size = hashed.agg(F.sum("words")).first()[0] or 0
    totals = word_counts(hashed, Counts(size))
    slot = F.shiftrightunsigned("run", 64 - FILTER_BITS).cast("int").alias("slot")
    known = Counts(size, frequent_runs(totals), [flagged(totals.select(slot))])
    found = []
    for length in range(2, ORDER + 1):
        found.append(answers(hashed, length, known))
        if length < ORDER:
            known = Counts(known.size, known.frequent, [*known.shared, _filter(found[-1], known.range_bits)])
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def grade(block: pa.Table, counts: pa.Table) -> pa.Table:
        words, often = _opened(block, 0, shared.value)
        by_length = {length: [] for length in range(2, ORDER + 1)}
        for row in counts.sort_by("part").select(["length", "counts"]).to_pylist():
            by_length[row["length"]].append(_unpack(row["counts"], np.int64))
        scores = _log_scores(words, often, {length: np.concatenate(own) for length, own in by_length.items()}, shared.value)
        lengths = block["lengths"][0].values
        return pa.table({"id": block["ids"][0].values, "n_words": lengths,
                         "log_score": np.bincount(words.doc, scores, minlength=len(lengths))})

    kind = texts.schema["id"].dataType.simpleString()
    scored = hashed.groupBy("block").cogroup(counts.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        grade, f"id {kind}, n_words int, log_score double")
    return scored.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")).withColumnRenamed("id", id)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log score and perplexity of every document against all others."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return score(docs).withColumn("perplexity", F.exp(-F.col("log_score") / F.nullif("n_words", F.lit(0))))
