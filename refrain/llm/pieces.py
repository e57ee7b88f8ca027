"""Sampled SentencePiece segmentations, without replacement, and their decoding.

A text's segmentations are the paths of a lattice whose edges are vocabulary pieces. The
Gumbel top-k trick gives every path its log-probability plus Gumbel noise and returns
the ``k`` largest: ``k`` distinct paths, drawn without replacement. An A* search finds
them without listing the paths. It keeps disjoint sets of paths that share a beginning
and differ at the next edge. The exact log-mass of such a set is known from a backward
pass over the lattice, so its best perturbed value can be drawn before it is opened.
The set with the largest value is opened next; its best path is an ordinary sample.

Pieces with a space have it at their start or consist of spaces, so none reaches over the
start of a run of spaces. The lattice of a text is a chain of small ones, and equal parts
of a block of texts are worked out once. Noise comes from a hash of the
row's key and the place in the text: a row gives the same samples on every run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.words import Block, blocks, mix

SAMPLES = 2
MODEL = "piece_bpe_32k.model"
BLOCK = 1 << 19
SPACE = 0x2581  # the mark that stands for a space in pieces
# A mark that was in the text itself; no code point has this value, so it is spelled in bytes.
OWN_MARK = 0x110000
BEGIN_BITS = 20
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Vocabulary:
    """Piece hashes in order with ids and log weights, and the bytes each id stands for, joined, with their lengths."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    # Whether any piece's hash begins with given bits: most substrings are no pieces.
    begins: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_weight: float
    spelling: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        bounds = np.searchsorted(self.hashes, np.arange(1 << BEGIN_BITS, dtype=np.uint64) << np.uint64(64 - BEGIN_BITS))
        self.bucket, self.fullest = bounds.astype(np.int32), int(np.diff(bounds, append=len(self.hashes)).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of the piece with each hash, if there is one: few pieces share the first bits."""
        found = self.bucket[hashes >> np.uint64(64 - BEGIN_BITS)]
        for _ in range(self.fullest - 1):
            found = np.minimum(found + (self.hashes[found] < hashes), len(self.hashes) - 1)
        return found

    def decoded(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that rows of piece ids stand for, without the space that opens each."""
        length = self.lengths[ids]
        start = (np.cumsum(self.lengths) - self.lengths)[ids]
        heads = offsets[:-1][np.diff(offsets) > 0]
        start[heads] += 1
        length[heads] -= 1
        ends = np.concatenate([[0], np.cumsum(length)])
        spelled = self.spelling[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(ends[offsets]), pa.py_buffer(spelled)).cast(pa.string())


def _prefix(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash of code points, and the factors that shift a part to the start."""
    power = np.cumprod(np.full(len(points), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(points) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * power, out=total[1:])
    return total, inverse


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    A BPE model stores merge ranks, not log-probabilities; by Zipf's law the piece of
    rank r gets the log weight -ln(r + 2). A unigram model's scores are used as they are.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in normal])
    ranks = np.all(scores == np.round(scores))
    weights = -np.log(2 - scores) if ranks else scores
    texts = [model.id_to_piece(i) for i in normal]
    joined = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    total, inverse = _prefix(joined)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    hashes = (total[ends] - total[starts]) * inverse[starts]
    order = np.argsort(hashes)
    content = [b""] * len(every)
    for i, text in zip(normal, texts):
        content[i] = text.replace(chr(SPACE), " ").encode()
    begins = np.zeros(1 << BEGIN_BITS, bool)
    begins[hashes >> np.uint64(64 - BEGIN_BITS)] = True
    byte_ids = np.zeros(256, np.int32)
    for i in every:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            byte_ids[value], content[i] = i, bytes([value])
    return Vocabulary(hashes[order], np.array(normal, np.int32)[order], weights[order], begins,
                      max(map(len, texts)), byte_ids, float(weights.min()),
                      np.frombuffer(b"".join(content), np.uint8), np.array(list(map(len, content))))


@dataclass
class Lattice:
    """Edges of all distinct words of a block, sorted by node; nodes are places in words.

    ``cumulative`` holds node + running probability, so one binary search samples an edge.
    """

    first: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    cumulative: np.ndarray
    final: np.ndarray


def _lattice(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[Lattice, np.ndarray]:
    """The lattice of words given by start and length, and the node where each begins."""
    # The longest first and side by side: all substrings of one size lie in a stretch from the start.
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    begin, ends = np.cumsum(lengths + 1) - (lengths + 1), np.cumsum(lengths)
    node = np.arange(ends[-1]) + np.repeat(np.arange(len(starts)), lengths)
    left = np.repeat(ends, lengths) - np.arange(ends[-1])
    points = points[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]
    total, inverse = _prefix(points)
    sources, targets, pieces, weights = [], [], [], []
    for size in range(1, min(vocabulary.longest, int(lengths[0])) + 1):
        stop = int(ends[np.searchsorted(-lengths, -size, side="right") - 1]) + 1
        h = (total[size:stop] - total[:stop - size]) * inverse[:stop - size]
        some = np.flatnonzero(vocabulary.begins[h >> np.uint64(64 - BEGIN_BITS)])
        some = some[left[some] >= size]
        found = vocabulary.find(h[some])
        known = vocabulary.hashes[found] == h[some]
        if size == 1 and known.sum() < len(h):  # an unknown character is spelled in bytes
            strange = np.setdiff1d(np.arange(len(h)), some[known], assume_unique=True)
            value = points[strange]
            spelled = 1 + (value > 0x7F) + (value > 0x7FF) + ((value > 0xFFFF) & (value != OWN_MARK))
            sources.append(node[strange])
            targets.append(node[strange] + 1)
            pieces.append(-1 - value.astype(np.int64))
            weights.append(vocabulary.byte_weight * spelled)
        some, found = some[known], found[known]
        sources.append(node[some])
        targets.append(node[some] + size)
        pieces.append(vocabulary.ids[found].astype(np.int64))
        weights.append(vocabulary.weights[found])
    source, to, piece, weight = map(np.concatenate, (sources, targets, pieces, weights))
    by_source = np.argsort(source, kind="stable")
    source, to, piece, weight = source[by_source], to[by_source], piece[by_source], weight[by_source]
    nodes = int(begin[-1] + lengths[-1] + 1)
    remaining = np.repeat(begin + lengths, lengths + 1) - np.arange(nodes)
    first = np.searchsorted(source, np.arange(nodes + 1))
    # Backward pass: nodes that are equally far from their word's end at the same time.
    mass = np.zeros(nodes)
    far = remaining[source]
    far = far.astype(np.min_scalar_type(int(far.max())))  # small numbers are sorted in one pass
    by_distance = np.argsort(far, kind="stable")
    edges = np.searchsorted(far[by_distance], np.arange(1, int(lengths.max()) + 2))
    for a, b in zip(edges[:-1], edges[1:]):
        if a == b:
            continue
        now = by_distance[a:b]
        new = np.flatnonzero(np.diff(source[now], prepend=-1))
        mass[source[now[new]]] = np.logaddexp.reduceat(weight[now] + mass[to[now]], new)
    chance = np.exp(weight + mass[to] - mass[source])
    running = np.cumsum(chance)
    before = np.concatenate([[0.0], running])[first[source]]
    last = first[source + 1] - 1 == np.arange(len(source))
    cumulative = source + np.where(last, 1.0, np.minimum(running - before, 1.0))
    where = np.empty_like(begin)
    where[order] = begin
    return Lattice(first, to, piece, chance, cumulative, remaining == 0), where


def _uniform(keys: np.ndarray, place: np.ndarray | int, stage: int) -> np.ndarray:
    """Numbers between 0 and 1, fixed by row key, place and stage."""
    h = mix(keys + mix(np.atleast_1d(place).astype(np.uint64) * np.uint64(64) + np.uint64(stage)))
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _walk(lattice: Lattice, node: np.ndarray, place: np.ndarray, doc: np.ndarray, origin: np.ndarray,
          keys: np.ndarray, stage: int, path: np.ndarray) -> None:
    """Sample from every given node to the end of its word; ``path[place]`` gets edge + 1."""
    alive = np.flatnonzero(~lattice.final[node])
    node, place, doc = node[alive], place[alive], doc[alive]
    while len(node):
        edge = np.searchsorted(lattice.cumulative, node + _uniform(keys[doc], place - origin[doc], stage))
        edge = np.minimum(edge, lattice.first[node + 1] - 1)
        path[place] = edge + 1
        place, node = place + lattice.to[edge] - node, lattice.to[edge]
        alive = np.flatnonzero(~lattice.final[node])
        node, place, doc = node[alive], place[alive], doc[alive]


def _bounded_gumbel(mass: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Largest perturbed value in a set of given log-mass, known to lie below ``bound``."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        value = -np.logaddexp(-bound, -(mass - np.log(-np.log(u))))
    return np.where(np.isneginf(mass), -np.inf, value)


@dataclass
class Sampled:
    """One sample per text: edges in order, and the open sets that branch off its path."""

    edges: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray
    value: np.ndarray
    open: np.ndarray
    excluded: list[list[int]]
    cut: np.ndarray


@dataclass
class Segmentations:
    """The samples of one rank: text indexes, piece ids with offsets, and scores."""

    texts: np.ndarray
    rank: int
    offsets: np.ndarray
    ids: np.ndarray
    log_prob: np.ndarray
    log_inclusion: np.ndarray


def _spelled(pieces: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids with unknown characters (negative entries) spelled in byte pieces."""
    strange = np.flatnonzero(pieces < 0)
    ids = pieces.astype(np.int32)
    value = -1 - pieces[strange]
    plain = value < 0x80
    ids[strange[plain]] = vocabulary.byte_ids[value[plain]]
    wide = strange[~plain]
    if not len(wide):
        return ids, offsets
    text = [chr(SPACE if v == OWN_MARK else v).encode() for v in value[~plain]]
    length = np.ones(len(ids), np.int64)
    length[wide] = [len(t) for t in text]
    ends = np.concatenate([[0], np.cumsum(length)])
    out = np.repeat(ids, length)
    for i, t in zip(wide, text):
        out[ends[i]:ends[i + 1]] = vocabulary.byte_ids[list(t)]
    return out, ends[offsets]


def sample_block(block: Block, keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> Iterator[Segmentations]:
    """Up to ``samples`` segmentations of every text of a block; an empty text has one, without pieces."""
    letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
    points[points == SPACE] = OWN_MARK
    full = np.flatnonzero(np.diff(letters))
    bare = np.flatnonzero(np.diff(letters) == 0)
    if len(bare):
        zeros = np.zeros(len(bare))
        yield Segmentations(bare, 0, np.zeros(len(bare) + 1, np.int64), np.zeros(0, np.int32), zeros, zeros)
    if not len(full):
        return
    points = np.insert(points, letters[full], 0x20)  # every text begins with a space
    origin = letters[full] + np.arange(len(full))
    ends = np.append(origin[1:], len(points))
    space = points == 0x20
    opens = (space & ~np.append(False, space[:-1])) | (points == 0x0A)
    opens[origin] = True
    points[points == 0x20] = SPACE
    total, inverse = _prefix(points)
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], len(points))
    doc = np.searchsorted(origin, starts, side="right") - 1
    _, example, word = np.unique((total[stops] - total[starts]) * inverse[starts],
                                 return_index=True, return_inverse=True)
    first = starts[example]
    by_word = np.argsort(word)  # equal words together: their lattice stays in the processor's cache
    starts, doc, word = starts[by_word], doc[by_word], word[by_word]
    lattice, begin = _lattice(points, first, stops[example] - first, vocabulary)
    node, keys = begin[word], mix(keys[full].astype(np.uint64))
    single = np.diff(lattice.first) == 1
    source = np.repeat(np.arange(len(lattice.first) - 1), np.diff(lattice.first))

    def finish(path: np.ndarray, value: np.ndarray, cut: np.ndarray, excluded: list[list[int]], stage: int) -> Sampled:
        places = np.flatnonzero(path)
        edges = path[places] - 1
        offsets = np.searchsorted(places, np.append(origin, len(points)))
        owner = np.repeat(np.arange(len(origin)), np.diff(offsets))
        step = np.log(lattice.chance[edges])
        before = np.concatenate([[0.0], np.cumsum(step)])
        prefix = before[:-1] - before[offsets[owner]]
        with np.errstate(divide="ignore"):
            rest = np.log1p(-np.minimum(lattice.chance[edges], 1.0))
        rest[single[source[edges]] | (places < cut[owner])] = -np.inf
        for d, gone in enumerate(excluded):
            if gone:  # the set that this path came from has lost one more edge
                t = int(np.searchsorted(places, cut[d]))
                n = source[edges[t]]
                left = [e for e in range(lattice.first[n], lattice.first[n + 1]) if e not in gone and e != edges[t]]
                rest[t] = np.log(lattice.chance[left].sum()) if left else -np.inf
        u = _uniform(keys[owner], places - origin[owner], stage + 32)
        return Sampled(edges, places, offsets, before[offsets[1:]] - before[offsets[:-1]], value,
                       _bounded_gumbel(prefix + rest, value[owner], u), excluded, cut)

    path = np.zeros(len(points), np.int64)
    _walk(lattice, node, starts, doc, origin, keys, 0, path)
    none: list[list[int]] = [[] for _ in full]
    found = [finish(path, -np.log(-np.log(_uniform(keys, 0, 31))), origin, none, 0)]
    for rank in range(1, samples + 1):
        best = np.stack([np.maximum.reduceat(s.open, s.offsets[:-1]) for s in found])
        parent, value = best.argmax(axis=0), best.max(axis=0)
        if rank == samples:
            break
        path, cut, excluded = np.zeros(len(points), np.int64), ends.copy(), [[] for _ in full]
        heads: list[tuple[int, int, int]] = []
        for d in range(len(full)):
            s = found[parent[d]]
            a, b = s.offsets[d], s.offsets[d + 1]
            if not np.isfinite(value[d]):  # no other segmentation is left: repeat one, to be left out below
                path[s.places[a:b]] = s.edges[a:b] + 1
                continue
            t = a + int(s.open[a:b].argmax())
            s.open[t] = -np.inf
            path[s.places[a:t]] = s.edges[a:t] + 1
            cut[d] = s.places[t]
            excluded[d] = [int(s.edges[t])] + (s.excluded[d] if s.places[t] == s.cut[d] else [])
            n = source[s.edges[t]]
            left = np.setdiff1d(np.arange(lattice.first[n], lattice.first[n + 1]), excluded[d])
            running = np.cumsum(lattice.chance[left])
            u = _uniform(keys[d:d + 1], cut[d] - origin[d], rank)[0]
            edge = int(left[min(np.searchsorted(running, u * running[-1]), len(left) - 1)])
            path[cut[d]] = edge + 1
            heads.append((int(lattice.to[edge]), int(cut[d] + lattice.to[edge] - n), int(d)))
        later = (starts > cut[doc]) & np.isfinite(value)[doc]
        head = np.array(heads, np.int64).reshape(-1, 3)
        _walk(lattice, np.concatenate([node[later], head[:, 0]]), np.concatenate([starts[later], head[:, 1]]),
              np.concatenate([doc[later], head[:, 2]]), origin, keys, rank, path)
        found.append(finish(path, value, cut, excluded, rank))
    for rank, s in enumerate(found):
        some = np.flatnonzero(np.isfinite(s.value))
        lengths = np.diff(s.offsets)[some]
        chosen = np.repeat(np.isfinite(s.value), np.diff(s.offsets))
        ids, offsets = _spelled(lattice.piece[s.edges[chosen]], np.concatenate([[0], np.cumsum(lengths)]), vocabulary)
        above = s.log_prob[some] - value[some]  # value: the best that was not taken
        with np.errstate(over="ignore", divide="ignore"):
            inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(above))))
        yield Segmentations(full[some], rank, offsets, ids, s.log_prob[some], inclusion)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def sample_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None,
                  samples: int = SAMPLES, decoded: bool = False) -> DataFrame:
    """``key, sample, pieces, log_prob, log_inclusion``: distinct segmentations of every whole text.

    With ``decoded``, a last column holds the text that each one decodes to.

    ``log_prob`` is the segmentation's own log-probability, ``log_inclusion`` the log of
    its chance to be among the samples, given the best one left out (0 if none is left).
    Texts with fewer segmentations return all they have. NULL and empty texts have one
    without pieces. Rows with equal key and text get equal samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model or model_path()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            seeds = batch.column("seed").to_numpy()
            for block in blocks(batch.column("text"), BLOCK):
                ids = batch.column("key").slice(block.first, len(block))
                for s in sample_block(block, seeds[block.first:block.first + len(block)], vocabulary, samples):
                    columns = {
                        "key": ids.take(pa.array(s.texts)), "sample": pa.array(np.full(len(s.texts), s.rank, np.int32)),
                        "pieces": pa.ListArray.from_arrays(pa.array(s.offsets.astype(np.int32)), pa.array(s.ids)),
                        "log_prob": pa.array(s.log_prob), "log_inclusion": pa.array(s.log_inclusion)}
                    if decoded:
                        columns["decoded"] = vocabulary.decoded(s.ids, s.offsets)
                    yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.xxhash64(key).alias("seed"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double"
    return rows.mapInArrow(run, schema + ", decoded string" * decoded).withColumnRenamed("key", key)


def decode_pieces(pieces: Column, model: str | None = None) -> Column:
    """The exact text of an array of piece ids."""
    vocabulary = load_vocabulary(model or model_path())

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        joined = np.concatenate([np.zeros(0, np.int32), *ids])
        return vocabulary.decoded(joined, np.concatenate([[0], np.cumsum(ids.map(len))])).to_pandas()
    return decode(pieces)


def text_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Sampled segmentations of every document, each with the SHA-256 digest of the text it decodes to."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return sample_pieces(docs, decoded=True).select(
        "doc_id", "sample", "pieces", "log_prob", "log_inclusion", F.sha2("decoded", 256).alias("decoded_sha256"))
