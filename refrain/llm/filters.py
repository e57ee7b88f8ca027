"""A filter of fixed size that tells which hashes more than one document may hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.words import Block, blocks

# 2^27 bits are 16 MB, whatever the size of the corpus. As it grows, more hashes pass
# that only one document holds; they cost time and change no result.
FILTER_BITS = 27


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def passing(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indexes of the hashes that may be shared."""
    slot = slots(hashes)
    return np.flatnonzero((flags[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1))


def shared_filter(texts: DataFrame, hashed: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The filter over column ``text``; ``hashed`` gives a block's hashes and their text indexes, in the order of texts.

    Whole hashes are counted, not slots, so only hashes that texts do share fill the filter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, doc = hashed(block)
                once = np.append(True, (np.diff(hashes) != 0) | (np.diff(doc) != 0))[:len(hashes)]
                hashes, doc = hashes[once], doc[once]
                order = np.argsort(hashes, kind="stable")
                hashes, doc = hashes[order], doc[order]
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
                last = np.append(first[1:], len(hashes)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(np.where(doc[first] != doc[last], 2, 1).astype(np.int32))],
                    ["hash", "n"])

    shared = texts.mapInArrow(run, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    return flagged(shared.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")))


def flagged(rows: DataFrame) -> np.ndarray:
    """The filter that passes the slots in column ``slot``."""
    shared = (rows.groupBy(F.expr("slot div 64").alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")).toArrow())
    flags = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    flags[shared["word"].to_numpy()] = shared["bits"].to_numpy()
    return flags.view(np.uint64)
