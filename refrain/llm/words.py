"""Words and word n-grams of whole texts as 64-bit hashes, computed in bulk.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Texts arrive as Arrow batches; the
functions here work on blocks of their bytes with numpy, so the cost per word
is a few array operations and memory stays a small multiple of the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Texts are processed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Longest stretch of bytes hashed at once; a longer word is hashed on its own.
_SPAN = 1 << 17

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE_SPACE)] = True
# Everything in ASCII but letters: between these lie words without their punctuation.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of an array of 64-bit values (the finaliser of the SplitMix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_POWER = np.cumprod(np.full(_SPAN + 1, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_SPAN + 1, pow(_BASE, -1, 1 << 64), np.uint64))


@dataclass
class Block:
    """Some rows of a batch with their texts' bytes.

    ``first``: index of the block's first row in the batch; text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``. A NULL text is empty.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """All words of a block in order: hash, byte range, and index of the text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts."""
    column = texts.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(block: Block, lower: bool = False, gaps: np.ndarray = _IS_WHITE) -> Words:
    """Find and hash the words of a block; ``lower`` reads A-Z as a-z, ``gaps`` flags bytes between words."""
    data, size = block.data, len(block.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    solid = ~gaps[data]
    edge = np.zeros(size + 1, bool)  # a text begins or ends here
    edge[block.offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= edge[1:-1] | ~solid[:-1]
    closes[:-1] &= edge[1:-1] | ~solid[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    return Words(hash_ranges(_LOWER[data] if lower else data, starts, ends), starts, ends, doc)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, from prefix sums over stretches of the data."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = int(np.searchsorted(ends, begin + _SPAN, side="right"))
        if j <= i:
            digest = hashlib.blake2b(data[begin:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        stretch = data[begin:ends[j - 1]]
        total = np.zeros(len(stretch) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[stretch] * _POWER[:len(stretch)], out=total[1:])
        at = starts[i:j] - begin
        out[i:j] = (total[ends[i:j] - begin] - total[at]) * _INVERSE[at]
        i = j
    return mix(out)


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words of one text, and the index of its first word."""
    count = len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(mix(np.arange(1000, 1000 + n, dtype=np.uint64)) | np.uint64(1)):
        total += found.hashes[k:k + count] * factor
    at = np.flatnonzero(found.doc[:count] == found.doc[n - 1:])
    return mix(total[at]), at
