"""Words of many texts at once, as NumPy arrays over one byte buffer.

A word is a run of bytes other than the ASCII blanks (space and 0x09 to
0x0D). No byte of a longer UTF-8 character is an ASCII blank, so words can be
cut from the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes hashed at a time, which bounds the temporary arrays however long a text is.
HASH_BYTES = 1 << 20

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(BYTE_BASE, HASH_BYTES)
_DOWN = _powers(np.uint64(pow(int(BYTE_BASE), -1, 1 << 64)), HASH_BYTES)


@dataclass
class TextBlock:
    """Texts laid end to end, a line feed after each, with the place of every word."""

    data: np.ndarray  # uint8
    bounds: np.ndarray  # text i is data[bounds[i] : bounds[i + 1] - 1]
    starts: np.ndarray  # word k is data[starts[k] : ends[k]]
    ends: np.ndarray
    first: np.ndarray  # words first[i] to first[i + 1] belong to text i

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TextBlock:
        """Null texts count as empty. ``lower`` turns A to Z into a to z."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        joined = pc.binary_join_element_wise(
            texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        _, offsets, data = joined.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[:bounds[-1]]
        if lower:
            data = _LOWER[data]
        change = np.diff(np.concatenate(([True], _BLANK[data])).astype(np.int8))
        starts, ends = np.flatnonzero(change == -1), np.flatnonzero(change == 1)
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def words_per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def whole_windows(self, width: int) -> np.ndarray:
        """For each word, whether the ``width`` words from it on lie within its text."""
        room = np.repeat(self.first[1:], self.words_per_text) - np.arange(len(self.starts))
        return room >= width


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = int(np.searchsorted(ends, a + HASH_BYTES, "right"))
        if j <= i:  # one span longer than a block
            out[i] = _long_span_hash(data[a:ends[i]])
            i += 1
            continue
        part = data[a:ends[j - 1]]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[part] * _UP[:len(part)], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * _DOWN[starts[i:j] - a]
        i = j
    return mix(out)


def _long_span_hash(part: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(part), HASH_BYTES):
        piece = part[at:at + HASH_BYTES]
        total += scale * int((_BYTE_CODES[piece] * _UP[:len(piece)]).sum(dtype=np.uint64))
        scale = scale * pow(int(BYTE_BASE), len(piece), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, the hash of the ``width`` values from it on, their order included.

    The last ``width - 1`` entries run over the end and mean nothing.
    """
    out = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(width, len(hashes))):
        out *= WORD_BASE
        out[:len(hashes) - k] += hashes[k:]
    return mix(out ^ np.uint64(width))


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``BLOCK_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + BLOCK_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to
