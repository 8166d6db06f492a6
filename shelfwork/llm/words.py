"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

All functions take an Arrow string array (nulls count as empty texts) and work
through its bytes in pieces of about :data:`PIECE` bytes, so memory follows the
number of words, not a per-byte blow-up of the largest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a single longer word is hashed whole.
PIECE = 1 << 19

_STEP = 0x9E3779B97F4A7C15  # odd and 5 modulo 8, so its powers repeat late
_GOLDEN = np.uint64(0xBF58476D1CE4E5B9)
_GOLDEN2 = np.uint64(0x94D049BB133111EB)

WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _GOLDEN
    x = (x ^ (x >> np.uint64(27))) * _GOLDEN2
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the step and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) >= n:
            return
        n = max(n, PIECE + 1)
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _STEP, np.uint64)], dtype=np.uint64)
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)], dtype=np.uint64)


_POWERS = _Powers()


def _byte_values(separators: frozenset[int], lower: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    values[sorted(separators)] = 0
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text starts (one more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def hash_words(texts: pa.Array, separators: frozenset[int] = WHITE_SPACE, lower: bool = False):
    """Hashes of all words, the index of each text's first word, and the words' first bytes.

    A word is a run of bytes outside ``separators``; ``lower`` folds A-Z. The second
    result has one more entry than there are texts.
    """
    raw, offsets = text_bytes(texts)
    values = _byte_values(separators, lower)
    splits = np.zeros(256, bool)
    splits[sorted(separators)] = True
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(raw):
        end = _cut(raw, offsets, splits, at)
        part = raw[at:end]
        gap = splits[part]
        begins = ~gap
        begins[1:] &= gap[:-1]
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[inner] = ~gap[inner]
        first = np.flatnonzero(begins)
        if len(first):
            _POWERS.grow(len(part) + 1)
            sums = np.add.reduceat(values[part] * _POWERS.up[: len(part)], first)
            hashes.append(mix64(sums * _POWERS.down[first]))
            starts.append(first + at)
        at = end
    start = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(start, offsets), start


def _cut(raw: np.ndarray, offsets: np.ndarray, splits: np.ndarray, at: int) -> int:
    """The end of the next piece: never inside a word."""
    end = at + PIECE
    while end < len(raw):
        text_start = offsets[np.searchsorted(offsets, end, "right") - 1]
        gaps = np.flatnonzero(splits[raw[max(at, end - 4096) : end]])
        best = max(text_start, max(at, end - 4096) + gaps[-1] + 1 if len(gaps) else 0)
        if best > at:
            return int(best)
        end += 4096
    return len(raw)


def runs(hashes: np.ndarray, length: int, step: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of every ``length`` consecutive words (shorter result; ignores text borders)."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(step)
        out += hashes[k : k + n]
    return mix64(out)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Parts of a batch whose texts in ``column`` hold about ``most_bytes`` (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + most_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop
