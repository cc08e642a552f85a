"""Vectorised views of Arrow text columns: words, word hashes and word windows.

Texts are handled as the UTF-8 bytes Arrow already holds, so no Python string is
built per word.  A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; these six are ASCII, so a cut never
falls inside a character.  Hashes are 64 bits wide and depend on the word alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
# Sums of powers modulo 2**64 can collide for crafted sequences of about 1,000 items; longer ones get a digest instead.
LONG_RUN = 512
GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
IDENTITY = np.arange(256, dtype=np.uint8)
LOWER_ASCII = IDENTITY.copy()
LOWER_ASCII[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    if offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]]
    return raw, ends - ends[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS["n"] < n:
        inverse = pow(_BASE, -1, 2**64)
        _POWERS.update(n=n, up=_powers(_BASE, n + 1), down=_powers(inverse, n + 1))
    return _POWERS["up"], _POWERS["down"]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, in text order."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~GAP[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~cut[:-1]
    after = np.concatenate((solid[1:], [False])) & ~cut[1:]
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray = IDENTITY) -> np.ndarray:
    """64-bit hash of each byte span, ``table`` mapping bytes first.  Spans are in order.

    Works through the bytes in pieces that end where a span ends, so the
    working memory does not grow with the length of a text.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        piece = raw[low: ends[to - 1]]
        up, down = _power_tables(max(len(piece), PIECE_BYTES))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[table[piece]] * up[: len(piece)], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * down[a])
        at = to
    for k in np.flatnonzero(ends - starts > LONG_RUN):
        out[k] = digests(table[raw[starts[k]: ends[k]]], np.zeros(1, np.int64), np.array([ends[k] - starts[k]]))[0, 0]
    return out


def digests(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two 64-bit halves of a cryptographic digest of every run of values."""
    raw, width = memoryview(values.tobytes()), values.itemsize
    found = b"".join(hashlib.blake2b(raw[a * width: b * width], digest_size=16).digest()
                     for a, b in zip(starts.tolist(), (starts + counts).tolist()))
    return np.frombuffer(found, np.uint64).reshape(-1, 2)


class Words:
    """The words of a batch of texts: spans, hashes and the first word of each row."""

    def __init__(self, column: pa.Array, table: np.ndarray = IDENTITY):
        self.raw, self.offsets = text_buffer(column)
        self.starts, self.ends = word_spans(self.raw, self.offsets)
        self.hashes = span_hashes(self.raw, self.starts, self.ends, table)
        self.first = np.searchsorted(self.starts, self.offsets) if len(self.raw) else np.zeros(len(self.offsets), int)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (len - size + 1 values)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += words[k: n + k]
    return mix(out)


def by_row(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position per distinct (row, value), the first one, and which positions share theirs with another."""
    order = np.argsort(value ^ mix(row.astype(np.uint64) + _STEP), kind="stable")
    same = (row[order][1:] == row[order][:-1]) & (value[order][1:] == value[order][:-1])
    shared = np.zeros(len(row), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return np.sort(order[np.concatenate(([True], ~same))[: len(order)]]), shared


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the intervals [start, end)."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def run_hashes(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of the word sequence of every run of words (runs may overlap and are short: see ``LONG_RUN``)."""
    up, down = _power_tables(max(len(words), PIECE_BYTES))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words ^ _STEP) * up[: len(words)], out=sums[1:])
    return mix((sums[starts + counts] - sums[starts]) * down[starts] + counts.astype(np.uint64))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from concatenated values and the length of each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def slices(batch: pa.RecordBatch, column: str = "text", target: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``target`` text bytes; one long text stands alone."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + target, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
