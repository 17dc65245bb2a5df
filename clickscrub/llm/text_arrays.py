"""Vectorised views of Arrow text columns: byte runs (words, lines), their hashes, and per-text sums.

All functions work on the UTF-8 bytes of a whole Arrow batch at once, so a
task spends its time in numpy rather than in a Python loop over words.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; keeps the 8-byte-per-character arrays small.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_table(characters: bytes) -> np.ndarray:
    """A 256-entry lookup table that is True at the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\v\f\r")
NEW_LINE = byte_table(b"\n")


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets at which its texts begin and end."""
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into groups of whole texts: (first row, bytes, offsets); a long text is a group of its own."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only; other letters keep their case."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes outside ``separators`` within each text: starts, ends and the row of each."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes, the same for equal runs wherever they stand."""
    global _powers, _inverse_powers
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(_powers) < len(data):
        size = max(len(data), SLICE_BYTES)
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = np.cumprod(np.full(size, _MULTIPLIER, np.uint64))
        _inverse_powers = np.cumprod(np.full(size, inverse, np.uint64))
    codes = np.append(_BYTE_CODES[data] * _powers[: len(data)], np.uint64(0))
    edges = np.stack([starts, ends], axis=1).ravel()
    sums = np.add.reduceat(codes, edges)[::2]
    return mix64(sums * _inverse_powers[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the position of each window's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(rows[:count] == rows[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for i in range(size):
        total = mix64(total + words[first + i])
    return total, first


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum per-byte values over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys that occur more than once, and those of them that occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again
