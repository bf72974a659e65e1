"""Hashing the words of many texts at once, on the bytes of an Arrow column.

A word's hash depends on its bytes only, so equal words of different documents,
tasks and tables have equal hashes. Work runs over chunks of about a megabyte of
text, so memory does not grow with the batch; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A value per byte: 0 for separators; A-Z count as a-z if ``fold_case``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Nothing separates words.
WHOLE = byte_table(b"", fold_case=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of consecutive spans, each with its start and size."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """``BASE`` to the powers 0 to n - 1 at least, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 2 * len(_powers), 1024), BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds in those bytes) of consecutive rows; null texts are empty."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    bounds = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + n + 1)[texts.offset:]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, n)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def hash_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between consecutive ``bounds``: hashes, first bytes, and the first word of each bound."""
    values = table[data]
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    starts[cuts] = inside[cuts]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), first, np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(first, len(data)))
    place = np.arange(first[0], len(data)) - np.repeat(first, lengths)
    terms = values[first[0]:] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first - first[0])), first, np.searchsorted(first, bounds)


def hash_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and row numbers of every window of ``size`` words; a shorter row with words is one window."""
    n = np.diff(bounds)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + bounds[:-1][row]
    value = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        value += np.where(at + k < bounds[1:][row], padded[at + k], np.uint64(k)) * powers(size)[k]
    return mix(value), row


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The hash of each string as a whole; none may be empty."""
    return np.concatenate([np.zeros(0, np.uint64), *(hash_words(data, bounds, WHOLE)[0] for _, _, data, bounds in chunks(strings))])
