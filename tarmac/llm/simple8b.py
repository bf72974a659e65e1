"""Simple-8b: word-aligned packing of non-negative integers, vectorised both ways.

Every 64-bit word has a selector in its upper 4 bits and as many values as fit in
the other 60, all with the same number of bits:

    selector  1   2   3   4   5   6   7  8  9  10  11  12  13  14
    values   60  30  20  15  12  10   8  7  6   5   4   3   2   1
    bits      1   2   3   4   5   6   7  8  10 12  15  20  30  60

Selector 0 is an escape: the next word holds one value of up to 64 bits as it is.
Values are packed in blocks of 1,024, none of which shares a word with another, so a
block can be read from its offset alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) of unsigned 64-bit ``values``."""
    values, n = values.astype(np.uint64), len(values)
    at = np.arange(n)
    ends = np.minimum((at // BLOCK + 1) * BLOCK, n)
    selector = np.zeros(n, np.int64)
    for k in range(len(COUNTS) - 1, 0, -1):
        wide = np.append(0, np.cumsum(values >> np.uint64(BITS[k]) != 0))
        selector[wide[np.minimum(at + COUNTS[k], ends)] == wide[at]] = k
    following = np.minimum(at + COUNTS[selector], ends)

    # All blocks advance together, a word at a time.
    heads, now = [], np.arange(0, n, BLOCK)
    stop = np.minimum(now + BLOCK, n)
    while len(now):
        heads.append(now)
        now = following[now]
        now, stop = now[now < stop], stop[now < stop]
    heads = np.sort(np.concatenate([np.zeros(0, np.int64), *heads]))

    kind = selector[heads]
    place = np.cumsum(1 + (kind == 0)) - 1 - (kind == 0)
    words = np.zeros(len(heads) + int((kind == 0).sum()), np.uint64)
    words[place[kind == 0] + 1] = values[heads[kind == 0]]
    for k in np.unique(kind[kind > 0]):
        first = heads[kind == k]
        packed = np.full(len(first), np.uint64(k) << np.uint64(60))
        for j in range(COUNTS[k]):
            there = first + j < following[first]
            packed[there] |= values[first[there] + j] << np.uint64(BITS[k] * j)
        words[place[kind == k]] = packed
    return words, place[np.searchsorted(heads, np.arange(0, n, BLOCK))]


def decode(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values packed in ``words``, whose blocks begin at the words ``blocks``."""
    if not n:
        return np.zeros(0, np.uint64)
    kind = (words >> np.uint64(60)).astype(np.int64)
    # In a run of words that look like escapes, every other one is an escaped value.
    zero = np.flatnonzero(kind == 0)
    new = np.ones(len(zero), bool)
    new[1:] = np.diff(zero) > 1
    run = np.maximum.accumulate(np.where(new, np.arange(len(zero)), 0))
    escapes = zero[(np.arange(len(zero)) - run) % 2 == 0]
    kind[escapes + 1] = 0
    counts = COUNTS[kind]
    counts[escapes + 1] = 0
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    before = np.cumsum(counts) - counts
    place = before - before[blocks[block]] + block * BLOCK
    counts = np.minimum(counts, np.minimum((block + 1) * BLOCK, n) - place)
    values = np.zeros(n, np.uint64)
    values[place[escapes]] = words[escapes + 1]
    for k in range(1, len(COUNTS)):
        own = np.flatnonzero(kind == k)
        mask = np.uint64((1 << int(BITS[k])) - 1)
        for j in range(COUNTS[k] if len(own) else 0):
            there = own[counts[own] > j]
            values[place[there] + j] = words[there] >> np.uint64(BITS[k] * j) & mask
    return values
