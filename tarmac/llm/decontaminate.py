"""Benchmark passages in training documents, found with suffix arrays over the training text.

Every task reads its documents in shards. A shard's word sequence gets a suffix
array, and each suffix of each benchmark item is looked up in it by binary search;
neighbouring hits grow into the longest verbatim matches. Documents never move
between tasks, and a passage that a third of them share costs each only its own hits.

The benchmark is the stated query set. It is read in blocks, so that neither the
Spark driver nor a task holds more than one block's index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import stored
from tarmac.llm.words import ALPHANUMERIC, chunks, hash_words

#: Words of benchmark text in one block; its index takes about 60 bytes a word.
BLOCK_WORDS = 2_000_000

MATCH = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())])
RESULT = "matches array<struct<start: bigint, length: bigint, item_id: string>>, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"


def _key(codes: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(codes.astype(">u4")).view(f"S{4 * codes.shape[1]}").ravel()


class _TestSuffixes:
    """The first ``window`` words of each suffix of some benchmark items, as word numbers.

    An item's last suffixes, shorter than a window, lie in its last window. An
    item of fewer words has one suffix, itself.
    """

    def __init__(self, names: list[str | None], texts: list[str], window: int):
        words, bounds = [], [0]
        for _, _, data, cuts in chunks(pa.array(texts, pa.string())):
            found, _, ends = hash_words(data, cuts, ALPHANUMERIC)
            words.append(found)
            bounds += list(ends[1:] + bounds[-1])
        words, bounds = np.concatenate([np.zeros(0, np.uint64), *words]), np.array(bounds)
        self.names, self.window = np.array([*names, None], object)[:-1], window
        self.vocabulary, number = np.unique(words, return_inverse=True)
        sizes = np.diff(bounds)
        count = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        self.item = np.repeat(np.arange(len(sizes)), count)
        self.place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.minimum(sizes, window)[self.item]
        at = (bounds[:-1][self.item] + self.place)[:, None] + np.arange(window)
        inside = np.arange(window) < self.length[:, None]
        codes = np.where(inside, np.append(number + 1, np.zeros(window, np.int64))[at], 0)
        self.low = _key(codes)
        codes[np.arange(len(codes)), self.length - 1] += 1
        self.high = _key(codes)
        self.shortest = int(self.length.min()) if len(self.length) else 0

    def training_suffixes(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that could start a match (row, place, key), and the words of each row."""
        words, _, bounds = hash_words(data, cuts, ALPHANUMERIC)
        sizes = np.diff(bounds)
        if not len(words) or not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.low.dtype), sizes
        number = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[number] == words, number + 1, 0)
        known = np.flatnonzero(codes)
        stops = np.union1d(np.flatnonzero(codes == 0), bounds)
        run = stops[np.searchsorted(stops, known, "right")] - known
        known, run = known[run >= self.shortest], run[run >= self.shortest]
        ahead = np.append(codes, np.zeros(self.window, np.int64))[known[:, None] + np.arange(self.window)]
        row = np.searchsorted(bounds, known, "right") - 1
        return row, known - bounds[row], _key(np.where(np.arange(self.window) < run[:, None], ahead, 0)), sizes

    def matches(self, row: np.ndarray, place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Longest verbatim matches as (row, start, length, item), by row and start."""
        suffixes = np.argsort(key, kind="stable")
        ordered = key[suffixes]
        low = np.searchsorted(ordered, self.low)
        count = np.searchsorted(ordered, self.high) - low
        test = np.repeat(np.arange(len(count)), count)
        hit = suffixes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[test]]
        row, start, item = row[hit], place[hit], self.item[test]
        shift = start - self.place[test]
        order = np.lexsort((start, shift, item, row))
        row, start, item, shift, length = row[order], start[order], item[order], shift[order], self.length[test][order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        row, item, length = row[first], item[first], start[last] + length[last] - start[first]
        order = np.lexsort((item, start[first], row))
        return row[order], start[first][order], length[order], item[order]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[_TestSuffixes]:
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        names.append(name)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield _TestSuffixes(names, texts, window)
            names, texts, size = [], [], 0
    yield _TestSuffixes(names, texts, window)


def _result(lists: pa.Array, sizes: np.ndarray) -> list[pa.Array]:
    """The result columns for rows with these match lists and numbers of words."""
    ends = np.cumsum(sizes)
    offsets, flat = lists.offsets.to_numpy(), lists.values
    row = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    start = (ends - sizes)[row] + flat.field("start").to_numpy(zero_copy_only=False)
    total = int(ends[-1]) if len(ends) else 0
    end = start + flat.field("length").to_numpy(zero_copy_only=False)
    covered = np.cumsum(np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1)) > 0
    before = np.append(0, np.cumsum(covered))
    n_hit = before[ends] - before[ends - sizes]
    names, items, digests = flat.field("item_id").to_pylist(), np.zeros(len(sizes), np.int64), [hashlib.sha256(b"").hexdigest()] * len(sizes)
    for i in np.unique(row):
        found = sorted({x for x in names[offsets[i]:offsets[i + 1]] if x is not None})
        items[i], digests[i] = len(found), hashlib.sha256(",".join(found).encode()).hexdigest()
    return [lists, pa.array(sizes), pa.array(n_hit), pa.array(items), pa.array(digests, pa.string()), pa.array(n_hit > 0)]


def _search(docs: DataFrame, kept: list[str], index: Broadcast, clean_only: bool) -> DataFrame:
    """``kept`` columns of ``docs`` and the result columns; ``docs`` has the text first and earlier matches second."""
    schema = docs.select(kept).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = index.value
        for batch in batches:
            parts, sizes = [], [np.zeros(0, np.int64)]
            for first, _, data, cuts in chunks(batch.column(0)):
                row, place, key, n = test.training_suffixes(data, cuts)
                parts.append((row + first, place, key))
                sizes.append(n)
            if not parts:
                continue
            row, start, length, item = test.matches(*map(np.concatenate, zip(*parts)))
            found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(test.names[item], pa.string())], fields=list(MATCH))
            earlier = batch.column(1)
            rows = np.concatenate([np.repeat(np.arange(len(batch)), np.diff(earlier.offsets.to_numpy())), row])
            order = np.argsort(rows, kind="stable")
            flat = pa.concat_arrays([earlier.flatten().cast(MATCH), found]).take(pa.array(order))
            offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(batch)))).astype(np.int32)
            result = _result(pa.ListArray.from_arrays(pa.array(offsets), flat), np.concatenate(sizes))
            columns = [*batch.columns[2:], *result]
            out = pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])
            yield out.filter(pa.array(~result[-1].to_numpy(zero_copy_only=False))) if clean_only else out

    types = [f.dataType for f in [*schema, *T.StructType.fromDDL(RESULT)]]
    return docs.mapInArrow(read, T.StructType([T.StructField(f"c{i}", kind) for i, kind in enumerate(types)]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text", window: int = 10, clean_only: bool = False) -> DataFrame:
    """Find benchmark passages in every document.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z lower-cased. A match has at least ``window`` consecutive words of an item,
    or all words of a shorter item. Returns the columns ``keep`` of ``docs``,
    whatever their names, then

    - ``matches``: longest verbatim matches (start word, length, item_id);
    - ``n_words``; ``n_hit``: words inside any match; ``n_items``: items matched;
    - ``items_sha256``: digest of the matched item ids, sorted as text, comma-joined;
    - ``contaminated``: whether any word is hit.

    ``clean_only`` leaves out contaminated documents. Null texts have no words;
    items without words match nothing; items without id mark their words but are not
    counted. Rows that repeat are judged each on its own.
    """
    none = F.array().cast("array<struct<start: bigint, length: bigint, item_id: string>>")
    docs = docs.select(F.col(text_column), none, *keep).toDF("text", "matches", *(f"k{i}" for i in range(len(keep))))
    kept = docs.columns[2:]
    blocks = _blocks(benchmark, item_column, item_text_column, window)
    block = next(blocks)
    for following in blocks:
        found = _search(docs.select("text", "matches", "text", *kept), ["text", *kept], docs.sparkSession.sparkContext.broadcast(block), False)
        found = found.select("c0", f"c{len(kept) + 1}", *(f"c{i + 1}" for i in range(len(kept))))
        docs, block = stored(found.toDF(*docs.columns), "matches"), following
    found = _search(docs, kept, docs.sparkSession.sparkContext.broadcast(block), clean_only)
    return found.toDF(*keep, "matches", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10) -> DataFrame:
    """``docs``, with the same columns, without the documents that hold a benchmark passage."""
    found = benchmark_matches(docs, benchmark, docs.columns, text_column, window=window, clean_only=True)
    return found.toDF(*(f"c{i}" for i in range(len(found.columns)))).select([F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)])
