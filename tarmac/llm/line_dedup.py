"""Removing lines that repeat across documents, also with one word changed.

A line's deletion neighbourhood is the line itself and every variant with one word
left out. Lines one word apart (changed, added or missing) share a variant:

- a changed word: both lines leave out the same place and become equal;
- an added word: one line without it equals the other line.

So hashed variants join by equality, and the place left out verifies the distance.
Every group of equal variants is reduced to its earliest line before lines look
their groups up: no pairs are formed within a group, however large.

Only lines that share their first or last half with another line emit variants;
one changed word leaves one half as it is, so this loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import stored
from tarmac.llm.words import BASE, chunks, hash_words, mix, powers

INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Stands for a missing document id, so that such documents come last.
NO_ID = 2**63 - 1
#: A document's key: its id, and a number that tells rows without id or with the same id apart.
DOC = "struct<id: bigint, row: bigint>"


class _Lines:
    """The lines of some rows: row, number in the row, words, and prefix sums of word hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        breaks = np.flatnonzero(data == 10)
        rows = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
        starts = np.concatenate([bounds[:-1], breaks + 1])
        order = np.lexsort((starts, rows))
        self.row = rows[order]
        self.per_row = np.bincount(rows, minlength=len(bounds) - 1)
        self.number = np.arange(len(rows)) - np.repeat(np.cumsum(self.per_row) - self.per_row, self.per_row)
        words, _, cuts = hash_words(data, np.append(starts[order], len(data)))
        self.start, self.end = cuts[:-1], cuts[1:]
        self.size = self.end - self.start
        place = np.arange(len(words)) - np.repeat(self.start, self.size)
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers(int(self.size.max(initial=0)) + 1)[place], dtype=np.uint64))
        self.value = self.part(self.start, self.end)
        self.hash = mix(self.value).view(np.int64)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.sums[end] - self.sums[start]

    def halves(self) -> np.ndarray:
        """Four keys a line: its first and last words, half as many as it has or would have with a word less."""
        inverse = np.cumprod(np.append(np.uint64(1), np.full(int(self.size.max(initial=0)) + 1, INVERSE)), dtype=np.uint64)
        keys = []
        for half in (self.size // 2, np.maximum(self.size - 1, 0) // 2):
            first = self.part(self.start, self.start + half)
            last = self.part(self.end - half, self.end) * inverse[self.size - half]
            keys += [mix(first + 2 * half.astype(np.uint64)), mix(mix(last + 2 * half.astype(np.uint64) + np.uint64(1)))]
        return np.stack(keys, axis=1).view(np.int64)

    def variants(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(variant, place left out or -1, line) of the chosen lines."""
        line = np.repeat(chosen, self.size[chosen] + 1)
        out = np.arange(len(line)) - np.repeat(np.cumsum(self.size[chosen] + 1) - self.size[chosen] - 1, self.size[chosen] + 1) - 1
        at = self.start[line] + np.maximum(out, 0)
        shorter = self.part(self.start[line], at) + self.part(np.minimum(at + 1, self.end[line]), self.end[line]) * INVERSE
        return mix(np.where(out < 0, self.value[line], shorter)).view(np.int64), out, line


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc, line_no, line, halves) of every line with a word; ``halves`` is empty below ``min_words`` words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in chunks(batch.column(1)):
                lines = _Lines(data, bounds)
                some = np.flatnonzero(lines.size)
                long = lines.size[some] >= min_words
                ends = np.append(0, 4 * np.cumsum(long)).astype(np.int32)
                halves = pa.ListArray.from_arrays(pa.array(ends), pa.array(lines.halves()[some[long]].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + lines.row[some])), pa.array(lines.number[some]), pa.array(lines.hash[some]), halves],
                    names=["doc", "line_no", "line", "halves"])

    return docs.mapInArrow(read, f"doc {DOC}, line_no bigint, line bigint, halves array<bigint>")


def _find(lines: _Lines, listed: pa.Array) -> np.ndarray:
    """Positions of the lines that each row lists as (line_no, line) and really has."""
    flat = listed.flatten()
    row = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy())
    number, value = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    there = number < lines.per_row[row]
    at = (np.cumsum(lines.per_row) - lines.per_row)[row[there]] + number[there]
    return at[lines.hash[at] == value[there]]


def _variants(docs: DataFrame) -> DataFrame:
    """(variant, gap, line, place) of the lines listed with each document; ``gap`` is the place left out, -1 for none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in chunks(batch.column(1)):
                lines = _Lines(data, bounds)
                variant, gap, line = lines.variants(_find(lines, batch.column(2).slice(first, end - first)))
                place = pa.StructArray.from_arrays([batch.column(0).take(pa.array(first + lines.row[line])), pa.array(lines.number[line])], names=["doc", "line_no"])
                yield pa.RecordBatch.from_arrays([pa.array(variant), pa.array(gap), pa.array(lines.hash[line]), place], names=["variant", "gap", "line", "place"])

    return docs.mapInArrow(read, f"variant bigint, gap bigint, line bigint, place struct<doc: {DOC}, line_no: bigint>")


def _one_word_later(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Lines for which an earlier line lies within one word."""
    halves = distinct.select("line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = stored(halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("half"), "shared-halves")
    near = halves.join(shared, "half").select("line").distinct().join(distinct, "line")
    listed = near.groupBy("place.doc").agg(F.collect_list(F.struct("place.line_no", "line")).alias("lines"))
    variants = stored(_variants(docs.join(listed, "doc").select("doc", "text", "lines")).distinct(), "variants")
    whole = F.when(F.col("gap") < 0, F.col("place"))
    shorter = F.when(F.col("gap") >= 0, F.col("place"))
    groups = variants.groupBy("variant").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.min(whole).alias("whole"), F.min(shorter).alias("shorter"))
    groups = stored(groups.where("low != high").drop("low", "high"), "variant-groups")
    members = stored(variants.join(groups, "variant"), "variant-members")
    changed = stored(members.groupBy("variant", "gap").agg(F.min("place").alias("changed")), "changed-words")
    earlier = F.when(F.col("gap") < 0, F.col("shorter")).otherwise(F.least("whole", "changed"))
    return members.join(changed, ["variant", "gap"]).where(earlier < F.col("place")).select("line").distinct()


def _without(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Drop the lines that each document lists; the text is first, the list second, other columns follow."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(0).to_pylist(), np.zeros(len(batch), np.int64)
            for first, end, data, bounds in chunks(batch.column(0)):
                listed = batch.column(1).slice(first, end - first)
                if listed.null_count == len(listed):
                    continue
                lines = _Lines(data, bounds)
                gone = np.zeros(len(lines.row), bool)
                gone[_find(lines, listed)] = True
                for row in np.unique(lines.row[gone]):
                    own = gone[np.searchsorted(lines.row, row):np.searchsorted(lines.row, row, "right")]
                    texts[first + row] = "\n".join(x for x, out in zip(texts[first + row].split("\n"), own) if not out)
                    removed[first + row] = own.sum()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(removed), *batch.columns[2:]], names=schema.names)

    return docs.mapInArrow(read, schema)


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 10) -> DataFrame:
    """Keep only the earliest of lines that are equal or one word apart, over all documents.

    Lines are cut at line feeds; their words are runs of non-white-space with A-Z
    lower-cased. A line goes when an earlier one, by document id and then place in
    the text, has the same words or is one word away, even if that one goes too.
    Lines of fewer than ``min_words`` words go only when an earlier one has the same
    words, as one word makes most of their meaning. Lines without words always stay.

    Returns the columns of ``docs``, whatever their names, with the text replaced,
    and then ``n_removed``. Null texts stay null; a text that loses all lines
    becomes empty. Documents without id come last. Every row is a document of its
    own; those without id, or with the same id, follow each other as they are read.
    """
    columns = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    docs = docs.toDF(*columns.values())
    key = F.struct(F.coalesce(F.col(columns[id_column]).cast("bigint"), F.lit(NO_ID)).alias("id"), F.monotonically_increasing_id().alias("row"))
    docs = stored(docs.withColumn("doc", key).withColumnRenamed(columns[text_column], "text"), "numbered-documents")
    texts = docs.select("doc", "text")
    lines = stored(_lines(texts, min_words), "lines")
    distinct = stored(lines.groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("place"), F.any_value("halves").alias("halves")), "distinct-lines")
    late = stored(_one_word_later(texts, distinct).withColumn("late", F.lit(True)), "late-lines")
    first = stored(distinct.select("line", "place").join(late, "line", "left"), "first-lines")
    gone = lines.join(first, "line").where(F.col("late") | (F.struct("doc", "line_no") != F.col("place"))).select("doc", "line_no", "line").distinct()
    gone = gone.groupBy("doc").agg(F.collect_list(F.struct("line_no", "line")).alias("gone"))
    others = [c for c in columns.values() if c != columns[text_column]]
    joined = docs.join(gone, "doc", "left").select("text", "gone", *others)
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType()), *(docs.schema[c] for c in others)])
    result = _without(joined, schema).withColumnRenamed("text", columns[text_column])
    return result.select(*columns.values(), "n_removed").toDF(*columns, "n_removed")
