"""Token ids of a corpus in packed files, in document order, and their reader.

A data set of token ids is a Parquet folder with one row per run of documents:
``part`` and ``run`` (its place in the order), ``doc_ids``, ``n_tokens`` of each
document, and their ids together as Simple-8b ``words`` (little-endian) with the
first word of each ``blocks``. Spark commits the files, so a repeated task leaves no
half-written ones.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import simple8b

FORMAT = "part int, run bigint, doc_ids array<bigint>, n_tokens array<bigint>, blocks array<bigint>, words binary"
#: A run of documents ends after so many ids.
RUN_IDS = 1 << 20
#: Texts that are encoded together.
TEXTS = 500
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000
#: Letters that no tokenizer step joins with an ASCII character after them.
HEAD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([\x00-\x7F]*)")

#: Small letters whose bytes the vocabulary writes as they are in Latin-1, but for these two.
LETTERS = re.compile(r"[a-zà-öø-ÿ]+")
BYTE_LEVEL = {0xA0: 322, 0xAD: 323}


class _WordIds(dict):
    """Ids of the words met so far, as little-endian 32-bit integers.

    For tokenizers that drop white space and case and cut between letters and
    other characters: the ids of a text are then those of its words.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new, all at once: letters before an ASCII end apart from it."""
        if len(self) >= REMEMBERED:
            self.clear()
        parts = {word: (word,) for word in words if word not in self}
        for word in parts:
            if (cut := HEAD.fullmatch(word)) and "<|" not in word:
                parts[word] = (cut[1].lower(), cut[2])
        new = [x for x in {x for cut in parts.values() for x in cut} if x not in self]
        # Letters alone are one word to the tokenizer, so its vocabulary model can take them as they are.
        others = []
        for x in new:
            if LETTERS.fullmatch(x):
                self[x] = array("I", [token.id for token in self.model.tokenize(x.encode().decode("latin-1").translate(BYTE_LEVEL))]).tobytes()
            else:
                others.append(x)
        for x, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[x] = array("I", encoded.ids).tobytes()
        for word, cut in parts.items():
            self[word] = b"".join(map(self.__getitem__, cut))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.__getitem__, own)) for own in words]


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``path`` in ascending order of ids.

    ``tokenizer_file`` is a file of the ``tokenizers`` library that every executor
    has, for a tokenizer that ignores white space and case. Null texts are empty; a
    null document id comes first; rows that repeat an id are all written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, run = _WordIds(tokenizer_file), np.array([end_id], "<u4").tobytes(), 0
        names, parts, size, part = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            words, blocks = simple8b.encode(ids)
            row = {"part": part, "run": run, "doc_ids": names, "n_tokens": [len(x) // 4 for x in parts], "blocks": blocks.tolist(), "words": words.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("run", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("blocks", pa.list_(pa.int64())), ("words", pa.binary())]))

        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                own, texts, (part, *_) = (c.to_pylist() for c in batch.slice(first, TEXTS).columns)
                for name, ids in zip(own, ids_of.encode(texts)):
                    names.append(name)
                    parts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= RUN_IDS:
                        yield packed()
                        names, parts, size, run = [], [], 0, run + 1
        if names:
            yield packed()

    ordered = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(read, FORMAT).write.parquet(path)


def _starts(runs: DataFrame) -> DataFrame:
    """Add ``first``: how many ids all runs before have."""
    size = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = runs.select("part", "run", size.alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return runs.join(sizes.join(parts, "part").select("part", "run", (F.col("earlier") + F.col("within")).alias("first")), ["part", "run"])


def read_token_ids(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    With ``digest``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) takes the place of ``token_ids``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, sizes, blocks, words, first in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(sizes)
                ids = simple8b.decode(np.frombuffer(words, "<u8"), np.array(blocks, np.int64), int(ends[-1]))
                if digest:
                    data = ids.astype("<u4")
                    last = pa.array([zlib.crc32(data[e - n:e]) for n, e in zip(sizes, ends)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(ends - sizes + first), pa.array(sizes, pa.int64()), last], names=["doc_id", "start", "n_tokens", column])

    column, kind = ("ids_crc32", "bigint") if digest else ("token_ids", "array<bigint>")
    runs = spark.read.schema(FORMAT).parquet(path)
    return _starts(runs).select("doc_ids", "n_tokens", "blocks", "words", "first").mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {column} {kind}")
