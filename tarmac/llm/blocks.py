"""Looking up corpus-wide values for the words of each text, without a row per word and text.

Consecutive rows form blocks. Each block lists its different keys once; the values found
for them come back to the block ahead of its texts. A task so holds one block's values
and streams the texts past them, however long they are or however many share a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that are packed together.
ROWS = 500
#: Spark hands rows to Python in batches, and holds each several times on the way. By default a batch of long texts has tens of megabytes.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def block_number(bits: int) -> Column:
    """The number of each row's block: two to the power of ``bits`` consecutive rows of a partition.

    Rows have the same block each time they are read from the same files.
    """
    return F.shiftright(F.monotonically_increasing_id(), bits)


def by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each batch's rows by their ``block``, in order."""
    for batch in batches:
        numbers = batch.column("block").unique()
        for number in numbers:
            yield number.as_py(), batch if len(numbers) == 1 else batch.filter(pc.equal(batch.column("block"), number))


def _packed(docs: DataFrame, level: int) -> DataFrame:
    """(block, texts): all columns of up to ``ROWS`` rows in one compressed value."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
        for number, batch in by_block(batches):
            for first in range(0, len(batch), ROWS):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                    stream.write_batch(batch.slice(first, ROWS))
                yield pa.RecordBatch.from_pydict({"block": pa.array([number]), "texts": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    return docs.mapInArrow(read, "block bigint, texts binary")


def with_values(docs: DataFrame, values: DataFrame, prepare: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str, level: int = 1) -> DataFrame:
    """Work on every row of ``docs`` with the ``values`` of its block; both have a column ``block``.

    ``prepare`` takes a block's values and returns what turns some of its rows into rows of ``schema``.
    Texts are shuffled with compression of that ``level``. Unless the session has a
    limit for the bytes of its Arrow batches, it gets one.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES[0], None) is None:
        docs.sparkSession.conf.set(*BATCH_BYTES)
    names = [c for c in values.columns if c != "block"]
    rows = values.withColumn("texts", F.lit(None).cast("binary")).unionByName(_packed(docs, level), allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", F.col("texts").isNotNull())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, work = None, [], None
        for number, batch in by_block(batches):
            if number != current:
                current, found, work = number, [], None
            is_value = pc.is_null(batch.column("texts"))
            found.append(batch.filter(is_value).select(names))
            for texts in batch.column("texts").drop_null():
                if work is None:
                    work, found = prepare(pa.Table.from_batches(found)), []
                yield work(pa.ipc.open_stream(texts.as_buffer()).read_next_batch())

    return rows.mapInArrow(read, schema)
