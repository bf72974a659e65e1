"""Texts on their way to Python."""

import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.blocks import with_values


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"block": pa.array([0]), "size": pa.array([batch.nbytes])})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    values = spark.createDataFrame([(0, "a value")], "block long, value string")
    found = with_values(texts.mapInArrow(sizes, "block long, size long"), values, lambda found: lambda rows: rows.select(["size"]), "size long")
    batches = [r["size"] for r in found.collect()]
    assert sum(batches) >= 3000 * 10_000 and max(batches) < 8_000_000
