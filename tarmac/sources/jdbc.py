"""Reading warehouse history over JDBC.

The read is split into ``num_partitions`` ranges of a numeric or time
column, so each executor pulls its own slice, and the start bound is sent to
the warehouse as a predicate rather than applied after the transfer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_history_jdbc(spark: SparkSession, url: str, table: str, start: str | None = None,
                      ts: str = "timestamp", columns: tuple[str, ...] = ("counter_id", "timestamp", "passenger_count"),
                      partition_column: str | None = None, lower_bound=None, upper_bound=None,
                      num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """History rows from ``start`` on (inclusive), read in parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions)
        )
    df = reader.load()
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast(df.schema[ts].dataType))
    return df.select(*columns)
