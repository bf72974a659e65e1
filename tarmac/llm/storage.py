"""Intermediate tables in the shared working folder.

Writing a table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and later joins see plain scans whose skewed partitions adaptive
execution can split. The shuffle files behind it are dropped at once, not when the
driver's garbage is next collected, so a job of many steps needs the room of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import work_dir

#: Whether Spark drops the shuffle files of an execution when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back with the same schema."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
