"""Sinks: silver appends, forecast exports, the forecast fact table and reports.

All sinks are path based and take the format as a parameter, so the same
code writes Parquet on plain storage or a table format where one is
installed. None of them deletes anything except through Spark's own
overwrite of the path or partitions it was asked to write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps in CSV exports keep microseconds, so a round trip loses nothing.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Append a batch to a table with no deduplication (the silver contract)."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_named_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append to a catalog table, creating it on first use."""
    df.write.mode("append").format(fmt).saveAsTable(name)


def export_forecast_csv(df: DataFrame, path: str) -> None:
    """Write a forecast as CSV with a header and no index column, replacing ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_forecast_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported CSV read back with every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def export_forecast_parquet(df: DataFrame, path: str, date_col: str = "forecast_date") -> None:
    """Write a forecast as Parquet partitioned by ``date_col``, replacing ``path``.

    Rows are first gathered by date, so a small date folder gets one file rather
    than one per task, while a large date is written by several tasks.
    """
    gathered = df.hint("rebalance", F.col(date_col))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(date_col).parquet(path)


def write_run_partitions(df: DataFrame, path: str, run_col: str = "run_ts", fmt: str = "parquet") -> None:
    """Write runs into a fact table partitioned by ``run_col``.

    Dynamic partition overwrite replaces only the partitions of the runs in
    ``df``; rows of every other run stay untouched, so rerunning a run never
    duplicates it.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_col)
        .format(fmt)
        .save(path)
    )


def write_report_json(df: DataFrame, path: str) -> None:
    """Save a report as JSON lines, one per row, keeping null fields; replaces ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Append rows to a warehouse table over JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such folder or no file in it yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_rows_by_key(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], buckets: int = 64,
                        bucket_col: str = "key_bucket") -> None:
    """Write ``rows`` into a table partitioned by a hash bucket of ``keys``, replacing rows of the same keys.

    Only the buckets holding one of the new keys are rewritten (dynamic
    partition overwrite); their other rows are carried over. The carried rows
    are checkpointed first, so the write never reads the files it replaces.
    """
    from tarmac.operators.common import join_on_keys
    from tarmac.session import checkpoint_dir

    checkpoint_dir(spark)
    new = rows.withColumn(bucket_col, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))
    old = read_if_exists(spark, path)
    if old is not None:
        touched = new.select(bucket_col).distinct()
        carried = join_on_keys(old.join(touched, bucket_col, "left_semi"), new.select(*keys), keys, "left_anti")
        new = carried.unionByName(new, allowMissingColumns=True).checkpoint()
    (
        new.hint("rebalance", F.col(bucket_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket_col).parquet(path)
    )
