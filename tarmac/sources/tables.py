"""Readers for the landed tables.

Each table is a Parquet data set named ``<name>.parquet`` below a tables
folder. Reads use the declared schema, so Parquet column pruning and filter
pushdown apply and a file written with extra columns still reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).traffic_history``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
