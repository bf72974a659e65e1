"""Current-state tables merged from re-sent feed records.

A booking or a lane reading can arrive several times with corrections. The
current table keeps one row per key: the version received last, ties broken
by the greatest values (nulls lowest). Merging is an aggregate whose parts
(latest, earliest, set union of version fingerprints) are commutative,
associative and idempotent, so merging batches in any order, or one batch
twice, gives the same table. A merge reads the current table and the batch,
re-aggregates by key, and writes a new table; only keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.times import read_feed_time

BOOKING_STATE = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("_best", T.StructType([
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("entry_time", T.StringType()),
        T.StructField("lot_id", T.StringType()),
        T.StructField("vendor", T.StringType()),
    ])),
    T.StructField("first_received", T.TimestampType()),
    T.StructField("last_received", T.TimestampType()),
    T.StructField("_versions", T.ArrayType(T.LongType())),
])


def _fingerprint(*cols: str):
    """A 64-bit fingerprint of a record's values, nulls included.

    Hashing skips null fields, so ``(NULL, 'X')`` and ``('X', NULL)`` would
    hash alike; the per-column null flags keep their positions apart.
    """
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def booking_state(batch: DataFrame) -> DataFrame:
    """One state row per booking of a batch of raw booking records."""
    return batch.groupBy("booking_id").agg(
        F.max(F.struct("received_at", "status", "entry_time", "lot_id", "vendor")).alias("_best"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.collect_set(_fingerprint("booking_id", "vendor", "lot_id", "entry_time", "status")).alias("_versions"),
    )


def merge_booking_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw records into the booking state; new bookings are inserted, changed ones updated."""
    both = state.unionByName(booking_state(batch))
    return both.groupBy("booking_id").agg(
        F.max("_best").alias("_best"), F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.array_distinct(F.flatten(F.collect_list("_versions"))).alias("_versions"),
    )


def booking_current(state: DataFrame) -> DataFrame:
    """The current bookings table as users read it."""
    return state.select(
        "booking_id", F.col("_best.vendor").alias("vendor"), F.col("_best.lot_id").alias("lot_id"),
        read_feed_time(F.col("_best.entry_time")).alias("entry_time"), F.col("_best.status").alias("status"),
        "first_received", "last_received", F.size("_versions").cast("bigint").alias("versions"),
    )


READING_KEYS = ("terminal", "checkpoint", "lane_id", "recorded_timestamp")


def reading_state(batch: DataFrame) -> DataFrame:
    """One state row per (terminal, checkpoint, lane, read time) of a batch of raw readings."""
    rows = batch.withColumn("recorded_timestamp", read_feed_time("timestamp")).where(
        F.col("recorded_timestamp").isNotNull()
    )
    return rows.groupBy(*READING_KEYS).agg(
        F.max(F.struct("received_at", "passenger_throughput", "wait_time_minutes")).alias("_best"),
        F.collect_set(_fingerprint("terminal", "checkpoint", "lane_id", "wait_time_minutes",
                                   "passenger_throughput", "timestamp")).alias("_versions"),
    )


def merge_reading_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    both = state.unionByName(reading_state(batch))
    return both.groupBy(*READING_KEYS).agg(
        F.max("_best").alias("_best"), F.array_distinct(F.flatten(F.collect_list("_versions"))).alias("_versions")
    )


def readings_current(state: DataFrame) -> DataFrame:
    versions = F.size("_versions").cast("bigint")
    return state.select(
        *READING_KEYS, F.col("_best.wait_time_minutes").alias("wait_time_minutes"),
        F.col("_best.passenger_throughput").alias("passenger_throughput"),
        F.col("_best.received_at").alias("last_received"), versions.alias("versions"),
        (versions > 1).alias("corrected"),
    )


def merge_into(spark: SparkSession, table_path: str | None, batch: DataFrame, kind: str, out_path: str) -> DataFrame:
    """Merge ``batch`` into the state table at ``table_path`` (None when empty) and write it to ``out_path``.

    ``kind`` is ``'bookings'`` or ``'readings'``. The merged state is written
    as a new table, so a failed merge never leaves a half-written current
    table behind; the returned DataFrame reads the written table.
    """
    merge, state_of = (
        (merge_booking_state, booking_state) if kind == "bookings" else (merge_reading_state, reading_state)
    )
    if table_path is None:
        merged = state_of(batch)
    else:
        merged = merge(spark.read.parquet(table_path), batch)
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
