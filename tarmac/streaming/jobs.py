"""Streaming silver ingestion, wait-time alerts, hourly checkpoint totals and the flight board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.times import read_feed_time
from tarmac.operators import silver
from tarmac.operators.alerts import WAIT_MINUTES, wait_alerts_of
from tarmac.operators.movements import gate_of, movement_events, stage_of
from tarmac.sources import schemas
from tarmac.sources.sinks import read_if_exists

FEED_SCHEMAS = {
    "movements": schemas.FLIGHT_MOVEMENTS,
    "bookings": schemas.VENDOR_BOOKINGS,
    "checkpoints": schemas.CHECKPOINT_METRICS,
}
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of records, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def _use_state_store(spark: SparkSession) -> None:
    """Keep state in RocksDB, without a lookup before each write that only serves to count its rows."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _run(df: DataFrame, out_dir: str, checkpoint: str, mode: str = "append", timeout_s: float | None = None):
    query = (
        df.writeStream.format("parquet").outputMode(mode)
        .option("path", out_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_silver_ingest(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint: str,
                         feed: str = "movements", fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Apply the feed's silver transform to newly landed records and append them to its silver table.

    ``ingestion_timestamp`` is the clock of the micro-batch that processed
    the record. Progress lives in ``checkpoint``; the file sink's commit log
    makes a retried batch replace, not duplicate, its output.
    """
    src = landed_stream(spark, landing_dir, FEED_SCHEMAS[feed], fmt, max_files_per_trigger)
    return _run(silver.SILVER_TRANSFORMS[feed](src, None), silver_dir, checkpoint)


def stream_silver_ingest_all(spark: SparkSession, landing_root: str, silver_root: str, checkpoint_root: str,
                             fmt: str = "parquet") -> None:
    """Keep all three silver tables current from ``<landing_root>/<feed>`` folders."""
    for feed in FEED_SCHEMAS:
        stream_silver_ingest(
            spark, f"{landing_root}/{feed}", f"{silver_root}/{feed}", f"{checkpoint_root}/{feed}", feed, fmt
        )


def _alert_candidates(src: DataFrame, minutes: int) -> DataFrame:
    cols = [c for c in src.columns if c != "received_at"]
    return src.where(read_feed_time("timestamp").isNotNull() & (F.col("wait_time_minutes") >= minutes)).select(*cols)


def stream_wait_alerts(spark: SparkSession, landing_dir: str, alert_dir: str, checkpoint: str,
                       minutes: int = WAIT_MINUTES, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Raise each wait alert once as checkpoint readings land, however late a re-delivery comes.

    Readings are filtered to alert candidates first, so the de-duplication
    state (kept in RocksDB under the checkpoint) holds only alerting records,
    not the whole feed.
    """
    _use_state_store(spark)
    src = landed_stream(spark, landing_dir, schemas.CHECKPOINT_METRICS, fmt, max_files_per_trigger)
    candidates = _alert_candidates(src, minutes)
    unique = candidates.dropDuplicates(candidates.columns)
    return _run(wait_alerts_of(unique, minutes), alert_dir, checkpoint)


def stream_hourly_series(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         lateness: str = "2 hours", fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """Hourly passengers and readings per terminal and checkpoint, each closed hour appended once.

    Records more than ``lateness`` behind the newest event time seen may be
    dropped; re-deliveries within the watermark count once.
    """
    _use_state_store(spark)
    src = landed_stream(spark, landing_dir, schemas.CHECKPOINT_METRICS, fmt, max_files_per_trigger)
    cols = [c for c in src.columns if c != "received_at"]
    timed = src.withColumn("_t", read_feed_time("timestamp")).where(F.col("_t").isNotNull()).select(*cols, "_t")
    unique = timed.withWatermark("_t", lateness).dropDuplicatesWithinWatermark(cols)
    hourly = unique.groupBy(F.window("_t", "1 hour").alias("_w"), "terminal", "checkpoint").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("passenger_throughput"), F.lit(0)).cast("bigint").alias("passengers"),
    )
    out = hourly.select("terminal", "checkpoint", F.col("_w.start").alias("hour"), "readings", "passengers")
    return _run(out, out_dir, checkpoint)


def _last_seen(events: DataFrame) -> DataFrame:
    """One row per flight: its latest event, ties by landing time, status and vehicle."""
    latest = F.max(F.struct("event_timestamp", "received_at", "status", "vehicle_id"))
    return events.groupBy("flight_id").agg(latest.alias("_last")).select("flight_id", "_last.*")


def stream_flight_board(spark: SparkSession, landing_dir: str, board_dir: str, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None):
    """Update the board of where each flight was last seen as movement records land.

    The board has one row per flight number. Each batch merges its latest events into
    the version before it and writes a version of its own, so a repeated batch gives
    the same board and readers never see half of one. Newer events always win, however
    late the others land.
    """
    versions = T.StructType([T.StructField("version", T.LongType())])

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = _last_seen(movement_events(batch, "vehicle_id", "received_at"))
        done = read_if_exists(session, f"{board_dir}/versions", versions)
        before = None if done is None else done.where(F.col("version") < batch_id).agg(F.max("version")).first()[0]
        if before is not None:
            seen = _last_seen(seen.unionByName(session.read.schema(seen.schema).parquet(f"{board_dir}/board-{before}")))
        seen.write.mode("overwrite").parquet(f"{board_dir}/board-{batch_id}")
        session.createDataFrame([(batch_id,)], versions).write.mode("append").parquet(f"{board_dir}/versions")

    src = landed_stream(spark, landing_dir, schemas.FLIGHT_MOVEMENTS, fmt, max_files_per_trigger)
    query = src.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_flight_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The latest complete board: each flight's last stage, gate, tug and time."""
    version = spark.read.parquet(f"{board_dir}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{board_dir}/board-{version}").select(
        "flight_id", stage_of(F.col("status")).alias("stage"), gate_of(F.col("status")).alias("gate"), "vehicle_id", "event_timestamp", "received_at")


def read_sink(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A streaming file sink read back through its commit log (only committed files)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
