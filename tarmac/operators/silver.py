"""Bronze-to-silver transforms of the three feeds.

Each transform is one projection: values are copied as sent, the feed's time
text is read into a ``TIMESTAMP`` and the run's clock is stamped on every row.
Silver tables are plain appends, so repeated and re-sent records stay; the
``*_current`` operators in :mod:`tarmac.operators.current` merge them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import is_blank, read_feed_time

# Which column holds each feed's event time and which identifies a record.
FEED_TIME_COLUMN = {"movements": "timestamp", "bookings": "entry_time", "checkpoints": "timestamp"}
FEED_RECORD_KEY = {"movements": "flight_id", "bookings": "booking_id", "checkpoints": "lane_id"}


def run_clock(as_of: dt.datetime | str | None) -> Column:
    """The run's clock: a fixed instant when given, else the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return read_feed_time(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def silver_flight_movements(bronze: DataFrame, as_of=None) -> DataFrame:
    """Movement records with ``event_timestamp`` read from ``timestamp``, which is dropped."""
    return bronze.select(
        "flight_id", "vehicle_id", "status",
        read_feed_time("timestamp").alias("event_timestamp"),
        "received_at",
        run_clock(as_of).alias("ingestion_timestamp"),
    )


def silver_vendor_logistics(bronze: DataFrame, as_of=None) -> DataFrame:
    """Booking records with ``entry_time`` read in place."""
    return bronze.select(
        "booking_id", "vendor", "lot_id",
        read_feed_time("entry_time").alias("entry_time"),
        "status", "received_at",
        run_clock(as_of).alias("ingestion_timestamp"),
    )


def silver_security_metrics(bronze: DataFrame, as_of=None) -> DataFrame:
    """Checkpoint readings with ``recorded_timestamp`` read from ``timestamp``, which is dropped."""
    return bronze.select(
        "terminal", "checkpoint", "lane_id", "wait_time_minutes", "passenger_throughput",
        read_feed_time("timestamp").alias("recorded_timestamp"),
        "received_at",
        run_clock(as_of).alias("ingestion_timestamp"),
    )


SILVER_TRANSFORMS = {
    "movements": silver_flight_movements,
    "bookings": silver_vendor_logistics,
    "checkpoints": silver_security_metrics,
}


def quarantined_records(bronze: DataFrame, feed: str) -> DataFrame:
    """Records of one feed whose event time reads as NULL, with the reason.

    ``missing_time`` when the text is null or blank, ``bad_time`` otherwise.
    """
    raw = F.col(FEED_TIME_COLUMN[feed])
    return bronze.where(read_feed_time(raw).isNull()).select(
        F.lit(feed).alias("feed"),
        F.col(FEED_RECORD_KEY[feed]).alias("record_key"),
        raw.alias("raw_time"),
        F.when(is_blank(raw), F.lit("missing_time")).otherwise(F.lit("bad_time")).alias("reason"),
        "received_at",
    )


def feed_event_times(bronze: DataFrame, feed: str) -> DataFrame:
    """``(feed, event_time, received_at)`` of every record of one feed."""
    return bronze.select(
        F.lit(feed).alias("feed"),
        read_feed_time(FEED_TIME_COLUMN[feed]).alias("event_time"),
        "received_at",
    )
