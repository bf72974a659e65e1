"""Operational rollups of the feeds: checkpoint load, vehicle traffic, terminal load,
landing delays, feed freshness and completeness.

All of these are grouped aggregates with map-side partial aggregation; the
hot keys of the feeds (one courier company with a third of the bookings, one
tug with a tenth of the movements) therefore never concentrate raw rows in one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import hours_between, read_feed_time
from tarmac.operators.common import distinct_except, join_on_keys
from tarmac.operators.silver import feed_event_times


def _readings(checkpoints: DataFrame) -> DataFrame:
    """Checkpoint readings with a readable time, re-deliveries counted once."""
    return distinct_except(checkpoints).withColumn("_t", read_feed_time("timestamp")).where(F.col("_t").isNotNull())


def checkpoint_hourly_load(checkpoints: DataFrame) -> DataFrame:
    """Per terminal, checkpoint (as sent) and UTC hour: readings, passengers, weighted and longest wait.

    ``mean_wait`` is the passenger-weighted mean over readings with both values,
    NULL when their passengers sum to 0.
    """
    r = _readings(checkpoints)
    both = F.col("wait_time_minutes").isNotNull() & F.col("passenger_throughput").isNotNull()
    weight = F.when(both, F.col("passenger_throughput"))
    return r.groupBy("terminal", "checkpoint", F.date_trunc("hour", "_t").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("passenger_throughput"), F.lit(0)).cast("bigint").alias("passengers"),
        F.sum(F.when(both, F.col("wait_time_minutes") * F.col("passenger_throughput"))).alias("_ww"),
        F.sum(weight).alias("_w"),
        F.max("wait_time_minutes").alias("max_wait"),
    ).select(
        "terminal", "checkpoint", "hour", "readings", "passengers",
        F.when(F.col("_w") != 0, F.col("_ww").cast("double") / F.col("_w").cast("double")).alias("mean_wait"),
        "max_wait",
    )


def terminal_hourly_load(checkpoints: DataFrame, terminals: DataFrame) -> DataFrame:
    """Passengers and longest wait per terminal (as sent) and hour, with terminal attributes."""
    r = _readings(checkpoints)
    load = r.groupBy("terminal", F.date_trunc("hour", "_t").alias("hour")).agg(
        F.coalesce(F.sum("passenger_throughput"), F.lit(0)).cast("bigint").alias("passengers"),
        F.max("wait_time_minutes").alias("max_wait"),
    )
    dim = (terminals.select(F.col("id").alias("_tid"), "name", "total_gates"))
    out = load.join(dim, load["terminal"] == dim["_tid"], "left")
    return out.select(
        "terminal", "hour", "passengers", "max_wait", "name", "total_gates",
        F.try_divide(F.col("passengers").cast("double"), F.when(F.col("total_gates") != 0, F.col("total_gates"))
                     .cast("double")).alias("per_gate"),
        F.col("_tid").isNotNull().alias("known"),
    )


def vehicle_hourly_traffic(bookings: DataFrame) -> DataFrame:
    """Distinct vehicle entries per lot (as sent) and UTC hour, split into drop-offs and pick-ups."""
    status = F.lower(F.trim("status"))
    kind = F.when(status == "dropped_goods", F.lit("drop")).when(status == "pickup_courier", F.lit("pick"))
    rows = bookings.select(
        "lot_id", "booking_id", read_feed_time("entry_time").alias("_t"), kind.alias("_kind")
    ).where(F.col("_t").isNotNull() & F.col("_kind").isNotNull())
    per_booking = rows.select("lot_id", F.date_trunc("hour", "_t").alias("hour"), "booking_id", "_kind").distinct()
    return per_booking.groupBy("lot_id", "hour").agg(
        F.count_distinct("booking_id").alias("vehicles"),
        F.count_if(F.col("_kind") == "drop").alias("drop_offs"),
        F.count_if(F.col("_kind") == "pick").alias("pick_ups"),
    )


def late_record_report(feeds: dict[str, DataFrame], late_hours: float = 2.0) -> DataFrame:
    """Per feed and UTC event date: records, records landing over ``late_hours`` late, worst lateness."""
    times = None
    for feed, df in feeds.items():
        part = feed_event_times(df, feed)
        times = part if times is None else times.unionByName(part)
    lateness = hours_between(F.col("received_at"), F.col("event_time"))
    return times.groupBy("feed", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lateness > F.lit(late_hours)).alias("late_records"),
        F.max(lateness).alias("max_lateness_hours"),
    )


def feed_freshness(feeds: dict[str, DataFrame], as_of: Column, max_hours_stale: float = 24.0) -> DataFrame:
    """Per feed: newest readable event, newest landing, event age at ``as_of`` and freshness; a feed without records is not fresh."""
    agg = reduce(DataFrame.unionByName, [
        feed_event_times(df, feed).agg(
            F.lit(feed).alias("feed"), F.max("event_time").alias("newest_event"), F.max("received_at").alias("newest_received"))
        for feed, df in feeds.items()
    ])
    age = hours_between(as_of, F.col("newest_event"))
    return agg.select(
        "feed", "newest_event", "newest_received", age.alias("event_age_hours"),
        F.coalesce(age <= F.lit(max_hours_stale), F.lit(False)).alias("is_fresh"),
    )


def feed_completeness(checkpoints: DataFrame) -> DataFrame:
    """Per lane: expected, present and missing hourly readings between its first and last reading."""
    t = read_feed_time("timestamp")
    rows = checkpoints.select("lane_id", F.date_trunc("hour", t).alias("_h"))
    per_hour = rows.where(F.col("_h").isNotNull()).groupBy("lane_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
    lanes = per_hour.groupBy("lane_id").agg(
        F.min("_h").alias("first_hour"), F.max("_h").alias("last_hour"),
        F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("present_hours"),
    )
    all_lanes = checkpoints.select("lane_id").distinct()
    out = join_on_keys(all_lanes, lanes, ["lane_id"], "left")
    expected = ((F.unix_micros("last_hour") - F.unix_micros("first_hour")) / F.lit(3_600e6)).cast("bigint") + 1
    return out.select(
        "lane_id", "first_hour", "last_hour",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        expected.alias("expected_hours"),
        F.col("present_hours").cast("bigint").alias("present_hours"),
        (expected - F.col("present_hours")).alias("missing_hours"),
        (F.col("present_hours") / expected).alias("completeness"),
    )
