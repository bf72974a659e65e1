"""Reports across feeds: the daily picture per terminal, changed figures, and what the feeds really send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.payload import is_json, parsed_payload, payload_elements
from tarmac.functions.times import local_date, read_feed_time

#: The members each feed is meant to send, with their JSON types.
DECLARED_MEMBERS = {
    "movements": {"flight_id": "string", "vehicle_id": "string", "status": "string", "timestamp": "string"},
    "bookings": {"booking_id": "string", "vendor": "string", "lot_id": "string", "entry_time": "string", "status": "string"},
    "checkpoints": {"terminal": "string", "checkpoint": "string", "timestamp": "string", "wait_time_minutes": "number", "passenger_throughput": "number"},
}


def daily_operations(terminals: DataFrame, schedule: DataFrame, history: DataFrame, readings: DataFrame, long_wait: int = 30) -> DataFrame:
    """Flights, seats, passengers and checkpoint waits per terminal and US Eastern day.

    ``readings`` has one current reading per lane and time. Each source is reduced to a
    row per terminal and day before they are put together, so a day that only one of
    them knows is there too. Rows of unlisted terminals, or without a time, are left out.
    """

    def daily(rows: DataFrame, *values: Column) -> DataFrame:
        return rows.where("local_date is not null").groupBy("place", "local_date").agg(*values)

    place = F.lower(F.trim("terminal")).alias("place")
    flies = F.coalesce(F.col("status") != "cancelled", F.lit(True))
    flights = daily(
        schedule.select(place, local_date("scheduled_time").alias("local_date"), "direction", "seats", flies.alias("flies")),
        F.count_if(F.col("flies") & (F.col("direction") == "arrival")).alias("arrivals"), F.count_if(F.col("flies") & (F.col("direction") == "departure")).alias("departures"),
        F.count_if(~F.col("flies")).alias("cancelled"), F.sum(F.when(F.col("flies"), F.col("seats"))).alias("seats"))

    counts = history.where("timestamp is not null").distinct()
    hours = counts.groupBy("counter_id", place, F.date_trunc("hour", F.col("timestamp").cast("timestamp")).alias("hour")).agg(F.avg("passenger_count").alias("y"))
    hours = hours.groupBy("place", "hour").agg(F.sum("y").alias("y")).withColumn("local_date", local_date("hour"))
    busiest = F.max(F.when(F.col("y").isNotNull(), F.struct("y", (-F.unix_seconds("hour")).alias("earliest"), "hour")))
    passengers = daily(hours, F.sum("y").alias("passengers"), busiest["hour"].alias("peak_hour"))

    waits = daily(
        readings.select(place, local_date("recorded_timestamp").alias("local_date"), "wait_time_minutes"),
        F.avg("wait_time_minutes").alias("mean_wait"), F.count_if(F.col("wait_time_minutes") >= long_wait).alias("long_waits"))

    days = flights.unionByName(passengers, True).unionByName(waits, True)
    days = days.groupBy("place", "local_date").agg(*(F.max(c).alias(c) for c in days.columns if c not in ("place", "local_date")))

    def counted(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return days.join(terminals.select("id", "name"), F.col("place") == F.lower(F.trim("id"))).select(
        F.col("id").alias("terminal"), "local_date", "name", counted("arrivals"), counted("departures"), counted("cancelled"),
        F.col("seats").cast("bigint").alias("seats"), "passengers", "peak_hour", "mean_wait", counted("long_waits"))


def restatements(metrics: DataFrame, lanes: DataFrame, publish_after_hours: int = 2) -> DataFrame:
    """Checkpoint hours whose passengers have changed since they were published.

    An hour is published ``publish_after_hours`` after it ends, from what had been received
    by then. Both figures come from one aggregate per lane and time, so re-sent readings,
    however many, are reduced before anything is joined.
    """
    rows = metrics.select("lane_id", read_feed_time("timestamp").alias("time"), "received_at", "passenger_throughput").where("time is not null")
    hour = F.date_trunc("hour", "time")
    version = F.struct("received_at", "passenger_throughput")
    in_time = F.col("received_at") <= hour + F.make_dt_interval(hours=F.lit(1 + publish_after_hours))
    readings = rows.groupBy("lane_id", "time").agg(F.max(version).alias("now"), F.max(F.when(in_time, version)).alias("then"))
    now, then = F.col("now.passenger_throughput"), F.col("then.passenger_throughput")
    late = F.col("then").isNull()
    hours = readings.join(lanes.select("lane_id", "terminal", "checkpoint"), "lane_id").groupBy("terminal", "checkpoint", hour.alias("hour")).agg(
        F.sum(then).alias("published_passengers"), F.sum(now).alias("current_passengers"),
        F.count_if(late).alias("late_readings"), F.count_if(~late & ~now.eqNullSafe(then)).alias("corrected_readings"))
    changed = ~F.col("published_passengers").eqNullSafe(F.col("current_passengers"))
    return hours.where(changed).select(
        "terminal", "checkpoint", "hour", "published_passengers", "current_passengers",
        (F.col("current_passengers") - F.col("published_passengers")).alias("change"), "late_readings", "corrected_readings")


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    names = F.create_map(*(F.lit(x) for pair in named.items() for x in pair))
    return F.coalesce(F.try_element_at(names, kind), F.lit("number"))


def schema_drift(responses: DataFrame) -> DataFrame:
    """Members and JSON types that each feed's records really have, how often and since when.

    Records are the objects in the payloads of successful responses; a payload that isn't
    one well-formed JSON array has none. A record may name a member twice, with two types.
    """
    # As text an element keeps members named twice; as a variant it tells objects from text that looks like one.
    elements = F.arrays_zip(F.from_json("payload", "array<string>").alias("text"), payload_elements(parsed_payload("payload")).alias("value"))
    records = responses.where((F.col("http_status") == 200) & is_json("payload")).select("feed", "requested_at", F.explode(elements).alias("record"))
    records = records.where(F.schema_of_variant("record.value").startswith("OBJECT"))
    entries = F.map_entries(F.from_json("record.text", "map<string,variant>"))
    members = F.array_distinct(F.transform(entries, lambda m: F.struct(m["key"].alias("field"), _json_type(m["value"]).alias("json_type"))))
    # One entry without a name stands for the record itself, so one pass counts members and records.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    found = records.select("feed", "requested_at", F.inline(F.concat(itself, members))).groupBy("feed", "field", "json_type").agg(
        F.count("*").alias("records"), F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"))
    all_records = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("feed"))
    meant = F.array(*(F.struct(F.lit(feed).alias("feed"), F.lit(field).alias("field"), F.lit(kind).alias("json_type")) for feed, fields in DECLARED_MEMBERS.items() for field, kind in fields.items()))
    return found.withColumn("share", F.col("records") / all_records).where("field is not null").select(
        "feed", "field", "json_type", "records", "share", "first_seen", "last_seen", F.array_contains(meant, F.struct("feed", "field", "json_type")).alias("declared"))
