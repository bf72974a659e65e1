"""Declared schemas of every table the jobs read or write.

Feeds are read with these schemas rather than inferred ones, so that a batch
with a missing field or a different column order still lands with the same
types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze feeds, as sent, plus the landing time.
FLIGHT_MOVEMENTS = _schema(
    ("flight_id", S), ("vehicle_id", S), ("status", S), ("timestamp", S), ("received_at", TS)
)
VENDOR_BOOKINGS = _schema(
    ("booking_id", S), ("vendor", S), ("lot_id", S), ("entry_time", S), ("status", S), ("received_at", TS)
)
CHECKPOINT_METRICS = _schema(
    ("terminal", S), ("checkpoint", S), ("lane_id", S), ("wait_time_minutes", L),
    ("passenger_throughput", L), ("timestamp", S), ("received_at", TS),
)

# Feed records without the landing time: the shape of one JSON payload element.
FEED_RECORD_FIELDS = {
    "movements": FLIGHT_MOVEMENTS.fieldNames()[:-1],
    "bookings": VENDOR_BOOKINGS.fieldNames()[:-1],
    "checkpoints": CHECKPOINT_METRICS.fieldNames()[:-1],
}

FEED_RESPONSES = _schema(
    ("response_id", L), ("feed", S), ("requested_at", TS), ("http_status", I), ("payload", S)
)
TRAFFIC_HISTORY = _schema(("counter_id", S), ("terminal", S), ("timestamp", NTZ), ("passenger_count", L))
FLIGHT_SCHEDULE = _schema(
    ("schedule_id", L), ("flight_id", S), ("service_date", DATE), ("direction", S), ("terminal", S),
    ("scheduled_time", TS), ("seats", I), ("status", S),
)
JOB_RUNS = _schema(
    ("run_id", L), ("job_name", S), ("attempt", I), ("started_at", TS), ("ended_at", TS),
    ("status", S), ("error_message", S),
)
CHECKPOINT_LANES = _schema(("lane_id", S), ("terminal", S), ("checkpoint", S), ("passengers_per_hour", L))
FORECAST_FACT = _schema(
    ("run_ts", TS), ("counter_id", S), ("timestamp", NTZ), ("forecast", D), ("lower_bound", D), ("upper_bound", D)
)
FORECAST_MODELS = _schema(
    ("model_id", L), ("counter_id", S), ("trained_at", TS), ("status", S), ("n_rows", L),
    ("first_ds", NTZ), ("last_ds", NTZ), ("sigma", D),
)
TERMINALS = _schema(("id", S), ("name", S), ("total_gates", L))
CHECKPOINTS = _schema(("id", S), ("type", S), ("typical_wait_time_minutes", L))
HOLIDAYS = _schema(("holiday_date", DATE), ("holiday", S))

TABLES: dict[str, T.StructType] = {
    "flight_movements": FLIGHT_MOVEMENTS,
    "vendor_bookings": VENDOR_BOOKINGS,
    "checkpoint_metrics": CHECKPOINT_METRICS,
    "feed_responses": FEED_RESPONSES,
    "traffic_history": TRAFFIC_HISTORY,
    "flight_schedule": FLIGHT_SCHEDULE,
    "job_runs": JOB_RUNS,
    "checkpoint_lanes": CHECKPOINT_LANES,
    "forecast_fact": FORECAST_FACT,
    "forecast_models": FORECAST_MODELS,
    "terminals": TERMINALS,
    "checkpoints": CHECKPOINTS,
    "holidays": HOLIDAYS,
}

# Silver tables.
SILVER_FLIGHT_MOVEMENTS = _schema(
    ("flight_id", S), ("vehicle_id", S), ("status", S), ("event_timestamp", TS),
    ("received_at", TS), ("ingestion_timestamp", TS),
)
SILVER_VENDOR_LOGISTICS = _schema(
    ("booking_id", S), ("vendor", S), ("lot_id", S), ("entry_time", TS), ("status", S),
    ("received_at", TS), ("ingestion_timestamp", TS),
)
SILVER_SECURITY_METRICS = _schema(
    ("terminal", S), ("checkpoint", S), ("lane_id", S), ("wait_time_minutes", L),
    ("passenger_throughput", L), ("recorded_timestamp", TS), ("received_at", TS),
    ("ingestion_timestamp", TS),
)

# A forecast as the output checks and exports expect it.
FORECAST = _schema(
    ("counter_id", S), ("timestamp", NTZ), ("forecast", D), ("lower_bound", D), ("upper_bound", D)
)
