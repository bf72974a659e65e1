"""Operational rollups, movement tracking, dimension joins and current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import current as C
from tarmac.operators import dimensions as D
from tarmac.operators import movements as M
from tarmac.operators import rollups as R
from tarmac.operators import series as S
from tarmac.session import work_dir
from tarmac.sources.tables import Tables


def traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return S.hourly_series(Tables(spark, tables_dir).traffic_history, "counter_id", "timestamp", "passenger_count", partitions=partitions)


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly passenger series per counter from the warehouse history."""
    return traffic_series(spark, tables_dir)


def seasonal_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal level per counter and UTC hour of week (Monday 0)."""
    return S.seasonal_baseline(traffic_series(spark, tables_dir), "counter_id")


def recent_traffic_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counter's last 48 hours against its usual level for that hour of day."""
    return S.recent_vs_baseline(traffic_series(spark, tables_dir), "counter_id", 48)


def checkpoint_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, weighted mean wait and longest wait per terminal, checkpoint and hour."""
    return R.checkpoint_hourly_load(Tables(spark, tables_dir).checkpoint_metrics)


def terminal_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per terminal and hour with terminal name, gates and passengers per gate."""
    t = Tables(spark, tables_dir)
    return R.terminal_hourly_load(t.checkpoint_metrics, t.terminals)


def vehicle_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle entries per cargo lot and hour, split into drop-offs and pick-ups."""
    return R.vehicle_hourly_traffic(Tables(spark, tables_dir).vendor_bookings)


def daily_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, departures and incomplete movements per US Eastern day."""
    return M.daily_flight_counts(Tables(spark, tables_dir).flight_movements)


def movement_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement's stages with the next stage and the minutes until it."""
    return M.movement_stages(Tables(spark, tables_dir).flight_movements)


def stage_duration_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean and longest minutes between consecutive stages per transition."""
    return M.stage_duration_daily(Tables(spark, tables_dir).flight_movements)


def scheduled_vs_actual_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights planned per day and direction against movements seen within six hours."""
    t = Tables(spark, tables_dir)
    return M.scheduled_vs_actual(t.flight_schedule, t.flight_movements)


def flight_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late flights ran per service date, terminal and direction."""
    t = Tables(spark, tables_dir)
    return M.flight_punctuality(t.flight_schedule, t.flight_movements)


def tug_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tows and busy minutes of each tug per US Eastern day."""
    return M.tug_utilisation(Tables(spark, tables_dir).flight_movements)


def enrich_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint readings with terminal and checkpoint attributes; unknown ids kept and flagged."""
    t = Tables(spark, tables_dir)
    return D.enrich_dimensions(t.checkpoint_metrics, t.terminals, t.checkpoints)


def unknown_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal and checkpoint values of the feed that the dimensions lack."""
    t = Tables(spark, tables_dir)
    return D.unknown_dimension_ids(t.checkpoint_metrics, t.terminals, t.checkpoints)


def wait_vs_typical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weighted mean waits against each checkpoint's typical wait."""
    t = Tables(spark, tables_dir)
    return D.wait_vs_typical(R.checkpoint_hourly_load(t.checkpoint_metrics), t.checkpoints)


def booking_current_status(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Merge the landed bookings into the current bookings table (latest received status wins)."""
    batch = Tables(spark, tables_dir).vendor_bookings
    merged = C.merge_into(spark, table_path, batch, "bookings", out_path or work_dir(spark, "bookings-current"))
    return C.booking_current(merged)


def checkpoint_readings_current(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                                out_path: str | None = None) -> DataFrame:
    """Merge the landed readings into the current readings table (latest received reading wins)."""
    batch = Tables(spark, tables_dir).checkpoint_metrics
    merged = C.merge_into(spark, table_path, batch, "readings", out_path or work_dir(spark, "readings-current"))
    return C.readings_current(merged)
