"""Reports for people who run the airport and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import current as C
from tarmac.operators import reports as R
from tarmac.operators import series as S
from tarmac.plans.operations import traffic_series
from tarmac.session import apply_settings
from tarmac.sources.tables import Tables


def daily_operations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, seats, passengers, peak hour and checkpoint waits per terminal and day, scheduled days included."""
    t = Tables(spark, tables_dir)
    readings = C.readings_current(C.reading_state(t.checkpoint_metrics))
    return R.daily_operations(t.terminals, t.flight_schedule, t.traffic_history, readings)


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published checkpoint hours to reissue, as readings landed late or were corrected."""
    t = Tables(spark, tables_dir)
    return R.restatements(t.checkpoint_metrics, t.checkpoint_lanes)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that each feed really sends, and whether it is meant to."""
    apply_settings(spark)
    return R.schema_drift(Tables(spark, tables_dir).feed_responses)


def repaired_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly history with impossible, outlying and missing counts replaced, and every change labelled."""
    return S.repaired_series(traffic_series(spark, tables_dir))
