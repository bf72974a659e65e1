"""Planning jobs: staff and space for the hours that the forecasts cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import current as C
from tarmac.operators import planning as P
from tarmac.operators.silver import run_clock
from tarmac.plans import REFERENCE_CLOCK
from tarmac.session import checkpoint_dir
from tarmac.sources.tables import Tables


def staffing_needs(spark: SparkSession, tables_dir: str, as_of: str | None = REFERENCE_CLOCK) -> DataFrame:
    """Lanes that each checkpoint must open in each of the next 72 hours."""
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    readings = C.readings_current(C.reading_state(t.checkpoint_metrics))
    return P.staffing_needs(P.checkpoint_passengers(readings, t.checkpoint_lanes).checkpoint(), t.checkpoint_lanes, run_clock(as_of))


def curbside_load(spark: SparkSession, tables_dir: str, as_of: str | None = REFERENCE_CLOCK) -> DataFrame:
    """Vehicles expected per cargo lot in each of the next 72 hours."""
    checkpoint_dir(spark)
    bookings = C.booking_current(C.booking_state(Tables(spark, tables_dir).vendor_bookings))
    return P.curbside_load(P.curbside_entries(bookings).checkpoint(), run_clock(as_of))


def staff_utilization_forecast(spark: SparkSession, tables_dir: str, as_of: str | None = REFERENCE_CLOCK) -> DataFrame:
    """How much of its lanes' capacity each checkpoint uses per hour, past and next 72 hours."""
    checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    readings = C.readings_current(C.reading_state(t.checkpoint_metrics))
    return P.staff_utilisation_forecast(P.staff_utilisation(readings, t.checkpoint_lanes).checkpoint(), run_clock(as_of))
