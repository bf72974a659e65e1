"""Jobs that watch the other jobs: outages to fetch again, cadence, stored models, past forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import monitoring as W
from tarmac.operators.silver import run_clock
from tarmac.plans import REFERENCE_CLOCK
from tarmac.plans.operations import traffic_series
from tarmac.session import apply_settings
from tarmac.sources.tables import Tables


def feed_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time ranges to fetch again per feed after outages."""
    apply_settings(spark)
    return W.feed_backfill_plan(Tables(spark, tables_dir).feed_responses)


def job_cadence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled jobs against their hourly cadence."""
    return W.job_cadence_report(Tables(spark, tables_dir).job_runs)


def model_registry(spark: SparkSession, tables_dir: str, as_of: str | None = REFERENCE_CLOCK) -> DataFrame:
    """Stored forecast models with their span and age, and which one is in force."""
    return W.model_registry(Tables(spark, tables_dir).forecast_models, run_clock(as_of))


def forecast_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the published forecasts were, per counter and horizon."""
    return W.forecast_accuracy(Tables(spark, tables_dir).forecast_fact, traffic_series(spark, tables_dir))
