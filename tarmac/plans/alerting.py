"""Alert jobs: long waits, job failure streaks, passenger spikes and the common alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import alerts as A
from tarmac.operators.common import join_on_keys
from tarmac.plans.forecasting import passenger_spikes
from tarmac.session import work_dir
from tarmac.sources.sinks import append_table, read_if_exists
from tarmac.sources.tables import Tables


def alert_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per distinct checkpoint reading with a wait of 30 minutes or more."""
    return A.alert_wait_time(Tables(spark, tables_dir).checkpoint_metrics)


def alert_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per streak of three or more consecutive failed runs of a job."""
    return A.alert_failure_streaks(Tables(spark, tables_dir).job_runs)


def combined_alerts(spark: SparkSession, tables_dir: str, alert_table: str | None = None) -> DataFrame:
    """All alerts in one common table; those it lacks are appended to the alert table that delivery channels read."""
    t = Tables(spark, tables_dir)
    alerts = A.combined_alerts(
        passenger_spikes(spark, tables_dir), A.alert_wait_time(t.checkpoint_metrics),
        A.alert_failure_streaks(t.job_runs),
    )
    path = alert_table or work_dir(spark, "alerts")
    sent = read_if_exists(spark, path, alerts.schema)
    # What an alert observed may change by the next run; what it is about does not.
    append_table(alerts if sent is None else join_on_keys(alerts, sent, ["source", "entity", "ts", "rule"], "left_anti"), path)
    return spark.read.schema(alerts.schema).parquet(path)
