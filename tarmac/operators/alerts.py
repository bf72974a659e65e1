"""Operational alerts and actual-versus-forecast comparisons.

An alert is a row ``(entity…, ts, rule, observed, threshold)``; every rule
fires at or above its threshold. Alerts are data, published to one common
table; delivery channels read that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.times import read_feed_time
from tarmac.operators.common import distinct_except, join_on_keys, key_list
from tarmac.operators.series import hour_of_week_slot

SPIKE_RATIO = 1.5
WAIT_MINUTES = 30
FAILURE_STREAK = 3


def alert_passenger_spike(forecast: DataFrame, baseline: DataFrame, keys: str | Sequence[str] = "counter_id",
                          ratio: float = SPIKE_RATIO, ts: str = "timestamp") -> DataFrame:
    """Future forecast hours reaching ``ratio`` times the normal level of their hour of week."""
    keys = key_list(keys)
    f = forecast.withColumn("slot", hour_of_week_slot(ts))
    b = baseline.where(F.col("mean") > 0).select(*keys, "slot", "mean")
    j = join_on_keys(f, b, keys + ["slot"])
    return j.where(F.col("forecast") >= F.lit(ratio) * F.col("mean")).select(
        *keys, F.col(ts).alias("ts"), F.lit("passenger_spike").alias("rule"),
        (F.col("forecast") / F.col("mean")).alias("observed"), F.lit(ratio).alias("threshold"),
    )


def alert_wait_time(checkpoints: DataFrame, minutes: int = WAIT_MINUTES) -> DataFrame:
    """One alert per distinct reading with a readable time and a wait of ``minutes`` or more."""
    rows = distinct_except(checkpoints)
    return wait_alerts_of(rows, minutes)


def wait_alerts_of(rows: DataFrame, minutes: int = WAIT_MINUTES) -> DataFrame:
    """Wait alerts of readings already reduced to distinct records (shared with the stream)."""
    t = read_feed_time("timestamp")
    return rows.where(t.isNotNull() & (F.col("wait_time_minutes") >= minutes)).select(
        "terminal", "checkpoint", "lane_id", t.alias("ts"), F.lit("wait_time").alias("rule"),
        F.col("wait_time_minutes").alias("observed"), F.lit(minutes).cast("bigint").alias("threshold"),
        "passenger_throughput",
    )


def alert_failure_streaks(runs: DataFrame, failures: int = FAILURE_STREAK) -> DataFrame:
    """One alert per streak of ``failures`` or more consecutive failed runs of a job.

    Runs are ordered by start time, ties by run id; a null status (still
    running) is skipped and any other non-failure ends a streak. A running
    count of non-failures labels each streak, which a grouped aggregate then
    measures. The running count is a two-level prefix sum, so a job with a
    large share of all runs is never one task: a window per (job, UTC day)
    counts within the day, and a window over the one-row-per-job-day totals
    gives each day the count of all earlier days.
    """
    s = F.lower(F.trim("status"))
    done = (
        runs.where(F.col("status").isNotNull() & F.col("job_name").isNotNull() & F.col("started_at").isNotNull())
        .withColumn("_fail", s == "failed")
        .withColumn("_ok", F.when(s == "failed", 0).otherwise(1))
        .withColumn("_day", F.to_date("started_at"))
    )
    in_day = Window.partitionBy("job_name", "_day").orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = done.withColumn("_local", F.sum("_ok").over(in_day))
    earlier = Window.partitionBy("job_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = done.groupBy("job_name", "_day").agg(F.sum("_ok").alias("_n")).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    )
    labelled = join_on_keys(local, days.select("job_name", "_day", "_offset"), ["job_name", "_day"], null_safe=False)
    labelled = labelled.withColumn("_streak", F.col("_offset") + F.col("_local"))
    streaks = labelled.where("_fail").groupBy("job_name", "_streak").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min(F.struct("started_at", "run_id")).alias("_first"),
        F.max(F.struct("started_at", "run_id")).alias("_last"),
    )
    return streaks.where(F.col("failures") >= failures).select(
        "job_name", F.col("_first.run_id").alias("first_run_id"), F.col("_last.run_id").alias("last_run_id"),
        F.col("_first.started_at").alias("streak_start"), F.col("_last.started_at").alias("streak_end"),
        F.col("failures").cast("bigint").alias("failures"), F.lit("failure_streak").alias("rule"),
        F.lit(failures).cast("bigint").alias("threshold"),
    )


def combined_alerts(spikes: DataFrame, waits: DataFrame, streaks: DataFrame) -> DataFrame:
    """All alerts in one table: ``source, entity, ts, rule, observed, threshold``."""
    def part(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    a = spikes.select(
        F.lit("traffic").alias("source"), F.col("counter_id").alias("entity"),
        F.col("ts").cast("timestamp").alias("ts"), "rule",
        F.col("observed").cast("double").alias("observed"), F.col("threshold").cast("double").alias("threshold"),
    )
    b = waits.select(
        F.lit("checkpoint").alias("source"),
        F.concat_ws("|", part("terminal"), part("checkpoint"), part("lane_id")).alias("entity"),
        "ts", "rule", F.col("observed").cast("double").alias("observed"),
        F.col("threshold").cast("double").alias("threshold"),
    )
    c = streaks.select(
        F.lit("job").alias("source"), F.col("job_name").alias("entity"), F.col("streak_start").alias("ts"), "rule",
        F.col("failures").cast("double").alias("observed"), F.col("threshold").cast("double").alias("threshold"),
    )
    return a.unionByName(b).unionByName(c)


def forecast_variance(actuals: DataFrame, forecast: DataFrame, keys: str | Sequence[str] = "counter_id") -> DataFrame:
    """Actual beside forecast on every (key, hour) of either side, with the difference and its percentage."""
    keys = key_list(keys)
    a = actuals.select(*keys, "ds", F.col("y").alias("actual"))
    f = forecast.select(*keys, F.col("timestamp").alias("ds"), "forecast", "lower_bound", "upper_bound")
    j = join_on_keys(a, f, keys + ["ds"], "full")
    variance = F.col("actual") - F.col("forecast")
    return j.select(
        *keys, "ds", "actual", "forecast", "lower_bound", "upper_bound", variance.alias("variance"),
        F.when(F.col("forecast") != 0, F.lit(100.0) * variance / F.col("forecast")).alias("variance_pct"),
    )


def detect_anomalies(actuals: DataFrame, forecast: DataFrame, keys: str | Sequence[str] = "counter_id") -> DataFrame:
    """Actual hours outside their forecast interval, with the direction and distance of the miss."""
    keys = key_list(keys)
    a = actuals.where(F.col("y").isNotNull()).select(*keys, "ds", F.col("y").alias("actual"))
    f = forecast.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()).select(
        *keys, F.col("timestamp").alias("ds"), "forecast", "lower_bound", "upper_bound"
    )
    j = join_on_keys(a, f, keys + ["ds"])
    direction = F.when(F.col("actual") > F.col("upper_bound"), F.lit("above")).when(
        F.col("actual") < F.col("lower_bound"), F.lit("below")
    )
    distance = F.when(direction == "above", F.col("actual") - F.col("upper_bound")).otherwise(
        F.col("lower_bound") - F.col("actual")
    )
    return j.where(direction.isNotNull()).select(
        *keys, "ds", "actual", "forecast", "lower_bound", "upper_bound", direction.alias("direction"),
        distance.alias("distance"),
    )
