"""Watching the jobs themselves: feed outages, job cadence, stored models and past forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.payload import is_record_array
from tarmac.functions.times import hours_between, minutes_between

HORIZON_HOURS = {"short": 24, "medium": 72, "long": 168}


def _hours_from_to(first: Column, last: Column) -> Column:
    """Hours from one hour to another, both included."""
    return (F.round(hours_between(last, first)) + 1).cast("bigint")


def feed_backfill_plan(responses: DataFrame) -> DataFrame:
    """Stretches of hours to fetch again: those in which a feed brought no usable response.

    Usable are status 204, and 200 with a JSON array. Stretches are found from the gaps
    between usable hours, so hours without any request count too. All windows are over
    one row per feed and hour.
    """
    usable = (F.col("http_status") == 204) | ((F.col("http_status") == 200) & is_record_array("payload"))
    hours = responses.select("feed", "response_id", "requested_at", "http_status", F.coalesce(usable, F.lit(False)).alias("usable"))
    hours = hours.groupBy("feed", F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.bool_or("usable").alias("usable"), F.count("*").alias("attempts"), F.max(F.struct("requested_at", "response_id", "http_status")).alias("latest"))
    so_far = Window.partitionBy("feed").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed = ~F.col("usable")
    stretches = hours.withColumn("after", F.max(F.when(F.col("usable"), F.col("hour"))).over(so_far)).groupBy("feed", "after").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"),
        F.coalesce(F.sum(F.when(failed, F.col("attempts"))), F.lit(0)).alias("attempts"), F.max(F.when(failed, F.col("latest")))["http_status"].alias("last_status"))
    hour = F.expr("interval 1 hour")
    until = F.lead("after").over(Window.partitionBy("feed").orderBy("first"))
    stretches = stretches.withColumns({"from_hour": F.coalesce(F.col("after") + hour, "first"), "to_hour": F.coalesce(until - hour, "last")})
    return stretches.where("from_hour <= to_hour").select("feed", "from_hour", "to_hour", _hours_from_to(F.col("from_hour"), F.col("to_hour")).alias("hours"), "attempts", "last_status")


def job_cadence_report(runs: DataFrame, late_after_minutes: int = 30) -> DataFrame:
    """Per job the hours that succeeded, failed or were missed, and how long runs take.

    A job is expected once an hour. An hour succeeds with one successful run, retries
    included, and is late if the first such run ends over ``late_after_minutes`` past it.
    """
    succeeded = F.coalesce(F.lower(F.trim("status")) == "succeeded", F.lit(False))
    hours = runs.groupBy("job_name", F.date_trunc("hour", "started_at").alias("hour")).agg(
        F.bool_or(succeeded).alias("succeeded"), F.min(F.when(succeeded, F.col("ended_at"))).alias("done"))
    late = F.coalesce(minutes_between(F.col("done"), F.col("hour")) > late_after_minutes, F.lit(False))
    by_job = hours.groupBy("job_name").agg(
        _hours_from_to(F.min("hour"), F.max("hour")).alias("hours"), F.count_if("succeeded").alias("succeeded_hours"),
        F.count_if(~F.col("succeeded")).alias("failed_hours"), F.count_if(late).alias("late_hours"))
    minutes = minutes_between(F.col("ended_at"), F.col("started_at"))
    times = runs.groupBy(F.col("job_name").alias("job")).agg(F.median(minutes).alias("median_minutes"), F.max(minutes).alias("max_minutes"))
    missed = F.col("hours") - F.col("succeeded_hours") - F.col("failed_hours")
    return by_job.join(times, F.col("job_name").eqNullSafe(F.col("job"))).select(
        "job_name", "hours", "succeeded_hours", "failed_hours", missed.alias("missed_hours"), "late_hours", "median_minutes", "max_minutes")


def model_registry(models: DataFrame, clock: Column) -> DataFrame:
    """Every stored model with its span and age, and whether it is its counter's latest good one."""
    good = models.where("status = 'ok' and trained_at is not null and counter_id is not null")
    latest = good.groupBy("counter_id").agg(F.max(F.struct("trained_at", "model_id"))["model_id"].alias("model_id")).select("model_id", F.lit(True).alias("latest"))
    span = (F.unix_seconds(F.col("last_ds").cast("timestamp")) - F.unix_seconds(F.col("first_ds").cast("timestamp"))) / 3600 + 1
    return models.join(latest, "model_id", "left").select(
        "model_id", "counter_id", "status", "trained_at", "first_ds", "last_ds", span.cast("bigint").alias("span_hours"), "n_rows", "sigma",
        hours_between(clock, F.col("trained_at")).alias("age_hours"), F.coalesce("latest", F.lit(False)).alias("in_force"))


def forecast_accuracy(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Error and interval coverage of stored forecasts per counter and horizon, against the counts that came later.

    ``series`` has (counter_id, ds, y). Horizons nest: each takes all leads up to its
    own. Rows for a run's past are ignored, and rows written twice count once.
    """

    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    lead = hours_between(F.col("timestamp").cast("timestamp"), F.col("run_ts"))
    horizons = F.array(*(F.when(F.col("lead") <= hours, F.lit(name)) for name, hours in HORIZON_HOURS.items()))
    rows = forecasts.distinct().withColumn("lead", lead).where(f"lead > 0 and lead <= {max(HORIZON_HOURS.values())}")
    actual = series.select(F.col("counter_id").alias("counter"), "ds", known("y").alias("y"))
    rows = rows.join(actual, (F.col("counter_id") == F.col("counter")) & (F.date_trunc("hour", "timestamp").cast("timestamp_ntz") == F.col("ds")), "left")
    missed = F.col("y") - known("forecast")
    inside = (F.col("y") >= known("lower_bound")) & (F.col("y") <= known("upper_bound"))
    both = F.col("y").isNotNull() & known("lower_bound").isNotNull() & known("upper_bound").isNotNull()
    rows = rows.select("counter_id", "run_ts", missed.alias("missed"), F.when(both, inside.cast("double")).alias("inside"), F.explode(F.array_compact(horizons)).alias("horizon"))
    return rows.groupBy("counter_id", "horizon").agg(
        F.count_distinct(F.when(F.col("missed").isNotNull(), F.col("run_ts"))).alias("runs"), F.count("missed").alias("scored"),
        F.avg(F.abs("missed")).alias("mae"), F.median(F.abs("missed")).alias("median_error"), F.avg("missed").alias("bias"), F.avg("inside").alias("coverage"))
