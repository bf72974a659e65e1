"""Hourly series: loading history, preparing it, filling gaps, baselines.

An hourly series is a long table ``(keys…, ds, y)`` with one row per hour
from a series' first to its last hour. Gap hours are rows too, so checks and
forecasts see the real calendar. Each known hour fills the gap up to the next one,
so rows stay with their series, and Spark knows from the known hours how much a task gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.common import key_list


def history_since(history: DataFrame, start, ts: str = "timestamp",
                  columns: Sequence[str] = ("counter_id", "timestamp", "passenger_count")) -> DataFrame:
    """Rows at or after ``start`` (inclusive), keeping ``columns``; the filter reaches the scan."""
    return history.where(F.col(ts) >= F.lit(start)).select(*columns)


def prepare_series(df: DataFrame, datetime_col: str, metric_col: str) -> DataFrame:
    """Rename the time and metric columns to ``ds`` and ``y``; nothing else changes."""
    return df.withColumnsRenamed({datetime_col: "ds", metric_col: "y"})


def hour_grid(bounds: DataFrame, keys: Sequence[str], first: str = "first_ds", last: str = "last_ds",
              step: str = "INTERVAL 1 HOUR", ds: str = "ds") -> DataFrame:
    """One row per key and step from ``first`` to ``last`` inclusive."""
    keys = key_list(keys)
    return bounds.select(
        *keys, F.explode(F.sequence(F.col(first), F.col(last), F.expr(step))).alias(ds)
    )


def hourly_series(history: DataFrame, keys: str | Sequence[str] = "counter_id", ts: str = "timestamp",
                  value: str = "passenger_count", dedupe: bool = True, partitions: int | None = None) -> DataFrame:
    """Gap-free hourly series per key: ``(keys…, ds, y, rows)``.

    Rows with a null time are left out; identical rows count once when
    ``dedupe``. ``y`` is the mean of the hour's non-null values (NULL if none)
    and ``rows`` the number of rows in the hour, 0 for a gap hour. The grid
    runs from each key's first to last hour. ``partitions`` spreads the series over so
    many tasks: their hours compress to a few bytes, so Spark would put millions into one.
    """
    keys = key_list(keys)
    rows = history.where(F.col(ts).isNotNull())
    if dedupe:
        rows = rows.distinct()
    hour = F.date_trunc("hour", F.col(ts))
    if isinstance(history.schema[ts].dataType, T.TimestampNTZType):
        hour = hour.cast("timestamp_ntz")
    hourly = rows.groupBy(*keys, hour.alias("ds")).agg(
        F.avg(F.col(value).cast("double")).alias("y"), F.count(F.lit(1)).alias("rows")
    )
    if partitions:
        hourly = hourly.repartition(partitions, *keys)
    return fill_gaps(hourly, keys).select(*keys, "ds", "y", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def fill_gaps(values: DataFrame, keys: str | Sequence[str], ds: str = "ds", step: str = "INTERVAL 1 HOUR") -> DataFrame:
    """``values`` and a row for each step missing between two of a series, null in its other columns.

    Times are whole steps apart; rows without one are left out.
    """
    keys = key_list(keys)
    step = F.expr(step)
    following = F.lead(ds).over(Window.partitionBy(*keys).orderBy(ds))
    # Of the last row, and of rows with the same time, only the row itself.
    until = F.greatest(F.col(ds), following - step)
    rows = values.where(F.col(ds).isNotNull()).withColumn("_until", until)
    steps = rows.select("*", F.posexplode(F.sequence(F.col(ds), F.col("_until"), step)).alias("_after", "_step"))
    own = {c: F.when(F.col("_after") == 0, F.col(c)) for c in values.columns if c not in keys}
    return steps.select(*((own | {ds: F.col("_step")}).get(c, F.col(c)).alias(c) for c in values.columns))


def fill_series(values: DataFrame, keys: Sequence[str], ds: str = "ds", y: str = "y",
                step: str = "INTERVAL 1 HOUR", fill: Column | None = None) -> DataFrame:
    """Put an existing per-step table on a gap-free grid, filling gaps with ``fill``."""
    keys = key_list(keys)
    out = fill_gaps(values.select(*keys, ds, y), keys, ds, step)
    if fill is not None:
        out = out.withColumn(y, F.coalesce(F.col(y), fill))
    return out


def hour_of_week_slot(ds: Column | str) -> Column:
    ds = F.col(ds) if isinstance(ds, str) else ds
    return (F.weekday(ds) * 24 + F.hour(ds)).cast("int")


def seasonal_baseline(series: DataFrame, keys: str | Sequence[str] = "counter_id", ds: str = "ds",
                      y: str = "y", slot: str = "hour_of_week") -> DataFrame:
    """Normal level per key and slot: ``hours``, ``mean`` and sample ``std`` of non-null ``y``.

    ``slot='hour_of_week'`` uses weekday·24 + hour (Monday 0); ``'hour_of_day'`` uses the hour.
    """
    keys = key_list(keys)
    slot_col = hour_of_week_slot(ds) if slot == "hour_of_week" else F.hour(F.col(ds)).cast("int")
    return (
        series.where(F.col(y).isNotNull())
        .groupBy(*keys, slot_col.alias("slot"))
        .agg(F.count(y).alias("hours"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"))
    )


def recent_vs_baseline(series: DataFrame, keys: str | Sequence[str] = "counter_id", recent_hours: int = 48,
                       band: float = 1.96) -> DataFrame:
    """Each key's last ``recent_hours`` rows against the hour-of-day level of its earlier rows.

    The series is a gap-free grid, so the last N rows are the hours after
    ``last_ds - N hours``. ``within`` is ``|diff| <= band · deviation``.
    A series has 8,760 hours a year, so one task can hold it.
    """
    keys = key_list(keys)
    last = F.max("ds").over(Window.partitionBy(*keys))
    tagged = series.select(
        *keys, "ds", "y", (F.col("ds") > last - F.make_dt_interval(hours=F.lit(recent_hours))).alias("_recent"), F.hour("ds").alias("_hour"))
    earlier, same_hour = F.when(~F.col("_recent"), F.col("y")), Window.partitionBy(*keys, "_hour")
    out = tagged.select("*", F.avg(earlier).over(same_hour).alias("baseline"), F.stddev_samp(earlier).over(same_hour).alias("deviation")).where("_recent")
    diff = F.col("y") - F.col("baseline")
    return out.select(
        *keys, "ds", F.col("y").alias("actual"), "baseline", "deviation", diff.alias("diff"),
        (F.abs(diff) <= F.lit(band) * F.col("deviation")).alias("within"),
    )


def repaired_series(series: DataFrame, keys: str | Sequence[str] = "counter_id", deviations: float = 3.0) -> DataFrame:
    """Every hour of a series with a verdict on its ``y`` and a ``value`` fit to train on.

    ``verdict`` is ``missing``, ``negative``, ``outlier`` (over ``deviations`` population
    deviations from the mean of all ``y`` that aren't negative) or ``kept``. Hours not kept
    take the mean of the kept ones in the same hour of the week, else of all kept ones.
    A series has 8,760 hours a year, so one task can hold it.
    """
    keys = key_list(keys)
    own = Window.partitionBy(*keys)
    y = F.col("y")
    usable = F.when(y >= 0, y)
    limit = F.lit(deviations) * F.stddev_pop(usable).over(own)
    # Room for rounding, so that a count exactly at the limit is kept.
    far = (F.abs(y - F.avg(usable).over(own)) > limit * (1 + 1e-12)) & (F.min(usable).over(own) < F.max(usable).over(own))
    verdict = F.when(y.isNull(), "missing").when(y < 0, "negative").when(far, "outlier").otherwise("kept")
    judged = series.select(*keys, "ds", "y", verdict.alias("verdict"), hour_of_week_slot("ds").alias("_slot"))
    kept = F.when(F.col("verdict") == "kept", y)
    typical = F.coalesce(F.avg(kept).over(Window.partitionBy(*keys, "_slot")), F.avg(kept).over(own))
    return judged.select(*keys, "ds", "y", "verdict", F.coalesce(kept, typical).alias("value"))
