"""Plans made from forecasts: checkpoint lanes to open and vehicles to expect at the curbside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators import forecast as FC
from tarmac.operators import series as S
from tarmac.operators.common import join_on_keys

CHECKPOINT = ["terminal", "checkpoint"]
HOURS_AHEAD = 72


def checkpoint_passengers(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """(terminal, checkpoint, ds, y): passengers per hour, null where no reading tells.

    ``readings`` has one current reading per lane and time. Where a lane stands comes from
    ``lanes``, whatever the reading says; readings of other lanes are left out.
    """
    where = lanes.select("lane_id", *CHECKPOINT)
    hours = readings.select("lane_id", "recorded_timestamp", "passenger_throughput").join(where, "lane_id").groupBy(
        *CHECKPOINT, F.date_trunc("hour", "recorded_timestamp").alias("ds")).agg(F.sum("passenger_throughput").cast("double").alias("y"))
    return S.fill_series(hours, CHECKPOINT)


def lanes_for(passengers: Column, rate: Column) -> Column:
    """The smallest whole number of lanes, at least 0, that takes so many passengers; null without a rate above 0."""
    near = F.greatest(F.ceil(passengers / rate), F.lit(0)).cast("bigint")
    # A quotient may be rounded across a whole number.
    exact = F.when((near > 0) & ((near - 1) * rate >= passengers), near - 1).when(near * rate < passengers, near + 1).otherwise(near)
    return F.when(rate > 0, exact)


def staffing_needs(passengers: DataFrame, lanes: DataFrame, trained_at: Column, hours: int = HOURS_AHEAD) -> DataFrame:
    """Lanes to open per checkpoint in each hour after its last one, from :func:`checkpoint_passengers`."""
    models = FC.fit_models(passengers, CHECKPOINT, trained_at=trained_at)
    ahead = FC.predict(FC.future_grid(passengers, CHECKPOINT, hours).where("is_future"), models, CHECKPOINT)
    installed = lanes.groupBy(*CHECKPOINT).agg(F.avg("passengers_per_hour").alias("lane_rate"), F.count("*").alias("lanes_installed"))
    plan = join_on_keys(ahead, installed, CHECKPOINT).withColumn("lanes_needed", lanes_for(F.col("yhat"), F.col("lane_rate")))
    return plan.select(
        *CHECKPOINT, F.col("ds").alias("hour"), F.col("yhat").alias("passengers"), F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
        "lane_rate", "lanes_needed", "lanes_installed", (F.col("lanes_needed") > F.col("lanes_installed")).alias("short"))


def curbside_entries(bookings: DataFrame) -> DataFrame:
    """(lot_id, kind, ds, y): vehicles per hour of kind ``drop_offs``, ``pick_ups`` and ``vehicles`` (both), 0 where none.

    ``bookings`` has one current row per booking. All series run from the first to the
    last hour with a counted entry at any lot.
    """
    status = F.lower(F.trim("status"))
    kind = F.when(status == "dropped_goods", "drop_offs").when(status == "pickup_courier", "pick_ups")
    counted = bookings.select(F.upper(F.trim("lot_id")).alias("lot_id"), kind.alias("kind"), F.date_trunc("hour", "entry_time").alias("ds")).dropna()
    hours = counted.groupBy("lot_id", "kind", "ds").count()
    lots = hours.select("lot_id").distinct()
    span = hours.agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    bounds = join_on_keys(lots, span, []).select("*", F.explode(F.array(*map(F.lit, ("drop_offs", "pick_ups", "vehicles")))).alias("kind"))
    hours = hours.select("lot_id", F.explode(F.array("kind", F.lit("vehicles"))).alias("kind"), "ds", "count").groupBy("lot_id", "kind", "ds").agg(F.sum("count").cast("double").alias("y"))
    keys = ["lot_id", "kind"]
    filled = join_on_keys(S.hour_grid(bounds, keys), hours, [*keys, "ds"], "left")
    return filled.select(*keys, "ds", F.coalesce("y", F.lit(0.0)).alias("y"))


def curbside_load(entries: DataFrame, trained_at: Column, hours: int = HOURS_AHEAD) -> DataFrame:
    """Vehicles per lot in each hour ahead, split into drop-offs and pick-ups, from :func:`curbside_entries`.

    ``vehicles`` is the sum of the two forecasts. How their errors move together shows in
    the errors of both counted as one series, so the interval has that forecast's width.
    """
    keys = ["lot_id", "kind"]
    models = FC.fit_models(entries, keys, trained_at=trained_at)
    ahead = FC.predict(FC.future_grid(entries, keys, hours).where("is_future"), models, keys)

    def of(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    half = (F.col("yhat_upper") - F.col("yhat_lower")) / 2
    lots = ahead.groupBy("lot_id", F.col("ds").alias("hour")).agg(
        of("drop_offs", F.col("yhat")).alias("drop_offs"), of("pick_ups", F.col("yhat")).alias("pick_ups"), of("vehicles", half).alias("half"))
    vehicles = F.col("drop_offs") + F.col("pick_ups")
    return lots.select("lot_id", "hour", vehicles.alias("vehicles"), "drop_offs", "pick_ups", (vehicles - F.col("half")).alias("lower"), (vehicles + F.col("half")).alias("upper"))


def staff_utilisation(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """(terminal, checkpoint, ds, lanes, y): the share of its reporting lanes' capacity that a checkpoint used per hour.

    Hours without readings have 0 lanes and a null ``y``; so has an hour whose capacity isn't
    above 0. Checkpoints with fewer than two known hours are left out, as they can't be forecast.
    """
    known = readings.where("passenger_throughput is not null").select("lane_id", F.date_trunc("hour", "recorded_timestamp").alias("ds"), "passenger_throughput")
    by_lane = known.groupBy("lane_id", "ds").agg(F.sum("passenger_throughput").alias("passengers"))
    capacity = F.sum("passengers_per_hour")
    hours = by_lane.join(lanes.select("lane_id", *CHECKPOINT, "passengers_per_hour"), "lane_id").groupBy(*CHECKPOINT, "ds").agg(
        F.count("*").alias("lanes"), F.when(capacity > 0, F.sum("passengers") / capacity).alias("y"))
    bounds = hours.groupBy(*CHECKPOINT).agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("y").alias("known")).where("known >= 2")
    filled = join_on_keys(S.hour_grid(bounds, CHECKPOINT), hours, [*CHECKPOINT, "ds"], "left")
    return filled.select(*CHECKPOINT, "ds", F.coalesce("lanes", F.lit(0)).cast("bigint").alias("lanes"), "y")


def staff_utilisation_forecast(used: DataFrame, trained_at: Column, hours: int = HOURS_AHEAD) -> DataFrame:
    """Known and forecast utilisation per checkpoint for its past hours and the next ones, from :func:`staff_utilisation`."""
    models = FC.fit_models(used, CHECKPOINT, trained_at=trained_at)
    line = FC.predict(FC.future_grid(used, CHECKPOINT, hours), models, CHECKPOINT)
    return join_on_keys(line, used, [*CHECKPOINT, "ds"], "left").select(
        *CHECKPOINT, F.col("ds").alias("hour"), "lanes", F.col("y").alias("utilisation"),
        F.col("yhat").alias("forecast"), F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"))
