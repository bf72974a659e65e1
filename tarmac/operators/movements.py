"""Aircraft movements: from raw tow stages to movements, stage timings and daily counts.

A flight number recurs every day, so a *movement* is one flight number's run
of stage events with no gap over six hours. Grouping all events of one flight
number in one window would put two years of a busy flight in a single task,
so movements are found in two bounded steps:

1. events are windowed per (flight number, UTC day), and a small table of one
   row per flight-day (first and last event time) is windowed per flight
   number — it holds at most one row per calendar day, whatever the data
   volume;
2. an event starts a movement when the gap to the previous event (in its day,
   or the previous day's last event) exceeds six hours; each event's movement
   start is the latest start at or before it, found in its day or carried
   from the flight-day table.

Events equal in flight number, status text and time count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.times import local_date, minutes_between, read_feed_time
from tarmac.operators.common import join_on_keys

MOVEMENT_GAP_HOURS = 6
STAGE_ORDER = {"Runway": 1, "Hardstand": 2, "Gate": 3}


def stage_of(status: Column) -> Column:
    """'Runway', 'Hardstand' or 'Gate' from the status text (trimmed, any case); NULL otherwise."""
    s = F.lower(F.trim(status))
    return (
        F.when(s == "runway", F.lit("Runway"))
        .when(s == "hardstand", F.lit("Hardstand"))
        .when(s.startswith("terminal_gate_"), F.lit("Gate"))
    )


def gate_of(status: Column) -> Column:
    s = F.trim(status)
    return F.when(F.lower(s).startswith("terminal_gate_"), F.upper(F.substr(s, F.lit(15))))


def movement_events(movements: DataFrame, *others: str) -> DataFrame:
    """Stage events: non-null flight, a readable time and a known stage; exact repeats once.

    With ``others`` (columns to keep) events that differ in them stay apart.
    """
    return (
        movements.select("flight_id", "status", read_feed_time("timestamp").alias("event_timestamp"), *others)
        .where(F.col("flight_id").isNotNull() & F.col("event_timestamp").isNotNull() & stage_of(F.col("status")).isNotNull())
        .distinct()
        .withColumn("stage", stage_of(F.col("status")))
    )


def assign_movements(events: DataFrame, gap_hours: float = MOVEMENT_GAP_HOURS) -> DataFrame:
    """Add ``movement_start`` (earliest time of the event's movement) to each stage event."""
    gap = F.lit(gap_hours * 3_600e6)
    ev = events.withColumn("_day", F.to_date("event_timestamp"))
    in_day = Window.partitionBy("flight_id", "_day").orderBy("event_timestamp", "status")
    ev = ev.withColumn("_prev", F.lag("event_timestamp").over(in_day))
    days = ev.groupBy("flight_id", "_day").agg(F.max("event_timestamp").alias("_day_last"))
    by_flight = Window.partitionBy("flight_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_day_last").over(by_flight))
    ev = join_on_keys(ev, days.select("flight_id", "_day", "_prev_day_last"), ["flight_id", "_day"], null_safe=False)
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    starts = prev.isNull() | ((F.unix_micros("event_timestamp") - F.unix_micros(prev)) > gap)
    ev = ev.withColumn("_start", F.when(starts, F.col("event_timestamp")))
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_in_day_start", F.max("_start").over(running))
    day_starts = ev.groupBy("flight_id", "_day").agg(F.max("_start").alias("_day_start"))
    carried = Window.partitionBy("flight_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("_carry", F.max("_day_start").over(carried))
    ev = join_on_keys(ev, day_starts.select("flight_id", "_day", "_carry"), ["flight_id", "_day"], null_safe=False)
    return ev.withColumn("movement_start", F.coalesce("_in_day_start", "_carry")).drop(
        "_day", "_prev", "_prev_day_last", "_start", "_in_day_start", "_carry"
    )


def movement_stages(movements: DataFrame) -> DataFrame:
    """Each stage event with its movement, gate letters, next stage and minutes until it."""
    ev = assign_movements(movement_events(movements))
    w = Window.partitionBy("flight_id", "movement_start").orderBy("event_timestamp", "status")
    nxt_t = F.lead("event_timestamp").over(w)
    return ev.select(
        "flight_id", "movement_start", "event_timestamp", "status", "stage",
        gate_of(F.col("status")).alias("gate"),
        F.lead("stage").over(w).alias("next_stage"),
        minutes_between(nxt_t, F.col("event_timestamp")).alias("minutes_to_next"),
    )


def classify_movements(movements: DataFrame) -> DataFrame:
    """One row per movement with its kind: 'arrival', 'departure' or 'incomplete'.

    Runway first and gate last is an arrival, the reverse a departure; a tie
    of different stages at the first or last time makes it incomplete. The
    test is one aggregate: the min (and max) of (time, stage code) and of
    (time, -stage code) agree on the code exactly when there is no tie.
    """
    ev = assign_movements(movement_events(movements))
    code = F.when(F.col("stage") == "Runway", 1).when(F.col("stage") == "Hardstand", 2).otherwise(3)
    ev = ev.withColumn("_c", code)
    per = ev.groupBy("flight_id", "movement_start").agg(
        F.min(F.struct("event_timestamp", "_c")).alias("_lo"),
        F.min(F.struct(F.col("event_timestamp"), (-F.col("_c")).alias("_c"))).alias("_lo2"),
        F.max(F.struct("event_timestamp", "_c")).alias("_hi"),
        F.max(F.struct(F.col("event_timestamp"), (-F.col("_c")).alias("_c"))).alias("_hi2"),
    )
    first = F.when(F.col("_lo._c") == -F.col("_lo2._c"), F.col("_lo._c"))
    last = F.when(F.col("_hi._c") == -F.col("_hi2._c"), F.col("_hi._c"))
    kind = (
        F.when((first == 1) & (last == 3), F.lit("arrival"))
        .when((first == 3) & (last == 1), F.lit("departure"))
        .otherwise(F.lit("incomplete"))
    )
    return per.select("flight_id", "movement_start", kind.alias("kind"))


def daily_flight_counts(movements: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Arrivals, departures and incomplete movements per local date of the movement's first event."""
    m = classify_movements(movements)
    return m.groupBy(local_date("movement_start", tz).alias("local_date")).agg(
        F.count_if(F.col("kind") == "arrival").alias("arrivals"),
        F.count_if(F.col("kind") == "departure").alias("departures"),
        F.count_if(F.col("kind") == "incomplete").alias("incomplete"),
    )


def stage_duration_daily(movements: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Per local date and stage transition: pairs, mean and longest minutes between stages."""
    st = movement_stages(movements).where(
        F.col("minutes_to_next").isNotNull() & (F.col("stage") != F.col("next_stage"))
    )
    return st.groupBy(
        local_date("movement_start", tz).alias("local_date"),
        F.concat_ws("->", "stage", "next_stage").alias("transition"),
    ).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("minutes_to_next").alias("mean_minutes"),
        F.max("minutes_to_next").alias("max_minutes"),
    )


def scheduled_vs_actual(schedule: DataFrame, movements: DataFrame, window_hours: float = MOVEMENT_GAP_HOURS) -> DataFrame:
    """Planned flights per service date and direction against movements seen near the planned time.

    A non-cancelled schedule row is *seen* when a movement of the same flight
    number starts within ``window_hours`` of its scheduled time. The match is
    an equi-join on (flight number, time bucket of ``window_hours``) against
    the three buckets around the scheduled time, so each schedule row meets
    only the few movements near it, never all movements of its flight number.
    """
    starts = (
        assign_movements(movement_events(movements)).select("flight_id", "movement_start").distinct()
    )
    width = F.lit(window_hours * 3_600e6)
    starts = starts.withColumn("_b", F.floor(F.unix_micros("movement_start") / width))
    active = schedule.where(F.col("status") != "cancelled").select("schedule_id", "flight_id", "scheduled_time")
    probes = active.withColumn(
        "_b", F.explode(F.array(*[F.floor(F.unix_micros("scheduled_time") / width) + i for i in (-1, 0, 1)]))
    )
    near = F.abs(F.unix_micros("scheduled_time") - F.unix_micros("movement_start")) <= width
    seen = (
        probes.join(starts, ["flight_id", "_b"]).where(near).select("schedule_id").distinct()
        .withColumn("_seen", F.lit(True))
    )
    rows = schedule.join(seen, "schedule_id", "left")
    not_cancelled = F.col("status") != "cancelled"
    return rows.groupBy("service_date", "direction").agg(
        F.count_if(not_cancelled).alias("scheduled"),
        F.count_if(~not_cancelled).alias("cancelled"),
        F.count_if(not_cancelled & F.coalesce("_seen", F.lit(False))).alias("seen"),
        F.coalesce(F.sum(F.when(not_cancelled, F.col("seats"))), F.lit(0)).cast("bigint").alias("seats"),
    ).withColumn("missing", F.col("scheduled") - F.col("seen")).select(
        "service_date", "direction", "scheduled", "cancelled", "seen", "missing", "seats"
    )


def flight_punctuality(schedule: DataFrame, movements: DataFrame, window_hours: float = MOVEMENT_GAP_HOURS) -> DataFrame:
    """Delays per service date, terminal and direction, from each flight's tracked time nearest to its plan.

    An arrival is timed by a runway event, a departure by a gate event, of its flight
    number within ``window_hours`` of the plan; on ties the earlier counts, and without
    one the flight is untracked. Cancelled flights are left out. Flights meet only the
    events of three time buckets around their plan, so a flight number that recurs for
    years is never compared as a whole.
    """
    width = F.lit(window_hours * 3_600e6)
    events = movement_events(movements).where("stage in ('Runway', 'Gate')").select(
        "flight_id", "event_timestamp", F.when(F.col("stage") == "Runway", "arrival").otherwise("departure").alias("direction"),
        F.floor(F.unix_micros("event_timestamp") / width).alias("_b"))
    planned = F.floor(F.unix_micros("scheduled_time") / width)
    flights = schedule.where("status != 'cancelled'").select(
        "schedule_id", "flight_id", "service_date", "terminal", "direction", "scheduled_time", F.explode(F.array(*[planned + i for i in (-1, 0, 1)])).alias("_b"))
    late = F.unix_micros("event_timestamp") - F.unix_micros("scheduled_time")
    nearest = F.min(F.when(F.abs(late) <= width, F.struct(F.abs(late).alias("apart"), late.alias("late"))))
    flights = flights.join(events, ["flight_id", "direction", "_b"], "left").groupBy("schedule_id", "service_date", "terminal", "direction").agg(nearest.alias("_nearest"))
    delay = F.col("_nearest.late") / 60e6
    return flights.groupBy("service_date", "terminal", "direction").agg(
        F.count("*").alias("flights"), F.count("_nearest").alias("tracked"),
        F.avg(delay).alias("mean_delay"), F.median(delay).alias("median_delay"), F.max(delay).alias("max_delay"))


def tug_utilisation(movements: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """How long each tug was under way per local date, and how many tows it began.

    A tow lasts from a tug's first to its last event in one movement. It is cut at the
    midnights of ``tz`` (days with a clock change are an hour shorter or longer), and
    minutes that several of a day's tows cover count once. No window is wider than a
    tug's day.
    """
    events = assign_movements(movement_events(movements, "vehicle_id")).where("vehicle_id is not null")
    tows = events.groupBy("vehicle_id", "flight_id", "movement_start").agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    first_date = local_date("first", tz)
    days = tows.select("vehicle_id", "first", "last", first_date.alias("_begun"), F.explode(F.sequence(first_date, local_date("last", tz))).alias("local_date"))

    def midnight(date: Column) -> Column:
        return F.to_utc_timestamp(date.cast("timestamp"), tz)

    begins = F.col("_begun") == F.col("local_date")
    days = days.select(
        "vehicle_id", "local_date", begins.alias("_begins"),
        F.unix_micros(F.greatest("first", midnight(F.col("local_date")))).alias("_from"),
        F.unix_micros(F.least("last", midnight(F.date_add("local_date", 1)))).alias("_to")).where("_begins or _to > _from")
    before = Window.partitionBy("vehicle_id", "local_date").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier tows reach into is covered already.
    new = F.greatest(F.lit(0), F.col("_to") - F.greatest("_from", F.coalesce(F.max("_to").over(before), F.col("_from"))))
    return days.withColumn("_new", new).groupBy("vehicle_id", "local_date").agg(
        F.count_if("_begins").alias("tows"), (F.sum("_new") / 60e6).alias("busy_minutes"))
