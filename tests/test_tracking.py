"""Punctuality, tug use and the job reports on records made up for the test."""

import datetime as dt

from tarmac.functions.times import instant_literal
from tarmac.operators import monitoring, movements
from tarmac.session import apply_settings

MOVEMENTS = "flight_id string, vehicle_id string, status string, timestamp string, received_at timestamp"
RESPONSES = "response_id long, feed string, requested_at timestamp, http_status int, payload string"


def at(text):
    return dt.datetime.fromisoformat(text)


def moves(spark, rows):
    return spark.createDataFrame([(flight, tug, status, time, None) for flight, tug, status, time in rows], MOVEMENTS)


def test_the_nearest_event_times_a_flight(spark):
    schedule = [
        (1, "A1", "arrival", "12:00", "scheduled"),    # 11:50 and 12:10 are as near: the earlier counts
        (2, "A2", "arrival", "12:00", "scheduled"),    # 18:00 is exactly six hours away
        (3, "A3", "arrival", "12:00", "diverted"),     # a second too far
        (4, "A4", "departure", "12:00", "scheduled"),  # only the gate counts
        (5, "A1", "arrival", "12:00", "cancelled"),
        (6, None, "departure", "12:00", "scheduled"),
    ]
    day = "2026-03-01"
    rows = [(i, flight, at(day).date(), direction, "T1", at(f"{day}T{time}:00"), 100, status) for i, flight, direction, time, status in schedule]
    plan = spark.createDataFrame(rows, "schedule_id long, flight_id string, service_date date, direction string, terminal string, scheduled_time timestamp, seats int, status string")
    seen = moves(spark, [
        ("A1", "T", "Runway", f"{day}T11:50:00Z"), ("A1", "T", " runway", f"{day}T12:10:00Z"), ("A1", "T", "Terminal_Gate_A", f"{day}T12:00:00Z"),
        ("A2", "T", "Runway", f"{day}T18:00:00Z"), ("A3", "T", "Runway", f"{day}T18:00:01Z"),
        ("A4", "T", "Runway", f"{day}T12:01:00Z"), ("A4", "T", "Terminal_Gate_B", f"{day}T12:30:00Z"), ("A4", "T", "Terminal_Gate_B", "junk"),
    ])
    got = {r.direction: tuple(r)[3:] for r in movements.flight_punctuality(plan, seen).collect()}
    assert got == {"arrival": (3, 2, 175.0, 175.0, 360.0), "departure": (2, 1, 30.0, 30.0, 30.0)}


def test_overlapping_tows_count_once_and_are_cut_at_local_midnight(spark):
    rows = [
        ("A1", "TUG", "Runway", "2026-01-10T15:00:00Z"), ("A1", "TUG", "Hardstand", "2026-01-10T15:30:00Z"),
        ("A2", "TUG", "Runway", "2026-01-10T15:20:00Z"), ("A2", "TUG", "Hardstand", "2026-01-10T15:50:00Z"),
        ("A3", "TUG", "Runway", "2026-01-10T15:25:00Z"), ("A3", "TUG", "Hardstand", "2026-01-10T15:28:00Z"),
        ("A3", "TUG", "Hardstand", "2026-01-10T15:28:00Z"),  # a repeat
        ("A4", "TUG", "Runway", "2026-01-11T04:50:00Z"), ("A4", "TUG", "Hardstand", "2026-01-11T05:20:00Z"),  # midnight is 05:00 UTC
        ("A5", "ONE", "Runway", "2026-01-10T15:00:00Z"),
        ("A6", "END", "Runway", "2026-01-11T04:00:00Z"), ("A6", "END", "Hardstand", "2026-01-11T05:00:00Z"),
        # The clock goes forward on 8 March: this day has 23 hours, of which the tow covers all.
        *(("A7", "DST", "Runway", f"2026-03-{8 + h // 24:02}T{h % 24:02}:00:00Z") for h in range(4, 30, 5)), ("A7", "OTHER", "Runway", "2026-03-09T08:00:00Z"), ("A7", "DST", "Hardstand", "2026-03-09T09:00:00Z"),
        ("A8", None, "Runway", "2026-01-10T15:00:00Z"),
    ]
    got = {(r.vehicle_id, str(r.local_date)): (r.tows, r.busy_minutes) for r in movements.tug_utilisation(moves(spark, rows)).collect()}
    assert got == {
        ("TUG", "2026-01-10"): (4, 60.0), ("TUG", "2026-01-11"): (0, 20.0), ("ONE", "2026-01-10"): (1, 0.0), ("END", "2026-01-10"): (1, 60.0),
        ("DST", "2026-03-07"): (1, 60.0), ("DST", "2026-03-08"): (0, 23 * 60.0), ("DST", "2026-03-09"): (0, 5 * 60.0), ("OTHER", "2026-03-09"): (1, 0.0)}


def test_outages_include_hours_without_any_request(spark):
    apply_settings(spark)
    rows = [
        (1, "movements", "00:10", 500, None), (2, "movements", "01:10", 200, "[]"), (3, "movements", "02:10", 200, '{"error": "x"}'),
        (4, "movements", "02:20", 429, None), (5, "movements", "02:20", 503, None), (6, "movements", "05:00", 204, None), (7, "movements", "05:30", 500, None),
        (8, "movements", "08:00", 200, '[{"a": 1}'), (9, "bookings", "03:00", 200, "[1]")]
    responses = spark.createDataFrame([(i, feed, at(f"2026-01-01T{time}:00"), status, payload) for i, feed, time, status, payload in rows], RESPONSES)
    got = sorted((r.from_hour.hour, r.to_hour.hour, r.hours, r.attempts, r.last_status) for r in monitoring.feed_backfill_plan(responses).collect())
    assert got == [(0, 0, 1, 1, 500), (2, 4, 3, 3, 503), (6, 8, 3, 1, 200)]
    quiet = spark.createDataFrame([(i, "movements", at(f"2026-01-01T{h:02}:00:00"), 204, None) for i, h in enumerate((0, 3))], RESPONSES)
    assert [tuple(r)[3:] for r in monitoring.feed_backfill_plan(quiet).collect()] == [(2, 0, None)]


def test_hours_of_a_job_add_up(spark):
    rows = [("load", "00:05", "00:35", " SUCCEEDED"), ("load", "01:05", "01:06", "Failed"), ("load", "01:07", "01:30", "Succeeded"), ("load", "04:00", None, None),
            ("load", "05:00", None, "succeeded"), ("once", "07:00", None, "Cancelled")]
    runs = spark.createDataFrame([(job, at(f"2026-01-01T{start}:00"), end and at(f"2026-01-01T{end}:00"), status) for job, start, end, status in rows], "job_name string, started_at timestamp, ended_at timestamp, status string")
    got = {r.job_name: tuple(r)[1:] for r in monitoring.job_cadence_report(runs).collect()}
    assert got == {"load": (6, 3, 1, 2, 1, 23.0, 30.0), "once": (1, 0, 1, 0, 0, None, None)}


def test_the_latest_good_model_is_in_force(spark):
    rows = [(1, "c", "01:00", "ok"), (2, "c", "02:00", "ok"), (3, "c", "02:00", "ok"), (4, "c", "03:00", "failed"), (5, "c", None, "ok"), (6, "d", None, "ok")]
    models = spark.createDataFrame([(i, c, t and at(f"2026-01-01T{t}:00"), s, None, None, None, None) for i, c, t, s in rows],
                                   "model_id long, counter_id string, trained_at timestamp, status string, n_rows long, first_ds timestamp_ntz, last_ds timestamp_ntz, sigma double")
    got = {r.model_id: (r.in_force, r.age_hours) for r in monitoring.model_registry(models, instant_literal("2026-01-01T04:00:00Z")).collect()}
    assert got == {1: (False, 3.0), 2: (False, 2.0), 3: (True, 2.0), 4: (False, 1.0), 5: (False, None), 6: (False, None)}
