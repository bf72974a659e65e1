"""Reports and repaired history on records made up for the test."""

import datetime as dt

from tarmac.functions.times import instant_literal
from tarmac.operators import planning, reports, series
from tarmac.session import apply_settings

DAY = dt.datetime(2026, 1, 5)


def hour(n, minutes=0):
    return DAY + dt.timedelta(hours=n, minutes=minutes)


def test_a_day_known_to_one_source_is_reported(spark):
    terminals = spark.createDataFrame([("T1", "North"), ("T2", "South")], "id string, name string")
    flights = [("arrival", " t1", hour(12), 100, "scheduled"), ("departure", "T1", hour(12), None, "diverted"), ("arrival", "T1", hour(12), 50, "cancelled"),
               ("arrival", "T2", hour(72), 80, "cancelled"), ("arrival", "T9", hour(12), 80, "scheduled"), ("arrival", None, hour(12), 80, "scheduled")]
    schedule = spark.createDataFrame(flights, "direction string, terminal string, scheduled_time timestamp, seats int, status string")
    # 04:00 UTC is still the day before; two counters make 09:00 and 10:00 equally busy.
    counts = [("a", "T1", hour(4), 7), ("a", "T1", hour(9), 10), ("a", "T1", hour(9), 10), ("a", "T1", hour(10), 4), ("b", "T1", hour(10), 6), ("b", "T1", hour(11), None), ("b", "T1", None, 999)]
    history = spark.createDataFrame(counts, "counter_id string, terminal string, timestamp timestamp_ntz, passenger_count long")
    readings = spark.createDataFrame([("T1 ", hour(12), 30), ("t1", hour(13), 10), ("T1", hour(14), None), ("T2", hour(12), None)], "terminal string, recorded_timestamp timestamp, wait_time_minutes long")
    got = {(r.terminal, r.local_date.day): tuple(r)[2:] for r in reports.daily_operations(terminals, schedule, history, readings).collect()}
    assert got == {
        ("T1", 4): ("North", 0, 0, 0, None, 7.0, hour(4), None, 0), ("T1", 5): ("North", 1, 1, 1, 100, 20.0, hour(9), 20.0, 1),
        ("T2", 5): ("South", 0, 0, 0, None, None, None, None, 0), ("T2", 7): ("South", 0, 0, 1, None, None, None, None, 0)}


def test_hours_changed_since_publication_are_listed(spark):
    rows = [
        ("L1", 0, hour(1), 10), ("L1", 0, hour(3), 12), ("L1", 0, hour(3, 1), 20), ("L1", 0, hour(3, 1), 20),  # 03:00 is still in time
        ("L2", 0, hour(9), 5),                                                                                 # first seen too late
        ("L1", 1, hour(2), 7), ("L2", 1, hour(2), 7), ("L1", 1, hour(8), 8), ("L2", 1, hour(8), 6),            # the changes cancel out
        ("L1", 2, hour(3), None), ("L1", 2, hour(9), 0), ("L1", 3, hour(9), None), ("other", 0, hour(9), 5)]
    metrics = spark.createDataFrame([(lane, hour(h).isoformat() + "Z", landed, n) for lane, h, landed, n in rows] + [("L1", "junk", DAY, 1)],
                                    "lane_id string, timestamp string, received_at timestamp, passenger_throughput long")
    lanes = spark.createDataFrame([("L1", "T1", "c"), ("L2", "T1", "c")], "lane_id string, terminal string, checkpoint string")
    got = {r.hour.hour: tuple(r)[3:] for r in reports.restatements(metrics, lanes).collect()}
    assert got == {0: (12, 25, 13, 1, 1), 2: (None, 0, None, 0, 1)}


def test_every_member_and_type_of_a_feed_is_listed(spark):
    apply_settings(spark)
    payloads = [
        (0, "bookings", 200, '[{"vendor": "x", "lot": {"lot_id": 1}, "n": 1, "n": "1", "n": 2}, "{\\"a\\": 1}", null, 5, {}]'),
        (1, "bookings", 200, '[{"vendor": null, "Vendor": [1], "ok": true, "n": 1.5}, {"vendor": "y"}]'), (2, "bookings", 200, '[{"cut": 1}'), (3, "bookings", 200, '[{"more": 1}] x'),
        (4, "bookings", 500, '[{"failed": 1}]'), (5, "bookings", 200, '{"error": 1}'), (6, "bookings", 200, None), (7, "other", 200, '[{"vendor": "x"}]')]
    responses = spark.createDataFrame([(feed, hour(h), status, text) for h, feed, status, text in payloads], "feed string, requested_at timestamp, http_status int, payload string")
    got = {(r.feed, r.field, r.json_type): (r.records, r.share, r.first_seen.hour, r.last_seen.hour, r.declared) for r in reports.schema_drift(responses).collect()}
    assert got == {
        ("bookings", "vendor", "string"): (2, 0.5, 0, 1, True), ("bookings", "vendor", "null"): (1, 0.25, 1, 1, False), ("bookings", "Vendor", "array"): (1, 0.25, 1, 1, False),
        ("bookings", "lot", "object"): (1, 0.25, 0, 0, False), ("bookings", "n", "number"): (2, 0.5, 0, 1, False), ("bookings", "n", "string"): (1, 0.25, 0, 0, False),
        ("bookings", "ok", "boolean"): (1, 0.25, 1, 1, False), ("other", "vendor", "string"): (1, 1.0, 7, 7, False)}


def test_counts_are_repaired_with_the_typical_level(spark):
    week = 24 * 7
    # Mean 1 and deviation 3 over the ten counts: 10 is exactly three deviations away.
    rows = [("edge", h, 0.0) for h in range(9)] + [("edge", 9, 10.0), ("edge", 10, None), ("edge", week, -1.0)]
    rows += [("spike", h, 5.0) for h in range(20)] + [("spike", week + 3, 900.0), ("flat", 0, 0.1), ("flat", 1, 0.1), ("flat", 2, 0.1), ("none", 0, -4.0)]
    hours = spark.createDataFrame([(key, hour(h), y) for key, h, y in rows], "counter_id string, ds timestamp_ntz, y double")
    got = {(r.counter_id, r.ds): (r.verdict, r.value) for r in series.repaired_series(hours).collect()}
    assert len(got) == len(rows)
    assert got["edge", hour(9)] == ("kept", 10.0) and got["edge", hour(10)] == ("missing", 1.0) and got["edge", hour(week)] == ("negative", 0.0)
    assert got["spike", hour(week + 3)] == ("outlier", 5.0) and got["flat", hour(1)] == ("kept", 0.1) and got["none", hour(0)] == ("negative", None)


def test_utilisation_counts_each_lane_once(spark):
    readings = [("L1", 0, 0, 10), ("L1", 0, 30, 10), ("L2", 0, 0, 20), ("L1", 2, 0, 30), ("L2", 3, 0, None), ("other", 0, 0, 9), ("Z", 0, 0, 5), ("Z", 1, 0, 5), ("L9", 0, 0, 5)]
    readings = spark.createDataFrame([(lane, hour(h, m), n) for lane, h, m, n in readings], "lane_id string, recorded_timestamp timestamp, passenger_throughput long")
    lanes = spark.createDataFrame([("L1", "T1", "c", 20), ("L2", "T1", "c", 60), ("Z", "T2", "c", 0), ("L9", "T3", "c", 10)], "lane_id string, terminal string, checkpoint string, passengers_per_hour long")
    used = planning.staff_utilisation(readings, lanes)
    assert [tuple(r) for r in used.orderBy("ds").collect()] == [("T1", "c", hour(0), 2, 0.5), ("T1", "c", hour(1), 0, None), ("T1", "c", hour(2), 1, 1.5)]
    got = planning.staff_utilisation_forecast(used, instant_literal("2026-07-02T00:00:00Z")).orderBy("hour").collect()
    assert [r.hour for r in got] == [hour(h) for h in range(75)] and [r.lanes for r in got] == [2, 0, 1] + [None] * 72
    assert all(r.lower < r.forecast < r.upper for r in got) and all(r.utilisation is None for r in got[3:])
