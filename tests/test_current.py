"""Current-state merges: any batch order, or a batch merged twice, gives the one-shot table."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tarmac.operators import current as C

T0 = datetime(2026, 5, 1, 8, 0, tzinfo=timezone.utc)


def at(minutes: int) -> datetime:
    return T0.replace(minute=minutes)


BOOKINGS = [
    # booking_id, vendor, lot_id, entry_time, status, received_at (made up for the test)
    ("B1", "acme", "L1", "2026-05-01T07:00:00Z", "booked", at(1)),
    ("B1", "acme", "L1", "2026-05-01T07:00:00Z", "dropped_goods", at(5)),
    ("B1", "acme", "L1", "2026-05-01T07:00:00Z", "dropped_goods", at(5)),
    ("B2", None, "X", " 2026-05-01 07:30:00 ", "booked", at(2)),
    ("B2", "X", None, " 2026-05-01 07:30:00 ", "booked", at(2)),
    ("B3", "zed", "L2", "not a time", "pickup_courier", at(3)),
    ("B3", "zed", "L2", None, "pickup_courier", at(3)),
]

READINGS = [
    # terminal, checkpoint, lane_id, wait, throughput, timestamp, received_at (made up for the test)
    ("T1", "Security_Main", "L1", 10, 100, "2026-05-01T07:00:00Z", at(1)),
    ("T1", "Security_Main", "L1", 12, 90, "2026-05-01T07:00:00+00:00", at(9)),
    ("T1", None, "L2", None, 50, "2026-05-01T07:00:00Z", at(2)),
    ("T1", None, "L2", 5, None, "2026-05-01T07:00:00Z", at(2)),
    ("T2", "Customs", "L9", 40, 20, "garbage", at(4)),
]

BOOKING_SCHEMA = "booking_id string, vendor string, lot_id string, entry_time string, status string, received_at timestamp"
READING_SCHEMA = ("terminal string, checkpoint string, lane_id string, wait_time_minutes bigint, "
                  "passenger_throughput bigint, timestamp string, received_at timestamp")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.mark.parametrize("kind", ["bookings", "readings"])
def test_merge_order_and_repeats_do_not_matter(spark, kind):
    data, schema = (BOOKINGS, BOOKING_SCHEMA) if kind == "bookings" else (READINGS, READING_SCHEMA)
    state_of, merge, view = (
        (C.booking_state, C.merge_booking_state, C.booking_current) if kind == "bookings"
        else (C.reading_state, C.merge_reading_state, C.readings_current)
    )
    whole = spark.createDataFrame(data, schema)
    first = spark.createDataFrame(data[: len(data) // 2], schema)
    second = spark.createDataFrame(data[len(data) // 2:], schema)
    once = rows(view(state_of(whole)))
    forward = rows(view(merge(state_of(first), second)))
    backward = rows(view(merge(state_of(second), first)))
    twice = rows(view(merge(merge(state_of(first), second), second)))
    assert once == forward == backward == twice


def test_booking_current_values(spark):
    cur = {r["booking_id"]: r for r in C.booking_current(C.booking_state(spark.createDataFrame(BOOKINGS, BOOKING_SCHEMA))).collect()}
    assert cur["B1"]["status"] == "dropped_goods"
    assert cur["B1"]["versions"] == 2
    assert cur["B1"]["first_received"] == at(1).replace(tzinfo=None)
    # Same values in swapped null positions are two versions; the greater lot_id wins the tie.
    assert cur["B2"]["versions"] == 2
    assert cur["B2"]["lot_id"] == "X" and cur["B2"]["vendor"] is None
    assert cur["B2"]["entry_time"] == datetime(2026, 5, 1, 7, 30)
    # The non-null text wins the tie over null, but it does not read as a time.
    assert cur["B3"]["entry_time"] is None and cur["B3"]["versions"] == 2


def test_reading_current_values(spark):
    cur = C.readings_current(C.reading_state(spark.createDataFrame(READINGS, READING_SCHEMA))).collect()
    by_lane = {r["lane_id"]: r for r in cur}
    assert set(by_lane) == {"L1", "L2"}
    assert by_lane["L1"]["passenger_throughput"] == 90 and by_lane["L1"]["corrected"]
    assert by_lane["L2"]["checkpoint"] is None
    assert by_lane["L2"]["passenger_throughput"] == 50 and by_lane["L2"]["versions"] == 2
