"""Staffing and curbside plans, and the live flight board, on records made up for the test."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.functions.times import instant_literal
from tarmac.operators import planning
from tarmac.session import work_dir
from tarmac.streaming import jobs

CLOCK = "2026-07-02T00:00:00Z"
START = dt.datetime(2026, 1, 5)


def test_lanes_are_the_smallest_whole_number_that_suffices(spark):
    rows = [(0.0, 10.0, 0), (-3.0, 10.0, 0), (10.0, 10.0, 1), (10.1, 10.0, 2), (0.3, 0.1, 3), (0.7, 0.1, 7), (5.0, 0.0, None), (5.0, None, None)]
    plan = spark.createDataFrame(rows, "passengers double, rate double, lanes int")
    assert all(r.got == r.lanes for r in plan.withColumn("got", planning.lanes_for(F.col("passengers"), F.col("rate"))).collect())


def test_unknown_hours_are_not_zero_and_lanes_tell_the_checkpoint(spark):
    readings = [("L1", 0, 10), ("L2", 0, 5), ("L1", 1, None), ("L1", 3, 7), ("L1", 4, None), ("other", 9, 99)]
    readings = spark.createDataFrame([(lane, START + dt.timedelta(hours=h, minutes=5), n, "wrong") for lane, h, n in readings], "lane_id string, recorded_timestamp timestamp, passenger_throughput long, terminal string")
    lanes = spark.createDataFrame([("L1", "T1", "c", 30), ("L2", "T1", "c", 50), ("L3", "T2", "c", 50)], "lane_id string, terminal string, checkpoint string, passengers_per_hour long")
    series = planning.checkpoint_passengers(readings, lanes)
    assert [(r.terminal, r.ds.hour, r.y) for r in series.orderBy("ds").collect()] == [("T1", 0, 15.0), ("T1", 1, None), ("T1", 2, None), ("T1", 3, 7.0), ("T1", 4, None)]
    plan = planning.staffing_needs(series, lanes, instant_literal(CLOCK)).collect()
    assert len(plan) == 72 and min(r.hour for r in plan) == START + dt.timedelta(hours=5)
    assert all(r.lane_rate == 40 and r.lanes_installed == 2 and r.lower < r.passengers < r.upper and r.short == (r.lanes_needed > 2) for r in plan)


def test_the_interval_of_the_sum_covers_held_out_hours(spark):
    """Drop-offs and pick-ups rise and fall together, so their sum varies more than if they didn't."""
    r = np.random.default_rng(1)
    hours = np.arange(24 * 28 + 72)
    level = 40 + 15 * np.sin(2 * np.pi * hours / 24)
    both = r.normal(0, 6, len(hours))
    drops, picks = (np.maximum(np.rint(level + both + r.normal(0, 1, len(hours))), 0).astype(int) for _ in range(2))
    rows = [(START + dt.timedelta(hours=int(h)), int(n), int(m)) for h, n, m in zip(hours[:-72], drops, picks)]
    feed = spark.createDataFrame(rows, "entry_time timestamp, drops int, picks int")
    bookings = feed.select("entry_time", F.explode(F.array_repeat(F.lit(" Dropped_goods"), F.col("drops"))).alias("status")).union(
        feed.select("entry_time", F.explode(F.array_repeat(F.lit("PICKUP_COURIER"), F.col("picks"))).alias("status"))).withColumn("lot_id", F.when(F.rand(1) < 0.5, " lot_a").otherwise("Lot_A"))
    bookings = bookings.union(spark.createDataFrame([(START, "Dropped_Goods", "B"), (START - dt.timedelta(hours=9), "Cancelled", "B"), (None, "Dropped_Goods", "C"), (START, "Dropped_Goods", None)], "entry_time timestamp, status string, lot_id string"))
    plan = planning.curbside_load(planning.curbside_entries(bookings), instant_literal(CLOCK)).orderBy("hour").collect()
    assert sorted({x.lot_id for x in plan}) == ["B", "LOT_A"] and len(plan) == 144
    assert all(x.lower < x.vehicles < x.upper and abs(x.drop_offs + x.pick_ups - x.vehicles) < 1e-9 for x in plan)
    own = [x for x in plan if x.lot_id == "LOT_A"]
    assert own[0].hour == START + dt.timedelta(hours=int(hours[-72]))
    covered = np.mean([x.lower <= n <= x.upper for x, n in zip(own, (drops + picks)[-72:])])
    assert covered >= 0.88


def test_the_board_is_the_same_whatever_lands_when(spark):
    r = random.Random(8)
    stages = ["Runway", " hardstand", "Terminal_Gate_b", "Taxiway", None]
    rows = []
    for i in range(400):
        time = START + dt.timedelta(minutes=r.randrange(300))
        rows.append((r.choice(["A1", "A2", "a2", None, *(f"F{k}" for k in range(20))]), r.choice([None, "TUG_1", "TUG_2"]), r.choice(stages), r.choice([time.isoformat() + "Z", "junk"]), START + dt.timedelta(hours=r.randrange(9))))
    want = {}
    known = {"Runway": ("Runway", None), " hardstand": ("Hardstand", None), "Terminal_Gate_b": ("Gate", "B")}
    for flight, tug, status, time, landed in rows:
        if flight and status in known and time != "junk":
            want[flight] = max(want.get(flight, ()), (time, landed, status, tug or ""))
    schema = "flight_id string, vehicle_id string, status string, timestamp string, received_at timestamp"
    root = work_dir(spark, "board-test")
    r.shuffle(rows)
    for part in (rows[:150], rows[150:300], rows[300:] + rows[:50]):
        spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(f"{root}/landing")
        jobs.stream_flight_board(spark, f"{root}/landing", f"{root}/board", f"{root}/checkpoint", max_files_per_trigger=1)
    got = {x.flight_id: x for x in jobs.read_flight_board(spark, f"{root}/board").collect()}
    assert {k: (x.event_timestamp.isoformat() + "Z", x.received_at, x.stage, x.gate, x.vehicle_id or "") for k, x in got.items()} == {k: (time, landed, *known[status], tug) for k, (time, landed, status, tug) in want.items()}
