"""The hourly checkpoint totals kept by a stream."""

from __future__ import annotations

import datetime as dt

from tarmac.sources import schemas
from tarmac.streaming import jobs


def test_a_late_reading_makes_no_hour_of_its_own(spark, tmp_path):
    landing, out, checkpoint = (f"{tmp_path}/{x}" for x in ("landing", "out", "checkpoint"))
    landings = [[("A", "10:10"), ("A", "12:50")], [("A", "12:55"), ("B", "10:40")], [("A", "20:00")]]
    for i, readings in enumerate(landings):
        rows = [
            {"terminal": "T1", "checkpoint": name, "lane_id": "L1", "wait_time_minutes": 5, "passenger_throughput": 7,
             "timestamp": f"2026-01-01T{time}:00Z", "received_at": dt.datetime(2026, 1, 2, i, tzinfo=dt.timezone.utc)}
            for name, time in readings]
        values = [tuple(row[f.name] for f in schemas.CHECKPOINT_METRICS) for row in rows]
        spark.createDataFrame(values, schemas.CHECKPOINT_METRICS).write.mode("append").parquet(landing)
        jobs.stream_hourly_series(spark, landing, out, checkpoint)
    got = {(r.checkpoint, r.hour.hour, r.readings, r.passengers) for r in jobs.read_sink(spark, out).collect()}
    assert got == {("A", 10, 1, 7), ("A", 12, 2, 14)}
