"""Failure streaks on a built run log, against a direct walk through each job's runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from tarmac.operators.alerts import alert_failure_streaks

START = datetime(2026, 6, 1, 21, 0)

# run_id, job_name, status, started_at offset in hours (made up for the test). Job "a" has a streak
# across midnight with a still-running run inside it; job "b" has a tie on start time broken by run id.
RUNS = [
    (1, "a", "failed", 0), (2, "a", " FAILED ", 1), (3, "a", None, 2), (4, "a", "failed", 3),
    (5, "a", "Failed", 4), (6, "a", "succeeded", 5), (7, "a", "failed", 6), (8, "a", "failed", 7),
    (9, "b", "failed", 0), (11, "b", "failed", 1), (10, "b", "succeeded", 1), (12, "b", "failed", 2),
    (13, "b", "failed", 3), (14, "b", "failed", 30), (15, "B", "failed", 31), (16, "b", "failed", 32),
]


def walk(runs):
    out = []
    for job in sorted({r[1] for r in runs}):
        ordered = sorted((r for r in runs if r[1] == job and r[2] is not None), key=lambda r: (r[3], r[0]))
        streak = []
        for r in ordered + [(None, job, "end", None)]:
            if r[2].strip().lower() == "failed":
                streak.append(r)
                continue
            if len(streak) >= 3:
                out.append((job, streak[0][0], streak[-1][0], len(streak)))
            streak = []
    return sorted(out)


def test_streaks_match_a_direct_walk(spark):
    df = spark.createDataFrame(
        [(rid, job, status, START + timedelta(hours=h), 1) for rid, job, status, h in RUNS],
        "run_id bigint, job_name string, status string, started_at timestamp, attempt int",
    )
    got = sorted(
        (r["job_name"], r["first_run_id"], r["last_run_id"], r["failures"])
        for r in alert_failure_streaks(df).collect()
    )
    assert got == walk(RUNS)
    assert ("a", 1, 5, 4) in got
    assert ("b", 11, 16, 5) in got
