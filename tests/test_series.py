"""Hourly series on histories made up for the test, and how Spark spreads them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import series as S
from tarmac.operators.forecast import HOURLY, retrain_candidates, series_spans, with_spans
from tarmac.plans import forecasting

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def history(spark):
    """Forty counters with 60 days each, of which every fifth hour is missing."""
    hours = spark.range(40 * 24 * 60).select(
        F.format_string("C%02d", F.col("id") % 40).alias("counter_id"), F.floor(F.col("id") / 40).cast("int").alias("hour"))
    start = F.lit(START).cast("timestamp_ntz")
    return hours.where("hour % 5 <> 3").select(
        "counter_id", F.lit("T1").alias("terminal"), (start + F.make_dt_interval(hours="hour")).alias("timestamp"), (F.col("hour") % 24).cast("bigint").alias("passenger_count"))


def executed_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_gaps_and_repeated_times(spark):
    hour = [START + dt.timedelta(hours=i) for i in range(6)]
    values = spark.createDataFrame(
        [("a", hour[0], 1.0), ("a", hour[3], 2.0), ("a", hour[3], 3.0), (None, hour[1], 4.0), (None, hour[2], None), (None, None, 5.0), ("b", None, 6.0)],
        "k string, ds timestamp_ntz, y double")
    want = [("a", 0, 1.0), ("a", 1, None), ("a", 2, None), ("a", 3, 2.0), ("a", 3, 3.0), (None, 1, 4.0), (None, 2, None)]
    assert sorted(map(repr, ((r.k, hour.index(r.ds), r.y) for r in S.fill_series(values, "k").collect()))) == sorted(map(repr, want))


def test_baseline_never_sends_the_hours_to_the_driver(history, capsys):
    baseline = S.seasonal_baseline(S.hourly_series(history))
    assert "Broadcast" not in executed_plan(baseline, capsys)
    assert baseline.count() == 40 * 168


def test_recent_hours_are_compared_without_joins(history, capsys):
    recent = S.recent_vs_baseline(S.hourly_series(history))
    assert "Join" not in executed_plan(recent, capsys)
    assert recent.count() == 40 * 48
    assert recent.where("actual is not null and (diff <> 0 or not within)").count() == 0


def test_retraining_joins_only_the_models(spark, history, capsys):
    models = spark.createDataFrame([("C01", START)], "counter_id string, trained_at timestamp")
    due = retrain_candidates(S.hourly_series(history), models, F.lit(START + dt.timedelta(days=1)).cast("timestamp"), "counter_id")
    assert executed_plan(due, capsys).split("== Initial Plan ==")[0].count("Join") == 1
    assert {r.reason for r in due.collect()} == {"no_model", "stale"}


def test_hours_to_train_on_are_read_without_joins(history, capsys):
    known = S.hourly_series(history).where("y is not null")
    assert "Join" not in executed_plan(known, capsys)
    assert known.count() == history.count()


def test_future_grid_is_spread_over_tasks(spark, history, tmp_path):
    history.write.parquet(f"{tmp_path}/traffic_history.parquet")
    grid = forecasting.future_grid(spark, str(tmp_path)).where("not is_future")
    assert grid.select(F.spark_partition_id()).distinct().count() > 4
    assert grid.count() == 40 * 24 * 60


def test_hours_to_train_on_stay_on_the_executors(history, capsys):
    series = S.hourly_series(history)
    spans = series_spans(series, ["counter_id"], HOURLY).select("counter_id", "first_ds", "last_ds", "y_scale", "_median", "yearly_on", "reg_mean", "reg_std")
    train = with_spans(series.select("counter_id", "ds", "y"), spans, ["counter_id"])
    assert "Broadcast" not in executed_plan(train, capsys)
    assert train.count() == series.count()
