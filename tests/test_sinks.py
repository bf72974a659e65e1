"""Sinks: exports read back exactly, and run and key replacement never duplicate rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tarmac.sources import sinks

FORECAST_SCHEMA = "counter_id string, timestamp timestamp_ntz, forecast double, lower_bound double, upper_bound double"


def forecast(spark, counter: str, level: float):
    rows = [(counter, datetime(2026, 7, 1, h), level + h, level + h - 5.5, level + h + 5.25) for h in range(0, 24, 6)]
    rows.append((None, datetime(2026, 7, 2, 1), None, None, None))
    return spark.createDataFrame(rows, FORECAST_SCHEMA)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_csv_export_has_a_header_and_no_index(spark, tmp_path):
    df = forecast(spark, "PC-1", 100.0)
    path = str(tmp_path / "csv")
    sinks.export_forecast_csv(df, path)
    text = sinks.read_forecast_csv_text(spark, path)
    assert text.columns == df.columns
    back = text.select(
        "counter_id", F.to_timestamp_ntz("timestamp").alias("timestamp"),
        *[F.col(c).cast("double").alias(c) for c in ("forecast", "lower_bound", "upper_bound")],
    )
    assert bag(back) == bag(df)
    # A second export replaces the first.
    sinks.export_forecast_csv(forecast(spark, "PC-2", 1.0), path)
    assert {r[0] for r in sinks.read_forecast_csv_text(spark, path).collect()} == {"PC-2", None}


def test_parquet_export_is_partitioned_by_date(spark, tmp_path):
    df = forecast(spark, "PC-1", 100.0).withColumn("forecast_date", F.to_date("timestamp"))
    path = str(tmp_path / "parquet")
    sinks.export_forecast_parquet(df, path)
    folders = sorted(p.name for p in (tmp_path / "parquet").iterdir() if p.is_dir())
    assert folders == ["forecast_date=2026-07-01", "forecast_date=2026-07-02"]
    back = spark.read.parquet(path).select(*df.columns)
    assert bag(back) == bag(df)
    assert {r[0] for r in back.select("forecast_date").distinct().collect()} == {date(2026, 7, 1), date(2026, 7, 2)}


def test_rerunning_a_run_replaces_only_that_run(spark, tmp_path):
    path = str(tmp_path / "fact")
    run_a = forecast(spark, "PC-1", 100.0).withColumn("run_ts", F.lit(datetime(2026, 7, 1, 0)))
    run_b = forecast(spark, "PC-1", 200.0).withColumn("run_ts", F.lit(datetime(2026, 7, 1, 1)))
    sinks.write_run_partitions(run_a, path)
    sinks.write_run_partitions(run_b, path)
    again = forecast(spark, "PC-9", 7.0).withColumn("run_ts", F.lit(datetime(2026, 7, 1, 0)))
    sinks.write_run_partitions(again, path)
    sinks.write_run_partitions(again, path)
    table = spark.read.parquet(path)
    assert table.count() == run_b.count() + again.count()
    assert bag(table.where(F.col("counter_id") == "PC-9").select(*again.columns)) == bag(again.where("counter_id = 'PC-9'"))
    assert table.where("counter_id = 'PC-1'").count() == 4


def test_replacing_rows_by_key_keeps_other_keys(spark, tmp_path):
    path = str(tmp_path / "models")
    first = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, v int")
    sinks.replace_rows_by_key(spark, first, path, ["k"], buckets=4)
    update = spark.createDataFrame([("A", 10), (None, 30)], "k string, v int")
    sinks.replace_rows_by_key(spark, update, path, ["k"], buckets=4)
    sinks.replace_rows_by_key(spark, update, path, ["k"], buckets=4)
    got = bag(spark.read.parquet(path).select("k", "v"))
    assert got == bag(spark.createDataFrame([("A", 10), ("B", 2), (None, 30)], "k string, v int"))


def test_a_second_export_leaves_no_stale_dates(spark, tmp_path):
    df = forecast(spark, "PC-1", 100.0).withColumn("forecast_date", F.to_date("timestamp"))
    path = str(tmp_path / "again")
    sinks.export_forecast_parquet(df, path)
    sinks.export_forecast_parquet(df.where("forecast_date = '2026-07-01'"), path)
    assert {r[0] for r in spark.read.parquet(path).select("forecast_date").distinct().collect()} == {date(2026, 7, 1)}


def test_missing_table_is_none_and_other_errors_are_raised(spark, tmp_path):
    assert sinks.read_if_exists(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        sinks.read_if_exists(spark, str(tmp_path / "broken")).count()
