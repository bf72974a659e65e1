"""Feed reports on records made up for the test."""

from pyspark.sql import functions as F
from tarmac.functions.times import instant_literal, is_blank
from tarmac.operators.rollups import feed_freshness


def test_blank_is_any_white_space(spark):
    rows = spark.createDataFrame([(None, True), ("", True), (" \t\n", True), ("x ", False)], "text string, expected boolean")
    assert rows.where(is_blank("text") != F.col("expected")).count() == 0


def test_a_feed_without_records_is_reported(spark):
    schema = "timestamp string, received_at timestamp"
    full = spark.sql("select '2026-07-01T10:00:00Z' as timestamp, timestamp'2026-07-01 11:00:00' as received_at")
    found = feed_freshness({"movements": full, "checkpoints": spark.createDataFrame([], schema)}, instant_literal("2026-07-02T00:00:00Z"))
    assert {r.feed: (r.event_age_hours, r.is_fresh) for r in found.collect()} == {"movements": (14.0, True), "checkpoints": (None, False)}


def test_freshness_reduces_each_feed_before_records_move(spark, capsys):
    feed = spark.range(1000).select(F.lit("2026-07-01T10:00:00Z").alias("timestamp"), F.timestamp_seconds("id").alias("received_at"))
    found = feed_freshness({"movements": feed, "checkpoints": feed}, instant_literal("2026-07-02T00:00:00Z"))
    assert found.count() == 2
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out
