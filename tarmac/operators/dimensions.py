"""Joining checkpoint readings to the terminal and checkpoint dimensions.

Dimensions are fixed lists (a handful of terminals and checkpoints) and are
broadcast after a size check. Ids match exactly as text: a lower-case or padded
id, or a legacy id, is unknown and is kept and flagged, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.times import read_feed_time


def enrich_dimensions(checkpoints: DataFrame, terminals: DataFrame, checkpoint_dim: DataFrame) -> DataFrame:
    """Every reading with terminal name, gates, checkpoint type and typical wait, plus match flags."""
    term = (terminals.select(
        F.col("id").alias("_tid"), F.col("name").alias("terminal_name"), "total_gates"
    ))
    chk = (checkpoint_dim.select(
        F.col("id").alias("_cid"), F.col("type").alias("checkpoint_type"), "typical_wait_time_minutes"
    ))
    out = checkpoints.join(term, F.col("terminal") == F.col("_tid"), "left").join(
        chk, F.col("checkpoint") == F.col("_cid"), "left"
    )
    return out.select(
        "terminal", "checkpoint", "lane_id", "wait_time_minutes", "passenger_throughput",
        read_feed_time("timestamp").alias("recorded_timestamp"),
        "terminal_name", "total_gates", "checkpoint_type", "typical_wait_time_minutes",
        F.col("_tid").isNotNull().alias("known_terminal"), F.col("_cid").isNotNull().alias("known_checkpoint"),
    )


def unknown_dimension_ids(checkpoints: DataFrame, terminals: DataFrame, checkpoint_dim: DataFrame) -> DataFrame:
    """Terminal and checkpoint values of the feed missing from the dimensions, with counts and landing span.

    The feed is first reduced to one row per distinct (terminal, checkpoint)
    pair, so only that small table meets the dimensions.
    """
    pairs = checkpoints.groupBy("terminal", "checkpoint").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    values = pairs.select(
        F.explode(F.array(
            F.struct(F.lit("terminal").alias("column_name"), F.col("terminal").alias("value"), "rows",
                     "first_received", "last_received"),
            F.struct(F.lit("checkpoint").alias("column_name"), F.col("checkpoint").alias("value"), "rows",
                     "first_received", "last_received"),
        )).alias("_v")
    ).select("_v.*")
    known = terminals.select(F.lit("terminal").alias("_col"), F.col("id").alias("_id")).unionByName(
        checkpoint_dim.select(F.lit("checkpoint").alias("_col"), F.col("id").alias("_id"))
    )
    unknown = values.join(
        known,
        (F.col("column_name") == F.col("_col")) & (F.col("value") == F.col("_id")),
        "left_anti",
    )
    return unknown.groupBy("column_name", "value").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def wait_vs_typical(hourly_load: DataFrame, checkpoint_dim: DataFrame, over_ratio: float = 1.5) -> DataFrame:
    """Hourly weighted mean wait beside the checkpoint's typical wait; ``over`` at ``over_ratio`` or more."""
    dim = (checkpoint_dim.select(F.col("id").alias("_cid"), F.col("typical_wait_time_minutes").alias("typical")))
    out = hourly_load.join(dim, F.col("checkpoint") == F.col("_cid"), "inner")
    ratio = F.when((F.col("typical") != 0) & F.col("mean_wait").isNotNull(), F.col("mean_wait") / F.col("typical"))
    return out.select(
        "terminal", "checkpoint", "hour", "mean_wait", "typical",
        (F.col("mean_wait") - F.col("typical")).alias("excess"),
        ratio.alias("ratio"),
        (ratio >= F.lit(over_ratio)).alias("over"),
    )
