"""Stored tables: their rows, and what is left on disk besides them."""

from tarmac.llm.storage import CLEANUP, stored


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_shuffle_files_go_with_the_write(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP)
    counts = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP) == setting
    assert counts.count() == 7
