"""Session settings and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or exports need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``. Only when the session has none (a local session, as
in tests) does :func:`work_dir` create a private one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library expects: UTC clock, adaptive
# execution (coalescing small shuffle partitions and splitting skewed ones),
# and Arrow for the few pandas steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Feed payloads may name a member twice.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tarmac") -> SparkSession:
    """A local session with the library's settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the library's runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only if unset.

    A cluster names the folder in ``spark.checkpoint.dir``; it is read from the
    session and used as is. A local session without it gets a fresh folder,
    which is also registered with the SparkContext so that
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
