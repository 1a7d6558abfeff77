"""Session helpers.

The library never creates a session on its own; these helpers build one for
command-line use and find the shared folder for intermediate tables.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the queries are designed for: adaptive execution re-plans joins
# (broadcast when a side proves small, split skewed partitions) and coalesces
# small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of keys; this store keeps it on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "filmtally", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    Raises when it is not configured: intermediate tables must live on storage
    every executor can reach, never on one machine's local disk.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    return d


def work_dir(spark: SparkSession) -> str:
    """:func:`shared_dir`, or on a local master, where all tasks share one disk, a new temporary folder if none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if spark.sparkContext.master.split("[")[0] == "local":
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="filmtally-"))
    return shared_dir(spark)
