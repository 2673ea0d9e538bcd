"""Session settings and the shared checkpoint folder.

Jobs run on whatever session the caller owns. `build_session` is a convenience for scripts and tests; library
functions never create a session of their own and only read settings from the one they are given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for: adaptive execution re-plans shuffles at run time and
# splits skewed join partitions; Arrow carries data to the few pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "eventlens", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    On a cluster, leave `master` to the launcher and give `spark.checkpoint.dir` a shared folder; `checkpoint_dir`
    is only used when the launch configuration names none, as in tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # A checkpoint folder named by the launch configuration (the cluster's shared folder) always wins.
    sc = spark.sparkContext
    launched = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if checkpoint_dir and not launched:
        sc.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or the context's checkpoint directory).

    Intermediate tables that cut lineage are written below it, so they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder for one intermediate table."""
    return os.path.join(checkpoint_root(spark), "eventlens", f"{name}-{uuid.uuid4().hex}")
