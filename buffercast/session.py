"""Spark session settings and the shared storage folder.

The jobs in this package are plain DataFrame code, so they run in any session.
`build_session` gives the settings they are tuned for: UTC session time, adaptive
execution (runtime broadcast of small join sides, skew-join splitting, partition
coalescing) and Arrow for the few pandas steps.

Stored tables, model artifacts and streaming checkpoints live under the folder a
cluster names in `spark.checkpoint.dir`. That folder is shared by all executors,
so a lost executor never takes stored state with it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from buffercast import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "buffercast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Where the setting is unset and Spark runs in local mode (tests, a laptop), a
    fresh folder is made and registered, so later calls in the session agree. On a
    cluster the setting must be given: a machine-local folder would not survive
    the loss of the machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="buffercast-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def store_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for tables derived from `data_dir`.

    The same input folder always maps to the same place, so a stored feature table
    or model can be reused by a later job in the same deployment; a new release
    of the package stores under its own version folder.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "buffercast-store", f"v{__version__}", tag, *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder of its own for one run: nothing else writes or reads there."""
    return "/".join([checkpoint_root(spark), "buffercast-runs", f"run-{uuid.uuid4().hex}", *parts])
