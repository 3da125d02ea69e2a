"""Session construction and the shared work folder.

Jobs that write intermediate data (stream checkpoints, landed sink output,
cut lineage) put it under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state (first scores, distinct candidates) kept in RocksDB on local
    # disk rather than in executor heap, so large state does not crowd memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tagjoy", conf: dict | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and the UI off.

    ``conf`` entries override the defaults, e.g. shuffle partitions sized to
    the cluster or ``spark.checkpoint.dir`` in tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing checkpoints to a local
    temporary folder would lose them with the executor that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tagjoy/{job}/{uuid.uuid4().hex}"
