"""Session settings and the shared folder that jobs write to.

Jobs write releases, findings and run logs under a warehouse folder. On a cluster that folder
must be shared by all executors, so it comes from the session: ``tidemark.warehouse.dir`` when
set, else a ``tidemark`` folder inside the session's ``spark.checkpoint.dir``. Each job run
takes its own new sub-folder, so runs never overwrite each other's files. Without either setting, the session's
``spark.sql.warehouse.dir`` (where Spark keeps managed tables) is used, unless it lies on one machine of a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tidemark.warehouse.dir"


def local_session(app: str = "tidemark", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, memory: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI).

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if memory:
        b = b.config("spark.driver.memory", memory)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder jobs write to; raises when the session names none."""
    d = spark.conf.get(WAREHOUSE_CONF, None)
    if d:
        return d.rstrip("/")
    cp = checkpoint_root(spark)
    if cp:
        return cp.rstrip("/") + "/tidemark"
    wh = spark.conf.get("spark.sql.warehouse.dir", None)
    on_this_machine = wh and (wh.startswith("file:") or ":" not in wh)
    if wh and (spark.sparkContext.master.startswith("local") or not on_this_machine):
        return wh.rstrip("/") + "/tidemark"
    raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
