"""Session helpers: a sensible local session and the shared storage folders.

Jobs that must cut lineage or keep state (streams, incremental tables, saved
models) write below the folder the cluster names in ``spark.checkpoint.dir``.
That setting is read from the session; :func:`build_session` sets one only
when the caller passes a folder and none is configured.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "orderlens",
) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    AQE stays on so that joins against small aggregated dimensions turn into
    broadcast joins from measured sizes, and skewed join partitions get split.
    The session time zone is UTC so that date parsing never meets a DST gap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return posixpath.join(root.rstrip("/"), "orderlens", f"{name}-{uuid.uuid4().hex[:12]}")


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir")
