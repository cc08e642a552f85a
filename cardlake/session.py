"""Session helpers: a local session for tests and the shared working folder."""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "cardlake", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE on).

    On a cluster the session comes from the platform; only the settings below
    matter: UTC session time zone and adaptive execution with skew-join
    splitting, so a hot key is split instead of landing in one task.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Session-level settings every job relies on.

    Python workers on this machine also get the folder this package was imported
    from; on a cluster the package is installed or shipped with the application.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(pathlib.Path(__file__).resolve().parents[1]))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Reads ``spark.checkpoint.dir`` from the session (falling back to the
    context's checkpoint folder).  Raises when neither is set: working tables
    must live on storage every executor can reach.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def digest(*parts: str) -> str:
    """Short stable digest used to name working folders."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]
