"""Session settings and the shared folders the jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcast when a side turns out small, split skewed partitions otherwise),
# and ANSI mode makes bad casts fail instead of silently giving NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LAKE_DIR_KEY = "spark.ledgerlake.lakeDir"


def build_session(
    app_name: str = "ledgerlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def lake_dir(spark: SparkSession) -> str:
    """Root folder for published reports and snapshots.

    ``spark.ledgerlake.lakeDir`` when set; otherwise a folder under the
    cluster's checkpoint directory, else under the SQL warehouse directory,
    both of which are shared storage on a cluster.
    """
    explicit = spark.conf.get(LAKE_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return _join(ckpt, "ledgerlake")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "ledgerlake")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only when unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    path = _join(lake_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the lake folder."""
    return _join(lake_dir(spark), *parts)


def run_id() -> str:
    """A fresh identifier for one run's own output folder."""
    return uuid.uuid4().hex[:16]
