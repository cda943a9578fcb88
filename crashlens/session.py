"""Spark session defaults and the shared scratch folder.

The defaults switch on adaptive execution (partition coalescing and skew-join
splitting), pin the session time zone to UTC and turn the web UI off. They are
applied only where the session does not already set them, so a cluster's own
configuration always wins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "crashlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above under any given settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    given = submitted_conf()
    defaults = {key: value for key, value in DEFAULT_CONF.items() if not given.contains(key)}
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def submitted_conf() -> SparkConf:
    """What spark-submit and the cluster's files have set; known once the JVM runs."""
    SparkContext._ensure_initialized()
    return SparkConf()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime defaults that the session leaves unset."""
    for key, value in DEFAULT_CONF.items():
        if key in ("spark.ui.enabled", "spark.ui.showConsoleProgress", "spark.sql.session.timeZone"):
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present; executors may be lost at any
    time, so intermediate tables live only in that shared folder. A local
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = _context(spark)
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    root = tempfile.mkdtemp(prefix="crashlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: if an executor is lost later on, its tasks read the
    files again instead of computing everything anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
