"""Spark session settings and shared helpers for the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, ANSI arithmetic (errors are
# handled with try_* functions), adaptive execution with skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partition values (months, sheet names, version ids) stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "transferlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        if k.startswith("spark.sql.") and spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When the setting is unset and Spark runs in local mode, a fresh
    folder is created and registered; on a cluster an unset setting is
    an error, because machine-local folders are not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="transferlake-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def run_timestamp(value) -> F.Column:
    """A run time as a TIMESTAMP literal, read in the session time zone (UTC); a column stays as it is."""
    return value if isinstance(value, F.Column) else F.to_timestamp(F.lit(str(value)))


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable on the workers, once per application.

    The package is zipped on this machine and handed to ``addPyFile``, as
    ``--py-files`` would at submit time; executors fetch it through Spark.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = (sc.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    name = os.path.basename(os.path.abspath(package_dir))
    target = os.path.join(tempfile.mkdtemp(prefix="transferlake-code-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the workers (needed by its Python data source)."""
    import os

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
