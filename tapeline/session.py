"""Session settings every job relies on, and where jobs keep their files."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Reference time used when a job is not given one: 2026-03-10 00:00:00 UTC.
DEFAULT_AS_OF = datetime(2026, 3, 10, tzinfo=timezone.utc)

#: Rows of the keyed tables live this long after their last write (one week).
RETENTION_SECONDS = 604_800

_SQL_SETTINGS = {
    # All stored times are UTC instants; day and hour buckets are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let the runtime re-plan joins and coalesce or split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts take many times their compressed size while a task sorts or cuts them: larger tables
    # get more tasks, not tasks with more memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Rows that are only dealt out to more tasks needn't be held and sorted first: Spark then
    # repeats the whole step if a lost task could deal them differently.
    "spark.sql.execution.sortBeforeRepartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows with long texts reach Python in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on (UTC above all).

    Also makes this package importable on the executors, which run its
    record codec inside tasks.
    """
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path on executors.

    Done once per Spark application.  A deployment that installs the
    package on every node may skip it; it is harmless there.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    bundle_dir = tempfile.mkdtemp(prefix="tapeline-code-")
    bundle = os.path.join(bundle_dir, "tapeline.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(here):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(bundle)
    _SHIPPED.add(app)


def build_session(app_name: str = "tapeline", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**_SQL_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def timestamp_lit(value: datetime | str | None) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming checkpoints and output tables there.
    When the session names no such folder (a local test session), one is
    made and registered as the session's checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc_dir = spark.sparkContext.getCheckpointDir()
        if jsc_dir:
            return jsc_dir
        path = tempfile.mkdtemp(prefix="tapeline-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    root = shared_dir(spark)
    return os.path.join(root, "tapeline", f"{name}-{uuid.uuid4().hex[:12]}")
