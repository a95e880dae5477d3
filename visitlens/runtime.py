"""Session settings and shared-storage locations.

`build_session` gives the settings the jobs are tuned for: adaptive execution with skew-join
splitting and partition coalescing, a broadcast threshold that the optimizer checks against
table statistics, and UTC as the session zone (all times here are zone-less anyway).

Work folders for sinks and resumable jobs live under the cluster's shared
`spark.checkpoint.dir`, never on a machine-local disk. That setting is read from the session;
`ensure_checkpoint_dir` only fills it in when it is unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings for large inputs. Shuffle partitions are a starting point that AQE coalesces;
# skewed join partitions (a hot user or session) are split at run time.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "visitlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a fresh local folder only when none is configured."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="visitlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job's output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/visitlens-work/{purpose}-{uuid.uuid4().hex[:12]}"



_MEMO: dict[tuple, object] = {}


def application_memo(name: str, build: Callable[[], T]) -> T:
    """`build()` once per running Spark application, for values such as lists of unresolved
    column expressions that every DataFrame of the application can share. Without an
    active classic session the value is built afresh."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return build()
    try:
        sc = spark.sparkContext
        key = (name, sc.applicationId, sc.startTime)
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) build the value each time.
        return build()
    if key not in _MEMO:
        for stale in [k for k in _MEMO if k[0] == name]:
            del _MEMO[stale]
        _MEMO[key] = build()
    return _MEMO[key]
