"""Defaults of the transit models and helpers to obtain a configured session.

The thresholds are the network's business rules; every operator takes them as
keyword arguments with these defaults.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

# Pings older than this, measured back from ``as_of``, are out of every model.
RETENTION = timedelta(hours=48)
# Local zone of the network: service dates and timetable times are local.
NETWORK_TZ = "America/Los_Angeles"
# Delays outside [-30, 120] minutes are treated as mismatched, not as service.
PLAUSIBLE_MINUTES = (-30, 120)
# An arrival is on time when its delay lies in [-1, 5] minutes.
ON_TIME_MINUTES = (-1, 5)
# Anomaly fence: same-day stop p75 plus this many window-wide stop IQRs.
IQR_K = 1.5
# A bottleneck crawls at or below this speed (metres per second) ...
CRAWL_MPS = 2.2
# ... and has a segment speed z-score strictly below this value.
Z_CUT = -1.5
# Corridor "worst case" speed quantile.
WORST_Q = 0.15
# Minute of the hour at which the hourly rebuild is expected to run.
RUN_MINUTE = 5
# Cell size in degrees of the bottleneck hot-spot grid.
HOTSPOT_CELL_DEG = 0.01
# Most bytes of files or shuffled rows that one task should read.  Pings take some 20 times
# that in memory once a task sorts or groups them.
TASK_BYTES = 16 << 20


def session_defaults(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings the package relies on.

    The session zone must be UTC: every instant in the data is UTC and local
    times are derived explicitly with the network zone.  AQE re-plans joins
    from runtime sizes, coalesces small shuffle partitions and splits skewed
    ones.  The number of shuffle partitions is the cluster's own unless given.
    """
    chosen = {} if shuffle_partitions is None else {
        "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    return chosen | {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str | None = None, app_name: str = "transitlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :func:`session_defaults` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = session_defaults(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC, which all column expressions assume."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def byte_setting(spark: SparkSession, name: str, default: str) -> int:
    """A size setting of the session, such as ``10m``, in bytes."""
    text = str(spark.conf.get(name, default)).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    number = text.rstrip("bkmg")
    return int(float(number) * units.get(text[len(number):] or "b", 1))


def ensure_small_tasks(spark: SparkSession) -> None:
    """Plan tasks that read at most ``TASK_BYTES``, or less if the session says so.

    The memory of a task then depends on this size, not on that of the tables.
    """
    for name, default in (("spark.sql.files.maxPartitionBytes", "128m"),
                          ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")):
        if byte_setting(spark, name, default) > TASK_BYTES:
            spark.conf.set(name, str(TASK_BYTES))


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    The folder comes from the session's checkpoint directory (set by
    ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a
    local-mode session without one gets its own folder, because a local
    folder is not shared between executors on a cluster.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="transitlens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def mart_root(spark: SparkSession) -> str:
    """Stable folder of this session for published marts, under the shared
    checkpoint folder; repeated publishes there replace earlier versions."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/marts"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, creating a folder only when unset."""
    if not spark.sparkContext.getCheckpointDir():
        shared_work_dir(spark, "checkpoint")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code in tasks can open local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path



def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs that run Python inside tasks (frame and archive decoding) need the
    package on the executors; when it is not installed there, a zip of it is
    added with ``addPyFile``, as ``spark-submit --py-files`` would do.
    """
    import shutil
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_transitlens_shipped", False):
        return
    package_dir = Path(__file__).resolve().parent
    staging = tempfile.mkdtemp(prefix="transitlens-pyfiles-")
    archive = shutil.make_archive(f"{staging}/transitlens", "zip",
                                  root_dir=package_dir.parent, base_dir=package_dir.name)
    sc.addPyFile(archive)
    sc._transitlens_shipped = True
