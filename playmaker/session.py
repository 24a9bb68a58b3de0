"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings every job here relies on: UTC wall clock, adaptive execution with skew splitting,
# and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "playmaker",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``).
    Only a local session without either gets a fresh temporary folder. Elsewhere each machine would
    write to its own disk, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="playmaker-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/jobs/{name}-{uuid.uuid4().hex[:12]}"


# Intermediate tables of this process that still exist: what deletes each, and the thread that made it.
_scratch: dict[str, tuple[Callable[[], None], int]] = {}


@atexit.register
def _discard(paths: list[str] | None = None) -> None:
    for path in list(_scratch) if paths is None else paths:
        _scratch.pop(path)[0]()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """As ``job_dir``, for an intermediate table: it is deleted when this process ends."""
    path = job_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def remove() -> None:
        try:
            files.delete(folder, True)
        except (Py4JError, OSError):
            pass  # the JVM has ended first; nothing else can be done from here

    _scratch[path] = (remove, threading.get_ident())
    return path


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the intermediate tables made inside the block, by this thread, at its end.

    For jobs that run for days, such as the handler of a stream's micro-batches.
    """
    before = set(_scratch)
    try:
        yield
    finally:
        own = threading.get_ident()
        _discard([p for p, (_, thread) in list(_scratch.items()) if p not in before and thread == own])
