"""Session settings the jobs rely on, and where jobs keep their state.

The validators parse JSON with Spark's variant parser. A message may repeat a
member name; the last occurrence must count, which the parser only does when
``spark.sql.variant.allowDuplicateKeys`` is on. Every job calls
:func:`prepare_session` before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs, whatever the cluster defaults are.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only help; a cluster may already tune them.
ADVISED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in ADVISED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parallelism(spark: SparkSession) -> int | None:
    """Number of cores the session runs tasks on, when the session can tell
    (a Spark Connect client cannot)."""
    try:
        return spark.sparkContext.defaultParallelism
    except (NotImplementedError, AttributeError):
        return None


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and file sinks.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach; a cluster without it is an error, because a
    machine-local folder would be lost with its machine. Only a local-mode
    session (a laptop or a test) gets a private temporary folder when the
    setting is unset; it becomes the session's checkpoint folder, so later jobs share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except (NotImplementedError, AttributeError):
        context = None
    if context is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return root.rstrip("/")
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="eventsieve-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`state_root` for one run."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex}"
