"""Session settings the library relies on, and where jobs put their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that change results, not only speed.
#  * Times are zone-less UTC; a non-UTC session zone shifts calendar functions.
#  * JSON objects may repeat a key; the last occurrence counts, as in JSONB.
SEMANTIC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: runtime re-planning, skew splitting and partition sizing.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}

# Python workers and the JVM each hold whole batches, in memory outside the heap.
PYTHON_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; safe to call repeatedly."""
    for key, value in {**SCALE_SETTINGS, **SEMANTIC_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def limit_python_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, so that a task's memory does not grow with their length."""
    for key, value in PYTHON_BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def register_checkpoints(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which ``checkpoint()`` then uses too.

    On a cluster the folder must be shared storage that every executor can
    reach.  A session that names none uses a folder inside its warehouse,
    which is shared by the same reasoning: tables are written there.
    """
    try:
        context = spark.sparkContext
    except Exception:  # a session without a local SparkContext (Spark Connect)
        context = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context is not None and not root:
        root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that must write intermediate tables (to cut lineage or to stage a
    batch before an append) write them here.  The folder does not exist yet.
    """
    return f"{register_checkpoints(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path_in_warehouse(spark: SparkSession, name: str) -> str:
    """A new, unique folder path in the warehouse, for tables that outlive their job."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
