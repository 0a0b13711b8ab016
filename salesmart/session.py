"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# runtime sizes, splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}

# Shuffle sizes that the joins and counts are planned for. With Spark's own (64 MB, at
# most 200 partitions) a task gets millions of these short rows, and more as tables grow.
SHUFFLE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    # Counts start in the tasks that read files; 8 MB hold about two million concession lines.
    "spark.sql.files.maxPartitionBytes": "8m",
}


def size_shuffles(spark: SparkSession) -> None:
    """Give a session the shuffle sizes that it leaves open; those that were set are kept.

    A set number of shuffle partitions also counts as the number to start from.
    """
    for key, value in SHUFFLE_CONF.items():
        given = [key] if "Num" not in key else [key, "spark.sql.shuffle.partitions"]
        if all(spark.conf.get(k, None) is None for k in given):
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for the files jobs write.

    This is ``spark.checkpoint.dir`` when the session names it, otherwise
    the checkpoint folder already set on the context. On a cluster one of
    them must name storage every executor can reach; only a local session
    without either gets a fresh local folder, which becomes its checkpoint
    folder so that later calls reuse it.
    """
    context = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"
