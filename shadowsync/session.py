"""Session helpers: a sensible local session and the shared scratch location."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC rendering of instants,
# adaptive execution for skewed keys and partition coalescing.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shadowsync",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's base settings.

    ``driver_memory`` matters in local mode, where the driver runs the tasks."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset (a
    local test session) a fresh private folder is created and set.
    """
    current = (spark.conf.get("spark.checkpoint.dir", None)
               or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
               or spark.sparkContext.getCheckpointDir())
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="shadowsync-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def store_root(spark: SparkSession, name: str) -> str:
    """A folder for job output under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def write_through(df, name: str = "stage"):
    """Cut lineage by writing ``df`` as Parquet into a fresh folder under the
    shared checkpoint folder and reading it back.  Cheaper than RDD
    checkpointing for wide rows, and it survives lost executors."""
    import uuid

    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/shadowsync/stages/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Arrow batches sent to Python hold at most about so many bytes.
BATCH_BYTES = 2 << 20


def map_batches(df, work, schema):
    """``df.mapInArrow`` in small batches.  Spark's own limit is 64 MB, which the executor and its Python worker hold
    several times over for every running task.  A limit that the session has set stays."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(limit, None) is None:
        df.sparkSession.conf.set(limit, str(BATCH_BYTES))
    return df.mapInArrow(work, schema)


def broadcast_if_small(df, rows: int = 1_000_000):
    """Mark ``df`` for a broadcast join if it has at most ``rows`` rows; else leave
    the choice to the optimizer.  For narrow tables that were written before, so
    that counting them is cheap."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
