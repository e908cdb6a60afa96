"""Session helpers: building a session, the shared work folder, size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes a table may have to be shipped whole to every task of a join.
BROADCAST_MAX_BYTES = 64 << 20


def build_session(master: str | None = None, app_name: str = "sentiflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Running word counts keep one counter per word forever: keep that
               # state in RocksDB on local disk rather than on the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    folder).  Jobs keep their state, models and materialized tables below it, so
    that they survive the loss of any executor.  It is an error to run without
    one on a cluster: a machine-local temporary folder would not survive there.
    Only a ``local[...]`` session without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sentiflow-"))
    return sc.getCheckpointDir().rstrip("/")


def input_key(path: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart.

    Only plain local paths depend on the working directory; a path with a scheme
    (``hdfs://``, ``s3a://``) means the same from anywhere.
    """
    full = path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)
    return hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store that Spark reads; None if it is missing."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(where) if store.exists(where) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return path_status(spark, path) is not None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return "/".join([checkpoint_root(spark), "sentiflow", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint root (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df``, computed once, with the hint to broadcast it if its rows are small enough together.

    The size is that of the rows written as JSON, which is about what they take in
    memory or more.  Larger frames get no hint, and the planner joins by a shuffle.
    """
    df = materialize(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a frame that arrives in fewer partitions than the cluster has cores.

    Small inputs often arrive as a single file and thus a single partition;
    training on it would use one core.  Large inputs are left untouched.  ``df`` must
    be a scan without a shuffle: counting the partitions of one would run it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
