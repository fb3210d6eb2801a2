"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "txaudit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the audit jobs are written for.

    Adaptive execution re-plans joins at run time (broadcast of sides that
    turn out small, splitting of skewed partitions such as a customer holding
    a large share of all events) and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables and checkpoints of one run of ``job``.

    It lives under the shared folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a folder of its own, which is then registered as the checkpoint
    folder; a cluster session without it is an error, because machine-local
    folders do not survive the loss of an executor.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder before running {job}")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txaudit-"))
        base = spark.sparkContext.getCheckpointDir()
    path = os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering one only for a
    local session that has none (see ``work_dir``)."""
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get(CHECKPOINT_KEY, None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    work_dir(spark, "checkpoint")
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and continue from there.

    Used before a step that runs several Spark actions over the same rows:
    later actions read the written rows instead of recomputing the lineage,
    and a lost executor recovers from storage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
