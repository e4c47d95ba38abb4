"""Spark session settings and the shared working folder.

Every stored model, stream checkpoint and lineage cut lives under the folder
the cluster names in ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage (HDFS, S3, ...); only a local-mode session without the
setting gets a fresh temporary folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter at any scale: adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions;
# timestamps are wall-clock UTC as the sources land them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Shuffles start wide and adaptive execution merges them to ~128 MB
    # partitions, so one setting serves small and very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (the ids of lines already seen) lives in RocksDB
    # on executor disk with changelog checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Fallback folders of local sessions that run without spark.checkpoint.dir,
# one per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a fresh temporary folder is created and registered as the
    session's checkpoint folder; a cluster session without the setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app]
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
    folder = tempfile.mkdtemp(prefix="cartwheel-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "_lineage"))
    _LOCAL_FALLBACK[app] = folder
    return folder


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, without its lineage.

    Used where a costly or iterated frame feeds several later steps. The files
    survive a lost executor.
    """
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def home_dir(spark: SparkSession, label: str, source_dir: str) -> str:
    """The folder under the shared folder where jobs of ``label`` over one source folder keep their state.

    It is the same on every run, so a build replaces the tables of the last
    one and a stream resumes from its checkpoint, as long as the catalog knows them.
    """
    name = source_dir.rstrip("/")
    digest = hashlib.sha256(name.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{label}/{name.rsplit('/', 1)[-1]}-{digest}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"
