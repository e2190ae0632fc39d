"""Session settings and shared scratch space.

The library never changes settings of a session it is handed.  ``build_session``
is for scripts and tests that start their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state (distinct rows and users) lives in RocksDB: it spills to local disk
# instead of the executor heap and checkpoints incrementally.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Changes stay in memory until a snapshot is due, for each partition that an executor holds.
    # Small buffers keep that within bounds. One limit shared by all of them (boundedMemoryUsage)
    # makes each write flush a store once it is reached.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # Counting the stored rows costs another lookup for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The load folds repeated rows inside each task before it shuffles them. Small pieces of
# the files keep the rows of a task in memory, where larger ones would spill all of them.
LOAD_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, switch a join to
    # broadcast only once the measured side is small, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    **STREAM_CONF,
    # Reports are long chains of column expressions; recording where each was made slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Wall-clock timestamps carry no zone; keep the session zone fixed anyway.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "shoplens", shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings.

    Without ``master`` the one given to ``spark-submit`` or in the environment holds.
    Without ``shuffle_partitions`` Spark's own setting holds; adaptive execution
    merges partitions that turn out small.  A stream keeps the number it starts with.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_beside(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A session with the settings of ``spark`` and those of ``conf``, which ``spark`` does not get."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    # Spark does not list the settings of a state store as modifiable, yet reads them from the session.
    for key, value in conf.items():
        own.conf.set(key, value)
    return own


_LOCAL_SCRATCH: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``.  On a cluster it must be set, since a
    folder local to one machine would not survive the loss of an executor.  A
    local-mode session, where that one machine is the whole cluster, falls
    back to a new temporary folder for the process.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        if not _LOCAL_SCRATCH:
            _LOCAL_SCRATCH.append(tempfile.mkdtemp(prefix="shoplens-"))
        d = _LOCAL_SCRATCH[0]
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/shoplens/{purpose}-{uuid.uuid4().hex[:12]}"
