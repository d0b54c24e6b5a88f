"""Session construction and the shared storage root.

Jobs that write tables, checkpoints or staging files put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by every
executor, so it survives the loss of any one of them. Only a local-mode
session that has no such folder gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every lakeshore session wants: adaptive execution re-plans joins
# and shuffle sizes from runtime statistics and splits skewed join
# partitions; UTC keeps date arithmetic on epoch values exact.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming deduplication keeps every distinct row it has seen; RocksDB
    # keeps that state on local disk (checkpointed as changelogs to the
    # shared folder) instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "lakeshore",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getConf().get("spark.checkpoint.dir")):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's tables, checkpoints and staging.

    Reads ``spark.checkpoint.dir``. When it is unset on a local-mode session
    (tests, a laptop), a fresh temporary folder is created and registered as
    the checkpoint folder. On a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; lakeshore needs a shared folder "
            "for tables, checkpoints and staging files on a cluster")
    folder = tempfile.mkdtemp(prefix="lakeshore-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
