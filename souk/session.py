"""Session settings and the shared work folder.

Jobs that write side outputs or cut lineage put them under the shared folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster it must be set: a
machine-local temporary folder would be lost with the executor that wrote it.
Only a session on a single machine gets a scratch folder when none is set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE coalesces the many shuffle partitions
# sized for the full data down to what a small run needs, and splits skewed join
# partitions (one product holds a tenth of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster: start from many shuffle partitions and let AQE
# coalesce them to the advisory size; keep streaming state in RocksDB so state
# per order or per line stays off the JVM heap; read files in larger splits.
SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "souk",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session shares one disk, so a scratch folder serves.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="souk-work-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their outputs and checkpoints there"
        )
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``df.checkpoint()`` use the configured shared folder."""
    d = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d + "/rdd-checkpoints")
    return d
