"""Spark session settings the library's plans are designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings the plans rely on: adaptive execution re-plans joins from real sizes,
#: splits skewed join partitions and coalesces small shuffle partitions. Checkpoints
#: that no plan refers to any more are removed.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied (for tools and tests)."""
    builder = SparkSession.builder.master(master).appName("shelfwork")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Stored bytes of a table for each shuffle partition. A loan takes about 10 bytes in a file and 100 in a sort or hash table.
PARTITION_BYTES = 8 << 20
#: For larger tables: what a task reads of files and of shuffled rows, at most. Shuffled columns are few and small
#: (half a million loans in 4 MB), so larger parts would let a task's memory grow with the table again.
TASK_CONF: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle has before adaptive execution joins small ones."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(_FIRST_PARTITIONS, None) or 0))


def fit_partitions(spark: SparkSession, path: str) -> None:
    """Let the session's shuffles and scans have enough partitions for the table at ``path``.

    With a fixed number, the rows that a task sorts or groups grow with the table. Small tables
    change nothing. Shuffles never get fewer partitions, and sizes that the user set stay.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(folder).getLength() if files.exists(folder) else 0
    if size > PARTITION_BYTES * shuffle_partitions(spark):
        spark.conf.set(_FIRST_PARTITIONS, str(-(-size // PARTITION_BYTES)))
    if size > PARTITION_BYTES:
        for name, value in TASK_CONF.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, making a scratch one only in local mode.

    On a cluster the folder must be shared by all executors, so it has to be
    named in ``spark.checkpoint.dir``; a machine-local folder is used only when
    Spark runs in local mode and none is set.
    """
    path = checkpoint_dir(spark)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfwork-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()
