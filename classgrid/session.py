"""Session settings and the shared work folder.

Jobs that write intermediate tables (merged section tables, staged report
folders, lineage checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. Only a local session (tests, a laptop) may fall back to a fresh
local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects: adaptive execution re-plans joins
# and coalesces shuffle partitions at run time, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 4, shuffle_partitions: int = 8, app: str = "classgrid") -> SparkSession:
    """A local session for tests and small runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    root = tempfile.mkdtemp(prefix="classgrid-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def bounded_tasks(rows: DataFrame, read_bytes: str = "16m") -> Iterator[None]:
    """Jobs inside read files in parts of ``read_bytes`` and shuffle to as many partitions at least as ``rows`` then has.

    A task that groups rows holds its groups in memory. With these settings
    their number stays the same when the input grows: there are more tasks
    instead. The session's own settings return afterwards.
    """
    conf = rows.sparkSession.conf
    parts, shuffled = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    own = {key: conf.get(key) for key in (parts, shuffled)}
    try:
        conf.set(parts, read_bytes)
        conf.set(shuffled, str(max(int(own[shuffled]), rows.rdd.getNumPartitions())))
        yield
    finally:
        for key, value in own.items():
            conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def utc_date(ts_col):
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    from pyspark.sql import functions as F

    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts_col.cast("timestamp_ntz")))
