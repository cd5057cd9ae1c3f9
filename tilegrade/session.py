"""Session settings and the shared folder used for stores and lineage cuts."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tilegrade.functions.sizing import BATCH_BYTES, BATCH_SETTING

_LOCAL_SCRATCH: dict[str, str] = {}


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tilegrade") -> SparkSession:
    """A session with the settings the library is tuned for (tests and local runs)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(BATCH_SETTING, str(BATCH_BYTES))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set and the session runs in local mode, a fresh scratch folder
    is made and registered; a cluster session without the setting is an error,
    since a machine-local folder is not visible to other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="tilegrade-")
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with its file system, wherever the job was started."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path if ":/" in path else os.path.abspath(path))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def inputs_tag(spark: SparkSession, root: str, tables: Sequence[str]) -> str:
    """A name for the present state of some input tables: it changes when their files do."""
    jvm, seen = spark.sparkContext._jvm, []
    for name in sorted(tables):
        for kind in ("parquet", "csv"):
            path = f"{root}/{name}.{kind}"
            if path_exists(spark, path):
                hpath = jvm.org.apache.hadoop.fs.Path(path)
                files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
                while files.hasNext():
                    file = files.next()
                    seen.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    For small derived tables (one row per slide or patient) that a plan reads
    several times: later reads scan the checkpoint instead of recomputing the
    joins and aggregations over the large inputs, and a lost executor does
    not force that recomputation either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Layout version of the stores the jobs write. Bumped whenever what a store holds
# changes, so a rerun never resumes from outputs written in another layout.
STORE_LAYOUT = "layout-6"


def store_dir(spark: SparkSession, root: str, name: str) -> str:
    """A stable store folder for job ``name`` over the input tables at ``root``.

    Stable across runs in the same shared folder, so that jobs can resume,
    reuse saved splits and rewrite only missing partitions.
    """
    tag = hashlib.sha1(qualified(spark, root).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tilegrade-store", STORE_LAYOUT, tag, name)
