"""Training-history and checkpoint-listing queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.operators import checkpoints as CK
from tilegrade.operators import history as H
from tilegrade.session import path_exists, store_dir
from tilegrade.sources.tables import Tables, table_path
from tilegrade.streaming.incremental import history_best_step


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def merge_into_history(spark: SparkSession, batch: DataFrame, store: str, batch_id: str | None = None) -> DataFrame:
    """Upsert one batch of logged steps into the history table at ``store``.

    Each merge writes a new complete version folder; a version counts only once
    its write has committed (``_SUCCESS``), so a stop mid-write leaves the
    previous version in force and the rerun resumes from it. A batch id
    already merged is skipped, which saves the work of a re-delivery; without an
    id the batch is always merged. Merging the same rows twice changes nothing,
    since the merge keeps one row per key.
    """
    versions = sorted(
        int(d.split("=")[1])
        for d in _list_dirs(spark, store)
        if d.startswith("version=") and path_exists(spark, f"{store}/{d}/_SUCCESS")
    )
    current = f"{store}/version={versions[-1]}" if versions else None
    if current is not None and batch_id is not None:
        done = spark.read.parquet(f"{current}/_batches").where(F.col("batch_id") == batch_id)
        if done.limit(1).count() > 0:
            return spark.read.parquet(f"{current}/history")
    rows = batch.select(*H.HISTORY_COLUMNS)
    seen = spark.createDataFrame([(batch_id,)] if batch_id is not None else [], "batch_id string")
    if current is not None:
        rows = rows.unionByName(spark.read.parquet(f"{current}/history"))
        seen = seen.unionByName(spark.read.parquet(f"{current}/_batches"))
    nxt = f"{store}/version={(versions[-1] + 1) if versions else 0}"
    H.merge_history(rows).write.mode("overwrite").parquet(f"{nxt}/history")
    seen.distinct().write.mode("overwrite").parquet(f"{nxt}/_batches")
    _touch_success(spark, nxt)
    return spark.read.parquet(f"{nxt}/history")


def _touch_success(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def merged(spark: SparkSession, root: str) -> DataFrame:
    return H.merge_history(Tables(spark, root).train_history)


def ingest_training_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the logged steps under ``root``, new lines included, into the stored history table and return it."""
    store = store_dir(spark, root, "history")
    return merge_into_history(spark, Tables(spark, root).train_history, store)


def running_epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean of training loss and kappa over the merged steps of each run and fold."""
    return H.running_epoch_metrics(merged(spark, root))


def improvement_flags(spark: SparkSession, root: str) -> DataFrame:
    """Steps whose validation loss or kappa beats every earlier step: the steps that save a checkpoint."""
    return H.improvement_flags(merged(spark, root))


def moving_average_metric(spark: SparkSession, root: str) -> DataFrame:
    """Exponential moving average of validation loss per run and fold, restarting after a gap."""
    return H.moving_average(merged(spark, root), beta=0.1, column="val_loss")


def training_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and fold: steps completed, rows logged, steps redone after restarts, training seconds and wall span."""
    return H.training_time_summary(Tables(spark, root).train_history)


def best_and_latest_step(spark: SparkSession, root: str) -> DataFrame:
    """Per run and fold: earliest best-kappa step, its kappa, newest checkpoint and last step."""
    t = Tables(spark, root)
    best = H.best_step(H.merge_history(t.train_history))
    latest = CK.catalogue(t.checkpoint_files).groupBy("run", "fold").agg(
        F.max("step").alias("latest_step")
    )
    return best.join(latest, ["run", "fold"], "left").select(
        "run", "fold", "best_step", "best_kappa", "latest_step", "last_step"
    )


def checkpoint_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint paths of the model directory listing parsed into experiment, run, fold, step, loss and kappa."""
    return CK.catalogue(Tables(spark, root).checkpoint_files)


def checkpoint_retention_plan(spark: SparkSession, root: str) -> DataFrame:
    """Keep or drop per checkpoint and cut file: short folds go entirely, otherwise the five newest checkpoints stay."""
    return CK.retention_plan(Tables(spark, root).checkpoint_files).drop("experiment")


def checkpoint_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the keep/drop plan for the whole listing and return it; no file is removed."""
    plan = CK.cleanup_plan(Tables(spark, root).checkpoint_files)
    out = store_dir(spark, root, "cleanup_plan")
    plan.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stream_history_best_step(spark: SparkSession, root: str) -> DataFrame:
    """Best step per run and fold, kept current while the history table is read as a stream."""
    folder = store_dir(spark, root, "stream_history_best_step")
    return history_best_step(spark, table_path(spark, root, "train_history"), folder)
