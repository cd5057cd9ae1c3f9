"""Structured Streaming jobs that keep reports current as rows arrive.

Each job reads a table folder as a file stream. Every micro-batch is written,
already filtered and de-duplicated, to its own folder of the store named by
its batch id, and counts once that write has committed. Spark re-runs the last
uncommitted batch from the stream checkpoint with the same id after a stop,
so a batch whose folder is committed is skipped and a half-written one is
overwritten: nothing is lost or counted twice. A batch costs only its own rows;
the order-independent merge (latest log wins, identical rows count once) runs
when the report is read, so batching and arrival order do not matter.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions.kappa import quadratic_kappa
from tilegrade.operators import history as H
from tilegrade.operators import predictions as PR
from tilegrade.sources.tables import SCHEMAS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Folders of the store whose write committed (they hold a ``_SUCCESS`` marker)."""
    hpath, fs = _fs(spark, store)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            marker, _ = _fs(spark, f"{store}/{name}/_SUCCESS")
            if fs.exists(marker):
                out.append(f"{store}/{name}")
    return sorted(out)


def stored_rows(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All committed batches' rows (empty with ``schema`` when none)."""
    folders = committed_batches(spark, store)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def append_batch(spark: SparkSession, batch: DataFrame, store: str, batch_id: str) -> None:
    """Write one micro-batch to its own folder unless that folder already committed."""
    target = f"{store}/batch={batch_id}"
    marker, fs = _fs(spark, f"{target}/_SUCCESS")
    if fs.exists(marker):
        return
    batch.write.mode("overwrite").parquet(target)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or for a single file a glob matching only it."""
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = os.path.split(path.rstrip("/"))
        return os.path.join(head, f"[{name[0]}]{name[1:]}")
    return path


def run_merge_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame],
    files_per_trigger: int = 1,
) -> None:
    """Stream the files under ``source`` into ``store`` until every present file is stored.

    ``prepare`` filters and de-duplicates each micro-batch before it is written.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_path(spark, source))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, prepare(batch), store, f"{batch_id:09d}")

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def history_best_step(spark: SparkSession, source: str, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Best step and kappa per run and fold over a streamed history, restarted steps resolved."""
    schema = SCHEMAS["train_history"]
    store = os.path.join(folder, "history")
    run_merge_stream(
        spark, source, schema, store, os.path.join(folder, "checkpoint"), lambda b: b.distinct(), files_per_trigger
    )
    merged = H.merge_history(stored_rows(spark, store, schema))
    return H.best_step(merged).select("run", "fold", "best_step", "best_kappa")


def validation_kappa(
    spark: SparkSession, source: str, slides: DataFrame, folder: str, files_per_trigger: int = 1
) -> DataFrame:
    """Pooled validation kappa per model over streamed prediction rows; identical rows count once."""
    schema = SCHEMAS["predictions"]
    store = os.path.join(folder, "validation_rows")
    run_merge_stream(
        spark,
        source,
        schema,
        store,
        os.path.join(folder, "checkpoint"),
        lambda rows: rows.where(F.col("split") == "val").distinct(),
        files_per_trigger,
    )
    rows = stored_rows(spark, store, schema).distinct()
    graded = PR.validation_rows(rows, slides)
    return quadratic_kappa(graded, ["model"])
