"""File-level sources: model directory listings and raw slide image files.

Both use Spark's ``binaryFile`` source. A listing selects only path, length
and modification time, so file contents are never read. Image files are
decoded by a caller-supplied decoder inside an Arrow kernel, one file at a
time, into the raster struct the rest of the library works on.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.operators.tiling import _raster, with_kernel_columns
from tilegrade.sources.tables import IMAGE, SCHEMAS


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, modification_time) of every file under ``folder``, paths relative to it."""
    prefix = _qualified(spark, folder)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path"))
        .alias("path"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def slide_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """(image_id, path, length, state) of every file under ``folder``; contents are not read.

    The id is the file name up to its first '.', without ``suffix``; files whose name lacks the
    suffix are left out. ``state`` changes when the file does.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    return files.where(stem.endswith(suffix)).select(
        F.left(stem, F.length(stem) - len(suffix)).alias("image_id"),
        "path",
        "length",
        F.xxhash64("path", "length", "modificationTime").alias("state"),
    )


def read_contents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, content) of the given files, whatever characters their names hold."""
    if not paths:
        return spark.createDataFrame([], "path string, content binary")
    exact = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    return spark.read.format("binaryFile").load(exact).select("path", "content")


def read_image_files(
    spark: SparkSession,
    folder: str,
    decoder: Callable[[bytes, int], np.ndarray | None],
    level: int = 1,
    glob: str = "*",
) -> DataFrame:
    """Slide image rows (image_id, level, source_path, image, mask) decoded from the files under ``folder``.

    ``decoder`` turns a file's bytes and a level into an (H, W, C) uint8 array, or None when the file
    lacks the level; it runs on the workers. The id is the file name up to its first '.'. Masks are
    null; ``plans.slide_files`` tiles images together with a folder of masks.
    """
    prefix = _qualified(spark, folder)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
    )
    named = files.select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("source_path"), "content"
    ).withColumn("image_id", F.substring_index(F.substring_index("source_path", "/", -1), ".", 1))

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        images = []
        for blob in batch.column("content").to_pylist():
            images.append(None if blob is None else _raster(decoder(blob, level)))
        return {"image": images}

    decoded = with_kernel_columns(named, compute, [T.StructField("image", IMAGE)], drop=["content"])
    return decoded.select(
        "image_id",
        F.lit(level).cast("int").alias("level"),
        "source_path",
        "image",
        F.lit(None).cast(SCHEMAS["slide_images"]["mask"].dataType).alias("mask"),
    )
