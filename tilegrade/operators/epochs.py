"""Training epochs written out: each worker's samples in the order in which it reads them.

Slides are read once. Their mosaics are stored per shard as bytes, a quarter of the size of finished
samples, and each shard is then put in order, finished and committed on its own.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions import raster as R
from tilegrade.functions.sizing import small_side
from tilegrade.operators.samples import DOUBLES, samples
from tilegrade.operators.tiling import decode_rasters, with_kernel_columns
from tilegrade.session import path_exists
from tilegrade.sources.tables import IMAGE

#: Samples that one file of a shard holds, about.
FILE_SAMPLES = 512


def finished_samples(rows: DataFrame) -> DataFrame:
    """Raw mosaics (``raw``, ``norm_mean``, ``norm_std``, flips ``t``, ``v``, ``h``) as standardised, flipped float samples.

    Adds ``sample`` and its sum per channel, ``zsum``. A channel whose deviation is 0 is only centred.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"zsum": [], "sample": []}
        means, stds, *flips = (batch.column(name).to_pylist() for name in ("norm_mean", "norm_std", "t", "v", "h"))
        for raw, mean, std, t, v, h in zip(decode_rasters(batch.column("raw")), means, stds, *flips, strict=True):
            spread = np.where(np.asarray(std) == 0, 1.0, std)
            sample = R.flip_transpose((raw / 255.0 - mean) / spread, t, v, h)
            out["zsum"].append(sample.reshape(-1, sample.shape[2]).sum(axis=0).tolist())
            height, width, channels = sample.shape
            data = np.ascontiguousarray(sample, "<f4").tobytes()
            out["sample"].append({"height": height, "width": width, "channels": channels, "dtype": "float32", "data": data})
        return out

    fields = [T.StructField("zsum", DOUBLES), T.StructField("sample", IMAGE)]
    return with_kernel_columns(rows, compute, fields, drop=["raw", "norm_mean", "norm_std"])


def write_epoch(images: DataFrame, places: DataFrame, folder: str, **layout) -> DataFrame:
    """Write one epoch's samples under ``folder``, a folder per shard, and return them.

    ``images`` (image_id, image, norm_mean, norm_std, t, v, h) has one row per slide, ``places``
    (image_id, ``shard``, ``shard_pos``, ``position``, ``batch`` and columns to keep) one per sample;
    a slide may have several. ``layout`` holds settings of ``samples``, such as ``num_tiles``.

    In each shard, files in name order and their rows in file order are batches by ``shard_pos`` and
    samples by ``position``. A rerun with the same folder redoes only shards that aren't complete, so
    name the folder for everything that decides its content.
    """
    spark = images.sparkSession
    staged = os.path.join(folder, "staged")
    if not path_exists(spark, os.path.join(staged, "_SUCCESS")):
        kept = [c for c in places.columns if c != "image_id"]
        own = small_side(places.groupBy("image_id").agg(F.collect_list(F.struct(*kept)).alias("places")))
        raw = samples(images.join(own, "image_id"), normalise=False, pixels=True, dtype="uint8", **layout)
        rows = raw.select("image_id", F.explode("places").alias("place"), F.col("sample").alias("raw"), "norm_mean", "norm_std", "t", "v", "h")
        rows = rows.select("image_id", "place.*", "raw", "norm_mean", "norm_std", "t", "v", "h")
        rows.write.mode("overwrite").partitionBy("shard").parquet(staged)

    sizes = spark.read.parquet(staged).groupBy("shard").agg(F.count(F.lit(1)), F.max("shard_pos") + 1)
    written = []
    for shard, count, batches in sorted(map(tuple, sizes.collect())):
        written.append(os.path.join(folder, "samples", f"shard={shard}"))
        if not path_exists(spark, os.path.join(written[-1], "_SUCCESS")):
            files = min(batches, -(-count // FILE_SAMPLES))
            rows = spark.read.parquet(os.path.join(staged, f"shard={shard}"))
            ordered = rows.repartitionById(files, F.floor(F.col("shard_pos") * files / batches).cast("int"))
            finished_samples(ordered.sortWithinPartitions("shard_pos", "position")).write.mode("overwrite").parquet(written[-1])
    return spark.read.option("basePath", os.path.join(folder, "samples")).parquet(*written)
