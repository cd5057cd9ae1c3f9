"""Tiling slides straight from folders of image and mask files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.functions.sizing import small_side
from tilegrade.operators.tiling import tile_version
from tilegrade.plans.tiling import (
    CAP, LEVEL, PAD_MODE, SIZE, SMALL_SLIDE_PEN, THRESHOLD, ids_state, tile_counts_of, tiles_to_store,
)
from tilegrade.session import materialize, path_exists
from tilegrade.sources.files import read_contents, slide_files

#: Files that one chunk holds at most, and encoded masks that are broadcast to the images of a chunk.
CHUNK_FILES, MASK_BYTES = 100_000, 64 << 20


def tile_slide_files(
    spark: SparkSession,
    images: str,
    masks: str | None,
    decoder: Callable[[bytes, int], np.ndarray | None],
    store: str,
    excluded: DataFrame,
    marked: DataFrame,
    level: int = LEVEL,
    size: int = SIZE,
    cap: int = CAP,
    pad_mode: int = PAD_MODE,
    threshold: float = THRESHOLD,
    pen: dict | None = None,
    mask_suffix: str = "_mask",
    decoder_version: str = "1",
    chunk_files: int = CHUNK_FILES,
) -> DataFrame:
    """Tile every slide file under ``images`` whose id is not in ``excluded``, and store tiles, masks and counts.

    ``decoder`` turns a file's content and a pyramid level into (height, width, channels) uint8
    pixels, or None when the file lacks the level: such a slide has no tiles, and such a mask is all
    zeros, as is a missing one. An id is the file name up to its first '.'; the mask of ``ID.EXT`` is
    ``ID{mask_suffix}.EXT`` under ``masks``. Slides in ``marked`` are cleaned of pen marks first.

    Files are listed without their contents, excluded ones are never read, and each slide is decoded
    inside the task that tiles it. Slides are dealt by id into chunks of about ``chunk_files``, which
    commit on their own: a rerun tiles only chunks whose files, id lists or settings have changed.
    Give a changed decoder a new ``decoder_version``. Encoded masks are broadcast while a chunk's fit
    into 64 MB, else images and masks meet in a shuffle of encoded files.

    Written under ``store``: ``tiles`` (with rasters), ``counts`` per slide, and ``quarantine``, the
    ids that several files claim, which are left out. Returns the stored tiles.
    """
    pen = dict(SMALL_SLIDE_PEN if pen is None else pen)
    version = tile_version(size, cap, level, pad_mode)
    tiles_dir = os.path.join(store, "tiles", f"tile_version={version}")
    excluded = small_side(excluded.select("image_id").distinct())
    marked = small_side(marked.select("image_id").distinct().withColumn("pen", F.lit(True)))

    listed = slide_files(spark, images).withColumn("is_mask", F.lit(False))
    if masks:
        listed = listed.unionByName(slide_files(spark, masks, mask_suffix).withColumn("is_mask", F.lit(True)))
    listed = materialize(listed.join(excluded, "image_id", "left_anti"))
    claims = listed.groupBy("image_id", "is_mask").agg(F.count(F.lit(1)).cast("int").alias("files"))
    several = materialize(claims.where("files > 1").groupBy("image_id").agg(F.max("files").alias("files")))
    several.write.mode("overwrite").parquet(os.path.join(store, "quarantine", f"tile_version={version}"))
    listed = listed.join(small_side(several), "image_id", "left_anti")
    chunks = max(1, -(-listed.where("not is_mask").count() // chunk_files))
    listed = listed.withColumn("chunk", F.pmod(F.xxhash64("image_id"), F.lit(chunks)).cast("int"))

    settings = [threshold, sorted(pen.items()), decoder_version, mask_suffix, ids_state(marked)]
    states = listed.groupBy("chunk").agg(
        F.count(F.lit(1)), F.bit_xor("state"), F.coalesce(F.sum(F.when(F.col("is_mask"), F.col("length"))), F.lit(0))
    )
    written = []
    for chunk, files, state, mask_bytes in sorted(map(tuple, states.collect())):
        tag = hashlib.sha1(repr((settings, chunks, files, state)).encode()).hexdigest()[:16]
        written.append(os.path.join(tiles_dir, f"chunk={chunk:05d}-{tag}"))
        if path_exists(spark, os.path.join(written[-1], "_SUCCESS")):
            continue
        own = listed.where(F.col("chunk") == chunk)

        def contents(is_mask: bool, name: str) -> DataFrame:
            files = own.where(F.col("is_mask") == is_mask).select("image_id", "path")
            read = read_contents(spark, [row.path for row in files.select("path").collect()])
            return read.join(small_side(files), "path").select("image_id", F.col("content").alias(name))

        found = contents(True, "mask")
        found = F.broadcast(found) if mask_bytes <= MASK_BYTES else found
        tiles = tiles_to_store(
            contents(False, "image").join(found, "image_id", "left"), marked, size=size, pad_mode=pad_mode,
            threshold=threshold, cap=cap, pen=pen, decoder=partial(_decoded, decoder, level),
        )
        tiles.write.mode("overwrite").parquet(written[-1])

    if not written:
        raise ValueError(f"no slide files under {images}")
    stored = spark.read.option("basePath", tiles_dir).parquet(*written)
    counts_dir = os.path.join(store, "counts", f"tile_version={version}")
    tile_counts_of(stored.select("image_id")).write.mode("overwrite").parquet(counts_dir)
    return stored


def _decoded(decoder: Callable, level: int, content: bytes) -> np.ndarray | None:
    return decoder(content, level)

