"""Broadcasts and the batches of image kernels stay within their sizes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from tilegrade.functions.sizing import BATCH_BYTES, BATCH_SETTING, small_side
from tilegrade.operators import samples as SM
from tilegrade.operators import tiling as TL
from tilegrade.sources.tables import SCHEMAS


@pytest.fixture()
def unset_batches(spark):
    """The session as a caller has it who sets no batch size."""
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)


def slides(spark, count, height=8, width=8):
    """``count`` grey slides in one partition."""
    pixels = bytearray(np.full((height, width, 3), 100, np.uint8).tobytes())
    rows = [(f"s{k}", 1, None, (height, width, 3, "uint8", pixels), None) for k in range(count)]
    return spark.createDataFrame(rows, SCHEMAS["slide_images"]).select("image_id", "image").coalesce(1)


def bytes_at_once(batch):
    return {"bytes": [batch.nbytes] * batch.num_rows}


def test_small_side_broadcasts_only_within_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        side = spark.range(50).withColumnRenamed("id", "k")
        within = big.join(small_side(side, max_rows=100), "k")
        beyond = big.join(small_side(side, max_rows=10), "k")
        plan_within = within._jdf.queryExecution().executedPlan().toString()
        plan_beyond = beyond._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_within
        assert "BroadcastHashJoin" not in plan_beyond
        assert within.count() == beyond.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_samples_reach_the_next_kernel_a_few_at_a_time(spark, unset_batches):
    samples = SM.samples(slides(spark, 12), num_tiles=4, size=256, normalise=False, pixels=True)  # 3 MB each
    got = TL.with_kernel_columns(samples, bytes_at_once, [T.StructField("bytes", T.LongType())], drop=["sample"]).collect()
    assert len(got) == 12
    assert max(row.bytes for row in got) < BATCH_BYTES + (4 << 20)


def test_kernel_columns_are_computed_a_few_rows_at_a_time(spark):
    count = lambda batch: {"together": [batch.num_rows] * batch.num_rows}
    got = TL.with_kernel_columns(slides(spark, 7), count, [T.StructField("together", T.IntegerType())], rows=3).collect()
    assert [row.together for row in got] == [3, 3, 3, 3, 3, 3, 1]
    assert [row.image_id for row in got] == [f"s{k}" for k in range(7)]


def test_a_batch_size_set_by_the_caller_stays(spark, unset_batches):
    spark.conf.set(BATCH_SETTING, "1m")
    TL.with_checksum(slides(spark, 1), "image")
    assert spark.conf.get(BATCH_SETTING) == "1m"


def test_tiling_takes_a_few_megabytes_of_slides_at_a_time(spark, unset_batches):
    TL.cut_tiles(slides(spark, 1), pixels=False, metrics=["inverted_summary"])
    assert int(spark.conf.get(BATCH_SETTING)) == BATCH_BYTES


@pytest.mark.parametrize("metric", ["checksum", "inverted_summary"])
def test_a_large_slides_tiles_are_measured_in_parts(spark, monkeypatch, metric):
    limit, measure = 1 << 20, TL.tile_metrics

    def measure_few(tiles, masks, metrics):
        if 8 * tiles.nbytes > limit:
            raise MemoryError(f"{tiles.nbytes} bytes of tiles at once")
        return measure(tiles, masks, metrics)

    large = slides(spark, 1, 512, 512)
    whole = TL.cut_tiles(large, pixels=False, keep_all=True, metrics=[metric]).collect()
    monkeypatch.setattr(TL, "tile_metrics", measure_few)
    parts = TL.cut_tiles(large, pixels=False, keep_all=True, metrics=[metric], flush_bytes=limit).collect()
    assert len(whole) == len(parts) == 32 * 32
    for part, other in zip(parts, whole):
        assert part[:10] == other[:10]
        # Weighted sums are dot products, whose last bits depend on how many tiles are multiplied at once.
        assert np.allclose(np.hstack(part[10:]), np.hstack(other[10:]), rtol=1e-12, atol=0)


def test_tiling_from_files_reads_a_few_megabytes_of_them_at_a_time(spark, unset_batches):
    files = spark.createDataFrame([("s0", b"12", b"12")], "image_id string, image binary, mask binary")
    decode = lambda content: np.full((16, 16 * len(content), 3), 100, np.uint8)
    tiles = TL.cut_tiles(files, masks=True, metrics=["checksum", "mask_summary"], decoder=decode)
    assert int(spark.conf.get(BATCH_SETTING)) == BATCH_BYTES
    assert tiles.count() == 2
