"""Written training epochs: balanced batches, equal shards, pixels in reading order."""

from __future__ import annotations

import glob
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tilegrade.operators import epochs as EP
from tilegrade.plans import samples as SM
from tilegrade.session import store_dir


@pytest.fixture(scope="module")
def epoch(spark, small_root):
    return SM.epoch_samples_job(spark, small_root).collect()


def test_epoch_laws(spark, small_root, epoch):
    shards = {s: {r.shard_pos for r in epoch if r.shard == s} for s in {r.shard for r in epoch}}
    assert set(shards) == {0, 1, 2, 3} and len({len(places) for places in shards.values()}) == 1
    assert all(places == set(range(len(places))) for places in shards.values())
    batches = {}
    for r in epoch:
        batches.setdefault((r.shard, r.shard_pos), []).append(r)
    assert all(len({r.image_id for r in rows}) == 16 == len(rows) and len({r.batch for r in rows}) == 1 for rows in batches.values())
    batch_of = {(r.image_id, r.batch) for r in epoch}
    assert len(batch_of) == len({image_id for image_id, _ in batch_of})
    labels = {rows[0].batch: Counter(r.isup_grade for r in rows) for rows in batches.values()}
    for grade in {r.isup_grade for r in epoch}:
        counts = [labels[b][grade] for b in labels]
        assert max(counts) - min(counts) <= 1


def test_pixels_are_read_back_in_order(spark, small_root, epoch):
    wanted = {(r.shard, r.shard_pos, r.position): r for r in epoch}
    folders = glob.glob(os.path.join(store_dir(spark, small_root, "epoch_samples"), "*", "samples", "shard=*"))
    read = []
    for folder in sorted(folders):
        shard = int(folder.rsplit("=", 1)[1])
        for file in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            for row in pq.ParquetFile(file).read().to_pylist():
                read.append((shard, row["shard_pos"], row["position"]))
                sample = row["sample"]
                pixels = np.frombuffer(sample["data"], "<f4").reshape(sample["height"], sample["width"], sample["channels"])
                assert pixels.sum(axis=(0, 1), dtype=float) == pytest.approx(wanted[read[-1]].zsum, abs=0.05)
    assert read == sorted(wanted)


def test_flips_and_stops(spark, scratch_dir, monkeypatch):
    # Made-up slides of one colour gradient each.
    draw, rows = np.random.default_rng(8), []
    for i in range(6):
        image = draw.integers(0, 200, (32, 32, 3), dtype=np.uint8)
        rows.append((f"s{i}", (32, 32, 3, "uint8", bytearray(image.tobytes())), [0.1, 0.2, 0.3], [0.5, 0.0, 2.0], bool(i & 1), bool(i & 2), bool(i & 4)))
    schema = "image_id string, image struct<height int, width int, channels int, dtype string, data binary>, norm_mean array<double>, norm_std array<double>, t boolean, v boolean, h boolean"
    images = spark.createDataFrame(rows, schema)
    places = spark.createDataFrame([(f"s{i % 6}", i % 2, i // 4, i // 2 % 2, i // 2) for i in range(8)], "image_id string, shard int, shard_pos int, position int, batch int")

    monkeypatch.setattr(EP, "FILE_SAMPLES", 2)
    written = EP.write_epoch(images, places, scratch_dir, num_tiles=4).collect()
    assert sorted((r.image_id, r.shard, r.shard_pos, r.position, r.batch) for r in written) == sorted(map(tuple, places.collect()))
    plain = {r.image_id: r.zsum for r in EP.samples(images.drop("t", "v", "h"), num_tiles=4, normalise=False).collect()}
    for r in written:
        centred = np.array(plain[r.image_id]) - 32 * 32 * np.array([0.1, 0.2, 0.3])
        assert r.zsum == pytest.approx(centred / [0.5, 1.0, 2.0])

    kept = {path: os.path.getmtime(path) for path in glob.glob(f"{scratch_dir}/samples/shard=0/*.parquet")}
    os.remove(f"{scratch_dir}/samples/shard=1/_SUCCESS")
    assert len(EP.write_epoch(images, places, scratch_dir, num_tiles=4).collect()) == 8
    assert {path: os.path.getmtime(path) for path in glob.glob(f"{scratch_dir}/samples/shard=0/*.parquet")} == kept
    assert os.path.exists(f"{scratch_dir}/samples/shard=1/_SUCCESS")
