"""Listing and image-file sources, and scoring samples with a supplied NumPy model."""

from __future__ import annotations

import io
import os

import numpy as np

from tilegrade.operators import checkpoints as CK
from tilegrade.operators import samples as SM
from tilegrade.operators.scoring import score_samples
from tilegrade.sources.files import list_files, read_image_files
from tilegrade.sources.tables import SCHEMAS


def npy_bytes(arr):
    buf = io.BytesIO()
    np.save(buf, arr)
    return buf.getvalue()


def npy_decoder(blob, level):
    return np.load(io.BytesIO(blob))


def test_listing_feeds_the_checkpoint_catalogue(spark, scratch_dir):
    # a small made-up model directory tree
    files = [
        "models/exp/run_a/train_history.log",
        "models/exp/run_a/fold_0/ckpt_0003_0.500000_0.700000.pt",
        "models/exp/run_a/fold_0/coef_0003.npy",
        "models/exp/run_b/fold_1/ckpt_0010_0.400000_0.800000.pt",
        "models/exp/run_b/notes.txt",
    ]
    for rel in files:
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * 7)
    listing = list_files(spark, scratch_dir)
    rows = {r.path: r for r in listing.collect()}
    assert set(rows) == set(files)
    assert all(r.length == 7 for r in rows.values())
    cat = {r.path: r for r in CK.catalogue(listing).collect()}
    assert set(cat) == {files[1], files[3]}
    assert cat[files[1]].has_log and not cat[files[3]].has_log
    assert (cat[files[1]].step, cat[files[1]].val_kappa) == (3, 0.7)


def test_image_files_decode_to_rasters(spark, scratch_dir):
    rng = np.random.default_rng(4)
    slides = {"abc": rng.integers(0, 256, (9, 13, 3), dtype=np.uint8), "def": rng.integers(0, 256, (5, 4, 3), dtype=np.uint8)}
    folder = os.path.join(scratch_dir, "train_images")
    os.makedirs(folder)
    for name, arr in slides.items():
        with open(os.path.join(folder, f"{name}.npy"), "wb") as fh:
            fh.write(npy_bytes(arr))
    df = read_image_files(spark, folder, npy_decoder, glob="*.npy")
    assert df.schema == SCHEMAS["slide_images"] or [f.name for f in df.schema] == [f.name for f in SCHEMAS["slide_images"]]
    got = {r.image_id: r for r in df.collect()}
    assert set(got) == set(slides)
    for name, arr in slides.items():
        img = got[name].image
        assert (img.height, img.width, img.channels) == arr.shape
        assert bytes(img.data) == arr.tobytes()
        assert got[name].source_path == f"{name}.npy"


def test_supplied_model_scores_each_sample(spark):
    rng = np.random.default_rng(9)
    rows = []
    for k in range(5):
        img = np.full((20, 12, 3), 255, np.uint8)
        img[2 + k : 9 + k, 1:8] = rng.integers(0, 200, 3)
        rows.append((f"s{k}", 1, "p", (20, 12, 3, "uint8", bytearray(img.tobytes())), None))
    images = spark.createDataFrame(rows, SCHEMAS["slide_images"]).select("image_id", "image")
    samples = SM.samples(images, num_tiles=4, size=8, normalise=False, pixels=True)

    def make_model():
        return lambda batch: batch.mean(axis=(1, 2, 3))

    scored = score_samples(samples, make_model, batch_size=2).collect()
    assert len(scored) == 5
    for r in scored:
        arr = np.frombuffer(bytes(r.sample.data), dtype=np.float32).reshape(r.sample.height, r.sample.width, 3)
        assert abs(r.score - float(arr.mean())) < 1e-6
        assert abs(float(np.mean(r.zsum)) / (16 * 16) - r.score) < 1e-5
