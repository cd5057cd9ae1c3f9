"""Tiling from folders of image files equals tiling from a table, whatever the file format."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest

from tilegrade.operators import tiling as TL
from tilegrade.plans.slide_files import tile_slide_files
from tilegrade.plans.tiling import SMALL_SLIDE_PEN, TILE_COLUMNS, tiles_to_store
from tilegrade.sources.tables import SCHEMAS


def npz_encode(levels):
    held = io.BytesIO()
    np.savez(held, **{str(level): pixels for level, pixels in levels.items()})
    return held.getvalue()


def npz_decode(content, level):
    levels = np.load(io.BytesIO(content))
    return levels[str(level)] if str(level) in levels else None


def packed_encode(levels):
    parts = [b"%d,%d,%d,%d;" % (level, *pixels.shape) + pixels.tobytes().hex().encode() for level, pixels in levels.items()]
    return zlib.compress(b"|".join(parts))


def packed_decode(content, level):
    for part in zlib.decompress(content).split(b"|"):
        head, data = part.split(b";")
        own, *shape = map(int, head.split(b","))
        if own == level:
            return np.frombuffer(bytes.fromhex(data.decode()), np.uint8).reshape(shape)
    return None


def make_slides():
    """Made-up slides: pen-marked, wide, without a mask, only at level 2, excluded, and with a dot in the name."""
    draw, slides = np.random.default_rng(6), {}
    for name in ("plain", "wide", "marked", "bare", "small", "left[1]", "excluded"):
        shape = (30, 70) if name == "wide" else (64, 50)
        image = np.full((*shape, 3), 255, np.uint8)
        image[5:28, 6:40] = draw.integers(205, 250, (23, 34, 3))
        if name == "marked":
            image[8:52, 4:5, 0] = image[8:52, 44:45, 0] = image[8:9, 4:45, 0] = image[51:52, 4:45, 0] = 20
        mask = np.zeros_like(image)
        mask[5:20, 6:20, 0] = 3
        level = 2 if name == "small" else 1
        slides[name] = ({level: image, 3: image[::2, ::2]}, None if name == "bare" else {level: mask})
    return slides


def write(folder, slides, encode, extension):
    for kind in ("images", "masks"):
        os.makedirs(os.path.join(folder, kind, "part"))
    for name, (image, mask) in slides.items():
        for kind, levels, suffix in (("images", image, ""), ("masks", mask, "_mask")):
            if levels:
                with open(os.path.join(folder, kind, "part", f"{name}{suffix}.{extension}"), "wb") as file:
                    file.write(encode(levels))


def found(tiles):
    return sorted((row.image_id, row.tile_rank, row.grid_idx, row.tissue, row.mean, row.image_checksum, row.mask_checksum) for row in tiles.select(*TILE_COLUMNS).collect())


@pytest.fixture(scope="module")
def lists(spark):
    return [spark.createDataFrame([(name,)], "image_id string") for name in ("excluded", "marked")]


def test_files_give_the_rows_of_the_table(spark, scratch_dir, lists):
    slides, rows = make_slides(), []
    for name, levels in slides.items():
        pixels = [held and held.get(1) for held in levels]
        if name != "excluded" and pixels[0] is not None:
            rows.append((name, 1, "p", *[None if p is None else (*p.shape, "uint8", bytearray(p.tobytes())) for p in pixels]))
    marked = lists[1].selectExpr("image_id", "true pen")
    table = spark.createDataFrame(rows, SCHEMAS["slide_images"])
    wanted = found(tiles_to_store(table, marked, size=16, pad_mode=0, threshold=TL.DEFAULT_THRESHOLD, cap=0, pen=SMALL_SLIDE_PEN))
    assert {row[0] for row in wanted} == {"plain", "wide", "marked", "bare", "left[1]"}

    for encode, decode, extension in ((npz_encode, npz_decode, "tiff"), (packed_encode, packed_decode, "svs.gz")):
        folder = os.path.join(scratch_dir, extension)
        write(folder, slides, encode, extension)
        for chunk_files in (100, 2):
            tiles = tile_slide_files(spark, f"{folder}/images", f"{folder}/masks", decode, f"{folder}/store{chunk_files}", *lists, chunk_files=chunk_files)
            assert found(tiles) == wanted
        counts = spark.read.parquet(f"{folder}/store2/counts")
        assert {row.image_id: row.num_tiles for row in counts.collect()} == {name: sum(row[0] == name for row in wanted) for name in {row[0] for row in wanted}}


def test_reruns_decode_only_what_changed(spark, scratch_dir, lists):
    slides = {name: levels for name, levels in make_slides().items() if name in ("plain", "wide", "excluded")}
    write(scratch_dir, slides, npz_encode, "tiff")
    folders = (f"{scratch_dir}/images", f"{scratch_dir}/masks")

    def broken(content, level):
        raise ValueError("not to be called")

    first = found(tile_slide_files(spark, *folders, npz_decode, f"{scratch_dir}/store", *lists))
    assert found(tile_slide_files(spark, *folders, broken, f"{scratch_dir}/store", *lists)) == first

    os.makedirs(f"{scratch_dir}/images/new")
    for name in ("plain", "more"):
        with open(f"{scratch_dir}/images/new/{name}.tiff", "wb") as file:
            file.write(npz_encode(slides["wide"][0]))
    tiles = tile_slide_files(spark, folders[0], None, npz_decode, f"{scratch_dir}/other", *lists)
    assert {row[0] for row in found(tiles)} == {"wide", "more"}
    quarantine = spark.read.parquet(f"{scratch_dir}/other/quarantine").collect()
    assert [(row.image_id, row.files) for row in quarantine] == [("plain", 2)]
