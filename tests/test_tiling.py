"""Tiling kernel against a pixel-by-pixel Python version on small made-up slides."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tilegrade.functions import raster as R
from tilegrade.operators import tiling as TL
from tilegrade.sources.tables import SCHEMAS


def raster(arr):
    arr = np.ascontiguousarray(arr, dtype=np.uint8)
    return (arr.shape[0], arr.shape[1], arr.shape[2], "uint8", bytearray(arr.tobytes()))


def make_slide(h, w, seed, white=False):
    rng = np.random.default_rng(seed)
    img = np.full((h, w, 3), 255, np.uint8)
    if not white:
        for _ in range(3):
            y, x = rng.integers(0, h), rng.integers(0, w)
            img[y : y + rng.integers(2, 9), x : x + rng.integers(2, 9)] = rng.integers(0, 200, 3)
    return img


def brute_tiles(img, s, pad_mode, c, th, cap):
    """Pixel loops: orient, pad, cut, ink, rank, keep."""
    h, w, ch = img.shape
    if w > h:
        img = np.array([[img[y][x] for y in range(h)] for x in range(w)], dtype=np.uint8)
        h, w = w, h

    def pads(d):
        p = (-d) % s + (s * pad_mode) // 2
        return p // 2, p - p // 2

    (t, b), (left, r) = pads(h), pads(w)
    ph, pw = h + t + b, w + left + r
    padded = [[[c] * ch for _ in range(pw)] for _ in range(ph)]
    for y in range(h):
        for x in range(w):
            padded[y + t][x + left] = [int(v) for v in img[y][x]]
    rows, cols = ph // s, pw // s
    tiles = []
    for gr in range(rows):
        for gc in range(cols):
            vals = []
            for y in range(s):
                for x in range(s):
                    vals.extend(padded[gr * s + y][gc * s + x])
            ink = sum(c - v for v in vals)
            chk = sum((k + 1) * v for k, v in enumerate(vals))
            tiles.append({"grid_idx": gr * cols + gc, "ink": ink, "checksum": chk, "ph": ph, "pw": pw,
                          "tissue": ink / (s * s * ch * c)})
    order = sorted(tiles, key=lambda d: (-d["ink"], d["grid_idx"]))
    for rank, d in enumerate(order):
        d["rank"] = rank
        d["kept"] = (d["tissue"] > th or rank == 0) and (cap == 0 or rank < cap)
    return tiles


def images_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["slide_images"])


CASES = [
    ("tall", make_slide(37, 21, 1)),
    ("wide", make_slide(19, 45, 2)),
    ("exact", make_slide(32, 16, 3)),
    ("white", make_slide(20, 20, 4, white=True)),
    ("tiny", make_slide(3, 5, 5)),
]


@pytest.mark.parametrize("pad_mode,cap", [(0, 0), (2, 3)])
def test_kernel_matches_pixel_loops(spark, pad_mode, cap):
    s, th = 8, 0.03
    rows = [(name, 1, f"train_images/{name}.tiff", raster(img), None) for name, img in CASES]
    tiles = TL.cut_tiles(images_frame(spark, rows), size=s, pad_mode=pad_mode, threshold=th, cap=cap, keep_all=True)
    got = {(r.image_id, r.grid_idx): r for r in TL.with_checksum(tiles).collect()}
    for name, img in CASES:
        for d in brute_tiles(img, s, pad_mode, 255, th, cap):
            r = got[(name, d["grid_idx"])]
            assert r.ink == d["ink"]
            assert r.checksum == d["checksum"]
            assert r.tile_rank == d["rank"]
            assert r.kept == d["kept"]
            assert (r.padded_height, r.padded_width) == (d["ph"], d["pw"])
            assert r.tissue == pytest.approx(d["tissue"], abs=1e-12)


def test_white_slide_keeps_first_tile_only(spark):
    rows = [("white", 1, "p/white.tiff", raster(make_slide(40, 24, 0, white=True)), None)]
    kept = TL.cut_tiles(images_frame(spark, rows), size=8, pixels=False).collect()
    assert [(r.tile_rank, r.grid_idx, r.tissue) for r in kept] == [(0, 0, 0.0)]


def test_odd_pad_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        TL.cut_tiles(images_frame(spark, []), size=8, pad_mode=1)


def test_repeated_and_conflicting_rows(spark):
    a = make_slide(16, 16, 7)
    b = make_slide(16, 16, 8)
    rows = [
        ("same", 1, "p/same.tiff", raster(a), None),
        ("same", 1, "p/same.tiff", raster(a), None),
        ("clash", 1, "p/clash.tiff", raster(a), None),
        ("clash", 1, "p/clash.tiff", raster(b), None),
        ("solo", 1, "p/solo.tiff", raster(b), None),
        ("solo", 2, "p/solo.tiff", raster(b[:8, :8]), None),
    ]
    clean, quarantine = TL.level_images(images_frame(spark, rows), 1)
    assert sorted(r.image_id for r in clean.collect()) == ["same", "solo"]
    assert [r.image_id for r in quarantine.collect()] == ["clash"]


def test_mask_tiles_follow_image_and_null_mask_is_zero(spark):
    img = make_slide(24, 16, 9)
    mask = np.zeros((24, 16, 3), np.uint8)
    mask[2:10, 3:7, 0] = 4
    mask[2:10, 3:7, 1] = 9  # other channels are ignored
    rows = [("m", 1, "p/m.tiff", raster(img), raster(mask)), ("n", 1, "p/n.tiff", raster(img), None)]
    tiles = TL.with_mask_summary(TL.cut_tiles(images_frame(spark, rows), size=8, masks=True, keep_all=True))
    got = {(r.image_id, r.grid_idx): r for r in tiles.collect()}
    for g in range(6):
        gr, gc = divmod(g, 2)
        block = mask[gr * 8 : gr * 8 + 8, gc * 8 : gc * 8 + 8, 0].reshape(-1).astype(np.int64)
        r = got[("m", g)]
        assert r.mask_checksum == int((block * np.arange(1, 65)).sum())
        assert r.labelled_pixels == int((block > 0).sum())
        assert r.max_label == int(block.max())
        assert got[("n", g)].mask_checksum == 0


def test_channel_stats_and_flips(spark):
    img = make_slide(16, 16, 11)
    rows = [("x", 1, "p/x.tiff", raster(img), None)]
    tiles = TL.with_channel_stats(TL.cut_tiles(images_frame(spark, rows), size=8, keep_all=True))
    for r in tiles.collect():
        gr, gc = divmod(r.grid_idx, 2)
        x = (255.0 - img[gr * 8 : gr * 8 + 8, gc * 8 : gc * 8 + 8].reshape(-1, 3)) / 255.0
        assert r.mean == pytest.approx(x.mean(axis=0).tolist(), abs=1e-12)
        assert r.std == pytest.approx(x.std(axis=0).tolist(), abs=1e-12)
    tile = img[:8, :8]
    for t in (False, True):
        for v in (False, True):
            for h in (False, True):
                once = R.flip_transpose(tile, t, v, h)
                # flips and transposes undo themselves when applied in reverse order
                back = once[:, ::-1] if h else once
                back = back[::-1] if v else back
                back = back.transpose(1, 0, 2) if t else back
                assert np.array_equal(back, tile)


def brute_components(mask, diagonal):
    h, w = len(mask), len(mask[0])
    lab = [[0] * w for _ in range(h)]
    n = 0
    steps = [(-1, 0), (1, 0), (0, -1), (0, 1)]
    if diagonal:
        steps += [(-1, -1), (-1, 1), (1, -1), (1, 1)]
    for y in range(h):
        for x in range(w):
            if mask[y][x] and not lab[y][x]:
                n += 1
                stack = [(y, x)]
                lab[y][x] = n
                while stack:
                    cy, cx = stack.pop()
                    for dy, dx in steps:
                        ny, nx = cy + dy, cx + dx
                        if 0 <= ny < h and 0 <= nx < w and mask[ny][nx] and not lab[ny][nx]:
                            lab[ny][nx] = n
                            stack.append((ny, nx))
    return lab, n


@pytest.mark.parametrize("diagonal", [True, False])
def test_components_match_flood_fill(diagonal):
    rnd = random.Random(3)
    for _ in range(20):
        h, w = rnd.randint(1, 14), rnd.randint(1, 14)
        mask = np.array([[rnd.random() < 0.45 for _ in range(w)] for _ in range(h)])
        labels, n = R.label_components(mask, diagonal)
        ref, m = brute_components(mask.tolist(), diagonal)
        assert n == m
        pairs = {(int(labels[y, x]), ref[y][x]) for y in range(h) for x in range(w)}
        assert len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def test_pen_outline_is_filled_and_whitened():
    img = np.full((60, 60, 3), 230, np.uint8)
    img[5:50, 5:8] = (40, 90, 160)
    img[5:50, 45:48] = (40, 90, 160)
    img[5:8, 5:48] = (40, 90, 160)
    img[47:50, 5:48] = (40, 90, 160)
    region = R.pen_region(img, ink_limit=200, erosions=0, min_extent=20, dilations=0)
    assert region[20, 20] and region[5, 5] and not region[55, 55]
    clean = R.whiten(img, region)
    assert (clean[5:50, 5:48] == 255).all()
    assert (clean[52:, 52:] == 230).all()


def test_erosion_treats_outside_as_set():
    full = np.ones((6, 6), bool)
    assert R.erode(full).all()
    assert not R.dilate(np.zeros((6, 6), bool)).any()


def brute_warp(img, angle, scale, dx, dy):
    """Per-pixel inverse mapping with bilinear weights and mirrored borders."""
    import math

    h, w, ch = img.shape
    t = math.radians(angle)
    a, b = scale * math.cos(t), scale * math.sin(t)
    cx, cy = w / 2, h / 2
    m = [[a, b, (1 - a) * cx - b * cy + dx * w], [-b, a, b * cx + (1 - a) * cy + dy * h]]
    det = m[0][0] * m[1][1] - m[0][1] * m[1][0]

    def mirror(i, n):
        if n == 1:
            return 0
        while i < 0 or i >= n:
            i = -i if i < 0 else 2 * (n - 1) - i
        return i

    out = np.zeros_like(img)
    for y in range(h):
        for x in range(w):
            u, v = x - m[0][2], y - m[1][2]
            sx = (m[1][1] * u - m[0][1] * v) / det
            sy = (-m[1][0] * u + m[0][0] * v) / det
            x0, y0 = math.floor(sx), math.floor(sy)
            fx, fy = sx - x0, sy - y0
            for c in range(ch):
                p00 = img[mirror(y0, h), mirror(x0, w), c]
                p01 = img[mirror(y0, h), mirror(x0 + 1, w), c]
                p10 = img[mirror(y0 + 1, h), mirror(x0, w), c]
                p11 = img[mirror(y0 + 1, h), mirror(x0 + 1, w), c]
                val = (p00 * (1 - fx) + p01 * fx) * (1 - fy) + (p10 * (1 - fx) + p11 * fx) * fy
                out[y, x, c] = min(255, max(0, int(np.rint(val))))
    return out


@pytest.mark.parametrize("params", [(0.0, 1.0, 0.0, 0.0), (30.0, 1.1, 0.05, -0.05), (-45.0, 0.9, -0.0625, 0.03)])
def test_affine_warp_matches_pixel_loop(params):
    img = make_slide(10, 10, 21)
    got = R.affine_warp(img, *params)
    want = brute_warp(img, *params)
    assert np.abs(got.astype(int) - want.astype(int)).max() <= 1
    if params == (0.0, 1.0, 0.0, 0.0):
        assert np.array_equal(got, img)


def brute_pen_region(rgb, ink_limit, erosions, min_extent, dilations):
    """Pixel loops for pen-outline removal: erode, 8-components, fill each, filter by extent, dilate."""
    h, w = rgb.shape[:2]
    elem = [(dy - 2, dx - 2) for dy in range(5) for dx in range(5) if R.ELLIPSE_5X5[dy, dx]]
    cur = [[rgb[y, x, 0] <= ink_limit for x in range(w)] for y in range(h)]
    for _ in range(erosions):
        cur = [
            [all(cur[y + dy][x + dx] if 0 <= y + dy < h and 0 <= x + dx < w else True for dy, dx in elem)
             for x in range(w)]
            for y in range(h)
        ]
    labels, n = brute_components(cur, diagonal=True)
    region = [[False] * w for _ in range(h)]
    for k in range(1, n + 1):
        cells = [(y, x) for y in range(h) for x in range(w) if labels[y][x] == k]
        ys = [c[0] for c in cells]
        xs = [c[1] for c in cells]
        if max(ys) - min(ys) <= min_extent or max(xs) - min(xs) <= min_extent:
            continue
        comp = [[labels[y][x] == k for x in range(w)] for y in range(h)]
        outside = [[False] * w for _ in range(h)]
        stack = [(y, x) for y in range(h) for x in range(w) if (y in (0, h - 1) or x in (0, w - 1)) and not comp[y][x]]
        for y, x in stack:
            outside[y][x] = True
        while stack:
            y, x = stack.pop()
            for dy, dx in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                ny, nx = y + dy, x + dx
                if 0 <= ny < h and 0 <= nx < w and not comp[ny][nx] and not outside[ny][nx]:
                    outside[ny][nx] = True
                    stack.append((ny, nx))
        for y in range(h):
            for x in range(w):
                if not outside[y][x]:
                    region[y][x] = True
    for _ in range(dilations):
        region = [
            [any(region[y + dy][x + dx] for dy, dx in elem if 0 <= y + dy < h and 0 <= x + dx < w) for x in range(w)]
            for y in range(h)
        ]
    return np.array(region, dtype=bool)


def outlined_slide(seed):
    rng = np.random.default_rng(seed)
    img = np.full((40, 36, 3), 235, np.uint8)
    img[rng.integers(0, 40, 60), rng.integers(0, 36, 60)] = (0, 120, 90)
    for _ in range(3):
        y0, x0 = rng.integers(0, 20), rng.integers(0, 18)
        y1, x1 = y0 + rng.integers(4, 20), x0 + rng.integers(4, 18)
        t = int(rng.integers(1, 7))
        ink = rng.integers(0, 190, 3)
        img[y0 : y1 + 1, x0 : x0 + t] = ink
        img[y0 : y1 + 1, x1 : x1 + t] = ink
        img[y0 : y0 + t, x0 : x1 + 1] = ink
        if rng.random() < 0.7:
            img[y1 : y1 + t, x0 : x1 + 1] = ink
    return img


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("params", [(200, 0, 5, 0), (200, 1, 3, 1), (150, 0, 8, 2)])
def test_pen_region_matches_pixel_loops(seed, params):
    img = outlined_slide(seed)
    got = R.pen_region(img, *params)
    want = brute_pen_region(img, *params)
    assert np.array_equal(got, want)


def test_pen_removal_query_matches_pixel_loops(spark, small_root):
    from tilegrade.plans import tiling as plans
    from tilegrade.sources.tables import Tables

    t = Tables(spark, small_root)
    got = {r.image_id: r for r in plans.remove_pen_marks(spark, small_root).collect()}
    marked = {r.image_id for r in t.marked_slides.collect()}
    rows = t.slide_images.where("level = 1").collect()
    assert got and set(got) <= marked
    seen = 0
    for r in rows:
        if r.image_id not in got:
            continue
        img = np.frombuffer(bytes(r.image.data), np.uint8).reshape(r.image.height, r.image.width, 3)
        p = plans.SMALL_SLIDE_PEN
        region = brute_pen_region(img, p["ink_limit"], p["erosions"], p["min_extent"], p["dilations"])
        clean = img.copy()
        clean[region] = 255
        clean[clean == 0] = 255
        want_changed = int((clean != img).any(axis=2).sum())
        want_checksum = int((clean.reshape(-1).astype(np.int64) * np.arange(1, clean.size + 1)).sum())
        assert got[r.image_id].changed_pixels == want_changed
        assert got[r.image_id].checksum == want_checksum
        seen += 1
    assert seen == len(got)
    assert any(g.changed_pixels > 0 for g in got.values())


def test_tile_table_operators_agree_with_kernel_metrics(spark):
    from pyspark.sql import functions as F

    rows = [(name, 1, f"p/{name}.tiff", raster(img), None) for name, img in CASES]
    frame = images_frame(spark, rows)
    kernel = TL.cut_tiles(frame, size=8, pixels=True, metrics=["inverted_summary", "channel_stats", "checksum"])
    m, sd = [0.1, 0.2, 0.3], [0.5, 0.25, 0.2]
    table = kernel.withColumn("norm_mean", F.array(*[F.lit(v) for v in m])).withColumn(
        "norm_std", F.array(*[F.lit(v) for v in sd])
    )
    staged = TL.with_normalised_mean(TL.with_inverted_summary(table.drop("sum", "min", "max", "wsum")))
    got = {(r.image_id, r.tile_rank): r for r in staged.collect()}
    for r in kernel.collect():
        g = got[(r.image_id, r.tile_rank)]
        for a, b in zip(r.sum + r.min + r.max + [r.wsum], g.sum + g.min + g.max + [g.wsum]):
            assert abs(a - b) < 1e-9
        for c in range(3):
            assert abs(g.zmean[c] - (r.mean[c] - m[c]) / sd[c]) < 1e-9
