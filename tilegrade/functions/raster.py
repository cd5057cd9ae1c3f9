"""NumPy helpers for one raster at a time, used inside Arrow kernels.

A raster travels through Spark as ``struct<height, width, channels, dtype, data>``
with row-major (y, x, channel) bytes. These helpers turn such values into
arrays and back, and hold the per-image pixel arithmetic: orientation, padding,
grid cutting, tissue ink, checksums, flips and the binary morphology used for
pen-mark removal. They never see more than one image (or one batch of
equally-sized tiles) at a time; Spark decides which images meet in a task.
"""

from __future__ import annotations

import numpy as np

# Cells of the 5 x 5 structuring element: the middle three rows in full plus
# the centre cell of the top and bottom rows (an elliptical kernel).
ELLIPSE_5X5 = np.array(
    [
        [0, 0, 1, 0, 0],
        [1, 1, 1, 1, 1],
        [1, 1, 1, 1, 1],
        [1, 1, 1, 1, 1],
        [0, 0, 1, 0, 0],
    ],
    dtype=bool,
)


def to_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """(H, W, C) uint8 view of row-major bytes."""
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), int(channels))


def orient(arr: np.ndarray) -> np.ndarray:
    """Transpose so that the image is at least as tall as it is wide."""
    return arr.transpose(1, 0, 2) if arr.shape[1] > arr.shape[0] else arr


def check_pad_mode(pad_mode: int) -> None:
    if int(pad_mode) % 2 != 0 or pad_mode < 0:
        raise ValueError(f"pad_mode must be an even, non-negative number, got {pad_mode}")


def pad_amounts(d: int, s: int, pad_mode: int) -> tuple[int, int]:
    """(front, back) padding of an axis of length d: p = (-d mod s) + floor(s * pad_mode / 2)."""
    p = (-d) % s + (s * pad_mode) // 2
    return p // 2, p - p // 2


def pad_to_grid(arr: np.ndarray, s: int, pad_mode: int, value: int) -> np.ndarray:
    top, bottom = pad_amounts(arr.shape[0], s, pad_mode)
    left, right = pad_amounts(arr.shape[1], s, pad_mode)
    if top == bottom == left == right == 0:
        return arr
    return np.pad(arr, ((top, bottom), (left, right), (0, 0)), mode="constant", constant_values=value)


def cut_grid(padded: np.ndarray, s: int) -> np.ndarray:
    """(R * C, s, s, ch) tiles in row-major grid order."""
    h, w, ch = padded.shape
    rows, cols = h // s, w // s
    return padded.reshape(rows, s, cols, s, ch).transpose(0, 2, 1, 3, 4).reshape(rows * cols, s, s, ch)


def ink(tiles: np.ndarray, constant_value: int = 255) -> np.ndarray:
    """Per tile: sum of (c - v) over pixels and channels (signed), or of v when c = 0."""
    flat = tiles.reshape(tiles.shape[0], -1)
    total = flat.sum(axis=1, dtype=np.int64)
    if constant_value == 0:
        return total
    return np.int64(constant_value) * flat.shape[1] - total


def tissue(ink_sum: np.ndarray, values_per_tile: int, constant_value: int = 255) -> np.ndarray:
    """Mean of (c - v) / c per tile; the plain mean of v when c = 0."""
    scale = float(values_per_tile) * (constant_value if constant_value else 1)
    return ink_sum.astype(np.float64) / scale


def tissue_order(ink_sum: np.ndarray) -> np.ndarray:
    """Grid indexes sorted by ink descending, ties by grid index ascending."""
    idx = np.arange(ink_sum.shape[0])
    return np.lexsort((idx, -ink_sum))


def rank_tiles(
    img: np.ndarray, s: int, pad_mode: int, pad_value: int, threshold: float, cap: int = 0
) -> dict:
    """Orient, pad and cut one image, then rank its tiles by ink and mark the kept ones.

    Returns the padded shape, all tiles in grid order, ink, tissue, the grid
    order by rank, each tile's rank and the kept flags. Kept tiles are always
    the first ranks, since tissue falls with rank.
    """
    arr = pad_to_grid(orient(img), s, pad_mode, pad_value)
    tiles = cut_grid(arr, s)
    ink_sum = ink(tiles, pad_value)
    tis = tissue(ink_sum, s * s * arr.shape[2], pad_value)
    order = tissue_order(ink_sum)
    rank = np.empty_like(order)
    rank[order] = np.arange(order.shape[0])
    kept = (tis > threshold) | (rank == 0)
    if cap and cap > 0:
        kept &= rank < cap
    return {
        "shape": arr.shape,
        "tiles": tiles,
        "ink": ink_sum,
        "tissue": tis,
        "order": order,
        "rank": rank,
        "kept": kept,
    }


def grid_side(num_tiles: int) -> int:
    """g = floor(sqrt(num_tiles)), the side of the square slot grid."""
    g = int(np.sqrt(num_tiles))
    while (g + 1) * (g + 1) <= num_tiles:
        g += 1
    while g * g > num_tiles:
        g -= 1
    return g


def slot_ranks(kept: int, slots: int, replace: bool) -> list[int | None]:
    """Tile rank per slot by rank order: i mod kept with ``replace``, else i or blank (None)."""
    if kept <= 0:
        return [None] * slots
    return [i % kept if replace else (i if i < kept else None) for i in range(slots)]


def position_checksum(flat: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Per row of a (n, k) uint8 array: sum over k of (k + 1) * value, as int64.

    Columns are taken ``block`` at a time, so a whole slide needs no int64 copy.
    """
    out = np.zeros(flat.shape[0], dtype=np.int64)
    for start in range(0, flat.shape[1], block):
        part = flat[:, start : start + block].astype(np.int64)
        out += part @ np.arange(start + 1, start + part.shape[1] + 1, dtype=np.int64)
    return out


def inverted(flat: np.ndarray) -> np.ndarray:
    """(255 - v) / 255 as float64."""
    return (255.0 - flat.astype(np.float64)) / 255.0


def flip_transpose(tile: np.ndarray, t: bool, v: bool, h: bool) -> np.ndarray:
    """Transpose, then reverse rows, then reverse columns, as flagged."""
    out = tile
    if t:
        out = out.transpose(1, 0, 2)
    if v:
        out = out[::-1, :, :]
    if h:
        out = out[:, ::-1, :]
    return np.ascontiguousarray(out)


def reflect_101(idx: np.ndarray, n: int) -> np.ndarray:
    """Fold indexes into 0..n-1 by mirroring about the edge pixels (dcb|abcd|cba)."""
    if n == 1:
        return np.zeros_like(idx)
    period = 2 * (n - 1)
    idx = np.mod(idx, period)
    return np.where(idx >= n, period - idx, idx)


def affine_matrix(width: int, height: int, angle: float, scale: float, dx: float, dy: float) -> np.ndarray:
    """2 x 3 forward map: rotate by ``angle`` degrees (counter-clockwise) and scale about the
    image centre (width / 2, height / 2), then shift by (dx * width, dy * height)."""
    theta = np.deg2rad(angle)
    a, b = scale * np.cos(theta), scale * np.sin(theta)
    cx, cy = width / 2.0, height / 2.0
    return np.array(
        [
            [a, b, (1 - a) * cx - b * cy + dx * width],
            [-b, a, b * cx + (1 - a) * cy + dy * height],
        ]
    )


def affine_warp(img: np.ndarray, angle: float, scale: float, dx: float, dy: float) -> np.ndarray:
    """Warp an (H, W, C) image by ``affine_matrix``: bilinear sampling, mirrored borders.

    Each output pixel takes the value at the inverse-mapped source position.
    uint8 images are rounded back to uint8; float images stay float.
    """
    h, w = img.shape[:2]
    fwd = np.vstack([affine_matrix(w, h, angle, scale, dx, dy), [0.0, 0.0, 1.0]])
    inv = np.linalg.inv(fwd)
    ys, xs = np.mgrid[0:h, 0:w].astype(np.float64)
    sx = inv[0, 0] * xs + inv[0, 1] * ys + inv[0, 2]
    sy = inv[1, 0] * xs + inv[1, 1] * ys + inv[1, 2]
    x0, y0 = np.floor(sx).astype(np.int64), np.floor(sy).astype(np.int64)
    fx, fy = (sx - x0)[..., None], (sy - y0)[..., None]
    xa, xb = reflect_101(x0, w), reflect_101(x0 + 1, w)
    ya, yb = reflect_101(y0, h), reflect_101(y0 + 1, h)
    src = img.astype(np.float64)
    top = src[ya, xa] * (1 - fx) + src[ya, xb] * fx
    bottom = src[yb, xa] * (1 - fx) + src[yb, xb] * fx
    out = top * (1 - fy) + bottom * fy
    if img.dtype != np.uint8:
        return out
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def erode(mask: np.ndarray, element: np.ndarray = ELLIPSE_5X5, times: int = 1) -> np.ndarray:
    """Binary erosion; cells outside the image count as set."""
    out = mask.astype(bool)
    ry, rx = element.shape[0] // 2, element.shape[1] // 2
    offsets = [(dy - ry, dx - rx) for dy, dx in zip(*np.nonzero(element))]
    for _ in range(times):
        padded = np.pad(out, ((ry, ry), (rx, rx)), mode="constant", constant_values=True)
        acc = np.ones_like(out)
        for dy, dx in offsets:
            acc &= padded[ry + dy : ry + dy + out.shape[0], rx + dx : rx + dx + out.shape[1]]
        out = acc
    return out


def dilate(mask: np.ndarray, element: np.ndarray = ELLIPSE_5X5, times: int = 1) -> np.ndarray:
    """Binary dilation; cells outside the image count as unset."""
    out = mask.astype(bool)
    ry, rx = element.shape[0] // 2, element.shape[1] // 2
    offsets = [(dy - ry, dx - rx) for dy, dx in zip(*np.nonzero(element))]
    for _ in range(times):
        padded = np.pad(out, ((ry, ry), (rx, rx)), mode="constant", constant_values=False)
        acc = np.zeros_like(out)
        for dy, dx in offsets:
            acc |= padded[ry + dy : ry + dy + out.shape[0], rx + dx : rx + dx + out.shape[1]]
        out = acc
    return out


def _runs(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start (inclusive) and end (exclusive) columns of the set runs of a boolean row."""
    edges = np.diff(np.concatenate(([0], row.view(np.int8), [0])))
    return np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]


def label_components(mask: np.ndarray, diagonal: bool = True) -> tuple[np.ndarray, int]:
    """Connected-component labels (1..n, 0 for unset) by run-length union-find.

    ``diagonal`` selects 8-connectivity; otherwise 4-connectivity. Work is
    proportional to the number of runs, not pixels, so large sparse masks stay
    cheap.
    """
    mask = np.ascontiguousarray(mask.astype(bool))
    h = mask.shape[0]
    parent: list[int] = []

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    row_runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    reach = 1 if diagonal else 0
    prev = None
    for y in range(h):
        starts, ends = _runs(mask[y])
        ids = np.arange(len(parent), len(parent) + len(starts))
        parent.extend(ids.tolist())
        if prev is not None and len(starts) and len(prev[0]):
            pstarts, pends, pids = prev
            j = 0
            for i in range(len(starts)):
                lo, hi = starts[i] - reach, ends[i] + reach
                while j < len(pstarts) and pends[j] <= lo:
                    j += 1
                k = j
                while k < len(pstarts) and pstarts[k] < hi:
                    ra, rb = find(int(ids[i])), find(int(pids[k]))
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
                    k += 1
        prev = (starts, ends, ids)
        row_runs.append(prev)
    labels = np.zeros(mask.shape, dtype=np.int32)
    roots: dict[int, int] = {}
    for y, (starts, ends, ids) in enumerate(row_runs):
        for s, e, i in zip(starts, ends, ids):
            r = find(int(i))
            lab = roots.setdefault(r, len(roots) + 1)
            labels[y, s:e] = lab
    return labels, len(roots)


def fill_holes(component: np.ndarray) -> np.ndarray:
    """The component plus every unset cell not 4-connected through unset cells to the border."""
    padded = np.pad(component.astype(bool), 1, mode="constant", constant_values=False)
    background, _ = label_components(~padded, diagonal=False)
    outside = background == background[0, 0]
    return ~outside[1:-1, 1:-1]


def pen_region(
    rgb: np.ndarray,
    ink_limit: int = 200,
    erosions: int = 4,
    min_extent: int = 100,
    dilations: int = 3,
    element: np.ndarray = ELLIPSE_5X5,
) -> np.ndarray:
    """Boolean (H, W) area enclosed by pen outlines.

    Pixels with channel 0 at most ``ink_limit`` are eroded, split into
    8-connected components, each filled, those whose row and column extents
    both exceed ``min_extent`` kept, and their union dilated.
    """
    marks = erode(rgb[:, :, 0] <= ink_limit, element, erosions)
    labels, n = label_components(marks, diagonal=True)
    region = np.zeros(marks.shape, dtype=bool)
    if n == 0:
        return region
    at = np.stack(np.nonzero(labels), 1)
    low, high = np.full((n + 1, 2), max(labels.shape)), np.full((n + 1, 2), -1)
    np.minimum.at(low, labels[labels > 0], at)
    np.maximum.at(high, labels[labels > 0], at)
    for k in np.flatnonzero((high - low > min_extent).all(1)):
        box = tuple(slice(first, last + 1) for first, last in zip(low[k], high[k]))
        region[box] |= fill_holes(labels[box] == k)
    return dilate(region, element, dilations)


def whiten(rgb: np.ndarray, region: np.ndarray, zero_to_white: bool = True) -> np.ndarray:
    """Set the region to 255 in all channels; optionally turn every remaining 0 value into 255."""
    out = rgb.copy()
    out[region] = 255
    if zero_to_white:
        out[out == 0] = 255
    return out
