"""Training samples: tiles of a slide laid out in a square mosaic or an ordered stack.

A sample is built inside the task that holds the slide image: the kernel tiles
the slide, keeps its ranked tiles, fills the slot grid, inverts and scales the
values and optionally standardises them with the row's statistics. So
sampling never shuffles tile pixels. Per-slide moments for dataset statistics
come out of the same kernel, once per slide, and the per-fold averages are
plain aggregations over those small rows. Augmented training samples tile a
slide once and transform its mosaic once per bag.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tilegrade.functions import raster as R
from tilegrade.functions.sizing import BATCH_BYTES, map_rasters
from tilegrade.operators.tiling import (
    DEFAULT_THRESHOLD,
    DEFAULT_TILE_SIZE,
    PAD_VALUE,
    decode_rasters,
    with_kernel_columns,
)
from tilegrade.sources.tables import IMAGE

DOUBLES = T.ArrayType(T.DoubleType())


def _slot_values(img, s, pad_mode, threshold, cap, num_tiles, replace, mean, std):
    """(g, ranks, values) where values is (slots, s, s, ch) float64 with blanks 0."""
    ranked = R.rank_tiles(img, s, pad_mode, PAD_VALUE, threshold, cap)
    kept = int(ranked["kept"].sum())
    g = R.grid_side(num_tiles)
    ranks = R.slot_ranks(kept, g * g, replace)
    tiles, order = ranked["tiles"], ranked["order"]
    ch = tiles.shape[3]
    values = np.zeros((g * g, s, s, ch), np.float64)
    for i, r in enumerate(ranks):
        if r is None:
            continue
        x = R.inverted(tiles[order[r]])
        if mean is not None:
            x = (x - np.asarray(mean)) / np.asarray(std)
        values[i] = x
    return g, ranks, values


def mosaic_of(values: np.ndarray, g: int) -> np.ndarray:
    """Slot i * g + j placed at tile row i, column j: (g s, g s, ch)."""
    slots, s, _, ch = values.shape
    return values.reshape(g, g, s, s, ch).transpose(0, 2, 1, 3, 4).reshape(g * s, g * s, ch)


AUGMENT_COLUMNS = ["t", "v", "h", "gain", "shift", "angle", "scale", "dx", "dy"]


def augment_sample(sample: np.ndarray, p: dict) -> np.ndarray:
    """Image-level augmentation of one float sample, in order: transpose, vertical and
    horizontal flips, contrast gain and brightness shift, then the affine warp."""
    out = R.flip_transpose(sample, bool(p["t"]), bool(p["v"]), bool(p["h"]))
    out = p["gain"] * out + p["shift"]
    if (p["angle"], p["scale"], p["dx"], p["dy"]) != (0.0, 1.0, 0.0, 0.0):
        out = R.affine_warp(out, p["angle"], p["scale"], p["dx"], p["dy"])
    return out


def weighted_sum(values: np.ndarray) -> float:
    """Sum over the row-major index k of (1 + k mod 7) * value."""
    flat = values.reshape(-1)
    return float(flat @ (1 + np.arange(flat.shape[0]) % 7))


def samples(
    slides: DataFrame,
    layout: str = "mosaic",
    num_tiles: int = 16,
    replace: bool = True,
    normalise: bool = True,
    size: int = DEFAULT_TILE_SIZE,
    pad_mode: int = 0,
    threshold: float = DEFAULT_THRESHOLD,
    cap: int | None = 0,
    pixels: bool = False,
    dtype: str = "float32",
) -> DataFrame:
    """One sample per slide row (image_id, image[, norm_mean, norm_std]).

    ``layout`` 'mosaic' gives a (g s) x (g s) x ch sample with g =
    floor(sqrt(num_tiles)); 'stack' gives g*g tiles in slot order. Slots are
    filled by tile rank, repeating cyclically with ``replace`` or leaving blank
    (zero) slots otherwise. Values are x = (255 - v) / 255, standardised with
    the row's statistics when ``normalise``. Adds height, width, channels,
    n_slots, ranks (rank per slot, null when blank), zsum (per channel), wsum
    and, per channel, the pixel mean and sample variance of the sample; with
    ``pixels`` also the sample as a raster of ``dtype``; 'uint8' holds 255 x, and needs
    ``normalise`` off.
    """
    R.check_pad_mode(pad_mode)
    if layout not in ("mosaic", "stack"):
        raise ValueError(f"unknown layout {layout}")
    s = int(size)

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {
            k: [] for k in ("height", "width", "channels", "n_slots", "ranks", "zsum", "wsum", "mean", "var")
        }
        if pixels:
            out["sample"] = []
        n = batch.num_rows
        means = batch.column("norm_mean").to_pylist() if normalise else [None] * n
        stds = batch.column("norm_std").to_pylist() if normalise else [None] * n
        for img, m, sd in zip(decode_rasters(batch.column("image")), means, stds):
            if img is None or (normalise and (m is None or sd is None)):
                for k in out:
                    out[k].append(None)
                continue
            g, ranks, values = _slot_values(img, s, pad_mode, threshold, cap, num_tiles, replace, m, sd)
            sample = mosaic_of(values, g) if layout == "mosaic" else values
            ch = values.shape[3]
            flat = sample.reshape(-1, ch)
            out["height"].append(int(sample.shape[0] if layout == "mosaic" else s))
            out["width"].append(int(sample.shape[1] if layout == "mosaic" else s))
            out["channels"].append(int(ch))
            out["n_slots"].append(int(g * g))
            out["ranks"].append(ranks)
            out["zsum"].append(flat.sum(axis=0).tolist())
            out["wsum"].append(weighted_sum(sample))
            out["mean"].append(flat.mean(axis=0).tolist())
            out["var"].append(flat.var(axis=0, ddof=1).tolist() if flat.shape[0] > 1 else [0.0] * ch)
            if pixels:
                arr = np.ascontiguousarray((np.rint(255 * sample) if dtype == "uint8" else sample).astype(dtype))
                out["sample"].append(
                    {
                        "height": int(arr.shape[0]) if layout == "mosaic" else int(arr.shape[0] * arr.shape[1]),
                        "width": int(arr.shape[-2]),
                        "channels": int(ch),
                        "dtype": dtype,
                        "data": arr.tobytes(),
                    }
                )
        return out

    fields = [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("n_slots", T.IntegerType()),
        T.StructField("ranks", T.ArrayType(T.IntegerType())),
        T.StructField("zsum", DOUBLES),
        T.StructField("wsum", T.DoubleType()),
        T.StructField("mean", DOUBLES),
        T.StructField("var", DOUBLES),
    ]
    if pixels:
        fields.append(T.StructField("sample", IMAGE))
    held = R.grid_side(num_tiles) ** 2 * s * s * 3 * 8  # bytes of a sample while it is made
    return with_kernel_columns(
        slides, compute, fields, drop=["image"], rows=max(1, BATCH_BYTES // max(1, held)) if pixels else None
    )


def augmented_samples(
    slides: DataFrame,
    num_tiles: int = 16,
    size: int = DEFAULT_TILE_SIZE,
    pad_mode: int = 0,
    threshold: float = DEFAULT_THRESHOLD,
    cap: int | None = 0,
) -> DataFrame:
    """One augmented mosaic per (slide, bag) from rows (image_id, image, norm_mean, norm_std, bags).

    ``bags`` is an array of structs (bag, split and ``AUGMENT_COLUMNS``). Each
    slide is tiled, laid out and normalised once; every bag then transforms
    that mosaic, so test-time bags cost one augmentation each, not one tiling.
    Output: image_id, split, bag, the parameters, zsum and wsum.
    """
    R.check_pad_mode(pad_mode)
    s = int(size)
    schema = T.StructType(
        [
            T.StructField("image_id", T.StringType()),
            T.StructField("split", T.StringType()),
            T.StructField("bag", T.IntegerType()),
            T.StructField("t", T.BooleanType()),
            T.StructField("v", T.BooleanType()),
            T.StructField("h", T.BooleanType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in AUGMENT_COLUMNS[3:]]
        + [T.StructField("zsum", DOUBLES), T.StructField("wsum", T.DoubleType())]
    )
    arrow_schema = to_arrow_schema(schema)

    def kernel(batches):
        for batch in batches:
            out = {f.name: [] for f in schema.fields}
            ids = batch.column("image_id").to_pylist()
            means = batch.column("norm_mean").to_pylist()
            stds = batch.column("norm_std").to_pylist()
            bags = batch.column("bags").to_pylist()
            for image_id, img, m, sd, plan in zip(ids, decode_rasters(batch.column("image")), means, stds, bags):
                if img is None or m is None or sd is None or not plan:
                    continue
                g, _, values = _slot_values(img, s, pad_mode, threshold, cap, num_tiles, True, m, sd)
                base = mosaic_of(values, g)
                for p in sorted(plan, key=lambda b: b["bag"]):
                    sample = augment_sample(base, p)
                    out["image_id"].append(image_id)
                    out["split"].append(p["split"])
                    for c in ["bag"] + AUGMENT_COLUMNS:
                        out[c].append(p[c])
                    out["zsum"].append(sample.reshape(-1, sample.shape[2]).sum(axis=0).tolist())
                    out["wsum"].append(weighted_sum(sample))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return map_rasters(slides.select("image_id", "image", "norm_mean", "norm_std", "bags"), kernel, schema)


def channel_average(col: str, channels: int, finish=None) -> F.Column:
    """Element-wise average of an array column over a group, as an array."""
    parts = [F.avg(F.col(col)[c]) for c in range(channels)]
    if finish is not None:
        parts = [finish(p) for p in parts]
    return F.array(*parts)


def fold_statistics(
    moments: DataFrame, roles: DataFrame, channels: int = 3, strata: Sequence[str] = ("data_provider",)
) -> DataFrame:
    """Per-fold channel mean and std over training slides, globally and per value of each ``strata`` column.

    ``moments`` has (image_id, mean, var) and the ``strata`` columns per slide;
    ``roles`` has (fold, image_id, split). mean[c] averages the slides' pixel
    means and std[c] is the square root of their average sample variance. Rows
    with stratum_col null are global; the others name a column and hold one of
    its values as text, null being its own stratum. Columns are not combined.
    """
    train = roles.where(F.col("split") == "train").select("fold", "image_id")

    def key(name: str | None) -> F.Column:
        value = F.lit(None) if name is None else F.col(name)
        return F.struct(F.lit(name).cast("string").alias("stratum_col"), value.cast("string").alias("stratum"))

    keys = F.explode(F.array(*map(key, [None, *dict.fromkeys(strata)])))
    rows = train.join(moments, "image_id", "inner").select("fold", "mean", "var", keys.alias("key"))
    return rows.groupBy(F.col("fold").cast("int").alias("fold"), "key.stratum_col", "key.stratum").agg(
        channel_average("mean", channels).alias("mean"), channel_average("var", channels, F.sqrt).alias("std")
    )
