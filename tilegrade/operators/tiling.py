"""Tiling: from stored slide images to ranked, selected tiles and their pixel statistics.

The whole-slide work of one image happens inside the task that holds it: a
single ``mapInArrow`` kernel orients, pads, cuts, scores, ranks and selects the
tiles of each slide, so discarded pixels never leave the task and no shuffle is
needed between reading an image and emitting its kept tiles. Ranking inside
the kernel is exact because a slide is one row. Everything around the kernel
(choosing the pyramid level, removing repeated or conflicting rows, joining
labels, counting tiles) is plain DataFrame work.

Per-tile numbers (checksums, channel statistics, inverted summaries, mask
summaries) are computed in the same kernel for many of a slide's emitted tiles
at once, so queries that need only numbers never serialise tile pixels. The
tile kernels further down work row by row on tile rasters that were emitted
or stored (augmentation, or statistics of a stored tile table) and are narrow
as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tilegrade.functions import raster as R
from tilegrade.functions.sizing import map_rasters, small_side
from tilegrade.sources.tables import IMAGE

DEFAULT_TILE_SIZE = 16
DEFAULT_THRESHOLD = 0.03
PAD_VALUE = 255


def tile_version(size: int, cap: int | None, level: int, pad_mode: int) -> str:
    """Store version name built from the tiling parameters."""
    return f"train_tiles_{int(size)}_{int(cap or 0)}_{int(level)}_{int(pad_mode)}"


def parse_tile_version(col: Column) -> list[Column]:
    """tile_size, cap, level and pad_mode parsed back from a version name."""
    pattern = r"^train_tiles_(\d+)_(\d+)_(\d+)_(\d+)$"
    names = ["tile_size", "cap", "level", "pad_mode"]
    return [F.regexp_extract(col, pattern, i + 1).try_cast("int").alias(n) for i, n in enumerate(names)]


# ---------------------------------------------------------------------------
# Choosing one image per slide


def _signature(image: str = "image", mask: str = "mask") -> Column:
    return F.sha2(
        F.concat_ws(
            "|",
            F.col(f"{image}.height").cast("string"),
            F.col(f"{image}.width").cast("string"),
            F.col(f"{image}.channels").cast("string"),
            F.sha2(F.col(f"{image}.data"), 256),
            F.coalesce(F.sha2(F.col(f"{mask}.data"), 256), F.lit("-")),
        ),
        256,
    )


def level_images(images: DataFrame, level: int = 1) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for one pyramid level.

    ``clean`` holds one row per image_id (image_id, image, mask). Ids stored
    once pass straight through; ids stored several times with identical pixels
    keep one copy; ids whose copies differ go to ``quarantine``
    (image_id, versions) and are left out. Only the id column is read to find
    repeated ids, and only repeated ids are hashed and shuffled, so the bulk of
    the images flows through without an exchange.
    """
    lvl = images.where(F.col("level") == F.lit(level)).select("image_id", "image", "mask")
    repeated = (
        lvl.select("image_id").groupBy("image_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    ).select("image_id")
    if repeated.limit(1).count() == 0:
        quarantine = repeated.select("image_id", F.lit(0).alias("versions"))
        return lvl, quarantine
    repeated = small_side(repeated)
    single = lvl.join(repeated, "image_id", "left_anti")
    multi = lvl.join(repeated, "image_id", "left_semi").withColumn("_sig", _signature())
    versions = multi.groupBy("image_id").agg(F.count_distinct("_sig").alias("versions"))
    copies = (
        multi.join(versions.where(F.col("versions") == 1), "image_id", "left_semi")
        .dropDuplicates(["image_id"])
        .drop("_sig")
    )
    quarantine = versions.where(F.col("versions") > 1).select("image_id", F.col("versions").cast("int"))
    return single.unionByName(copies), quarantine


# ---------------------------------------------------------------------------
# Arrow plumbing


def decode_rasters(col: pa.Array) -> list[np.ndarray | None]:
    """Arrays (H, W, C) for a struct column of rasters; None for null rows."""
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    valid = col.is_valid().to_pylist()
    h = col.field("height").to_pylist()
    w = col.field("width").to_pylist()
    c = col.field("channels").to_pylist()
    dtype = col.field("dtype").to_pylist()
    data = col.field("data")
    has_data = data.is_valid().to_pylist()
    out: list[np.ndarray | None] = []
    for i in range(len(col)):
        if not valid[i] or not has_data[i]:
            out.append(None)
            continue
        if dtype[i] not in (None, "uint8"):
            raise ValueError(f"only uint8 rasters are supported, got {dtype[i]}")
        buf = data[i].as_buffer()
        out.append(np.frombuffer(buf, dtype=np.uint8).reshape(h[i], w[i], c[i]))
    return out


def _raster(arr: np.ndarray | None) -> dict | None:
    if arr is None:
        return None
    arr = np.ascontiguousarray(arr)
    return {
        "height": int(arr.shape[0]),
        "width": int(arr.shape[1]),
        "channels": int(arr.shape[2]),
        "dtype": "uint8",
        "data": arr.tobytes(),
    }


def with_kernel_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, list]],
    fields: Sequence[T.StructField],
    drop: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Append the columns ``compute`` derives from each Arrow batch; other columns pass through.

    With ``rows``, batches are computed and given out that many rows at a time, for columns much
    larger than those they are derived from.
    """
    keep = [f for f in df.schema.fields if f.name not in set(drop)]
    out_schema = T.StructType(keep + list(fields))
    arrow_schema = to_arrow_schema(out_schema)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = rows or max(1, whole.num_rows)
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                new = compute(batch)
                arrays = [batch.column(f.name).cast(arrow_schema.field(f.name).type) for f in keep]
                arrays += [pa.array(new[f.name], type=arrow_schema.field(f.name).type) for f in fields]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return map_rasters(df, kernel, out_schema)


# ---------------------------------------------------------------------------
# The slide kernel


METRICS = {
    "checksum": [T.StructField("checksum", T.LongType())],
    "channel_stats": [
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("std", T.ArrayType(T.DoubleType())),
    ],
    "inverted_summary": [
        T.StructField("sum", T.ArrayType(T.DoubleType())),
        T.StructField("min", T.ArrayType(T.DoubleType())),
        T.StructField("max", T.ArrayType(T.DoubleType())),
        T.StructField("wsum", T.DoubleType()),
    ],
    "mask_summary": [
        T.StructField("mask_checksum", T.LongType()),
        T.StructField("labelled_pixels", T.LongType()),
        T.StructField("max_label", T.IntegerType()),
    ],
}


def tile_schema(pixels: bool, masks: bool, metrics: Sequence[str] = ()) -> T.StructType:
    fields = [
        T.StructField("image_id", T.StringType()),
        T.StructField("tile_rank", T.IntegerType()),
        T.StructField("grid_idx", T.IntegerType()),
        T.StructField("grid_row", T.IntegerType()),
        T.StructField("grid_col", T.IntegerType()),
        T.StructField("padded_height", T.IntegerType()),
        T.StructField("padded_width", T.IntegerType()),
        T.StructField("ink", T.LongType()),
        T.StructField("tissue", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]
    for m in metrics:
        fields += METRICS[m]
    if pixels:
        fields.append(T.StructField("tile", IMAGE))
    if masks:
        fields.append(T.StructField("mask_tile", IMAGE))
    return T.StructType(fields)


def tile_metrics(tiles: np.ndarray, mtiles: np.ndarray | None, metrics: Sequence[str]) -> dict[str, list]:
    """Per-tile metrics of a stack of tiles (m, s, s, ch), computed for the whole stack at once."""
    out: dict[str, list] = {}
    m = tiles.shape[0]
    flat = tiles.reshape(m, -1)
    if "checksum" in metrics:
        out["checksum"] = R.position_checksum(flat).tolist()
    if "channel_stats" in metrics or "inverted_summary" in metrics:
        x = R.inverted(tiles.reshape(m, -1, tiles.shape[3]))
        if "channel_stats" in metrics:
            out["mean"] = x.mean(axis=1).tolist()
            out["std"] = x.std(axis=1).tolist()
        if "inverted_summary" in metrics:
            out["sum"] = x.sum(axis=1).tolist()
            out["min"] = x.min(axis=1).tolist()
            out["max"] = x.max(axis=1).tolist()
            weights = 1 + np.arange(flat.shape[1]) % 7
            out["wsum"] = (x.reshape(m, -1) @ weights).tolist()
    if "mask_summary" in metrics:
        c0 = mtiles.reshape(m, -1)
        out["mask_checksum"] = R.position_checksum(c0).tolist()
        out["labelled_pixels"] = (c0 > 0).sum(axis=1).tolist()
        out["max_label"] = c0.max(axis=1).astype(int).tolist() if c0.shape[1] else [0] * m
    return out


def cut_tiles(
    images: DataFrame,
    size: int = DEFAULT_TILE_SIZE,
    pad_mode: int = 0,
    pad_value: int = PAD_VALUE,
    threshold: float = DEFAULT_THRESHOLD,
    cap: int | None = 0,
    keep_all: bool = False,
    pixels: bool = True,
    masks: bool = False,
    pen: dict | None = None,
    decoder: Callable[[bytes], np.ndarray | None] | None = None,
    metrics: Sequence[str] = (),
    flush_rows: int = 4096,
    flush_bytes: int = 32 << 20,
) -> DataFrame:
    """Tiles of each slide row (image_id, image[, mask]), ranked by tissue.

    Each image is transposed when wider than tall, padded on each axis by
    ``(-d mod s) + floor(s * pad_mode / 2)`` pixels of ``pad_value`` (the
    smaller half in front) and cut into a row-major grid. Ink is the signed sum
    of ``pad_value - v`` over a tile; tissue is its mean per value over
    ``pad_value``. Ranks follow ink descending, then grid index. A tile is kept
    when its tissue exceeds ``threshold`` or it ranks first, and, with a
    positive ``cap``, ranks below the cap. Only kept tiles are emitted unless
    ``keep_all``. With ``masks`` the row's mask (channel 0, padded with 0; a
    null mask counts as zeros) is cut alongside: as a one-channel raster when
    ``pixels``, and for the ``mask_summary`` metric.
    With ``pen`` (keyword arguments of ``raster.pen_region`` plus
    ``zero_to_white``), rows whose boolean ``pen`` column is true are cleaned
    of pen marks before tiling, in the same pass. With ``decoder`` the image and
    mask columns hold file contents, decoded one slide at a time; rows whose
    image decodes to None are left out. ``metrics`` (names of
    ``METRICS``) are computed in the same pass, so a query that needs only
    numbers never serialises tile pixels. A slide's tiles are taken together as
    long as they and their 8-byte values fit into ``flush_bytes``. Output batches
    are cut at ``flush_rows`` tiles or ``flush_bytes`` of pixels.
    """
    R.check_pad_mode(pad_mode)
    unknown = set(metrics) - set(METRICS)
    if unknown:
        raise ValueError(f"unknown tile metrics {sorted(unknown)}")
    if "mask_summary" in metrics and not masks:
        raise ValueError("the mask_summary metric needs masks=True")
    s = int(size)
    cap = int(cap or 0)
    metrics = list(metrics)
    schema = tile_schema(pixels, masks and pixels, metrics)
    arrow_schema = to_arrow_schema(schema)
    cols = ["image_id", "image"] + (["mask"] if masks else []) + (["pen"] if pen is not None else [])
    pen_args = dict(pen or {})
    zero_to_white = pen_args.pop("zero_to_white", True)

    def emit(out: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    def fresh() -> dict[str, list]:
        return {f.name: [] for f in schema.fields}

    def pixels_of(col: pa.Array) -> Iterable[np.ndarray | None]:
        if decoder is None:
            return decode_rasters(col)
        return (decoder(content.as_py()) if content.is_valid else None for content in col)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = fresh()
        pending = 0
        for batch in batches:
            ids = batch.column("image_id").to_pylist()
            imgs = pixels_of(batch.column("image"))
            msks = pixels_of(batch.column("mask")) if masks else [None] * len(ids)
            pens = batch.column("pen").to_pylist() if pen is not None else [False] * len(ids)
            for image_id, img, msk, marked in zip(ids, imgs, msks, pens):
                if img is None:
                    continue
                if marked:
                    img = R.whiten(img, R.pen_region(img, **pen_args), zero_to_white)
                ranked = R.rank_tiles(img, s, pad_mode, pad_value, threshold, cap)
                arr_shape, tiles, ink, tis = ranked["shape"], ranked["tiles"], ranked["ink"], ranked["tissue"]
                order, rank, kept = ranked["order"], ranked["rank"], ranked["kept"]
                cols_n = arr_shape[1] // s
                mtiles = None
                if masks:
                    m0 = np.zeros(img.shape[:2] + (1,), np.uint8) if msk is None else msk[:, :, :1]
                    mtiles = R.cut_grid(R.pad_to_grid(R.orient(m0), s, pad_mode, 0), s)
                chosen = order if keep_all else order[kept[order]]
                per_tile = (tiles[0].nbytes + (mtiles[0].nbytes if masks else 0)) * (9 if metrics else 1)
                step = max(1, min(flush_rows, flush_bytes // per_tile))
                for start in range(0, len(chosen), step):
                    idx = chosen[start : start + step]
                    n = len(idx)
                    out["image_id"].extend([image_id] * n)
                    out["tile_rank"].extend(rank[idx].tolist())
                    out["grid_idx"].extend(idx.tolist())
                    out["grid_row"].extend((idx // cols_n).tolist())
                    out["grid_col"].extend((idx % cols_n).tolist())
                    out["padded_height"].extend([int(arr_shape[0])] * n)
                    out["padded_width"].extend([int(arr_shape[1])] * n)
                    out["ink"].extend(ink[idx].tolist())
                    out["tissue"].extend(tis[idx].tolist())
                    out["kept"].extend(kept[idx].tolist())
                    if metrics:
                        for k, v in tile_metrics(tiles[idx], None if mtiles is None else mtiles[idx], metrics).items():
                            out[k].extend(v)
                    if pixels:
                        out["tile"].extend(_raster(tiles[g]) for g in idx)
                        pending += tiles[0].nbytes * n
                        if masks:
                            out["mask_tile"].extend(_raster(mtiles[g]) for g in idx)
                            pending += mtiles[0].nbytes * n
                    if len(out["image_id"]) >= flush_rows or pending >= flush_bytes:
                        yield emit(out)
                        out = fresh()
                        pending = 0
        if out["image_id"]:
            yield emit(out)

    return map_rasters(images.select(*cols), kernel, schema)


# ---------------------------------------------------------------------------
# Tile kernels


def _flat_tiles(batch: pa.RecordBatch, col: str) -> list[np.ndarray | None]:
    return [None if t is None else t.reshape(-1, t.shape[2]) for t in decode_rasters(batch.column(col))]


def with_checksum(tiles: DataFrame, col: str = "tile", name: str = "checksum") -> DataFrame:
    """Sum over the raster's row-major bytes of (index + 1) * value."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        vals = []
        for t in decode_rasters(batch.column(col)):
            vals.append(None if t is None else int(R.position_checksum(t.reshape(1, -1))[0]))
        return {name: vals}

    return with_kernel_columns(tiles, compute, [T.StructField(name, T.LongType())])


def with_channel_stats(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Per channel mean and population std of (255 - v) / 255 over the tile."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        means, stds = [], []
        for t in _flat_tiles(batch, col):
            if t is None:
                means.append(None)
                stds.append(None)
                continue
            x = R.inverted(t)
            means.append(x.mean(axis=0).tolist())
            stds.append(x.std(axis=0).tolist())
        return {"mean": means, "std": stds}

    arr = T.ArrayType(T.DoubleType())
    return with_kernel_columns(tiles, compute, [T.StructField("mean", arr), T.StructField("std", arr)])


def _wsum(x: np.ndarray) -> float:
    flat = x.reshape(-1)
    return float(flat @ (1 + np.arange(flat.shape[0]) % 7))


def with_inverted_summary(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Per channel sum, min and max of x = (255 - v) / 255, and wsum = sum of (1 + k mod 7) * x."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"sum": [], "min": [], "max": [], "wsum": []}
        for t in _flat_tiles(batch, col):
            if t is None:
                for k in out:
                    out[k].append(None)
                continue
            x = R.inverted(t)
            out["sum"].append(x.sum(axis=0).tolist())
            out["min"].append(x.min(axis=0).tolist())
            out["max"].append(x.max(axis=0).tolist())
            out["wsum"].append(_wsum(x))
        return out

    arr = T.ArrayType(T.DoubleType())
    fields = [
        T.StructField("sum", arr),
        T.StructField("min", arr),
        T.StructField("max", arr),
        T.StructField("wsum", T.DoubleType()),
    ]
    return with_kernel_columns(tiles, compute, fields)


def with_normalised_mean(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Per channel mean of z = (x - norm_mean[c]) / norm_std[c], with x inverted and scaled.

    The statistics come from the row's ``norm_mean`` and ``norm_std`` columns.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        means = batch.column("norm_mean").to_pylist()
        stds = batch.column("norm_std").to_pylist()
        out = []
        for t, m, sd in zip(_flat_tiles(batch, col), means, stds):
            if t is None or m is None or sd is None:
                out.append(None)
                continue
            z = (R.inverted(t) - np.asarray(m)) / np.asarray(sd)
            out.append(z.mean(axis=0).tolist())
        return {"zmean": out}

    return with_kernel_columns(tiles, compute, [T.StructField("zmean", T.ArrayType(T.DoubleType()))])


def with_mask_summary(df: DataFrame, col: str = "mask_tile", prefix: str = "mask_") -> DataFrame:
    """Checksum of channel 0, count of values above 0 and the largest value; zeros for a null mask."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {f"{prefix}checksum": [], "labelled_pixels": [], "max_label": []}
        for m in decode_rasters(batch.column(col)):
            if m is None:
                out[f"{prefix}checksum"].append(0)
                out["labelled_pixels"].append(0)
                out["max_label"].append(0)
                continue
            c0 = np.ascontiguousarray(m[:, :, 0]).reshape(1, -1)
            out[f"{prefix}checksum"].append(int(R.position_checksum(c0)[0]))
            out["labelled_pixels"].append(int((c0 > 0).sum()))
            out["max_label"].append(int(c0.max()) if c0.size else 0)
        return out

    fields = [
        T.StructField(f"{prefix}checksum", T.LongType()),
        T.StructField("labelled_pixels", T.LongType()),
        T.StructField("max_label", T.IntegerType()),
    ]
    return with_kernel_columns(df, compute, fields)


def with_flips(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Replace the tile by its transposed / vertically / horizontally flipped form per the t, v, h flags."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        ts = batch.column("t").to_pylist()
        vs = batch.column("v").to_pylist()
        hs = batch.column("h").to_pylist()
        out = []
        for tile, t, v, h in zip(decode_rasters(batch.column(col)), ts, vs, hs):
            out.append(None if tile is None else _raster(R.flip_transpose(tile, bool(t), bool(v), bool(h))))
        return {f"{col}_aug": out}

    return with_kernel_columns(tiles, compute, [T.StructField(f"{col}_aug", IMAGE)])


def with_gain_shift_mean(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Per channel mean of y = gain * x + shift with x = (255 - v) / 255, from the gain and shift columns."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        gains = batch.column("gain").to_pylist()
        shifts = batch.column("shift").to_pylist()
        out = []
        for t, g, sh in zip(_flat_tiles(batch, col), gains, shifts):
            out.append(None if t is None else (g * R.inverted(t) + sh).mean(axis=0).tolist())
        return {"ymean": out}

    return with_kernel_columns(tiles, compute, [T.StructField("ymean", T.ArrayType(T.DoubleType()))])


def with_affine(tiles: DataFrame, col: str = "tile") -> DataFrame:
    """Replace the tile by its affine warp with the row's angle, scale, dx and dy (``{col}_aug``)."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        params = [batch.column(c).to_pylist() for c in ("angle", "scale", "dx", "dy")]
        out = []
        for tile, angle, scale, dx, dy in zip(decode_rasters(batch.column(col)), *params):
            out.append(None if tile is None else _raster(R.affine_warp(tile, angle, scale, dx, dy)))
        return {f"{col}_aug": out}

    return with_kernel_columns(tiles, compute, [T.StructField(f"{col}_aug", IMAGE)])


# ---------------------------------------------------------------------------
# Whole-image kernels


def whole_image_checksum(df: DataFrame, col: str = "image", name: str = "checksum") -> DataFrame:
    return with_checksum(df, col, name)


def remove_pen_marks(
    images: DataFrame,
    ink_limit: int = 200,
    erosions: int = 4,
    min_extent: int = 100,
    dilations: int = 3,
    zero_to_white: bool = True,
) -> DataFrame:
    """Whiten the areas enclosed by pen outlines in each row's ``image``.

    Pixels with channel 0 at most ``ink_limit`` are eroded ``erosions`` times
    by a 5 x 5 elliptical element (outside counts as set), split into
    8-connected components with their holes filled, kept when both extents
    exceed ``min_extent``, and dilated ``dilations`` times (outside unset).
    That area turns white; with ``zero_to_white`` every remaining 0 value
    turns white as well. Adds ``changed_pixels``, the pixels that changed.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        imgs, changed = [], []
        for img in decode_rasters(batch.column("image")):
            if img is None:
                imgs.append(None)
                changed.append(None)
                continue
            region = R.pen_region(img, ink_limit, erosions, min_extent, dilations)
            clean = R.whiten(img, region, zero_to_white)
            imgs.append(_raster(clean))
            changed.append(int((clean != img).any(axis=2).sum()))
        return {"image": imgs, "changed_pixels": changed}

    fields = [T.StructField("image", IMAGE), T.StructField("changed_pixels", T.LongType())]
    return with_kernel_columns(images, compute, fields, drop=["image"])


def blank_slides(images: DataFrame, level: int = 1) -> DataFrame:
    """Ids of slides whose image at ``level`` is white in every value."""

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        found = decode_rasters(batch.column("image"))
        return {"blank": [x is not None and x.size > 0 and int(x.min()) == PAD_VALUE for x in found]}

    rows = images.where(F.col("level") == level).select("image_id", "image")
    flagged = with_kernel_columns(rows, compute, [T.StructField("blank", T.BooleanType())], drop=["image"])
    return flagged.where("blank").select("image_id").distinct()


def mask_summary(images: DataFrame) -> DataFrame:
    """Per row: has_mask, labelled_pixels and max_label of the mask's channel 0 (zeros without a mask)."""
    staged = images.select("image_id", "level", "mask", F.col("mask").isNotNull().alias("has_mask"))
    return with_mask_summary(staged, col="mask", prefix="mask_").drop("mask", "mask_checksum")
