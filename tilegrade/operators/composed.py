"""Samples built with functions of the caller's choice, and slides scored by a model over several random bags of tiles.

Both work inside the task that holds the slide image: it is tiled once, whatever the number of
functions, bags and folds, and no tile is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tilegrade.functions import raster as R
from tilegrade.functions.hashing import uniform_value
from tilegrade.functions.sizing import map_rasters
from tilegrade.operators.samples import DOUBLES, mosaic_of, weighted_sum
from tilegrade.operators.tiling import DEFAULT_THRESHOLD, DEFAULT_TILE_SIZE, PAD_VALUE, decode_rasters
from tilegrade.sources.tables import IMAGE

#: A function of an image (height, width, channels) and its slide's other columns, by name, that returns an image.
ImageFunction = Callable[[np.ndarray, dict], np.ndarray]


def standardise(image: np.ndarray, slide: dict) -> np.ndarray:
    """Each channel less the slide's ``norm_mean``, divided by its ``norm_std`` unless that is 0."""
    spread = np.asarray(slide["norm_std"])
    return (image - np.asarray(slide["norm_mean"])) / np.where(spread == 0, 1.0, spread)


def turn(image: np.ndarray, slide: dict) -> np.ndarray:
    """A quarter turn clockwise."""
    return np.rot90(image, -1)


def hide_corner(side: int) -> ImageFunction:
    """A function that sets the upper left ``side`` x ``side`` pixels to 0."""

    def hide(image: np.ndarray, slide: dict) -> np.ndarray:
        hidden = image.copy()
        hidden[:side, :side] = 0
        return hidden

    return hide


#: Functions that can be given by name. Flips, gain, shift and warp read their parameters from columns of these names.
IMAGE_FUNCTIONS: dict[str, ImageFunction] = {
    "standardise": standardise,
    "turn": turn,
    "transpose": lambda image, slide: R.flip_transpose(image, slide["t"], False, False),
    "vertical": lambda image, slide: R.flip_transpose(image, False, slide["v"], False),
    "horizontal": lambda image, slide: R.flip_transpose(image, False, False, slide["h"]),
    "contrast": lambda image, slide: image * slide["gain"],
    "brightness": lambda image, slide: image + slide["shift"],
    "warp": lambda image, slide: R.affine_warp(image, slide["angle"], slide["scale"], slide["dx"], slide["dy"]),
}


def named_functions(functions: Sequence[str | ImageFunction]) -> list[ImageFunction]:
    """The functions themselves, where some are given by their name in ``IMAGE_FUNCTIONS``."""
    unknown = [f for f in functions if isinstance(f, str) and f not in IMAGE_FUNCTIONS]
    if unknown:
        raise ValueError(f"unknown image functions {unknown}, known are {sorted(IMAGE_FUNCTIONS)}")
    return [IMAGE_FUNCTIONS[f] if isinstance(f, str) else f for f in functions]


def random_ranks(image_id: str, kept: int, slots: int, replace: bool, seed: int, bag: int = 0) -> list[int | None]:
    """Random tile ranks per slot, the same as ``features.slot_layout`` draws.

    All differ when the slide has enough tiles. A shorter slide draws each slot's tile anew with
    ``replace``, else it shows every tile once and leaves the last slots blank.
    """
    if replace and kept < slots:
        return [int(uniform_value(seed, "redraw", bag, image_id, slot) * kept) for slot in range(slots)]
    drawn = sorted(range(kept), key=lambda rank: (uniform_value(seed, "slots", bag, image_id, rank), rank))[:slots]
    return drawn + [None] * (slots - len(drawn))


def composed_samples(
    slides: DataFrame,
    tile_functions: Sequence[str | ImageFunction] = (),
    mosaic_functions: Sequence[str | ImageFunction] = (),
    num_tiles: int | None = None,
    replace: bool = False,
    random_seed: int | None = None,
    size: int = DEFAULT_TILE_SIZE,
    pad_mode: int = 0,
    threshold: float = DEFAULT_THRESHOLD,
    cap: int | None = 0,
) -> DataFrame:
    """One mosaic per slide row (``image_id``, ``image`` and any columns that the functions read), with its pixels.

    Without ``num_tiles`` the grid is just large enough for all of the slide's kept tiles, so mosaics
    differ in size; with it, the grid's side is floor(sqrt(num_tiles)). Slots are filled row by row, by
    rank or, with ``random_seed``, at random. Short slides repeat tiles with ``replace``, else their
    last slots stay blank (0). Values are (255 - v) / 255; they pass through the tile functions tile by
    tile, blanks excepted, then the mosaic through the mosaic functions, each list in its order.

    Returns the other columns with height, width, channels, ``zsum`` (sum per channel), ``wsum`` and
    ``sample``, the pixels as float32. Slides without an image are left out.
    """
    R.check_pad_mode(pad_mode)
    on_tile, on_mosaic = named_functions(tile_functions), named_functions(mosaic_functions)
    keep = [f for f in slides.schema.fields if f.name != "image"]
    new = [T.StructField(name, T.IntegerType()) for name in ("height", "width", "channels")]
    new += [T.StructField("zsum", DOUBLES), T.StructField("wsum", T.DoubleType()), T.StructField("sample", IMAGE)]
    schema = T.StructType(keep + new)
    arrow_schema = to_arrow_schema(schema)

    def compose(image: np.ndarray, slide: dict) -> np.ndarray:
        ranked = R.rank_tiles(image, size, pad_mode, PAD_VALUE, threshold, cap)
        kept = int(ranked["kept"].sum())
        side = R.grid_side(num_tiles) if num_tiles else math.isqrt(kept - 1) + 1
        if random_seed is None:
            ranks = R.slot_ranks(kept, side * side, replace)
        else:
            ranks = random_ranks(slide["image_id"], kept, side * side, replace, random_seed)
        values = None
        for slot, rank in enumerate(ranks):
            if rank is not None:
                tile = R.inverted(ranked["tiles"][ranked["order"][rank]])
                for function in on_tile:
                    tile = function(tile, slide)
                if values is None:
                    values = np.zeros((side * side, *tile.shape))
                values[slot] = tile
        mosaic = mosaic_of(values, side)
        for function in on_mosaic:
            mosaic = function(mosaic, slide)
        return mosaic

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select([f.name for f in keep])
            for i, image in enumerate(decode_rasters(batch.column("image"))):
                if image is None:
                    continue
                slide = others.slice(i, 1).to_pylist()[0]
                mosaic = np.ascontiguousarray(compose(image, slide))
                height, width, channels = mosaic.shape
                pixels = {"height": height, "width": width, "channels": channels, "dtype": "float32", "data": mosaic.astype("<f4").tobytes()}
                found = {"height": height, "width": width, "channels": channels, "zsum": mosaic.sum(axis=(0, 1)).tolist(), "wsum": weighted_sum(mosaic)}
                # One row at a time: a large slide's mosaic need not wait for others in memory.
                yield pa.RecordBatch.from_pylist([slide | found | {"sample": pixels}], schema=arrow_schema)

    return map_rasters(slides, kernel, schema)


def score_bags(
    slides: DataFrame,
    make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    seed: int,
    num_tiles: int = 16,
    batch_size: int = 32,
    size: int = DEFAULT_TILE_SIZE,
    pad_mode: int = 0,
    threshold: float = DEFAULT_THRESHOLD,
    cap: int | None = 0,
) -> DataFrame:
    """Run a model over several bags of each slide's tiles and average its raw outputs.

    ``slides`` has ``image_id``, ``image``, ``bags`` (how many) and ``norms``, an array of (``fold``,
    ``norm_mean``, ``norm_std``): the slide is scored once for each entry, standardised with its
    statistics. With ``bags`` 0 there is one bag, the best tiles by rank, as they are. Else every bag
    holds random tiles, each transposed, flipped vertically and flipped horizontally with probability
    0.5. Draws depend on the seed, slide and bag alone, so all folds see the same bags.

    ``make_model`` builds a function from a batch of mosaics (n, height, width, channels), at most
    ``batch_size`` of them, to one output or one vector of outputs each. Returns ``image_id``, ``fold``,
    ``ranks`` and ``flips`` (transposed 1, vertical 2, horizontal 4) per bag and slot, ``bag_outputs`` and
    their mean ``output``.
    """
    R.check_pad_mode(pad_mode)
    side = R.grid_side(num_tiles)
    slots = range(side * side)
    schema = T.StructType.fromDDL(
        "image_id string, fold int, ranks array<array<int>>, flips array<array<int>>, bag_outputs array<array<double>>, output array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def bags_of(image_id: str, image: np.ndarray, count: int) -> tuple[list, list, list]:
        """Ranks, flips and the mosaic, not standardised yet, of each bag."""
        ranked = R.rank_tiles(image, size, pad_mode, PAD_VALUE, threshold, cap)
        tiles, kept = ranked["tiles"][ranked["order"]], int(ranked["kept"].sum())
        if not count:
            ranks, flips = [R.slot_ranks(kept, len(slots), True)], [[0] * len(slots)]
        else:
            ranks = [random_ranks(image_id, kept, len(slots), True, seed, bag) for bag in range(count)]
            flips = [[int(uniform_value(seed, "flips", bag, image_id, slot) * 8) for slot in slots] for bag in range(count)]
        mosaics = []
        for picked, turned in zip(ranks, flips, strict=True):
            bag = [R.flip_transpose(R.inverted(tiles[r]), f & 1, f & 2, f & 4) for r, f in zip(picked, turned, strict=True)]
            mosaics.append(mosaic_of(np.stack(bag), side))
        return ranks, flips, mosaics

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        waiting: list[np.ndarray] = []
        rows: list[dict] = []  # with the outputs of their bags so far

        def finish() -> Iterator[pa.RecordBatch]:
            """Score the waiting mosaics and give out the rows whose bags are all scored."""
            outputs = np.asarray(model(np.stack(waiting)), float).reshape(len(waiting), -1).tolist()
            waiting.clear()
            for row in rows:
                missing = len(row["ranks"]) - len(row["bag_outputs"])
                row["bag_outputs"] += outputs[:missing]
                outputs = outputs[missing:]
            done = [row for row in rows if len(row["bag_outputs"]) == len(row["ranks"])]
            del rows[: len(done)]
            if done:
                means = [{"output": np.mean(row["bag_outputs"], axis=0).tolist()} for row in done]
                yield pa.RecordBatch.from_pylist([row | mean for row, mean in zip(done, means, strict=True)], schema=arrow_schema)

        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("image_id", "bags", "norms"))
            for image, image_id, count, norms in zip(decode_rasters(batch.column("image")), *columns, strict=True):
                if image is None or not norms:
                    continue
                ranks, flips, mosaics = bags_of(image_id, image, count)
                for norm in norms:
                    rows.append({"image_id": image_id, "fold": norm["fold"], "ranks": ranks, "flips": flips, "bag_outputs": []})
                    for mosaic in mosaics:
                        waiting.append(standardise(mosaic, norm))
                        if len(waiting) == batch_size:
                            yield from finish()
        if waiting:
            yield from finish()

    return map_rasters(slides.select("image_id", "image", "bags", "norms"), kernel, schema)
