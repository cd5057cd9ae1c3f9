"""Tiling queries and the tiling job over the tables under a root folder.

The queries share one slide kernel (``operators.tiling.cut_tiles``) with the
default parameters of a small-slide run: level 1, 16-pixel tiles, pad mode 0,
white padding, tissue threshold 0.03 and no cap.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.functions.hashing import uniform
from tilegrade.functions.sizing import small_side
from tilegrade.operators import tiling as TL
from tilegrade.operators.cohort import DEFAULT_SEED, clean_provider
from tilegrade.operators.scoring import block_encoder, score_samples
from tilegrade.session import path_exists, store_dir
from tilegrade.sources.tables import Tables

LEVEL = 1
SIZE = TL.DEFAULT_TILE_SIZE
PAD_MODE = 0
THRESHOLD = TL.DEFAULT_THRESHOLD
CAP = 0

# Pen-removal settings for small slides: one erosion, outlines wider than 20
# pixels, one dilation (full-size slides use 4, 100 and 3).
SMALL_SLIDE_PEN = {"ink_limit": 200, "erosions": 1, "min_extent": 20, "dilations": 1}

# Channel statistics (R, G, B) of inverted tiles used for normalisation: the
# global pair, and per-provider pairs where a provider differs enough.
GLOBAL_STATS = ([0.10, 0.18, 0.12], [0.20, 0.26, 0.21])
PROVIDER_STATS = {"northfield": ([0.12, 0.20, 0.13], [0.22, 0.27, 0.22])}


def slides_at_level(t: Tables, level: int = LEVEL) -> DataFrame:
    """One image row per slide at ``level``; ids with conflicting copies are left out."""
    clean, _ = TL.level_images(t.slide_images, level)
    return clean


def kept_tiles(
    t: Tables, pixels: bool = True, masks: bool = False, keep_all: bool = False, metrics=()
) -> DataFrame:
    """Tiles of every level-1 slide with the default parameters, with optional in-kernel metrics."""
    return TL.cut_tiles(
        slides_at_level(t),
        size=SIZE,
        pad_mode=PAD_MODE,
        threshold=THRESHOLD,
        cap=CAP,
        keep_all=keep_all,
        pixels=pixels,
        masks=masks,
        metrics=metrics,
    )


def image_ids_from_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct slide ids parsed from stored file names, each by its own suffix."""
    paths = Tables(spark, root).slide_images.where(F.col("source_path").isNotNull())
    names = paths.select(F.regexp_extract("source_path", r"([^/]*)$", 1).alias("name"))
    name = F.col("name")
    ident = (
        F.when(name.endswith(".tiff"), F.regexp_extract(name, r"^(.*)\.tiff$", 1))
        .when(name.endswith(".png"), F.substring_index(name, "_", 1))
        .otherwise(F.substring_index(name, ".", 1))
    )
    return names.select(ident.alias("image_id")).where(F.length("image_id") > 0).distinct()


def orient_pad_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every grid tile of each level-1 slide, oriented upright and padded white, with a byte checksum."""
    tiles = kept_tiles(Tables(spark, root), pixels=False, keep_all=True, metrics=["checksum"])
    return tiles.select(
        "image_id", "grid_idx", "grid_row", "grid_col", "padded_height", "padded_width", "checksum"
    )


def tissue_scores(spark: SparkSession, root: str) -> DataFrame:
    """Ink and tissue share of every grid tile, padding included."""
    tiles = kept_tiles(Tables(spark, root), pixels=False, keep_all=True)
    return tiles.select("image_id", "grid_idx", "ink", "tissue")


def select_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Each slide's tiles ranked by tissue, kept above the threshold, the best one always."""
    tiles = kept_tiles(Tables(spark, root), pixels=False)
    return tiles.select("image_id", "tile_rank", "grid_idx", "tissue")


def mask_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The label mask cut like its image, for the kept tiles: checksum, labelled pixels and largest label."""
    tiles = kept_tiles(Tables(spark, root), pixels=False, masks=True, metrics=["mask_summary"])
    return tiles.select(
        "image_id",
        "tile_rank",
        "grid_idx",
        "mask_checksum",
        F.col("labelled_pixels").cast("int").alias("labelled_pixels"),
        "max_label",
    )


def tile_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per kept tile, channel means and population standard deviations of inverted intensity."""
    tiles = kept_tiles(Tables(spark, root), pixels=False, metrics=["channel_stats"])
    return tiles.select("image_id", "tile_rank", "mean", "std")


def unlabelled_slide_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Kept tiles of slides that have an image but no label row, as tiled at scoring time.

    Nothing is stored: the tiles feed scoring directly. Labelled ids are
    removed before the kernel with a size-checked broadcast anti-join.
    """
    t = Tables(spark, root)
    labelled = small_side(t.slides.select("image_id").distinct())
    images = slides_at_level(t).join(labelled, "image_id", "left_anti")
    tiles = TL.cut_tiles(
        images, size=SIZE, pad_mode=PAD_MODE, threshold=THRESHOLD, cap=CAP, pixels=False, metrics=["channel_stats"]
    )
    return tiles.select("image_id", "tile_rank", "grid_idx", "tissue", "mean", "std")


def tiling_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per slide: grid size, kept tiles, kept share and tissue of the kept and best tiles.

    A quality check of the tissue threshold: slides that keep only their
    fallback tile (blank or faint scans) or nearly their whole grid stand out.
    """
    tiles = kept_tiles(Tables(spark, root), pixels=False, keep_all=True)
    return tiles.groupBy("image_id").agg(
        F.count(F.lit(1)).cast("int").alias("grid_tiles"),
        F.count(F.when(F.col("kept"), 1)).cast("int").alias("kept_tiles"),
        (F.count(F.when(F.col("kept"), 1)) / F.count(F.lit(1))).alias("kept_share"),
        F.avg(F.when(F.col("kept"), F.col("tissue"))).alias("mean_kept_tissue"),
        F.max("tissue").alias("best_tissue"),
        F.max("padded_height").alias("padded_height"),
        F.max("padded_width").alias("padded_width"),
    )


def tile_counts_of(tiles: DataFrame) -> DataFrame:
    return tiles.groupBy("image_id").agg(F.count(F.lit(1)).cast("int").alias("num_tiles"))


def tiles_per_slide(spark: SparkSession, root: str) -> DataFrame:
    """Number of tiles kept per slide."""
    return tile_counts_of(kept_tiles(Tables(spark, root), pixels=False))


def invert_scale_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Kept tiles as inverted unit-range values: per-channel sum, minimum, maximum and a weighted sum."""
    tiles = kept_tiles(Tables(spark, root), pixels=False, metrics=["inverted_summary"])
    return tiles.select("image_id", "tile_rank", "sum", "min", "max", "wsum")


def slide_providers(slides: DataFrame) -> DataFrame:
    """(image_id, data_provider): the cleaned provider when a slide's label rows agree on one non-null value."""
    return (
        slides.select("image_id", clean_provider(F.col("data_provider")).alias("p"))
        .groupBy("image_id")
        .agg(
            F.count_distinct("p").alias("_np"),
            F.count(F.when(F.col("p").isNull(), 1)).alias("_nulls"),
            F.max("p").alias("_p"),
        )
        .select("image_id", F.when((F.col("_np") == 1) & (F.col("_nulls") == 0), F.col("_p")).alias("data_provider"))
    )


def stats_table(spark: SparkSession, global_stats=GLOBAL_STATS, provider_stats=PROVIDER_STATS) -> DataFrame:
    """(stratum, norm_mean, norm_std): one row per listed provider and one global row (null stratum)."""
    rows = [(None, list(global_stats[0]), list(global_stats[1]))]
    rows += [(k, list(m), list(s)) for k, (m, s) in provider_stats.items()]
    return spark.createDataFrame(rows, "stratum string, norm_mean array<double>, norm_std array<double>")


def with_slide_stats(
    spark: SparkSession,
    tiles: DataFrame,
    slides: DataFrame,
    global_stats=GLOBAL_STATS,
    provider_stats=PROVIDER_STATS,
    table: DataFrame | None = None,
) -> DataFrame:
    """Attach each row's normalisation statistics: its provider's if listed, else the global ones.

    ``table`` (stratum, norm_mean, norm_std), with a null stratum for the global
    row, replaces the parameter statistics, for instance one fold's computed
    statistics. It holds one row per provider, so it is broadcast.
    """
    if table is None:
        table = stats_table(spark, global_stats, provider_stats)
        fallback = (list(global_stats[0]), list(global_stats[1]))
    else:
        # The global row: one row of a table with one row per provider.
        row = table.where(F.col("stratum").isNull()).select("norm_mean", "norm_std").first()
        if row is None:
            raise ValueError("the statistics table needs a global row (null stratum)")
        fallback = (row["norm_mean"], row["norm_std"])
    per_provider = F.broadcast(table.where(F.col("stratum").isNotNull()))
    provider = small_side(slide_providers(slides))
    staged = tiles.join(provider, "image_id", "left").join(
        per_provider, F.col("data_provider") == F.col("stratum"), "left"
    )
    fallback_mean = F.array(*[F.lit(float(v)) for v in fallback[0]])
    fallback_std = F.array(*[F.lit(float(v)) for v in fallback[1]])
    return staged.select(
        *tiles.columns,
        F.coalesce("norm_mean", fallback_mean).alias("norm_mean"),
        F.coalesce("norm_std", fallback_std).alias("norm_std"),
    )


def normalise_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Kept tiles standardised with their provider's channel statistics (else global): per-channel means."""
    t = Tables(spark, root)
    tiles = kept_tiles(t, pixels=False, metrics=["channel_stats"]).select("image_id", "tile_rank", "mean")
    staged = with_slide_stats(spark, tiles, t.slides)
    # z is linear in x, so the tile's mean of z follows from its mean of x.
    zmean = F.zip_with(
        F.zip_with("mean", "norm_mean", lambda x, m: x - m), F.col("norm_std"), lambda d, sd: d / sd
    )
    return staged.select("image_id", "tile_rank", zmean.alias("zmean"))


def remove_pen_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marked slides with the areas inside pen outlines whitened: changed pixels and a checksum."""
    t = Tables(spark, root)
    marked = small_side(t.marked_slides.select("image_id").distinct())
    images = slides_at_level(t).join(marked, "image_id", "left_semi").select("image_id", "image")
    cleaned = TL.remove_pen_marks(images, **SMALL_SLIDE_PEN)
    return TL.whole_image_checksum(cleaned).select("image_id", "changed_pixels", "checksum")


def attach_masks(spark: SparkSession, root: str) -> DataFrame:
    """Each stored slide image paired with its mask by id and level; missing masks count as zeros."""
    summary = TL.mask_summary(Tables(spark, root).slide_images)
    return summary.groupBy("image_id", "level").agg(
        F.bool_or("has_mask").alias("has_mask"),
        F.max("labelled_pixels").cast("long").alias("labelled_pixels"),
        F.max("max_label").cast("int").alias("max_label"),
    )


def flip_transpose_augment(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, epoch: int = 0) -> DataFrame:
    """Kept tiles with repeatable transpose / vertical / horizontal flags and the flipped tile's checksum."""
    tiles = kept_tiles(Tables(spark, root))
    flags = tiles.select(
        "image_id",
        "tile_rank",
        "tile",
        *[
            (uniform(seed, f"{name}:{epoch}", "image_id", "tile_rank") < 0.5).alias(name)
            for name in ("t", "v", "h")
        ],
    )
    flipped = TL.with_checksum(TL.with_flips(flags), col="tile_aug")
    return flipped.select("image_id", "tile_rank", "t", "v", "h", "checksum")


def brightness_contrast_augment(
    spark: SparkSession, root: str, limit: float = 0.2, p: float = 0.5, seed: int = DEFAULT_SEED, epoch: int = 0
) -> DataFrame:
    """Kept tiles with a repeatable contrast gain and brightness shift, and the per-channel mean after both."""
    tiles = kept_tiles(Tables(spark, root))

    def draw(name: str):
        return uniform(seed, f"{name}:{epoch}", "image_id", "tile_rank")

    def value(name: str):
        return uniform(seed, f"{name}-value:{epoch}", "image_id", "tile_rank") * (2 * limit) - limit

    params = tiles.select(
        "image_id",
        "tile_rank",
        "tile",
        F.when(draw("contrast") < p, 1.0 + value("contrast")).otherwise(F.lit(1.0)).alias("gain"),
        F.when(draw("brightness") < p, value("brightness")).otherwise(F.lit(0.0)).alias("shift"),
    )
    return TL.with_gain_shift_mean(params).select("image_id", "tile_rank", "gain", "shift", "ymean")


def shift_augment(
    spark: SparkSession,
    root: str,
    shift_limit: float = 0.0625,
    scale_limit: float = 0.1,
    rotate_limit: float = 45.0,
    p: float = 0.5,
    seed: int = DEFAULT_SEED,
    epoch: int = 0,
) -> DataFrame:
    """Kept tiles with a repeatable random shift, scale and rotation, and the warped tile's checksum.

    With probability ``p`` a tile is warped by a shift of up to ``shift_limit``
    of its size on each axis, a scale within 1 +- ``scale_limit`` and a
    rotation within +- ``rotate_limit`` degrees (bilinear, mirrored border);
    otherwise it is left as it is (angle 0, scale 1, no shift).
    """
    tiles = kept_tiles(Tables(spark, root))

    def draw(name: str):
        return uniform(seed, f"{name}:{epoch}", "image_id", "tile_rank")

    on = draw("shift") < p

    def spread(name: str, limit: float):
        return draw(name) * (2 * limit) - limit

    params = tiles.select(
        "image_id",
        "tile_rank",
        "tile",
        F.when(on, spread("angle", rotate_limit)).otherwise(F.lit(0.0)).alias("angle"),
        F.when(on, 1.0 + spread("scale", scale_limit)).otherwise(F.lit(1.0)).alias("scale"),
        F.when(on, spread("dx", shift_limit)).otherwise(F.lit(0.0)).alias("dx"),
        F.when(on, spread("dy", shift_limit)).otherwise(F.lit(0.0)).alias("dy"),
    )
    warped = TL.with_checksum(TL.with_affine(params), col="tile_aug")
    return warped.select("image_id", "tile_rank", "angle", "scale", "dx", "dy", "checksum")


# ---------------------------------------------------------------------------
# Stored tiles


def write_tile_version(spark: SparkSession, tiles: DataFrame, store: str, version: str) -> bool:
    """Write ``tiles`` as partition ``tile_version=version`` of ``store`` unless it is already complete.

    Returns True when it wrote. A finished version (its ``_SUCCESS`` marker)
    is left untouched; other versions in the store are never rewritten.
    """
    target = os.path.join(store, f"tile_version={version}")
    if path_exists(spark, os.path.join(target, "_SUCCESS")):
        return False
    tiles.write.mode("overwrite").parquet(target)
    return True


def read_tile_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.option("basePath", store).parquet(store)


def write_tiles_versioned(spark: SparkSession, root: str) -> DataFrame:
    """Kept tiles stored under a version named from the tiling parameters, read back with them as columns."""
    version = TL.tile_version(SIZE, CAP, LEVEL, PAD_MODE)
    store = store_dir(spark, root, "tiles_versioned")
    tiles = kept_tiles(Tables(spark, root)).select("image_id", "tile_rank", "grid_idx", "tissue", "tile")
    write_tile_version(spark, tiles, store, version)
    stored = read_tile_store(spark, store)
    return stored.select(
        F.col("tile_version").cast("string").alias("tile_version"),
        "image_id",
        "tile_rank",
        *TL.parse_tile_version(F.col("tile_version")),
    )


# What tells one state of an input file from another, oldest first when sorted.
FILE_STATE = ("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")


def ids_state(ids: DataFrame) -> tuple:
    """Number and combined hash of distinct slide ids: changes when the list does."""
    return tuple(ids.agg(F.count("image_id"), F.bit_xor(F.xxhash64("image_id"))).first())


def tiles_to_store(images: DataFrame, marked: DataFrame, **settings) -> DataFrame:
    """Kept tiles with their rasters, masks and statistics, slides of ``marked`` cleaned of pen marks first.

    ``marked`` has ``pen`` true per slide; ``settings`` are those of ``cut_tiles``.
    """
    staged = images.join(marked, "image_id", "left").select(
        "image_id", "image", "mask", F.coalesce("pen", F.lit(False)).alias("pen")
    )
    tiles = TL.cut_tiles(staged, masks=True, metrics=["channel_stats", "checksum", "mask_summary"], **settings)
    return tiles.select(
        "image_id", "tile_rank", "grid_idx", "grid_row", "grid_col", "tissue", "mean", "std",
        F.col("checksum").alias("image_checksum"), "mask_checksum", "tile", F.col("mask_tile").alias("mask"),
    )


def stored_tiles(
    spark: SparkSession,
    root: str,
    size: int = SIZE,
    cap: int = CAP,
    level: int = LEVEL,
    pad_mode: int = PAD_MODE,
    threshold: float = THRESHOLD,
    chunks: int = 32,
    pen: dict | None = None,
) -> DataFrame:
    """Tile every non-excluded slide at ``level``, store tiles, counts and a quarantine, and read the tiles back.

    Stores, under the job's folder in the shared store:

    * ``tiles/tile_version=V/chunk=K``: one row per kept tile with its
      rank, grid position, tissue score, channel statistics, checksums and the
      tile and mask rasters;
    * ``counts/tile_version=V``: kept tiles per slide;
    * ``quarantine/tile_version=V``: slides whose level rows disagree.

    The image table is processed in at most ``chunks`` groups of input files,
    oldest first; each chunk is one job over all of its files and commits on
    its own, so a rerun after a stop tiles only the chunks not yet written. A
    chunk is named for its files' state, the settings and the id lists. When
    any of them changes, the chunks concerned are tiled anew, and those that no
    longer apply stay in the store unread.
    Slides stored more than once are handled in a chunk of their own. Marked
    slides are cleaned of pen marks in the same pass as tiling, with ``pen``
    (settings of ``raster.pen_region``; the small-slide settings by default).
    """
    pen = dict(SMALL_SLIDE_PEN if pen is None else pen)
    t = Tables(spark, root)
    version = TL.tile_version(size, cap, level, pad_mode)
    base = store_dir(spark, root, "tile_slides_job")
    tiles_dir = os.path.join(base, "tiles", f"tile_version={version}")
    excluded = small_side(t.excluded_slides.select("image_id").distinct())
    marked = small_side(t.marked_slides.select("image_id").distinct().withColumn("pen", F.lit(True)))

    images_all = t.slide_images.where(F.col("level") == F.lit(level))
    repeated = small_side(
        images_all.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("image_id")
    )

    def tile_chunk(images: DataFrame) -> DataFrame:
        kept = images.join(excluded, "image_id", "left_anti")
        return tiles_to_store(kept, marked, size=size, pad_mode=pad_mode, threshold=threshold, cap=cap, pen=pen)

    written = []

    def write_chunk(name: str, states: list, images: DataFrame) -> None:
        tag = hashlib.sha1(repr((settings, states)).encode()).hexdigest()[:16]
        written.append(os.path.join(tiles_dir, f"chunk={name}-{tag}"))
        if not path_exists(spark, os.path.join(written[-1], "_SUCCESS")):
            tile_chunk(images).write.mode("overwrite").parquet(written[-1])

    settings = [threshold, sorted(pen.items()), *map(ids_state, (excluded, marked, repeated))]
    files = sorted(tuple(map(str, f)) for f in images_all.select(*FILE_STATE).distinct().collect())
    per_chunk = 1
    while per_chunk * max(1, int(chunks)) < len(files):
        per_chunk *= 2  # so that added files seldom change the older chunks
    for k in range(0, max(1, len(files)), per_chunk):
        states = files[k : k + per_chunk]
        part = images_all.where(F.col("_metadata.file_path").isin([path for _, path, _ in states]))
        images = part.join(repeated, "image_id", "left_anti").select("image_id", "image", "mask")
        write_chunk(f"{k // per_chunk:05d}", states, images)

    quarantine_dir = os.path.join(base, "quarantine", f"tile_version={version}")
    if repeated.isEmpty():
        quarantine = spark.createDataFrame([], "image_id string, versions int")
    else:
        clean, quarantine = TL.level_images(t.slide_images.join(repeated, "image_id", "left_semi"), level)
        write_chunk("repeated", files, clean)
    quarantine.write.mode("overwrite").parquet(quarantine_dir)

    stored = spark.read.option("basePath", tiles_dir).parquet(*written)
    counts_dir = os.path.join(base, "counts", f"tile_version={version}")
    tile_counts_of(stored.select("image_id")).write.mode("overwrite").parquet(counts_dir)
    return stored


TILE_COLUMNS = ("image_id", "tile_rank", "grid_idx", "tissue", "mean", "std", "image_checksum", "mask_checksum")


def tile_slides_job(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The tiling job: one row per tile that ``stored_tiles`` keeps under ``settings``, without its pixels."""
    return stored_tiles(spark, root, **settings).select(*TILE_COLUMNS)


def embed_tiles_job(
    spark: SparkSession,
    root: str,
    make_encoder: Callable = partial(block_encoder, outputs=16),
    encoder: str = "enc_blocks_16",
) -> DataFrame:
    """One feature vector per tile of the tiling job from the caller's encoder, stored in the form of ``tile_features``.

    ``make_encoder`` builds a function from a batch of standardised tiles (n, height, width,
    channels) to one vector each. The features of other encoders in the store stay as they are.
    """
    tiles = stored_tiles(spark, root).select("image_id", "tile_rank", "tile")
    staged = with_slide_stats(spark, tiles, Tables(spark, root).slides)
    vectors = score_samples(
        staged, make_encoder, "tile", "features", vector=True, standardise=True, keep_samples=False
    )
    target = os.path.join(store_dir(spark, root, "tile_embeddings"), f"encoder={encoder}")
    vectors.select("image_id", "tile_rank", F.col("features").cast("array<float>")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(F.lit(encoder).alias("encoder"), "image_id", "tile_rank", "features")
