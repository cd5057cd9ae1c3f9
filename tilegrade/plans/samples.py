"""Sample, dataset-statistics and split-store queries, and the fold job."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.functions.grading import grade_with_cuts
from tilegrade.functions.hashing import uniform
from tilegrade.functions.sizing import small_side
from tilegrade.operators import samples as SM
from tilegrade.operators import sampling
from tilegrade.operators import splits as S
from tilegrade.operators.composed import ImageFunction, composed_samples, hide_corner, score_bags
from tilegrade.operators.epochs import write_epoch
from tilegrade.operators.scoring import block_encoder, score_samples
from tilegrade.operators.tiling import tile_version
from tilegrade.plans.cohort import cohort_of
from tilegrade.operators.cohort import DEFAULT_SEED
from tilegrade.plans.tiling import CAP, LEVEL, PAD_MODE, SIZE, kept_tiles, slides_at_level, with_slide_stats
from tilegrade.session import inputs_tag, materialize, path_exists, store_dir
from tilegrade.sources.tables import Tables

NUM_TILES = 16
DEFAULT_SESSION = "cv_folds_marker"
STATS_VERSION = tile_version(SIZE, CAP, LEVEL, PAD_MODE)

# Transforms per split: training always augments; validation and holdout
# normalise only, unless test-time augmentation is switched on for them.
ALL_TRANSFORMS = ["normalize", "transpose", "vertical", "horizontal", "brightness", "contrast", "shift"]
NORMALISE_ONLY = ["normalize"]


def cohort_images(t: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Level images of cohort slides (image_id, image, mask), keyed by a size-checked broadcast of ids."""
    ids = (cohort if cohort is not None else cohort_of(t)).select("image_id")
    return slides_at_level(t).join(small_side(ids), "image_id", "left_semi")


def _normalised_samples(spark: SparkSession, root: str, replace: bool, layout: str) -> DataFrame:
    t = Tables(spark, root)
    images = cohort_images(t).select("image_id", "image")
    staged = with_slide_stats(spark, images, t.slides)
    return SM.samples(staged, layout=layout, num_tiles=NUM_TILES, replace=replace, normalise=True)


def build_mosaics(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort slide's training sample: its ranked tiles in a normalised 4 x 4 mosaic."""
    out = _normalised_samples(spark, root, replace=True, layout="mosaic")
    return out.select("image_id", "height", "width", "channels", "zsum", "wsum")


def stack_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort slide's 16 slot tiles as an ordered stack, blank slots zero."""
    out = _normalised_samples(spark, root, replace=False, layout="stack")
    return out.select("image_id", "n_slots", "ranks", "zsum")


def total_score(embedding: Column) -> Column:
    """Twice the sum of an embedding: the head that goes with the fixed block encoder."""
    return 2 * F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x)


def score_mosaics_job(
    spark: SparkSession,
    root: str,
    make_model: Callable = block_encoder,
    head: Callable[[Column], Column] = total_score,
) -> DataFrame:
    """Each cohort slide's mosaic through the caller's model: embedding, raw score and grade, as stored.

    ``make_model`` builds a function from a batch of mosaics (n, height, width, channels) to one
    vector each; ``head`` turns a vector column into the raw score, graded with the default cuts.
    """
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    images = with_slide_stats(spark, cohort_images(t, cohort).select("image_id", "image"), t.slides)
    mosaics = SM.samples(images, num_tiles=NUM_TILES, pixels=True, dtype="float64").select("image_id", "sample")
    vectors = score_samples(mosaics, make_model, output="embedding", vector=True, keep_samples=False)
    scored = vectors.withColumn("prediction_raw", head(F.col("embedding"))).join(
        cohort.select("image_id", "isup_grade", "data_provider"), "image_id"
    )
    store = os.path.join(store_dir(spark, root, "score_mosaics_job"), "predictions")
    scored.select(
        "image_id", "isup_grade", "data_provider", "embedding", "prediction_raw",
        grade_with_cuts(F.col("prediction_raw")).alias("prediction"),
    ).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def slide_moments(t: Tables, cohort: DataFrame, strata: Sequence[str] = ("data_provider",)) -> DataFrame:
    """(image_id, mean, var, strata...): pixel moments of each cohort slide's raw mosaic, once."""
    images = cohort_images(t, cohort).select("image_id", "image")
    moments = SM.samples(images, layout="mosaic", num_tiles=NUM_TILES, replace=True, normalise=False)
    return moments.select("image_id", "mean", "var").join(
        cohort.select(*dict.fromkeys(["image_id", *strata])), "image_id", "inner"
    )


def stats_for(
    t: Tables, cohort: DataFrame, folds: DataFrame, strata: Sequence[str] = ("data_provider",)
) -> DataFrame:
    roles = S.split_by_fold(S.fold_column(cohort, folds))
    return SM.fold_statistics(slide_moments(t, cohort, strata), roles, strata=strata)


def usable_stats(stats: DataFrame) -> DataFrame:
    """(fold, stratum, norm_mean, norm_std): global rows (null stratum) and those of providers where no deviation is 0."""
    usable = F.col("stratum_col").isNull() | (F.col("stratum").isNotNull() & ~F.array_contains("std", 0.0))
    return stats.where(usable).select("fold", "stratum", F.col("mean").alias("norm_mean"), F.col("std").alias("norm_std"))


def fold_image_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, channel mean and std over the training slides' mosaics, globally and per provider."""
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    return stats_for(t, cohort, S.stand_in_folds(cohort))


def stratum_image_stats(
    spark: SparkSession, root: str, strata: Sequence[str] = ("isup_grade", "marker")
) -> DataFrame:
    """Per fold, channel mean and std over the training slides' mosaics, globally and per value of any cohort columns."""
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    return stats_for(t, cohort, S.stand_in_folds(cohort), strata)


def split_augment_plan(spark: SparkSession, root: str, fold: int = 0, tta_val: bool = False,
                       tta_test: bool = True, test_bags: int = 5) -> DataFrame:
    """Which transforms each split applies per sample and bag in fold 0."""
    cohort = materialize(cohort_of(Tables(spark, root)))
    roles = S.split_by_fold(S.fold_column(cohort, S.stand_in_folds(cohort))).where(F.col("fold") == fold)
    bags = F.when(F.col("split") == "test", F.lit(test_bags)).otherwise(F.lit(1))
    augmented = (
        F.when(F.col("split") == "train", F.lit(True))
        .when(F.col("split") == "val", F.lit(tta_val))
        .otherwise(F.lit(tta_test))
    )
    transforms = F.when(augmented, F.array(*[F.lit(x) for x in ALL_TRANSFORMS])).otherwise(
        F.array(*[F.lit(x) for x in NORMALISE_ONLY])
    )
    return roles.select(
        "image_id",
        "split",
        F.explode(F.sequence(F.lit(0), bags - 1)).alias("bag"),
        transforms.alias("transforms"),
    ).withColumn("bag", F.col("bag").cast("int"))


def augmentation_parameters(plan: DataFrame, seed: int = DEFAULT_SEED, epoch: int = 0, p: float = 0.5,
                            limit: float = 0.2, shift_limit: float = 0.0625, scale_limit: float = 0.1,
                            rotate_limit: float = 45.0) -> DataFrame:
    """Per (image_id, bag) row of a transform plan: repeatable parameters of each listed transform.

    A transform not in the row's ``transforms`` list is the identity; a listed
    one applies with probability ``p``, as in training.
    """
    def draw(name: str):
        return uniform(seed, f"{name}:{epoch}", "image_id", "bag")

    def listed(name: str):
        return F.array_contains(F.col("transforms"), name) & (draw(f"apply-{name}") < p)

    def spread(name: str, half: float):
        return draw(name) * (2 * half) - half

    return plan.select(
        "*",
        listed("transpose").alias("t"),
        listed("vertical").alias("v"),
        listed("horizontal").alias("h"),
        F.when(listed("contrast"), 1.0 + spread("contrast", limit)).otherwise(F.lit(1.0)).alias("gain"),
        F.when(listed("brightness"), spread("brightness", limit)).otherwise(F.lit(0.0)).alias("shift"),
        F.when(listed("shift"), spread("angle", rotate_limit)).otherwise(F.lit(0.0)).alias("angle"),
        F.when(listed("shift"), 1.0 + spread("scale", scale_limit)).otherwise(F.lit(1.0)).alias("scale"),
        F.when(listed("shift"), spread("dx", shift_limit)).otherwise(F.lit(0.0)).alias("dx"),
        F.when(listed("shift"), spread("dy", shift_limit)).otherwise(F.lit(0.0)).alias("dy"),
    )


def augmented_mosaics(spark: SparkSession, root: str, fold: int = 0, epoch: int = 0) -> DataFrame:
    """Fold 0's samples as a training epoch sees them: each slide's normalised mosaic per bag,
    transformed as its split's plan says (all transforms for training and the test-time bags,
    normalisation only for validation), with the drawn parameters and the sample's sums."""
    t = Tables(spark, root)
    plan = augmentation_parameters(split_augment_plan(spark, root, fold=fold), epoch=epoch)
    per_slide = plan.groupBy("image_id").agg(
        F.collect_list(F.struct("bag", "split", *SM.AUGMENT_COLUMNS)).alias("bags")
    )
    images = cohort_images(t).select("image_id", "image").join(small_side(per_slide), "image_id", "inner")
    staged = with_slide_stats(spark, images, t.slides)
    return SM.augmented_samples(staged, num_tiles=NUM_TILES)


def epoch_samples_job(
    spark: SparkSession,
    root: str,
    fold: int = 0,
    epoch: int = 0,
    shards: int = 4,
    batch_size: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One training epoch of a fold, written for ``shards`` workers: one row per sample, without its pixels.

    The fold's training slides are dealt into label-balanced batches, the short last one dropped, and
    the batches to the workers in turn, wrapping round so that all get as many. Each mosaic is
    standardised with the fold's own statistics (its provider's where no deviation is 0, else the
    global ones), then transposed and flipped both ways, each with probability 0.5.
    """
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    folds = S.stand_in_folds(cohort)
    train = S.split_by_fold(S.fold_column(cohort, folds)).where((F.col("fold") == fold) & (F.col("split") == "train"))
    imaged = slides_at_level(t).select("image_id")
    slides = materialize(cohort.join(train, "image_id", "left_semi").join(imaged, "image_id", "left_semi").select("image_id", "isup_grade"))
    batches = materialize(sampling.stratified_batches(slides, "isup_grade", batch_size, drop_last=True, seed=seed, epoch=epoch))
    dealt = small_side(sampling.shard_assignment(spark, batches, shards))

    table = materialize(usable_stats(stats_for(t, cohort, folds)).where(F.col("fold") == fold).drop("fold"))
    tag = inputs_tag(spark, root, ["slides", "slide_images", "patients", "marked_slides", "excluded_slides", "tile_features"])
    folder = os.path.join(store_dir(spark, root, "epoch_samples"), f"{tag}-{fold}-{epoch}-{shards}-{batch_size}-{seed}")
    if slides.isEmpty() or dealt.isEmpty():
        return spark.createDataFrame([], "shard int, shard_pos int, position int, batch int, image_id string, isup_grade int, zsum array<double>")

    images = with_slide_stats(spark, cohort_images(t, slides).select("image_id", "image"), t.slides, table=table)
    flips = [(uniform(seed, f"epoch-{name}:{epoch}", "image_id") < 0.5).alias(name) for name in ("t", "v", "h")]
    places = batches.join(dealt, "batch").join(slides, "image_id")
    written = write_epoch(images.select("*", *flips), places, folder, num_tiles=NUM_TILES)
    return written.select("shard", "shard_pos", "position", "batch", "image_id", "isup_grade", "zsum")


def custom_samples_job(
    spark: SparkSession,
    root: str,
    tile_functions: Sequence[str | ImageFunction] = ("standardise", hide_corner(8)),
    mosaic_functions: Sequence[str | ImageFunction] = ("turn",),
    num_tiles: int | None = None,
    replace: bool = False,
) -> DataFrame:
    """Training samples that hold all tiles of a slide, through the caller's functions, as stored with their pixels.

    Functions get an image and the slide's columns, among them ``data_provider``, ``norm_mean`` and
    ``norm_std``; ``composed.IMAGE_FUNCTIONS`` has some to give by name. Returns the rows without pixels.
    """
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    images = with_slide_stats(spark, cohort_images(t, cohort).select("image_id", "image"), t.slides)
    slides = images.join(small_side(cohort.select("image_id", "isup_grade", "data_provider")), "image_id")
    store = os.path.join(store_dir(spark, root, "custom_samples_job"), "samples")
    made = composed_samples(slides, tile_functions, mosaic_functions, num_tiles, replace)
    made.drop("norm_mean", "norm_std").write.mode("overwrite").parquet(store)
    return spark.read.parquet(store).select("image_id", "height", "width", "channels", "zsum", "wsum")


def corner_scorer(side: int = 4) -> Callable:
    """A small fixed model whose score changes when tiles are turned: it sees the upper right quarter of each only."""
    encode = block_encoder(side)

    def score(batch):
        n, height, width, channels = batch.shape
        tiles = batch.reshape(n, side, height // side, side, width // side, channels)
        corners = tiles[:, :, : height // side // 2, :, width // side // 2 :]
        return encode(corners.reshape(n, height // 2, width // 2, channels)).sum(axis=1)

    return score


def score_bags_job(
    spark: SparkSession,
    root: str,
    make_model: Callable = corner_scorer,
    folds: int = 5,
    test_bags: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validation and holdout slides of each fold through the caller's model, as stored with their grades.

    Validation slides are scored once, on their best tiles. Holdout slides are scored on ``test_bags``
    bags of random, randomly flipped tiles, and their raw scores are averaged before grading with the
    default cuts. Tiles are standardised with the fold's own training statistics. ``make_model``
    builds a function from a batch of mosaics (n, height, width, channels) to one score each.
    """
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    patient_folds = S.stand_in_folds(cohort)
    placed = S.fold_column(cohort, patient_folds).where(F.col("is_test") | (F.col("fold") < folds))
    slides = materialize(placed.drop("patient_id").join(cohort.select("image_id", "isup_grade", "data_provider"), "image_id"))

    # Each provider's statistics in every fold, the fold's global ones where it has none of its own.
    stats = materialize(usable_stats(stats_for(t, cohort, patient_folds)).where(F.col("fold") < folds))
    general = stats.where("stratum is null").selectExpr("fold", "norm_mean mean", "norm_std std")
    pairs = slides.select("data_provider").distinct().withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    own = stats.where("stratum is not null").withColumnRenamed("stratum", "data_provider")
    chosen = pairs.join(own, ["data_provider", "fold"], "left").join(general, "fold")
    norm = F.struct("fold", F.coalesce("norm_mean", "mean").alias("norm_mean"), F.coalesce("norm_std", "std").alias("norm_std"))
    norms = chosen.groupBy("data_provider").agg(F.sort_array(F.collect_list(norm)).alias("norms"))

    images = slides_at_level(t).select("image_id", "image").join(small_side(slides), "image_id")
    staged = images.join(small_side(norms.withColumnRenamed("data_provider", "_provider")), F.col("data_provider").eqNullSafe(F.col("_provider")))
    own_fold = F.filter("norms", lambda n: F.col("is_test") | (n["fold"] == F.col("fold")))
    bags = F.when(F.col("is_test"), test_bags).otherwise(0).alias("bags")
    scored = score_bags(staged.select("image_id", "image", bags, own_fold.alias("norms")), make_model, seed, NUM_TILES)

    known = slides.select("image_id", "isup_grade", F.when(F.col("is_test"), "test").otherwise("val").alias("split"))
    rows = scored.join(known, "image_id").withColumn("prediction_raw", F.col("output")[0])
    store = os.path.join(store_dir(spark, root, "score_bags_job"), "predictions")
    rows.select(
        "fold", "split", "image_id", "isup_grade", "ranks", "flips",
        F.transform("bag_outputs", lambda outputs: outputs[0]).alias("bag_scores"),
        "prediction_raw", grade_with_cuts(F.col("prediction_raw")).alias("prediction"),
    ).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def normalise_with_fold_stats(spark: SparkSession, root: str, fold: int = 0) -> DataFrame:
    """Kept tiles standardised with one fold's own training statistics, as that fold's training sees them:
    the provider's rows of ``fold_image_stats`` where present, else the fold's global row."""
    t = Tables(spark, root)
    stats = fold_image_stats(spark, root).where(F.col("fold") == fold)
    table = stats.select(
        F.col("stratum"), F.col("mean").alias("norm_mean"), F.col("std").alias("norm_std")
    ).where(F.col("stratum_col").isNull() | F.col("stratum").isNotNull())
    tiles = kept_tiles(t, pixels=False, metrics=["channel_stats"]).select("image_id", "tile_rank", "mean")
    staged = with_slide_stats(spark, tiles, t.slides, table=table)
    zmean = F.zip_with(F.zip_with("mean", "norm_mean", lambda x, m: x - m), F.col("norm_std"), lambda d, sd: d / sd)
    return staged.select("image_id", "tile_rank", zmean.alias("zmean"))


# ---------------------------------------------------------------------------
# Stores


def saved_split(spark: SparkSession, store: str, session: str, draw) -> DataFrame:
    """The split stored under ``session``; drawn with ``draw()`` and written only when absent."""
    target = os.path.join(store, f"session={session}")
    if not path_exists(spark, os.path.join(target, "_SUCCESS")):
        draw().select("patient_id", "fold", "is_test").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        F.lit(session).alias("session"),
        F.col("patient_id").cast("long"),
        F.col("fold").cast("int"),
        F.col("is_test").cast("boolean"),
    )


def fold_store(spark: SparkSession, root: str, session: str = DEFAULT_SESSION) -> DataFrame:
    """The patient split saved under a session name, reused whenever that name exists."""
    t = Tables(spark, root)
    store = store_dir(spark, root, "folds")
    return saved_split(spark, store, session, lambda: S.patient_folds(cohort_of(t)))


def write_stats(spark: SparkSession, stats: DataFrame, store: str, version: str) -> None:
    """Write statistics as a typed table partitioned by tile version and fold (one version at a time)."""
    target = os.path.join(store, f"tile_version={version}")
    stats.write.mode("overwrite").partitionBy("fold").parquet(target)


def load_stats(spark: SparkSession, store: str, version: str, fold: int) -> DataFrame:
    target = os.path.join(store, f"tile_version={version}")
    rows = spark.read.parquet(target).where(F.col("fold") == fold)
    return rows.select(
        F.lit(version).alias("tile_version"),
        F.col("fold").cast("int"),
        "stratum_col",
        "stratum",
        "mean",
        "std",
    )


def stats_store(spark: SparkSession, root: str, fold: int = 3) -> DataFrame:
    """Per-fold channel statistics stored per tile version, with one fold's rows loaded back."""
    store = store_dir(spark, root, "stats")
    write_stats(spark, fold_image_stats(spark, root), store, STATS_VERSION)
    return load_stats(spark, store, STATS_VERSION, fold)


def check_no_leak(folds: DataFrame) -> None:
    """Raise if any patient holds more than one (fold, holdout) role."""
    leaks = (
        folds.groupBy("patient_id")
        .agg(F.count_distinct(F.struct(F.coalesce(F.col("fold"), F.lit(-1)), "is_test")).alias("_roles"))
        .where(F.col("_roles") > 1)
    )
    if leaks.limit(1).count() > 0:
        raise ValueError("a patient appears in more than one split")


def cohort_folds_stats_job(spark: SparkSession, root: str, session: str = DEFAULT_SESSION) -> DataFrame:
    """Cohort, patient split (saved under ``session`` and reused), fold column and per-fold statistics.

    Writes the cohort with its fold column, the split (partitioned by session)
    and the statistics (partitioned by tile version and fold), and checks that
    no patient lands in two splits. Returns the statistics rows.
    """
    t = Tables(spark, root)
    base = store_dir(spark, root, "cohort_folds_stats_job")
    cohort = materialize(cohort_of(t))
    folds = saved_split(spark, os.path.join(base, "folds"), session, lambda: S.patient_folds(cohort))
    folds = folds.drop("session")
    check_no_leak(folds)
    labelled = S.fold_column(cohort, folds)
    cohort.join(labelled.select("image_id", "fold", "is_test"), "image_id", "left").write.mode("overwrite").parquet(
        os.path.join(base, "cohort", f"session={session}")
    )
    stats = stats_for(t, cohort, folds)
    stats_dir = os.path.join(base, "stats")
    write_stats(spark, stats, stats_dir, STATS_VERSION)
    return spark.read.parquet(os.path.join(stats_dir, f"tile_version={STATS_VERSION}")).select(
        F.col("fold").cast("int"), "stratum_col", "stratum", "mean", "std"
    )
