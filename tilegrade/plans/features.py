"""Feature queries: pooled slide vectors, multiple-instance summaries, layouts and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.operators import features as FT
from tilegrade.plans.cohort import cohort_of
from tilegrade.session import materialize
from tilegrade.sources.tables import Tables

# A fixed example head for scoring pooled vectors: 32 inputs, 8 hidden units.
HEAD_HIDDEN = 8


def head_weights(n_in: int = 32, n_hidden: int = HEAD_HIDDEN) -> tuple[list[list[float]], list[float]]:
    """W[i][j] = (((i + 1)(j + 1) mod 7) - 3) / 10 and u_j = ((j mod 3) - 1) / 2 + 0.5."""
    w = [[((((i + 1) * (j + 1)) % 7) - 3) / 10 for j in range(n_hidden)] for i in range(n_in)]
    u = [((j % 3) - 1) / 2 + 0.5 for j in range(n_hidden)]
    return w, u


def pooled_slides(t: Tables) -> DataFrame:
    feats = t.tile_features
    return FT.concat_pool(FT.resolved_tiles(feats), max(FT.encoder_widths(feats).values(), default=0))


def concat_pool_slides(spark: SparkSession, root: str) -> DataFrame:
    """Each slide's tile feature vectors pooled into one: per-dimension maxima followed by means."""
    return pooled_slides(Tables(spark, root))


def gem_pool_slides(spark: SparkSession, root: str) -> DataFrame:
    """Generalised-mean pooling (p = 3) of each slide's tile features per dimension."""
    feats = Tables(spark, root).tile_features
    return FT.gem_pool(FT.resolved_tiles(feats), max(FT.encoder_widths(feats).values(), default=0), p=3.0, eps=1e-6)


def chowder_extremes(spark: SparkSession, root: str, r: int = 4) -> DataFrame:
    """Each slide's four highest and four lowest linear tile scores, a multiple-instance summary."""
    feats = Tables(spark, root).tile_features
    weights = {encoder: [1.0 / width] * width for encoder, width in FT.encoder_widths(feats).items() if width}
    scored = FT.linear_tile_scores(FT.resolved_tiles(feats), weights, 0.0)
    return FT.extremes(scored, r)


def dense_head_scores(spark: SparkSession, root: str) -> DataFrame:
    """A fixed bias-free two-layer ReLU head applied to each slide's pooled vector."""
    feats = Tables(spark, root).tile_features
    widths = FT.encoder_widths(feats)
    pooled = FT.concat_pool(FT.resolved_tiles(feats), max(widths.values(), default=0))
    heads = {encoder: FT.dense_head(F.col("pooled"), *head_weights(2 * width)) for encoder, width in widths.items()}
    return pooled.select("encoder", "image_id", FT.by_encoder(heads).alias("score"))


def branch_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Slides pooled under both encoders, their vectors concatenated in branch order."""
    return FT.align_branches(pooled_slides(Tables(spark, root)), [FT.PRIMARY_ENCODER, FT.SECONDARY_ENCODER])


def encoder_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per encoder: cohort slides with stored features, slides missing, tiles and the largest count.

    One aggregation over the tile features gives, per (encoder, slide), the
    distinct ranks with non-null features; it is kept once and both the
    encoder list and the cohort coverage are read from it.
    """
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t).select("image_id"))
    size = cohort.count()
    per_slide = materialize(
        t.tile_features.groupBy("encoder", "image_id").agg(
            F.count_distinct(F.when(F.col("features").isNotNull(), F.col("tile_rank"))).alias("_tiles")
        )
    )
    covered = per_slide.where(F.col("_tiles") > 0).join(cohort, "image_id", "left_semi")
    stats = covered.groupBy("encoder").agg(
        F.count(F.lit(1)).alias("covered"),
        F.sum("_tiles").alias("tiles"),
        F.max("_tiles").alias("max_tiles"),
    )
    out = per_slide.select("encoder").distinct().join(stats, "encoder", "left")
    n_covered = F.coalesce(F.col("covered"), F.lit(0)).cast("long")
    return out.select(
        "encoder",
        n_covered.alias("covered"),
        (F.lit(size) - n_covered).cast("long").alias("missing"),
        F.coalesce(F.col("tiles"), F.lit(0)).cast("long").alias("tiles"),
        F.col("max_tiles").cast("long").alias("max_tiles"),
    )


def _layout(t: Tables, replace: bool) -> DataFrame:
    slides = cohort_of(t).select("image_id", F.col("num_tiles").alias("M"))
    return FT.slot_layout(slides, num_tiles=16, replace=replace)


def tile_slot_layout(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort slide's 16 tile slots filled by rank, repeating tiles when a slide is short."""
    return _layout(Tables(spark, root), replace=True)


def load_tile_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored tile features for every slot request of the layout, repeated requests kept."""
    t = Tables(spark, root)
    requests = _layout(t, replace=True)
    return FT.tile_requests(requests, t.tile_features).select("image_id", "slot", "tile_rank", "features")


def tile_feature_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per encoder: stored rows, exact repeats, rows without features, tile keys stored with
    conflicting vectors, and slides, the checks to run before pooling the largest table.

    Two aggregations with map-side partial results: one per (encoder, slide,
    rank) key, gathering its few copies with ``collect_set`` in an object hash
    aggregate, then one per encoder over those keys.
    """
    feats = Tables(spark, root).tile_features
    per_key = feats.groupBy("encoder", "image_id", "tile_rank").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.size(F.collect_set(F.struct("features"))).alias("_versions"),
        F.count(F.when(F.col("features").isNull(), 1)).alias("_null"),
        F.size(F.collect_set("features")).alias("_arrays"),
    )
    return per_key.groupBy("encoder").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.col("_rows") - F.col("_versions")).cast("long").alias("repeated_rows"),
        F.sum("_null").cast("long").alias("null_feature_rows"),
        F.count(F.when(F.col("_arrays") > 1, 1)).cast("long").alias("conflicting_keys"),
        F.count(F.lit(1)).cast("long").alias("tile_keys"),
        F.count_distinct("image_id").cast("long").alias("slides"),
    )
