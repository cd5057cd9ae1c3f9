"""Cohort assembly: from raw label, patient, id-list and tile tables to one row per slide.

Every step is a keyed join, semi/anti join or aggregate on ``image_id``, so
consecutive steps share one hash partitioning of the slide-level table and
Catalyst prunes each input down to the columns used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilegrade.functions.hashing import string_order_rank, uniform, uniform_rank

DEFAULT_SEED = 42069
PRIMARY_ENCODER = "enc_r34_224"


def clean_provider(col: Column) -> Column:
    """Provider names are compared trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(col))


def clean_gleason(col: Column) -> Column:
    """Gleason scores are compared with surrounding and inner whitespace removed."""
    return F.regexp_replace(col, r"\s", "")


def rewrite_gleason(cleaned: Column) -> Column:
    """'negative' (any case) becomes '0+0'; anything else is kept."""
    return F.when(F.lower(cleaned) == "negative", F.lit("0+0")).otherwise(cleaned)


def gleason_parts(score: Column) -> tuple[Column, Column]:
    """Text before and after the first '+'; no '+' gives (score, null)."""
    has_plus = F.instr(score, "+") > 0
    first = F.substring_index(score, "+", 1)
    second = F.when(has_plus, F.regexp_extract(score, r"(?s)^[^+]*\+(.*)$", 1))
    return first, second


def label_status(slides: DataFrame) -> DataFrame:
    """One row per labelled image_id with cleaned label fields and a status.

    status is 'conflict' when the id carries two different (grade, Gleason)
    pairs after cleaning, 'bad_grade' when its grade is null or outside 0..5,
    else 'ok'. Rejected ids keep their id and provider with null grade and score.
    Exact repeats count once.
    """
    rows = slides.select(
        "image_id",
        clean_provider(F.col("data_provider")).alias("data_provider"),
        F.col("isup_grade"),
        clean_gleason(F.col("gleason_score")).alias("gleason_score"),
    )
    per_id = rows.groupBy("image_id").agg(
        F.count_distinct(F.struct("isup_grade", "gleason_score")).alias("_pairs"),
        F.max("isup_grade").alias("_grade"),
        F.max("gleason_score").alias("_gleason"),
        F.max("data_provider").alias("data_provider"),
    )
    status = (
        F.when(F.col("_pairs") > 1, F.lit("conflict"))
        .when(F.col("_grade").isNull() | ~F.col("_grade").between(0, 5), F.lit("bad_grade"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return per_id.select(
        "image_id",
        "data_provider",
        F.when(ok, F.col("_grade")).alias("isup_grade"),
        F.when(ok, F.col("_gleason")).alias("gleason_score"),
        status.alias("status"),
    )


def clean_labels(slides: DataFrame) -> DataFrame:
    """Accepted labels only: (image_id, data_provider, isup_grade, gleason_score)."""
    return label_status(slides).where(F.col("status") == "ok").drop("status")


def labelled_ids(slides: DataFrame) -> DataFrame:
    return slides.select("image_id").where(F.col("image_id").isNotNull()).distinct()


def available_slides(slides: DataFrame, images: DataFrame) -> DataFrame:
    """Labelled ids that have at least one stored image (any level)."""
    return labelled_ids(slides).join(images.select("image_id"), "image_id", "left_semi")


def parse_gleason(slides: DataFrame) -> DataFrame:
    """Split each distinct label row's Gleason score into its two pattern parts."""
    rows = slides.distinct().withColumn(
        "gs", rewrite_gleason(clean_gleason(F.col("gleason_score")))
    )
    first, second = gleason_parts(F.col("gs"))
    return rows.select(
        "image_id",
        "data_provider",
        "isup_grade",
        F.col("gs").alias("gleason_score"),
        first.alias("grade_1"),
        second.alias("grade_2"),
    )


def patient_of(patients: DataFrame) -> DataFrame:
    """(image_id, patient_id): the smallest non-null patient listed for each slide."""
    return patients.groupBy("image_id").agg(F.min("patient_id").alias("patient_id"))


def attach_patients(slides: DataFrame, patients: DataFrame) -> DataFrame:
    return labelled_ids(slides).join(patient_of(patients), "image_id", "left")


def marker_flags(ids: DataFrame, marked: DataFrame) -> DataFrame:
    """Add ``marker`` 1/0 for membership of ``marked``."""
    flagged = marked.select("image_id").distinct().withColumn("_m", F.lit(1))
    return ids.join(flagged, "image_id", "left").withColumn(
        "marker", F.coalesce(F.col("_m"), F.lit(0))
    ).drop("_m")


def marker_flag(slides: DataFrame, marked: DataFrame) -> DataFrame:
    return marker_flags(labelled_ids(slides), marked)


def drop_excluded(slides: DataFrame, excluded: DataFrame) -> DataFrame:
    return labelled_ids(slides).join(excluded.select("image_id"), "image_id", "left_anti")


def tile_counts(tile_features: DataFrame, encoder: str = PRIMARY_ENCODER) -> DataFrame:
    """(image_id, num_tiles): distinct stored tile ranks per slide for one encoder."""
    return (
        tile_features.where(F.col("encoder") == encoder)
        .groupBy("image_id")
        .agg(F.count_distinct("tile_rank").cast("int").alias("num_tiles"))
    )


def attach_tile_counts(slides: DataFrame, tile_features: DataFrame, encoder: str = PRIMARY_ENCODER) -> DataFrame:
    return labelled_ids(slides).join(tile_counts(tile_features, encoder), "image_id", "left")


def min_tiles_filter(df: DataFrame, min_tiles: int | None = 6) -> DataFrame:
    """Keep rows with a non-null ``num_tiles`` strictly greater than ``min_tiles``."""
    if min_tiles is None:
        return df
    return df.where(F.col("num_tiles").isNotNull() & (F.col("num_tiles") > F.lit(min_tiles)))


def exact_subsample(ids: DataFrame, p: float = 0.25, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(n * p) distinct ids, drawn without replacement from a repeatable order.

    Each id's position is its rank by a hash draw of (seed, id), so the kept
    set depends only on the ids, p and the seed. p outside (0, 1) keeps all.
    """
    ids = ids.select("image_id").where(F.col("image_id").isNotNull()).distinct()
    if not (0 < p < 1):
        return ids
    ranked = uniform_rank(ids, uniform(seed, "subsample", "image_id"), ["image_id"], total="_n")
    keep = F.col("rank") < F.floor(F.col("_n") * F.lit(float(p)))
    return ranked.where(keep).select("image_id")


def head_fraction(ids: DataFrame, p: float = 0.25) -> DataFrame:
    """The ceil(n * p) smallest ids in byte order (p >= 1 keeps all)."""
    ids = ids.select("image_id").where(F.col("image_id").isNotNull()).distinct()
    if p >= 1:
        return ids
    ranked = string_order_rank(ids, "image_id", total="_n")
    return ranked.where(F.col("rank") < F.ceil(F.col("_n") * F.lit(float(p)))).select("image_id")


def subset_filter(df: DataFrame, subset: Mapping[str, object] | None) -> DataFrame:
    """Keep rows where every listed column equals its value (null never equals)."""
    if not subset:
        return df
    cond = None
    for col, value in subset.items():
        c = F.col(col) == F.lit(value)
        cond = c if cond is None else cond & c
    return df.where(F.coalesce(cond, F.lit(False)))


def build_cohort(
    slides: DataFrame,
    images: DataFrame,
    patients: DataFrame,
    marked: DataFrame,
    excluded: DataFrame,
    tile_features: DataFrame,
    subset: Mapping[str, object] | None = None,
    min_tiles: int | None = 6,
    keep_prob: float = 1.0,
    seed: int = DEFAULT_SEED,
    encoder: str = PRIMARY_ENCODER,
) -> DataFrame:
    """Training cohort: one row per accepted, imaged, not excluded slide above the tile minimum.

    Steps: optional exact subsample, accepted labels, image semi-join, Gleason
    parts, patient, marker flag, exclusion, subset filter, tile count, tile minimum.
    """
    labels = clean_labels(slides)
    if 0 < keep_prob < 1:
        labels = labels.join(exact_subsample(slides, keep_prob, seed), "image_id", "left_semi")
    cohort = labels.join(images.select("image_id"), "image_id", "left_semi")
    cohort = cohort.withColumn("gs", rewrite_gleason(F.col("gleason_score")))
    first, second = gleason_parts(F.col("gs"))
    cohort = cohort.select(
        "image_id",
        "data_provider",
        "isup_grade",
        F.col("gs").alias("gleason_score"),
        first.alias("grade_1"),
        second.alias("grade_2"),
    )
    cohort = cohort.join(patient_of(patients), "image_id", "left")
    cohort = marker_flags(cohort, marked)
    cohort = cohort.join(excluded.select("image_id"), "image_id", "left_anti")
    cohort = subset_filter(cohort, subset)
    cohort = cohort.join(tile_counts(tile_features, encoder), "image_id", "left")
    cohort = min_tiles_filter(cohort, min_tiles)
    return cohort.select(
        "image_id",
        "data_provider",
        "isup_grade",
        "gleason_score",
        "grade_1",
        "grade_2",
        "patient_id",
        F.col("marker").cast("int").alias("marker"),
        "num_tiles",
    )
