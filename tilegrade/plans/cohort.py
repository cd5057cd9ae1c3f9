"""Cohort queries over the tables under a root folder.

Each function takes (spark, root), reads the tables it needs with declared
schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilegrade.operators import cohort as C
from tilegrade.session import store_dir
from tilegrade.sources.tables import Tables


def cohort_of(t: Tables, **kwargs) -> DataFrame:
    """The default training cohort (tile minimum 6, no subset, no subsample)."""
    return C.build_cohort(
        t.slides, t.slide_images, t.patients, t.marked_slides, t.excluded_slides, t.tile_features, **kwargs
    )


def available_slides(spark: SparkSession, root: str) -> DataFrame:
    """Labelled slides with at least one stored image, at any level."""
    t = Tables(spark, root)
    return C.available_slides(t.slides, t.slide_images)


def parse_gleason(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct label row with its Gleason score cleaned, 'negative' read as 0+0, and split into its two patterns."""
    return C.parse_gleason(Tables(spark, root).slides)


def attach_patients(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled slide with its patient (the smallest listed id), null when unmapped."""
    t = Tables(spark, root)
    return C.attach_patients(t.slides, t.patients)


def marker_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled slide flagged 1 when it is on the pen-marked list, else 0."""
    t = Tables(spark, root)
    return C.marker_flag(t.slides, t.marked_slides)


def drop_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Labelled slides that are not on the exclusion list."""
    t = Tables(spark, root)
    return C.drop_excluded(t.slides, t.excluded_slides)


def attach_tile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled slide with its number of stored tiles for the primary encoder (null when never tiled)."""
    t = Tables(spark, root)
    return C.attach_tile_counts(t.slides, t.tile_features)


def exact_subsample(spark: SparkSession, root: str, p: float = 0.25) -> DataFrame:
    """Exactly floor(n p) labelled slides, drawn repeatably without replacement, for quick trial runs."""
    return C.exact_subsample(Tables(spark, root).slides, p)


def subset_filter(spark: SparkSession, root: str, subset=None) -> DataFrame:
    """Distinct label rows (provider cleaned) matching a subset specification."""
    subset = {"data_provider": "lakeside", "isup_grade": 3} if subset is None else subset
    rows = (
        Tables(spark, root)
        .slides.withColumn("data_provider", C.clean_provider(F.col("data_provider")))
        .distinct()
    )
    return C.subset_filter(rows, subset)


def min_tiles_filter(spark: SparkSession, root: str, min_tiles: int = 6) -> DataFrame:
    """Labelled slides with strictly more than ``min_tiles`` stored tiles."""
    t = Tables(spark, root)
    return C.min_tiles_filter(C.attach_tile_counts(t.slides, t.tile_features), min_tiles)


def build_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The training cohort: accepted, imaged, not excluded slides with Gleason parts, patient, marker and tile count above 6."""
    return cohort_of(Tables(spark, root))


def head_fraction(spark: SparkSession, root: str, p: float = 0.25) -> DataFrame:
    """The first ceil(n p) labelled slides in id order, the quick-run subset used before blending."""
    return C.head_fraction(Tables(spark, root).slides, p)


def ingested_labels(t: Tables) -> DataFrame:
    """One row per labelled id: cleaned label, status, patient, marker and exclusion flags."""
    status = C.label_status(t.slides)
    excluded = t.excluded_slides.select("image_id").distinct().withColumn("excluded", F.lit(True))
    rows = C.marker_flags(status.join(C.patient_of(t.patients), "image_id", "left"), t.marked_slides)
    rows = rows.join(excluded, "image_id", "left")
    return rows.select(
        "image_id",
        "data_provider",
        "isup_grade",
        "gleason_score",
        "patient_id",
        F.col("marker").cast("int").alias("marked"),
        F.coalesce(F.col("excluded"), F.lit(False)).alias("excluded"),
        "status",
    )


def ingest_slide_labels(spark: SparkSession, root: str) -> DataFrame:
    """Validate label, patient and id-list tables and write clean, quarantined and id-list tables.

    Every input is read with its declared schema. The job writes, under its
    store folder: ``slides`` (accepted labels), ``quarantine`` (rejected
    label rows as read, with the reason), ``marked_slides`` and
    ``excluded_slides`` (distinct ids). It returns one row per labelled id.
    """
    t = Tables(spark, root)
    base = store_dir(spark, root, "ingest_slide_labels")
    table = ingested_labels(t)
    table.write.mode("overwrite").parquet(os.path.join(base, "labels"))
    stored = spark.read.parquet(os.path.join(base, "labels"))
    stored.where(F.col("status") == "ok").write.mode("overwrite").parquet(os.path.join(base, "slides"))
    rejected = stored.where(F.col("status") != "ok").select("image_id", F.col("status").alias("reason"))
    t.slides.join(rejected, "image_id", "inner").write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    for name in ("marked_slides", "excluded_slides"):
        getattr(t, name).select("image_id").distinct().write.mode("overwrite").parquet(os.path.join(base, name))
    return stored


def provider_grade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per data provider (null its own group) and grade: cohort slides, share of the provider, share of the grade.

    Labs differ in their grade mix; per-provider kappa and per-provider
    normalisation statistics are only comparable once that mix is known.
    """
    cohort = cohort_of(Tables(spark, root)).select("data_provider", "isup_grade")
    counts = cohort.groupBy("data_provider", "isup_grade").agg(F.count(F.lit(1)).alias("n"))
    # The count table has one row per (provider, grade); its windows are tiny.
    by_provider = Window.partitionBy("data_provider")
    by_grade = Window.partitionBy("isup_grade")
    return counts.select(
        "data_provider",
        "isup_grade",
        "n",
        (F.col("n") / F.sum("n").over(by_provider)).alias("share_of_provider"),
        (F.col("n") / F.sum("n").over(by_grade)).alias("share_of_grade"),
    )
