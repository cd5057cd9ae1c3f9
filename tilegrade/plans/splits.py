"""Split queries: forced groups, strata, holdout, folds and per-fold split roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilegrade.operators import splits as S
from tilegrade.operators.components import connected_components
from tilegrade.operators.copies import copy_links
from tilegrade.plans.cohort import cohort_of
from tilegrade.session import materialize
from tilegrade.sources.tables import Tables


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    return materialize(cohort_of(Tables(spark, root)))


def forced_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort patient: whether any of its slides is pen-marked, which keeps it out of the holdout."""
    return S.forced_groups(_cohort(spark, root))


def group_strata(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort patient: its stratum, the per-column maxima of grade and provider joined by '_'."""
    return S.group_strata(_cohort(spark, root), S.HOLDOUT_STRATA, "max")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The holdout patients: a tenth of the unforced patients, apportioned over grade and provider strata."""
    return S.holdout_split(_cohort(spark, root))


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Non-holdout patients dealt into ten folds balanced within each stratum."""
    return S.kfold_assign(_cohort(spark, root))


def patient_folds(spark: SparkSession, root: str) -> DataFrame:
    """The full patient split: holdout flag and validation fold of every cohort patient."""
    return S.patient_folds(_cohort(spark, root))


def fold_column(spark: SparkSession, root: str) -> DataFrame:
    """Cohort slides with the reproducible stand-in folds of their patients."""
    cohort = _cohort(spark, root)
    return S.fold_column(cohort, S.stand_in_folds(cohort))


def split_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """For each of ten folds, every cohort slide's role: train, val or test."""
    return S.split_by_fold(fold_column(spark, root))


def class_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of model outputs per loss criterion: distinct grades for classification criteria, one otherwise."""
    return S.class_count(_cohort(spark, root))


def split_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per role of the patient split (holdout or fold k) and grade: patients, slides and the grade's
    share of the role's slides, to see that the stratified split kept grades balanced.

    Slides without a patient have no role and are left out.
    """
    cohort = _cohort(spark, root)
    folds = S.patient_folds(cohort)
    roles = cohort.where(F.col("patient_id").isNotNull()).join(folds, "patient_id", "inner").select(
        F.when(F.col("is_test"), F.lit("holdout")).otherwise(F.concat(F.lit("fold_"), F.col("fold").cast("string"))).alias("role"),
        "patient_id",
        "image_id",
        "isup_grade",
    )
    counts = roles.groupBy("role", "isup_grade").agg(
        F.count_distinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("slides")
    )
    # One row per (role, grade): the window over a role is small.
    return counts.withColumn("share", F.col("slides") / F.sum("slides").over(Window.partitionBy("role")))


def group_copies(images: DataFrame, patients: DataFrame, store: str) -> DataFrame:
    """Groups of slides that a split must not separate, written to ``store``: near copies, and slides of one patient.

    ``images`` (image_id, image) has a row per slide, ``patients`` links slides to patients; a slide may
    have several. Returns ``image_id``, ``group_id`` (the group's smallest id) and ``group_size``. A
    slide that is linked with none is its own group.
    """
    ids = materialize(images.select("image_id").distinct())
    owned = patients.where("patient_id is not null").join(ids, "image_id", "left_semi").select("image_id", "patient_id")
    first = owned.groupBy("patient_id").agg(F.min("image_id").alias("a"))
    shared = owned.join(first, "patient_id").selectExpr("a", "image_id b")
    roots = connected_components(copy_links(images).union(shared))
    groups = ids.join(roots, F.col("image_id") == F.col("node"), "left").select("image_id", F.coalesce("root", "image_id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    groups.join(sizes, "group_id").select("image_id", "group_id", "group_size").write.mode("overwrite").parquet(store)
    return images.sparkSession.read.parquet(store)
