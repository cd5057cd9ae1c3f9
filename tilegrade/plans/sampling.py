"""Sampling queries over the default cohort: batches, epochs, weighted draws and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.operators import sampling as SM
from tilegrade.plans.cohort import cohort_of
from tilegrade.functions.sizing import small_side
from tilegrade.session import materialize
from tilegrade.sources.tables import Tables


def batch_stratified(spark: SparkSession, root: str) -> DataFrame:
    """Cohort slides dealt into label-balanced batches of 16 for one epoch, the remainder set aside."""
    cohort = materialize(cohort_of(Tables(spark, root)).select("image_id", "isup_grade"))
    return SM.stratified_batches(cohort, "isup_grade", batch_size=16, drop_last=False, epoch=0)


def epoch_batches(spark: SparkSession, root: str) -> DataFrame:
    """Cohort slides in id order cut into batches of 4, the short last batch dropped."""
    cohort = materialize(cohort_of(Tables(spark, root)).select("image_id"))
    return SM.epoch_batches(cohort, batch_size=4, mode="sequential", drop_last=True)


def weighted_draws(spark: SparkSession, root: str) -> DataFrame:
    """As many draws as cohort slides, weighted by inverse grade frequency."""
    cohort = materialize(cohort_of(Tables(spark, root)).select("image_id", "isup_grade"))
    per_grade = cohort.groupBy("isup_grade").agg((F.lit(1.0) / F.count(F.lit(1))).alias("w"))
    weighted = cohort.join(small_side(per_grade), "isup_grade")
    return SM.weighted_draws(spark, weighted, "w")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """An epoch's batches dealt to four workers in batch order, padded by wrapping."""
    return SM.shard_assignment(spark, epoch_batches(spark, root), shards=4)
