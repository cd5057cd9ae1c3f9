"""Grading heads fitted per fold on pooled slide features.

A head here is a least-squares regressor of the grade on a slide's pooled
feature vector (the frozen-encoder setting: only the head is trained). Each
fold is one MLlib fit on that fold's training slides, which MLlib solves by
aggregating the normal equations across the cluster in one pass (step by step
for more than 4,096 features), and then scores that fold's validation and holdout slides. The slide table is
checkpointed once, so the folds share one computation of the pooled features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.session import shared_dir

DEFAULT_FOLDS = (0, 1, 2, 3, 4)


def fold_frame(features: DataFrame, roles: DataFrame, labels: DataFrame) -> DataFrame:
    """(fold, split, image_id, isup_grade, vec) for slides with features, checkpointed."""
    spark = features.sparkSession
    shared_dir(spark)
    joined = (
        roles.join(features, "image_id", "inner")
        .join(labels.select("image_id", "isup_grade"), "image_id", "inner")
        .select("fold", "split", "image_id", "isup_grade", array_to_vector(F.col("features")).alias("vec"))
    )
    return joined.checkpoint(eager=True)


def fit_fold(frame: DataFrame, fold: int, reg: float = 1e-3):
    train = frame.where((F.col("fold") == fold) & (F.col("split") == "train"))
    lr = LinearRegression(
        featuresCol="vec", labelCol="isup_grade", predictionCol="score", solver="auto", regParam=reg
    )
    return lr.fit(train)


def score_folds(
    frame: DataFrame, folds: Sequence[int] = DEFAULT_FOLDS, reg: float = 1e-3, save_to: str | None = None
) -> DataFrame:
    """(fold, split, image_id, isup_grade, score) for the val and test slides of each fold.

    With ``save_to`` each fold's fitted head is saved under ``save_to/fold=f``.
    """
    scored = None
    for f in folds:
        model = fit_fold(frame, f, reg)
        if save_to is not None:
            model.write().overwrite().save(f"{save_to}/fold={f}")
        rows = frame.where((F.col("fold") == f) & F.col("split").isin("val", "test"))
        part = model.transform(rows).select(
            F.col("fold").cast("int"), "split", "image_id", "isup_grade", F.col("score").cast("double")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored
