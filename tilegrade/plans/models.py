"""Cut fitting, per-fold heads on pooled features, and the train-and-score and blend jobs."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilegrade.functions.grading import DEFAULT_CUTS, grade_with_cuts
from tilegrade.functions.sizing import small_side
from tilegrade.operators import calibrate as CB
from tilegrade.operators import criteria as CR
from tilegrade.operators import features as FT
from tilegrade.operators import heads as HD
from tilegrade.operators import network as NW
from tilegrade.operators import predictions as PR
from tilegrade.operators import splits as S
from tilegrade.operators.history import improvement_flags
from tilegrade.plans.cohort import cohort_of
from tilegrade.plans.features import pooled_slides
from tilegrade.session import inputs_tag, materialize, path_exists, store_dir
from tilegrade.sources.tables import Tables

PRIMARY_MODEL = "reg_r34_224"
BLEND_MODEL = "blend_r34_r50"


def fitted_cuts(rows: DataFrame, group_cols, score: str = "score", truth: str = "isup_grade") -> DataFrame:
    return CB.fit_cuts(CB.cut_histogram(rows, group_cols, truth, score), group_cols, DEFAULT_CUTS)


def _regression_scores(t: Tables) -> DataFrame:
    return PR.validation_rows(t.predictions, t.slides).where(~F.col("is_classifier") & F.col("prediction").isNotNull())


def fit_cuts_for_objective(
    spark: SparkSession, root: str, objective: CB.Objective = CB.accuracy_of_grid
) -> DataFrame:
    """Per regression model and fold, cuts that maximise the caller's ``objective`` (accuracy unless given)."""
    hist = CB.cut_histogram(_regression_scores(Tables(spark, root)), ["model", "fold"], "isup_grade", "score")
    return CB.fit_cuts(hist, ["model", "fold"], DEFAULT_CUTS, objective=objective, name="score")


def fit_ordinal_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Per regression model and fold, cuts that maximise validation kappa, from the default cuts."""
    return fitted_cuts(_regression_scores(Tables(spark, root)), ["model", "fold"]).select("model", F.col("fold").cast("int"), "cuts",
                                                       "kappa_default", "kappa_fitted")


def _features(t: Tables, encoders) -> DataFrame:
    pooled = pooled_slides(t)
    if len(encoders) == 1:
        return pooled.where(F.col("encoder") == encoders[0]).select("image_id", F.col("pooled").alias("features"))
    return FT.align_branches(pooled, list(encoders))


def _head_scores(spark: SparkSession, root: str, encoders, folds=None) -> DataFrame:
    t = Tables(spark, root)
    cohort = materialize(cohort_of(t))
    roles = S.split_by_fold(S.fold_column(cohort, folds if folds is not None else S.stand_in_folds(cohort)))
    roles = roles.where(F.col("fold").isin(list(HD.DEFAULT_FOLDS)))
    frame = HD.fold_frame(_features(t, encoders), roles, cohort)
    return HD.score_folds(frame)


def fold_head_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, a least-squares grade head on pooled primary-encoder features scoring validation and holdout slides."""
    return _head_scores(spark, root, [FT.PRIMARY_ENCODER]).select("fold", "split", "image_id", "score")


def blend_head_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, a grade head on both encoders' concatenated pooled features scoring validation and holdout slides."""
    encoders = [FT.PRIMARY_ENCODER, FT.SECONDARY_ENCODER]
    return _head_scores(spark, root, encoders).select("fold", "split", "image_id", "score")


def _fold_outputs(spark: SparkSession, base: str, model: str, fold: int, scored: DataFrame, cohort: DataFrame) -> None:
    """Fit cuts on the fold's validation rows, grade val and test, write predictions, cuts and history.

    The fold's scores and cuts are small and used several times, so each is
    computed once.
    """
    scored = materialize(scored)
    cuts = materialize(fitted_cuts(scored.where(F.col("split") == "val"), ["fold"]))
    graded = (
        scored.join(cuts.select("fold", "cuts"), "fold", "left")
        .withColumn("cuts", F.coalesce(F.col("cuts"), F.array(*[F.lit(c) for c in DEFAULT_CUTS])))
        .join(cohort.select("image_id", "data_provider"), "image_id", "left")
        .select(
            F.lit(model).alias("model"),
            "fold",
            "split",
            "image_id",
            "isup_grade",
            F.col("score").alias("prediction_raw"),
            grade_with_cuts(F.col("score"), F.col("cuts")).alias("prediction"),
            "data_provider",
        )
    )
    target = os.path.join(base, "predictions", f"model={model}", f"fold={fold}")
    graded.drop("model", "fold").write.mode("overwrite").partitionBy("split").parquet(target)
    cuts.select(F.lit(model).alias("model"), "fold", "cuts", "kappa_default", "kappa_fitted").write.mode(
        "overwrite"
    ).parquet(os.path.join(base, "cuts", f"model={model}", f"fold={fold}"))
    history = scored.agg(
        F.lit(model).alias("run"),
        F.lit(fold).alias("fold"),
        F.lit(1).alias("step"),
        F.avg(F.when(F.col("split") == "val", F.pow(F.col("score") - F.col("isup_grade"), 2))).alias("val_loss"),
    ).join(cuts.select("fold", F.col("kappa_fitted").alias("val_kappa_score")), "fold", "left")
    history.write.mode("overwrite").parquet(os.path.join(base, "history", f"model={model}", f"fold={fold}"))
    checkpoints = history.select(
        F.lit(model).alias("run"),
        "fold",
        "step",
        "val_loss",
        "val_kappa_score",
        F.format_string("%s/fold_%d/ckpt_%04d_%.6f_%.6f.pt", F.lit(model), F.col("fold"), F.col("step"),
                        F.col("val_loss"), F.col("val_kappa_score")).alias("path"),
    )
    checkpoints.write.mode("overwrite").parquet(os.path.join(base, "checkpoints", f"model={model}", f"fold={fold}"))


#: What a fold's head, scores and cuts are made from.
TRAINING_INPUTS = ("slides", "patients", "marked_slides", "excluded_slides", "slide_images", "tile_features")


def training_store(spark: SparkSession, root: str, name: str) -> str:
    """The store of a training job over the inputs as they are now; changed labels or features start a new one."""
    return os.path.join(store_dir(spark, root, name), inputs_tag(spark, root, TRAINING_INPUTS))


def run_folds(spark: SparkSession, root: str, name: str, model: str, encoders, folds=HD.DEFAULT_FOLDS) -> DataFrame:
    """Per fold: fit a head, score val and test, fit cuts on val, grade, and write the fold's outputs.

    Outputs per fold: the fitted head (``heads``), graded predictions partitioned
    by split, the cut points, a history row and its checkpoint catalogue row.

    A fold counts as done once its history is written (the last output), so
    a rerun after a stop resumes at the first fold without it.
    """
    t = Tables(spark, root)
    base = training_store(spark, root, name)
    cohort = materialize(cohort_of(t))
    roles = S.split_by_fold(S.fold_column(cohort, S.patient_folds(cohort))).where(F.col("fold").isin(list(folds)))
    frame = None
    for f in folds:
        if path_exists(spark, os.path.join(base, "history", f"model={model}", f"fold={f}", "_SUCCESS")):
            continue
        if frame is None:
            frame = HD.fold_frame(_features(t, encoders), roles, cohort)
        scored = HD.score_folds(frame, [f], save_to=os.path.join(base, "heads", f"model={model}"))
        _fold_outputs(spark, base, model, f, scored, cohort)
    stored = spark.read.option("basePath", os.path.join(base, "predictions")).parquet(
        os.path.join(base, "predictions", f"model={model}")
    )
    return stored.where(F.col("fold").isin(list(folds))).select(
        F.col("fold").cast("int"),
        F.col("split").cast("string"),
        "image_id",
        F.col("isup_grade").cast("int"),
        F.col("prediction_raw").cast("double"),
        F.col("prediction").cast("int"),
        "data_provider",
    )


def train_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: fit a head, score validation and holdout slides, fit cuts on validation, grade and store."""
    return run_folds(spark, root, "train_score_job", PRIMARY_MODEL, [FT.PRIMARY_ENCODER])


def blend_job(spark: SparkSession, root: str) -> DataFrame:
    """The training job on both encoders' concatenated features: fit, score, fit cuts, grade and store per fold."""
    return run_folds(spark, root, "blend_job", BLEND_MODEL, [FT.PRIMARY_ENCODER, FT.SECONDARY_ENCODER])


def score_unlabelled_job(spark: SparkSession, root: str, folds=HD.DEFAULT_FOLDS) -> DataFrame:
    """Grade slides that have tile features but no label row with the training job's fold heads.

    Each fold's saved head scores the slides' pooled primary-encoder features;
    the raw score is the mean over folds and the grade uses the folds' mean cut
    points (sorted). Runs the training job first when its heads are missing.
    """
    t = Tables(spark, root)
    base = training_store(spark, root, "train_score_job")
    heads = os.path.join(base, "heads", f"model={PRIMARY_MODEL}")
    if not all(path_exists(spark, os.path.join(heads, f"fold={f}", "metadata")) for f in folds) or not all(
        path_exists(spark, os.path.join(base, "history", f"model={PRIMARY_MODEL}", f"fold={f}", "_SUCCESS"))
        for f in folds
    ):
        train_score_job(spark, root)
    labelled = small_side(t.slides.select("image_id").where(F.col("image_id").isNotNull()).distinct())
    rows = materialize(
        _features(t, [FT.PRIMARY_ENCODER])
        .join(labelled, "image_id", "left_anti")
        .select("image_id", array_to_vector(F.col("features")).alias("vec"))
    )
    scored = None
    for f in folds:
        model = LinearRegressionModel.load(os.path.join(heads, f"fold={f}"))
        part = model.transform(rows).select("image_id", F.lit(f).alias("fold"), F.col("score").cast("double"))
        scored = part if scored is None else scored.unionByName(part)
    cuts = spark.read.parquet(os.path.join(base, "cuts", f"model={PRIMARY_MODEL}")).where(F.col("fold").isin(list(folds)))
    # Five numbers: the mean of each cut over the folds.
    mean_cuts = sorted(cuts.select(*[F.avg(F.col("cuts")[i]) for i in range(len(DEFAULT_CUTS))]).first())
    per_slide = scored.groupBy("image_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("score").alias("prediction_raw")
    )
    return per_slide.select(
        "image_id",
        "n_folds",
        "prediction_raw",
        grade_with_cuts(F.col("prediction_raw"), [float(c) for c in mean_cuts]).alias("prediction"),
    )


def slides_with_roles(t: Tables, cohort: DataFrame, encoders: Sequence[str]) -> DataFrame:
    """Cohort slides with features: ``image_id``, ``features``, ``roles`` (the slide's split in each fold) and ``isup_grade``, stored."""
    roles = S.split_by_fold(S.fold_column(cohort, S.stand_in_folds(cohort))).where(F.col("fold").isin(list(HD.DEFAULT_FOLDS)))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("fold", "split"))), lambda role: role["split"])
    return materialize(
        _features(t, encoders)
        .join(roles.groupBy("image_id").agg(in_order.alias("roles")), "image_id")
        .join(cohort.select("image_id", F.col("isup_grade").cast("int")), "image_id")
    )


HISTORY = "criterion string, fold int, step int, weights array<array<double>>, loss double, kappa_score double, val_loss double, val_kappa_score double"


def train_criteria_job(spark: SparkSession, root: str, criteria: Sequence[str] = tuple(CR.CRITERIA)) -> DataFrame:
    """Train each fold's head under every named criterion, and return the history: one row per step.

    ``saves`` marks steps whose validation loss or kappa beats every earlier one. Written next to the
    history: the weights of those steps, and the graded outputs of the validation and holdout slides
    under the step with the best validation kappa (the last one if there is none).
    """
    t = Tables(spark, root)
    base = training_store(spark, root, "train_criteria_job")
    cohort = materialize(cohort_of(t))
    slides = slides_with_roles(t, cohort, [FT.PRIMARY_ENCODER])
    steps = CR.train_heads(slides, len(HD.DEFAULT_FOLDS), criteria)
    history = materialize(spark.createDataFrame(steps, HISTORY))
    flags = improvement_flags(history.withColumnRenamed("criterion", "run")).select(F.col("run").alias("criterion"), "fold", "step", "saves")
    store = os.path.join(base, "history")
    history.join(flags, ["criterion", "fold", "step"]).write.mode("overwrite").parquet(store)
    found = spark.read.parquet(store)
    found.where("saves").select("criterion", "fold", "step", "weights").write.mode("overwrite").partitionBy("criterion", "fold").parquet(
        os.path.join(base, "weights")
    )

    chosen = {}
    for step in steps:
        kappa, key = step["val_kappa_score"], (step["criterion"], step["fold"])
        held = chosen.get(key)
        if held is None or (kappa is not None and (held[0] is None or kappa > held[0])) or (kappa is None and held[0] is None):
            chosen[key] = (kappa, np.array(step["weights"]))
    outputs = CR.score_heads(slides, {key: weights for key, (_, weights) in chosen.items()})
    outputs.write.mode("overwrite").partitionBy("criterion", "fold", "split").parquet(os.path.join(base, "predictions"))
    return found.select("criterion", "fold", "step", "weights", "loss", "kappa_score", "val_loss", "val_kappa_score", "saves")


def blend_network_job(spark: SparkSession, root: str, hidden: int = 256) -> DataFrame:
    """Blend two encoders with a trained network per fold: its weights, its losses and its kappas.

    ``w1`` has the hidden layer's weights per feature, ``w2`` the score's weights per hidden value.
    Written next to that result: the history, one row per step, and the graded scores of each fold's
    validation and holdout slides.
    """
    t = Tables(spark, root)
    base = training_store(spark, root, "blend_network_job")
    slides = slides_with_roles(t, materialize(cohort_of(t)), [FT.PRIMARY_ENCODER, FT.SECONDARY_ENCODER])
    networks, steps = NW.train_networks(slides, len(HD.DEFAULT_FOLDS), hidden)
    measures = "train_loss double, val_loss double, test_loss double, train_kappa double, val_kappa double, test_kappa double"
    spark.createDataFrame(steps, f"fold int, step int, {measures}").write.mode("overwrite").parquet(os.path.join(base, "history"))
    if networks:
        NW.score_networks(slides, networks).write.mode("overwrite").partitionBy("fold", "split").parquet(os.path.join(base, "predictions"))
    last = {step["fold"]: step for step in steps}
    rows = [last[fold] | {"w1": first.tolist(), "w2": second.tolist()} for fold, (first, second) in networks.items()]
    store = os.path.join(base, "networks")
    spark.createDataFrame(rows, f"fold int, w1 array<array<double>>, w2 array<double>, {measures}").write.mode("overwrite").parquet(store)
    return spark.read.parquet(store).select("fold", "w1", "w2", "train_loss", "val_loss", "val_kappa", "test_kappa")
