"""Checkpoint catalogue and retention plan over a model directory listing.

The listing is a table of file paths (for instance from the ``binaryFile``
source with ``recursiveFileLookup`` and only the ``path`` column selected).
Paths are parsed with regular expressions into typed columns; the retention
plan is a set of keyed aggregates and windows per (experiment, run, fold).
Nothing is deleted: the plan says what to keep and what to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilegrade.session import materialize

DECIMAL = r"-?\d+(?:\.\d+)?"
# models/{experiment}/{run}/fold_{k}/ckpt_{step}_{val_loss}_{val_kappa}.pt
CKPT_PATTERN = rf"^models/([^/]+)/([^/]+)/fold_(\d+)/ckpt_(\d+)_({DECIMAL})_({DECIMAL})\.pt$"
# models/{experiment}/{run}/fold_{k}/coef_{step:04d}.npy
COEF_PATTERN = r"^models/([^/]+)/([^/]+)/fold_(\d+)/coef_(\d+)\.npy$"
# models/{experiment}/{run}/train_history.log
LOG_PATTERN = r"^models/([^/]+)/([^/]+)/train_history\.log$"
# models/{experiment}/{run}/fold_{k}/...
FOLD_PATTERN = r"^(models/([^/]+)/([^/]+)/fold_(\d+))/.+$"
# models/{experiment}/{run}/...
RUN_PATTERN = r"^(models/([^/]+)/([^/]+))/.+$"


def _extract(pattern: str, idx: int, col: str = "path"):
    return F.regexp_extract(F.col(col), pattern, idx)


def run_logs(listing: DataFrame) -> DataFrame:
    """(experiment, run) pairs that have a training log."""
    logs = listing.where(F.col("path").rlike(LOG_PATTERN))
    return logs.select(
        _extract(LOG_PATTERN, 1).alias("experiment"), _extract(LOG_PATTERN, 2).alias("run")
    ).distinct()


def _with_log_flag(df: DataFrame, listing: DataFrame) -> DataFrame:
    flagged = run_logs(listing).withColumn("has_log", F.lit(True))
    return df.join(flagged, ["experiment", "run"], "left").withColumn(
        "has_log", F.coalesce(F.col("has_log"), F.lit(False))
    )


def catalogue(listing: DataFrame) -> DataFrame:
    """One row per checkpoint path with experiment, run, fold, step, val loss and kappa."""
    ckpts = listing.where(F.col("path").rlike(CKPT_PATTERN)).select(
        "path",
        _extract(CKPT_PATTERN, 1).alias("experiment"),
        _extract(CKPT_PATTERN, 2).alias("run"),
        _extract(CKPT_PATTERN, 3).try_cast("int").alias("fold"),
        _extract(CKPT_PATTERN, 4).try_cast("int").alias("step"),
        _extract(CKPT_PATTERN, 5).try_cast("double").alias("val_loss"),
        _extract(CKPT_PATTERN, 6).try_cast("double").alias("val_kappa"),
    )
    return _with_log_flag(ckpts, listing).select(
        "path", "experiment", "run", "fold", "step", "val_loss", "val_kappa", "has_log"
    )


def cut_files(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("path").rlike(COEF_PATTERN)).select(
        "path",
        _extract(COEF_PATTERN, 1).alias("experiment"),
        _extract(COEF_PATTERN, 2).alias("run"),
        _extract(COEF_PATTERN, 3).try_cast("int").alias("fold"),
        _extract(COEF_PATTERN, 4).try_cast("int").alias("step"),
    )


def checkpoint_actions(listing: DataFrame, min_steps: int = 5, keep_n: int = 5) -> DataFrame:
    """Checkpoints with their action and the path of their cut file."""
    ckpts = catalogue(listing)
    fold = Window.partitionBy("experiment", "run", "fold")
    newest = Window.partitionBy("experiment", "run", "fold").orderBy(
        F.col("step").desc(), F.col("path").desc()
    )
    ranked = ckpts.withColumn("_top", F.max("step").over(fold)).withColumn(
        "_recency", F.row_number().over(newest)
    )
    drop = F.col("has_log") & (
        (F.col("_top") < F.lit(min_steps)) | (F.col("_recency") > F.lit(keep_n))
    )
    cut_path = F.concat(
        F.regexp_extract(F.col("path"), r"^(.*/)[^/]+$", 1),
        F.lit("coef_"),
        F.format_string("%04d", F.col("step")),
        F.lit(".npy"),
    )
    return ranked.select(
        "path",
        "experiment",
        "run",
        "fold",
        "step",
        "has_log",
        F.col("_top").alias("top_step"),
        F.when(drop, F.lit("drop")).otherwise(F.lit("keep")).alias("action"),
        cut_path.alias("cut_path"),
    )


def retention_plan(listing: DataFrame, min_steps: int = 5, keep_n: int = 5) -> DataFrame:
    """Keep or drop each checkpoint and cut file; runs without a log keep everything.

    In a fold whose top checkpoint step is below ``min_steps`` (run with a
    log), every checkpoint and cut file drops. Otherwise a cut file follows
    its checkpoint (the same fold and step, four-digit name), and cut files
    that belong to no checkpoint are kept.
    """
    listing = materialize(listing.select("path"))
    actions = checkpoint_actions(listing, min_steps, keep_n)
    ckpt_rows = actions.select(
        "path", F.lit("ckpt").alias("kind"), "experiment", "run", "fold", "step", "action"
    )
    owner = actions.groupBy(F.col("cut_path").alias("path")).agg(
        F.when(F.bool_or(F.col("action") == "keep"), F.lit("keep")).otherwise(F.lit("drop")).alias("_owner")
    )
    short = (
        actions.where(F.col("has_log") & (F.col("top_step") < F.lit(min_steps)))
        .select("experiment", "run", "fold")
        .distinct()
        .withColumn("_short", F.lit(True))
    )
    coef_rows = (
        cut_files(listing)
        .join(owner, "path", "left")
        .join(short, ["experiment", "run", "fold"], "left")
        .select(
            "path",
            F.lit("coef").alias("kind"),
            "experiment",
            "run",
            "fold",
            "step",
            F.when(F.col("_short"), F.lit("drop")).otherwise(F.coalesce(F.col("_owner"), F.lit("keep"))).alias("action"),
        )
    )
    return ckpt_rows.unionByName(coef_rows)


def directory_plan(listing: DataFrame, min_steps: int = 5, keep_n: int = 5) -> DataFrame:
    """Fold and run directory rows of the cleanup plan.

    A fold directory drops when its run has a log and its top checkpoint step
    is below ``min_steps``. A run directory drops when it has a log and either
    no fold directory or only dropped ones.
    """
    folds = listing.where(F.col("path").rlike(FOLD_PATTERN)).select(
        _extract(FOLD_PATTERN, 1).alias("path"),
        _extract(FOLD_PATTERN, 2).alias("experiment"),
        _extract(FOLD_PATTERN, 3).alias("run"),
        _extract(FOLD_PATTERN, 4).try_cast("int").alias("fold"),
    ).distinct()
    tops = catalogue(listing).groupBy("experiment", "run", "fold").agg(F.max("step").alias("_top"))
    folds = _with_log_flag(folds.join(tops, ["experiment", "run", "fold"], "left"), listing)
    fold_drop = F.col("has_log") & F.col("_top").isNotNull() & (F.col("_top") < F.lit(min_steps))
    fold_rows = folds.select(
        "path",
        F.lit("fold").alias("kind"),
        "experiment",
        "run",
        "fold",
        F.lit(None).cast("int").alias("step"),
        F.when(fold_drop, F.lit("drop")).otherwise(F.lit("keep")).alias("action"),
    )
    runs = listing.where(F.col("path").rlike(RUN_PATTERN)).select(
        _extract(RUN_PATTERN, 1).alias("path"),
        _extract(RUN_PATTERN, 2).alias("experiment"),
        _extract(RUN_PATTERN, 3).alias("run"),
    ).distinct()
    fold_state = fold_rows.groupBy("experiment", "run").agg(
        F.bool_and(F.col("action") == "drop").alias("_all_dropped")
    )
    runs = _with_log_flag(runs.join(fold_state, ["experiment", "run"], "left"), listing)
    run_drop = F.col("has_log") & F.coalesce(F.col("_all_dropped"), F.lit(True))
    run_rows = runs.select(
        "path",
        F.lit("run").alias("kind"),
        "experiment",
        "run",
        F.lit(None).cast("int").alias("fold"),
        F.lit(None).cast("int").alias("step"),
        F.when(run_drop, F.lit("drop")).otherwise(F.lit("keep")).alias("action"),
    )
    return fold_rows.unionByName(run_rows)


def cleanup_plan(listing: DataFrame, min_steps: int = 5, keep_n: int = 5) -> DataFrame:
    """The whole plan: checkpoint, cut file, fold directory and run directory rows.

    The listing's paths are kept once, so every part of the plan reads them
    from that copy instead of listing or scanning the source again.
    """
    listing = materialize(listing.select("path"))
    return retention_plan(listing, min_steps, keep_n).unionByName(directory_plan(listing, min_steps, keep_n))
