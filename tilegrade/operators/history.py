"""Training history: merging restarted logs and per-step window metrics.

History is keyed by (run, fold, step). A run restarted after a stop logs some
steps again, later; the latest log of a step wins. Merging is a ``max_by``
aggregation (partial aggregation, one shuffle). Running means and best-so-far
flags are computed in step buckets: per-bucket aggregates, a prefix over the
small bucket table, then a window inside each bucket, so even a fold that holds
most of the log is spread over many tasks. The moving average is a sequential
recurrence and walks each fold once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilegrade.functions.sizing import ship_package

HISTORY_COLUMNS = [
    "run",
    "fold",
    "step",
    "loss",
    "kappa_score",
    "val_loss",
    "val_kappa_score",
    "elapsed_time",
    "lr",
    "logged_at",
]
KEY = ["run", "fold", "step"]


def merge_history(history: DataFrame) -> DataFrame:
    """One row per (run, fold, step): the latest ``logged_at`` wins.

    Ties on ``logged_at`` go to the larger validation kappa (nulls last), then
    the larger loss, then the remaining columns, so the result does not depend
    on input order, batching or re-delivery.
    """
    values = [c for c in HISTORY_COLUMNS if c not in KEY]
    order = F.struct(
        F.col("logged_at"),
        F.col("val_kappa_score").isNotNull(),
        F.col("val_kappa_score"),
        F.col("loss"),
        F.col("kappa_score"),
        F.col("val_loss"),
        F.col("elapsed_time"),
        F.col("lr"),
    )
    merged = history.groupBy(*KEY).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return merged.select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in values])


STEP_BUCKET = 1024


def _bucketed(merged: DataFrame, bucket: int, per_bucket, offsets) -> DataFrame:
    """Rows with ``_b`` = step // bucket and the prefix values of all earlier buckets of their fold.

    ``per_bucket`` are aggregate Columns over one bucket; ``offsets`` maps each
    of their names to the window function that combines earlier buckets. The
    bucket table holds one row per (run, fold, bucket), so its window over a
    fold is small however long the run; the per-row windows then partition by
    (run, fold, bucket), so no fold's whole log sits in one task.
    """
    staged = merged.withColumn("_b", F.floor(F.col("step") / F.lit(bucket)))
    buckets = staged.groupBy("run", "fold", "_b").agg(*per_bucket)
    earlier = Window.partitionBy("run", "fold").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select("run", "fold", "_b", *[fn(F.col(c)).over(earlier).alias(f"_o_{c}") for c, fn in offsets.items()])
    return staged.join(prefix, ["run", "fold", "_b"], "inner")


def _within(frame_end: int):
    return (
        Window.partitionBy("run", "fold", "_b")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def running_epoch_metrics(merged: DataFrame, bucket: int = STEP_BUCKET) -> DataFrame:
    """Cumulative mean of training loss and kappa up to each step (nulls skipped)."""
    rows = _bucketed(
        merged,
        bucket,
        [
            F.sum("loss").alias("sl"),
            F.count("loss").alias("nl"),
            F.sum("kappa_score").alias("sk"),
            F.count("kappa_score").alias("nk"),
        ],
        {"sl": F.sum, "nl": F.sum, "sk": F.sum, "nk": F.sum},
    )
    w = _within(0)

    def running_mean(col: str, s: str, n: str) -> F.Column:
        total = F.coalesce(F.col(f"_o_{s}"), F.lit(0.0)) + F.coalesce(F.sum(col).over(w), F.lit(0.0))
        count = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.count(col).over(w)
        return F.when(count > 0, total / count)

    return rows.select(
        "run",
        "fold",
        "step",
        running_mean("loss", "sl", "nl").alias("cum_loss"),
        running_mean("kappa_score", "sk", "nk").alias("cum_kappa"),
    )


def improvement_flags(merged: DataFrame, bucket: int = STEP_BUCKET) -> DataFrame:
    """Steps whose validation loss (kappa) strictly beats every earlier non-null value."""
    rows = _bucketed(
        merged,
        bucket,
        [F.min("val_loss").alias("mn"), F.max("val_kappa_score").alias("mx")],
        {"mn": F.min, "mx": F.max},
    )
    before = _within(-1)
    prev_min = F.least(F.col("_o_mn"), F.min("val_loss").over(before))
    prev_max = F.greatest(F.col("_o_mx"), F.max("val_kappa_score").over(before))
    loss_best = F.col("val_loss").isNotNull() & (prev_min.isNull() | (F.col("val_loss") < prev_min))
    kappa_best = F.col("val_kappa_score").isNotNull() & (
        prev_max.isNull() | (F.col("val_kappa_score") > prev_max)
    )
    flagged = rows.select(
        "run", "fold", "step", loss_best.alias("loss_best"), kappa_best.alias("kappa_best")
    )
    return flagged.withColumn("saves", F.col("loss_best") | F.col("kappa_best"))


def best_step(merged: DataFrame) -> DataFrame:
    """(run, fold, best_step, best_kappa, last_step): earliest step with the top validation kappa."""
    ordering = F.when(
        F.col("val_kappa_score").isNotNull(), F.struct(-F.col("val_kappa_score"), F.col("step"))
    )
    return merged.groupBy("run", "fold").agg(
        F.min_by("step", ordering).alias("best_step"),
        F.max("val_kappa_score").alias("best_kappa"),
        F.max("step").alias("last_step"),
    )


def moving_average(merged: DataFrame, beta: float = 0.1, column: str = "val_loss") -> DataFrame:
    """Exponential moving average per (run, fold) over steps, restarting after a null or zero.

    ma = v when the previous ma is null or 0, else beta * v + (1 - beta) * previous;
    a null v gives a null ma. The recurrence is sequential within a fold, so each
    fold's log is one group, walked once in step order (linear in its length);
    folds spread over all tasks.
    """
    ship_package()
    name = f"ma_{column}"
    schema = T.StructType(
        [
            T.StructField("run", T.StringType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField(name, T.DoubleType()),
        ]
    )

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        out = []
        prev = None
        for v in pdf["v"].tolist():
            if v is None or v != v:
                ma = None
            elif prev is None or prev == 0:
                ma = float(v)
            else:
                ma = beta * v + (1 - beta) * prev
            out.append(ma)
            prev = ma
        return pd.DataFrame({"run": pdf["run"], "fold": pdf["fold"], "step": pdf["step"], name: out})

    rows = merged.select("run", "fold", "step", F.col(column).cast("double").alias("v"))
    return rows.groupBy("run", "fold").applyInPandas(walk, schema)


def training_time_summary(history: DataFrame) -> DataFrame:
    """Per (run, fold): distinct steps, logged rows, redone rows, merged seconds and wall span."""
    raw = history.distinct()
    counts = raw.groupBy("run", "fold").agg(
        F.count_distinct("step").alias("steps"),
        F.count(F.lit(1)).alias("logged"),
        F.floor(
            (F.unix_micros(F.max("logged_at")) - F.unix_micros(F.min("logged_at"))) / F.lit(1_000_000)
        ).alias("span"),
    )
    seconds = merge_history(history).groupBy("run", "fold").agg(
        F.sum("elapsed_time").cast("long").alias("seconds")
    )
    return counts.join(seconds, ["run", "fold"], "left").select(
        "run",
        "fold",
        "steps",
        "logged",
        (F.col("logged") - F.col("steps")).alias("redone"),
        "seconds",
        F.col("span").cast("long").alias("span"),
    )
