"""Evaluation queries over saved predictions: grading, agreement, losses and reports.

All metrics are computed for every model, fold, split and provider in one
job; nothing loops over models on the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilegrade.functions import losses as L
from tilegrade.functions.grading import expected_grade, grade_with_cuts as graded_by_cuts
from tilegrade.functions.kappa import agreement, full_confusion, quadratic_kappa as kappa_by
from tilegrade.operators import predictions as PR
from tilegrade.operators import resampling
from tilegrade.operators.cohort import clean_labels, label_status, patient_of
from tilegrade.operators.tiling import blank_slides
from tilegrade.session import materialize, store_dir
from tilegrade.sources.tables import Tables, table_path
from tilegrade.streaming.incremental import validation_kappa

ALL = "all"


def _provider_or_all(df: DataFrame) -> DataFrame:
    """Each row once under its provider (when not null) and once under 'all'."""
    return df.withColumn(
        "data_provider", F.explode(F.array(F.col("data_provider"), F.lit(ALL)))
    ).where(F.col("data_provider").isNotNull())


def bagged_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each slide's raw outputs averaged over test-time bags (element-wise for logits), before any grading."""
    return PR.bagged_mean(Tables(spark, root).predictions)


def grade_with_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Regression models' bag-averaged scores graded with the default ordinal cuts."""
    return PR.grade_regression(Tables(spark, root).predictions)


def default_grading(spark: SparkSession, root: str) -> DataFrame:
    """Grades without fitted cuts: argmax of logits, or the score rounded half to even."""
    return PR.default_grading(Tables(spark, root).predictions)


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """The standard prediction rows: truth, grade, raw score or logits and provider per model, fold, split and slide."""
    t = Tables(spark, root)
    return PR.prediction_table(t.predictions, t.slides)


def validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return PR.validation_rows(t.predictions, t.slides)


def quadratic_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa of validation grades per model and fold."""
    return kappa_by(validation(spark, root), ["model", "fold"])


def provider_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa of validation grades per model, fold and data provider."""
    return kappa_by(validation(spark, root), ["model", "fold", "data_provider"])


def grade_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of validation slides graded exactly right, per model and fold."""
    rows = validation(spark, root).where(F.col("prediction").isNotNull())
    return rows.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("isup_grade") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts of true against predicted grade per model, over every pair of labels seen."""
    return full_confusion(validation(spark, root), ["model"])


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows per (model, image_id), averaged over folds and bags, graded, with truth."""
    t = Tables(spark, root)
    return PR.with_truth(PR.holdout_scores(t.predictions), t.slides)


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Per (model, split, provider or 'all'): n, accuracy and kappa, pooled over folds."""
    val = validation(spark, root).select("model", "isup_grade", "prediction", "data_provider")
    test = holdout(spark, root).select("model", "isup_grade", "prediction", "data_provider")
    rows = val.withColumn("split", F.lit("val")).unionByName(test.withColumn("split", F.lit("test")))
    return agreement(_provider_or_all(rows), ["model", "split", "data_provider"])


def _regression_val(spark: SparkSession, root: str) -> DataFrame:
    return validation(spark, root).where(~F.col("is_classifier"))


def regression_losses(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared, absolute and smooth-L1 error of regression scores on validation rows, per model and fold."""
    rows = _regression_val(spark, root).where(F.col("score").isNotNull())
    s, y = F.col("score"), F.col("isup_grade").cast("double")
    return rows.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(L.squared_error(s, y)).alias("mse"),
        F.avg(L.absolute_error(s, y)).alias("l1"),
        F.avg(L.smooth_l1(s, y)).alias("smooth_l1"),
    )


def cauchy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Cauchy loss of regression scores on validation rows, mean and sum per model and fold."""
    rows = _regression_val(spark, root)
    s, y = F.col("score"), F.col("isup_grade").cast("double")
    loss = F.when(s.isNotNull(), L.cauchy(s, y))
    return rows.groupBy("model", "fold").agg(
        F.coalesce(F.avg(loss), F.lit(0.0)).alias("mean_loss"),
        F.coalesce(F.sum(loss), F.lit(0.0)).alias("sum_loss"),
    )


def clipped_mse(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of regression scores that ignores overshoot beyond the grade bounds, per model and fold."""
    rows = _regression_val(spark, root)
    s, y = F.col("score"), F.col("isup_grade").cast("double")
    loss = F.when(s.isNotNull(), L.clipped_squared_error(s, y))
    return rows.groupBy("model", "fold").agg(F.coalesce(F.avg(loss), F.lit(0.0)).alias("mean_loss"))


def losses_with_ignored_label(spark: SparkSession, root: str, ignored: int | None = 5) -> DataFrame:
    """Cauchy and clipped squared loss per regression model and fold, leaving out slides with the ``ignored`` grade."""
    rows = _regression_val(spark, root).where(F.col("score").isNotNull())
    s, y = F.col("score"), F.col("isup_grade").cast("double")
    found = {"cauchy": L.cauchy(s, y, ignored=ignored), "clipped": L.clipped_squared_error(s, y, ignored=ignored)}
    totals = [
        F.coalesce(total(loss), F.lit(0.0)).alias(f"{name}_{kind}")
        for name, loss in found.items()
        for kind, total in (("mean", F.avg), ("sum", F.sum))
    ]
    return rows.groupBy("model", "fold").agg(F.count(found["cauchy"]).alias("n"), *totals)


def _classifier_val(spark: SparkSession, root: str) -> DataFrame:
    return validation(spark, root).where(F.col("is_classifier") & F.col("logits").isNotNull())


def label_smoothing_xent(spark: SparkSession, root: str, smoothing: float = 0.1) -> DataFrame:
    """Cross-entropy of classifier logits, plain and with 0.1 label smoothing, per model and fold."""
    rows = _classifier_val(spark, root)
    x, y = F.col("logits"), F.col("isup_grade")
    return rows.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(L.cross_entropy(x, y)).alias("xent"),
        F.avg(L.smoothed_cross_entropy(x, y, smoothing)).alias("xent_smooth"),
    )


def logit_bce(spark: SparkSession, root: str) -> DataFrame:
    """Binary cross-entropy of classifier logits against one-hot grades, per model and fold."""
    rows = _classifier_val(spark, root)
    x, y = F.col("logits"), F.col("isup_grade")
    return rows.groupBy("model", "fold").agg(
        (F.sum(L.bce_with_logits_sum(x, y)) / F.sum(F.size(x))).alias("bce")
    )


def pooled_validation_kappa(spark: SparkSession, root: str) -> DataFrame:
    return kappa_by(validation(spark, root), ["model"])


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by pooled validation kappa, with the spread of per-fold kappas."""
    val = validation(spark, root)
    pooled = kappa_by(val, ["model"]).select("model", F.col("kappa").alias("pooled_kappa"))
    per_fold = kappa_by(val, ["model", "fold"]).groupBy("model").agg(
        F.avg("kappa").alias("mean_fold_kappa"),
        F.min("kappa").alias("min_fold_kappa"),
        F.max("kappa").alias("max_fold_kappa"),
        F.stddev_samp("kappa").alias("sd_fold_kappa"),
    )
    board = pooled.join(per_fold, "model", "left")
    order = Window.orderBy(F.col("pooled_kappa").desc_nulls_last(), F.col("model").asc())
    return board.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "model", "rank", "pooled_kappa", "mean_fold_kappa", "min_fold_kappa", "max_fold_kappa", "sd_fold_kappa"
    )


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of bag-averaged regression scores per model and split."""
    t = Tables(spark, root)
    bagged = PR.with_kind(PR.bag_aggregate(t.predictions), t.predictions)
    rows = bagged.where(~F.col("is_classifier") & F.col("score").isNotNull())
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return rows.groupBy("model", "split").agg(
        F.percentile_approx("score", probs, accuracy).alias("quantiles")
    )


def split_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose slides take two or more split roles within one model's saved predictions."""
    t = Tables(spark, root)
    role = F.when(F.col("split") == "test", F.lit("test")).otherwise(
        F.concat(F.lit("val:"), F.col("fold").cast("string"))
    )
    roles = t.predictions.where(F.col("split").isin("val", "test")).select(
        "model", "image_id", role.alias("role")
    ).distinct()
    mapped = roles.join(patient_of(t.patients).where(F.col("patient_id").isNotNull()), "image_id")
    audit = mapped.groupBy("model", "patient_id").agg(
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.count_distinct("image_id").alias("n_slides"),
    )
    return audit.where(F.size("roles") >= 2)


def split_grade_balance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct slides per (model, fold, split, true grade) and their share of the split."""
    t = Tables(spark, root)
    labels = clean_labels(t.slides).select("image_id", "isup_grade")
    rows = t.predictions.select("model", "fold", "split", "image_id").distinct().join(labels, "image_id", "left")
    counts = rows.groupBy("model", "fold", "split", "isup_grade").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("model", "fold", "split"))
    return counts.withColumn("share", F.col("n") / total)


def attach_saved_predictions(spark: SparkSession, root: str, model: str = "reg_r34_224") -> DataFrame:
    """Cohort slides with one model's validation grade, from the smallest fold that scored them."""
    from tilegrade.plans.cohort import cohort_of

    t = Tables(spark, root)
    cohort = cohort_of(t).select("image_id", "isup_grade")
    table = PR.prediction_table(t.predictions.where(F.col("model") == model), t.slides)
    val = table.where(F.col("split") == "val").groupBy("image_id").agg(
        F.min_by(F.struct("fold", "prediction"), F.col("fold")).alias("m")
    )
    out = cohort.join(val, "image_id", "left")
    return out.select(
        "image_id",
        "isup_grade",
        F.col("m.fold").alias("fold"),
        F.col("m.prediction").alias("prediction"),
        F.col("m.prediction").isNotNull().alias("matched"),
    )


def _unmatched(predictions: DataFrame, slides: DataFrame) -> DataFrame:
    labels = clean_labels(slides).select("image_id")
    return (
        predictions.join(labels, "image_id", "left_anti")
        .distinct()
        .groupBy("model", "split")
        .agg(F.count(F.lit(1)).alias("unmatched_rows"), F.count_distinct("image_id").alias("unmatched_slides"))
    )


def rescore_saved_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Re-grade saved outputs with default cuts; report per model, fold, split and provider.

    Writes the report and a count of prediction rows whose slide has no clean
    label, then returns the report as stored.
    """
    t = Tables(spark, root)
    graded = PR.with_truth(PR.graded_bags(t.predictions), t.slides)
    report = agreement(_provider_or_all(graded), ["model", "fold", "split", "data_provider"])
    out = store_dir(spark, root, "rescore")
    report.write.mode("overwrite").parquet(f"{out}/report")
    _unmatched(t.predictions, t.slides).write.mode("overwrite").parquet(f"{out}/unmatched")
    return spark.read.parquet(f"{out}/report")


def evaluate_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    """Holdout report: confusion counts per (model, provider or 'all') with the group's metrics."""
    out = store_dir(spark, root, "holdout")
    holdout(spark, root).select(
        "model", "image_id", "isup_grade", "prediction", "score", "logits", "data_provider"
    ).write.mode("overwrite").parquet(f"{out}/predictions")
    stored = _provider_or_all(
        spark.read.parquet(f"{out}/predictions").where(F.col("prediction").isNotNull())
    )
    metrics = agreement(stored, ["model", "data_provider"]).drop("n")
    cells = stored.groupBy("model", "data_provider", "isup_grade", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    report = cells.join(metrics, ["model", "data_provider"], "left").select(
        "model", "data_provider", "isup_grade", "prediction", "n", "accuracy", "kappa"
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def stream_validation_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Pooled validation kappa per model, kept current while predictions are read as a stream."""
    folder = store_dir(spark, root, "stream_validation_kappa")
    return validation_kappa(spark, table_path(spark, root, "predictions"), Tables(spark, root).slides, folder)


RESULT_COLUMNS = ["model", "fold", "split", "image_id", "isup_grade", "prediction", "prediction_raw", "data_provider"]


def write_results(rows: DataFrame, store: str) -> None:
    """Write prediction rows partitioned by model, fold and split, replacing only the partitions present."""
    (
        rows.select(*RESULT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model", "fold", "split")
        .parquet(store)
    )


def read_results(spark: SparkSession, store: str) -> DataFrame:
    rows = spark.read.parquet(store)
    return rows.select(
        F.col("model").cast("string"),
        F.col("fold").cast("int"),
        F.col("split").cast("string"),
        "image_id",
        F.col("isup_grade").cast("int"),
        F.col("prediction").cast("int"),
        F.col("prediction_raw").cast("double"),
        "data_provider",
    )


def result_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Write the standard prediction rows to a partitioned store and read them back."""
    store = store_dir(spark, root, "results")
    write_results(prediction_table(spark, root), store)
    return read_results(spark, store)


def calibration_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per regression model, validation fold and true grade: count, mean and spread of raw scores.

    Where the mean scores of neighbouring grades sit shows where ordinal cuts
    belong and which grades a model confuses, before any cut fitting.
    """
    rows = validation(spark, root).where(~F.col("is_classifier") & F.col("score").isNotNull())
    return rows.groupBy("model", "fold", "isup_grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def prediction_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per model: stored rows, exact repeats, rows with neither a valid score nor logits, logits
    arrays of an unexpected length or with NaN, and rows whose slide has no clean label.

    The checks to run before trusting saved outputs; one aggregation with
    map-side partial results after a left join to the clean labels.
    """
    t = Tables(spark, root)
    preds = t.predictions
    labels = clean_labels(t.slides).select("image_id", F.lit(True).alias("_labelled"))
    width = PR.array_width(preds, "logits")
    per_row = preds.groupBy(*preds.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = per_row.join(labels, "image_id", "left")
    valid_raw = F.col("prediction_raw").isNotNull() & ~F.isnan("prediction_raw")
    has_nan = F.exists(F.col("logits"), lambda x: F.isnan(x))
    return joined.groupBy("model").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated_rows"),
        F.sum(F.when(~valid_raw & F.col("logits").isNull(), F.col("_copies")).otherwise(0)).cast("long").alias(
            "rows_without_output"
        ),
        F.sum(
            F.when(F.col("logits").isNotNull() & ((F.size("logits") != width) | has_nan), F.col("_copies")).otherwise(0)
        ).cast("long").alias("bad_logit_rows"),
        F.sum(F.when(F.col("_labelled").isNull(), F.col("_copies")).otherwise(0)).cast("long").alias("unlabelled_rows"),
        F.count_distinct("image_id").cast("long").alias("slides"),
    )


def weight_mixes(models: int, steps: int = 10) -> list[list[float]]:
    """All weights of ``models`` models that are multiples of 1 / ``steps``, none negative, with sum 1."""
    bars = combinations(range(steps + models - 1), models - 1)
    return [
        [(b - a - 1) / steps for a, b in zip((-1, *cut), (*cut, steps + models - 1))] for cut in bars
    ]


def blend_scores_job(spark: SparkSession, root: str, steps: int = 10) -> DataFrame:
    """The weighted mix of all saved models' scores with the best validation kappa, and its kappa on the holdout.

    A classifier's score is its expected grade. Only labelled slides with a score from every model count.
    All mixes are graded in one pass, which keeps confusion counts per mix; their number grows quickly with
    the number of models, so take fewer ``steps`` for more than about five. The best mix's graded slides are stored.
    """
    t = Tables(spark, root)
    models = sorted(r.model for r in t.predictions.select("model").distinct().collect())  # a handful of names
    mixes = weight_mixes(len(models), steps) if models else []
    score = F.coalesce("score", expected_grade(F.col("logits")))
    scored = PR.with_truth(PR.slide_outputs(t.predictions).withColumn("score", score), t.slides)
    slides = materialize(
        scored.where(F.col("score").isNotNull())
        .groupBy("split", "image_id", "isup_grade")
        .agg(F.array_sort(F.collect_list(F.struct("model", "score"))).alias("found"))
        .where(F.size("found") == len(models))
        .select("split", "image_id", "isup_grade", F.col("found.score").alias("scores"))
    )

    def mixed(weights: list[list[float]]) -> DataFrame:
        choices = F.array(*[F.struct(F.lit(i).alias("mix"), F.lit(w).alias("weights")) for i, w in enumerate(weights)])
        part = F.zip_with("scores", "choice.weights", lambda s, w: F.when(w > 0, s * w).otherwise(0.0))
        rows = slides.select("*", F.explode(choices).alias("choice"))
        rows = rows.withColumn("score", F.aggregate(part, F.lit(0.0), lambda acc, x: acc + x))
        return rows.select(
            "choice.mix", "split", "image_id", "isup_grade", "score", graded_by_cuts(F.col("score")).alias("prediction")
        )

    schema = "model string, weight double, val_kappa double, mix_val_kappa double, mix_test_kappa double"
    if not models:
        return spark.createDataFrame([], schema)
    # One number per mix and split.
    kappas = {(r.mix, r.split): r.kappa for r in kappa_by(mixed(mixes), ["mix", "split"]).collect()}

    def rank(mix: int) -> tuple:
        kappa = kappas.get((mix, "val"))
        return kappa is not None, kappa or 0.0

    best = max(range(len(mixes)), key=rank)
    store = store_dir(spark, root, "blend_scores_job")
    mixed([mixes[best]]).drop("mix").write.mode("overwrite").partitionBy("split").parquet(f"{store}/predictions")
    alone = [mixes.index([float(i == k) for i in range(len(models))]) for k in range(len(models))]
    return spark.createDataFrame(
        [
            (model, weight, kappas.get((one, "val")), kappas.get((best, "val")), kappas.get((best, "test")))
            for model, weight, one in zip(models, mixes[best], alone)
        ],
        schema,
    )


def suspect_slides_job(spark: SparkSession, root: str, least_models: int = 2, least_gap: float = 1.0) -> DataFrame:
    """Labelled slides that look wrong and are not excluded yet, with the reasons, stored for review.

    Reasons: ``blank`` (the full-size image is all white), ``disagreement`` (``least_models`` models or more
    grade the slide at least ``least_gap`` away from its label on average, all to one side) and ``label``
    (the label rows were rejected).
    """
    t = Tables(spark, root)
    graded = PR.prediction_table(t.predictions.where(F.col("split") == "val"), t.slides)
    gaps = graded.where(F.col("prediction").isNotNull() & F.col("isup_grade").isNotNull()).groupBy("image_id").agg(
        F.count_distinct("model").cast("int").alias("n_models"),
        F.avg(F.col("prediction") - F.col("isup_grade")).alias("mean_gap"),
    )
    slides = (
        label_status(t.slides)
        .select("image_id", "status")
        .join(t.excluded_slides.select("image_id"), "image_id", "left_anti")
        .join(gaps, "image_id", "left")
        .join(blank_slides(t.slide_images).withColumn("blank", F.lit(True)), "image_id", "left")
    )
    apart = (F.col("n_models") >= least_models) & (F.abs("mean_gap") >= least_gap)
    reasons = F.array_compact(F.array(
        F.when(F.col("blank"), "blank"), F.when(apart, "disagreement"), F.when(F.col("status") != "ok", "label")
    ))
    found = slides.select(
        "image_id", reasons.alias("reasons"), F.coalesce("n_models", F.lit(0)).alias("n_models"), "mean_gap"
    ).where(F.size("reasons") > 0)
    store = store_dir(spark, root, "suspect_slides_job")
    found.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def kappa_intervals_job(spark: SparkSession, root: str, redraws: int = resampling.REDRAWS) -> DataFrame:
    """95% intervals of each model's validation kappa and of the difference of every two models, redrawing patients."""
    t = Tables(spark, root)
    rows = validation(spark, root).where(F.col("prediction").isNotNull())
    unit = F.coalesce(F.concat(F.lit("patient "), F.col("patient_id").cast("string")), F.col("image_id"))
    rows = rows.join(patient_of(t.patients), "image_id", "left").withColumn("unit", unit)
    return resampling.intervals(resampling.kappa_redraws(resampling.graded_pairs(rows), redraws))
